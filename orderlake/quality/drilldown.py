"""Drill-downs that trace check failures to specific uploads, rows and values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from orderlake.operators.cleaning import standardize
from orderlake.operators.dedup import get_earliest_uploads
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import top_per_group
from orderlake.quality import checks
from orderlake.schemas import ORDER_KEY, RAW_PARTITIONS

# Row-level checks, keyed by the name of their failure count column.
FAILURE_METRICS = {
    "null_keys": checks.KEY_PRESENT,
    "bad_quantities": checks.QUANTITY_POSITIVE,
    "missing_prices": checks.PRICE_PRESENT,
    "bad_currencies": checks.CURRENCY_WELL_FORMED,
    "unparsed_dates": checks.DATE_PARSED,
}

# Report the raw value, which is what a store needs to correct the row.
_FAILED_VALUE_COLUMNS = {
    checks.QUANTITY_POSITIVE: "quantity",
    checks.CURRENCY_WELL_FORMED: "currency",
    checks.DATE_PARSED: "order_date",
}
_RANKED_VALUE_COLUMNS = {
    checks.QUANTITY_POSITIVE: "quantity",
    checks.CURRENCY_WELL_FORMED: "currency_clean",
    checks.DATE_PARSED: "order_date",
}


def build_failure_aggregates(schema: StructType) -> list[Column]:
    """Return a failure count aggregate for each check in :data:`FAILURE_METRICS`."""
    return [
        count_if(check.is_unexpected(schema)).alias(name)
        for name, check in FAILURE_METRICS.items()
    ]


def verdict(schema: StructType, critical: str, warning: str, passed: str) -> Column:
    """Return an aggregate that labels the highest severity of failed :data:`FAILURE_METRICS` checks."""

    def all_checks_pass(severity: str) -> Column:
        selected_checks = (
            check for check in FAILURE_METRICS.values() if check.severity == severity
        )
        return least(
            *(
                checks.meets_threshold(*c.counts(schema), c.mostly)
                for c in selected_checks
            )
        )

    return (
        when(~all_checks_pass(checks.CRITICAL), critical)
        .when(~all_checks_pass(checks.WARNING), warning)
        .otherwise(passed)
    )


def evaluate_upload_folders(raw_df: DataFrame) -> DataFrame:
    """Clean and check each upload folder independently, giving it a pass, warn or reject verdict."""
    orders_df = standardize(get_earliest_uploads(raw_df, [*ORDER_KEY, *RAW_PARTITIONS]))
    return orders_df.groupBy(*RAW_PARTITIONS).agg(
        count("*").alias("order_count"),
        *build_failure_aggregates(orders_df.schema),
        verdict(
            orders_df.schema, critical="reject", warning="warn", passed="pass"
        ).alias("verdict"),
    )


def get_failed_rows(orders_df: DataFrame) -> DataFrame:
    """Return one row per input row and failed check, with the raw value that failed."""
    id_columns = ["order_id", "region", "date", "store_id"]

    def build_failure(check: checks.Check) -> Column:
        raw_value = (
            col(_FAILED_VALUE_COLUMNS[check])
            if check in _FAILED_VALUE_COLUMNS
            else lit(None)
        )
        return struct(
            lit(check.check_no).alias("check_no"),
            lit(check.severity).alias("severity"),
            raw_value.cast("string").alias("evidence"),
        )

    failures = [
        when(c.is_unexpected(orders_df.schema), build_failure(c))
        for c in FAILURE_METRICS.values()
    ]
    exploded_df = orders_df.select(
        *id_columns, explode(array(*failures)).alias("finding")
    )

    keyed_df = orders_df.filter(col("order_id").isNotNull())
    duplicate_ids_df = (
        keyed_df.groupBy(*ORDER_KEY).count().filter("count > 1").drop("count")
    )
    duplicates_df = lookup(keyed_df, duplicate_ids_df, ORDER_KEY, "left_semi")
    return (
        exploded_df.filter(col("finding").isNotNull())
        .unionByName(
            duplicates_df.select(
                *id_columns, build_failure(checks.KEY_UNIQUE).alias("finding")
            )
        )
        .select("finding.check_no", "finding.severity", *id_columns, "finding.evidence")
    )


def get_top_bad_values(orders_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent duplicate ids, bad quantities, malformed currencies and unparsed dates."""

    def build_candidate(condition: Column, column: str) -> Column:
        value = col(column).cast("string").alias("bad_value")
        return when(condition, struct(lit(column).alias("column_name"), value))

    # Include every non-null id, since duplicates can only be identified after aggregation.
    candidates = [build_candidate(col("order_id").isNotNull(), "order_id")] + [
        build_candidate(c.is_unexpected(orders_df.schema), name)
        for c, name in _RANKED_VALUE_COLUMNS.items()
    ]
    value_counts_df = (
        orders_df.select("store_id", inline(array(*candidates)))
        .filter(col("column_name").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("store_id").alias("store_count"),
        )
        .filter("column_name <> 'order_id' OR row_count > 1")
    )
    order_by = [desc("row_count"), asc_nulls_last("bad_value")]
    return top_per_group(
        value_counts_df, ["column_name"], order_by, limit, "value_rank"
    ).select("column_name", "value_rank", "bad_value", "row_count", "store_count")
