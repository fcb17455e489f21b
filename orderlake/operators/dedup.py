"""Remove and count duplicate records caused by retried uploads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    to_json,
    when,
)

from orderlake.functions.values import record_digest, sum_or_zero
from orderlake.operators.ranking import first_per_group
from orderlake.operators.skew import HOT_KEY_ROWS, apply_per_key
from orderlake.schemas import (
    ORDER_FIELDS,
    ORDER_KEY,
    RAW_COLUMNS,
    RAW_PARTITIONS,
    UNDECLARED,
)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one full row per key: the first by ``order_by``, or an arbitrary row if it is empty.

    Keys are compared exactly and nulls are treated as equal. Each map task emits one row per key,
    so a placeholder id shared by millions of rows causes no skew. For string columns this is also
    faster than ``dropDuplicates``, which aggregates every column separately.
    """
    return first_per_group(df, keys, order_by or keys)


def get_earliest_uploads(
    raw_df: DataFrame, keys: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Return the earliest uploaded record for each order.

    Raw column values break ties and order input without upload times, so the result is
    deterministic across reruns and task retries.
    """
    time_order = (
        [asc_nulls_last("uploaded_at")] if "uploaded_at" in raw_df.columns else []
    )
    return deduplicate(
        raw_df, keys, [*time_order, *_get_tiebreak_columns(raw_df, keys)]
    )


def latest_uploads(raw_df: DataFrame) -> DataFrame:
    """Return the latest uploaded record for each order, dropping rows with a null order id."""
    keyed_df = raw_df.filter(col("order_id").isNotNull())
    return deduplicate(
        keyed_df,
        ORDER_KEY,
        [desc("uploaded_at"), *_get_tiebreak_columns(raw_df, ORDER_KEY)],
    )


def count_duplicates(
    raw_df: DataFrame,
    group_cols: Sequence[str] = RAW_PARTITIONS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Count duplicates within each group, plus an overall row with null grouping columns.

    ``exact_repeats`` counts removed rows that match another row on all eleven order fields; the
    rest of ``duplicates_removed`` differ from the retained row.
    """

    def count_versions(df: DataFrame) -> DataFrame:
        # Unlike grouping sets, explode preserves the partitioning by order key.
        return (
            df.withColumn("overall", explode(lit([False, True])))
            .withColumns(
                {name: when(~col("overall"), col(name)) for name in group_cols}
            )
            .groupBy("overall", *group_cols, "order_id", "digest")
            .count()
            .groupBy("overall", *group_cols, "order_id")
            .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        )

    digests = raw_df.select(
        "order_id", *group_cols, record_digest(ORDER_FIELDS).alias("digest")
    )
    order_counts = apply_per_key(
        digests, ORDER_KEY, count_versions, hot_key_rows=hot_key_rows
    )
    empty_total = raw_df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("overall")
    )
    return (
        order_counts.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("overall", *group_cols)
        .agg(
            sum_or_zero("copies").alias("rows_before"),
            count("copies").alias("rows_after"),
            (sum_or_zero("copies") - count("copies")).alias("duplicates_removed"),
            (sum_or_zero("copies") - sum_or_zero("versions")).alias("exact_repeats"),
        )
        .drop("overall")
    )


def _get_tiebreak_columns(raw_df: DataFrame, keys: Sequence[str]) -> list[Column]:
    non_key_cols = set(raw_df.columns) - set(keys)
    order_by = [
        asc_nulls_last(name)
        for name in (*RAW_COLUMNS, "upload_id")
        if name in non_key_cols
    ]
    return [*order_by, to_json(UNDECLARED)] if UNDECLARED in non_key_cols else order_by
