"""Field profiling and schema drift detection for JSON Lines uploads.

Spark's schema inference fails on keys that differ only in case and provides no counts, so fields
are exploded and aggregated instead. All lines are scanned, without sampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    lower,
    struct,
    transform,
    try_divide,
    when,
)

from orderlake.functions.json_lines import allow_repeated_keys, json_type, json_object
from orderlake.operators.ranking import first_per_group
from orderlake.schemas import ORDER_FIELDS, RAW_COLUMNS, RAW_PARTITIONS, UNDECLARED

MAX_UNDECLARED_COLUMNS = 500

# Nested values stay variants, so SQL can query them as ``shipping:city`` regardless of structure.
_COLUMN_TYPES = {
    "string": "string",
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "array": "variant",
    "struct": "variant",
}
KIND_COUNTS = ("present_count", "non_null_count", *_COLUMN_TYPES)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the merged type and the line and file counts for each top-level field."""
    return merge_field_types(kind_counts(lines, ["file_id"]))


def kind_counts(lines: DataFrame, file: Sequence[str]) -> DataFrame:
    """Compute :data:`KIND_COUNTS` per file and field. Lines with no fields get a null field name."""
    total_aggs = [
        count("*").alias("present_count"),
        count("kind").alias("non_null_count"),
    ]
    type_aggs = [
        count_if(col("kind") == field_type).alias(field_type)
        for field_type in _COLUMN_TYPES
    ]
    return (
        _explode_fields(lines, file)
        .groupBy(*file, "field_name")
        .agg(*total_aggs, *type_aggs)
    )


def merge_field_types(counts_df: DataFrame) -> DataFrame:
    """Aggregate :func:`kind_counts` output into the profile returned by :func:`profile_fields`."""
    file_count = count_if(col("present_count") > 0).alias("file_count")
    return (
        counts_df.filter(col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(file_count, *(F.sum(name).alias(name) for name in KIND_COUNTS))
        .select(
            "field_name",
            _merged_type(),
            "present_count",
            "non_null_count",
            "file_count",
        )
    )


def choose_table_columns(profile_df: DataFrame) -> dict[str, str]:
    """Select the undeclared fields to promote to columns and return their SQL types by name.

    Selects the :data:`MAX_UNDECLARED_COLUMNS` most frequent fields with valid catalog names. The
    catalog is case-insensitive, so among names that differ only in case the declared one takes
    precedence, then the most frequent. No data is lost: every undeclared field is also available
    in the ``undeclared`` variant column under its exact name.
    """
    field_name = col("field_name")
    frequency_order = [desc("non_null_count"), "field_name"]
    is_reserved = lower(field_name).isin(*RAW_COLUMNS, "uploaded_at", UNDECLARED)
    eligible_df = profile_df.filter(
        field_name.rlike(r"(?U)\A\w[\w -]{0,127}\z") & ~is_reserved
    )
    deduplicated_df = first_per_group(
        eligible_df.withColumn("folded", lower(field_name)), ["folded"], frequency_order
    )
    selected_df = (
        deduplicated_df.orderBy(*frequency_order)
        .limit(MAX_UNDECLARED_COLUMNS)
        .select(field_name, "merged_type")
    )
    return {
        field: _COLUMN_TYPES[field_type]
        for field, field_type in sorted(selected_df.collect())
    }


def detect_type_changes(
    profile_df: DataFrame, previous_profile_df: DataFrame
) -> DataFrame:
    """Compare each field with its ``previous_type`` and label it added, retyped or unchanged."""
    previous_types_df = previous_profile_df.select(
        "field_name", col("merged_type").alias("previous_type")
    )
    change = (
        when(col("previous_type").isNull(), "added")
        .when(col("previous_type") != col("merged_type"), "retyped")
        .otherwise("unchanged")
    )
    return profile_df.join(previous_types_df, "field_name", "left").select(
        "field_name",
        "merged_type",
        "previous_type",
        change.alias("change"),
        "non_null_count",
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count the lines and files per partition where each field is undeclared, absent or mistyped."""
    field_name = col("field_name")
    field_type = col("kind")
    has_valid_type = (
        when(field_name == "quantity", field_type == "bigint")
        .when(field_name == "unit_price", field_type.isin("bigint", "double", "string"))
        .otherwise(field_type == "string")
    )
    file_key = [*RAW_PARTITIONS, "file_id"]
    observed_df = (
        _explode_fields(lines, file_key)
        .groupBy(*file_key, "field_name")
        .agg(
            count(field_name).alias("present"),
            count_if(~has_valid_type).alias("mistyped"),
            count_if("opens_record").alias("records"),
        )
    )
    # Each declared field is expected in every record, so absent = expected (``owed``) - present.
    observed_counts = expr("array(struct(field_name, present, mistyped, 0L AS owed))")
    expected_counts = transform(
        lit(list(ORDER_FIELDS)),
        lambda declared_field: struct(
            declared_field.alias("field_name"),
            expr("0L AS present"),
            expr("0L AS mistyped"),
            col("records").alias("owed"),
        ),
    )
    entries = when(
        col("records") > 0, concat(observed_counts, expected_counts)
    ).otherwise(observed_counts)
    file_counts_df = (
        observed_df.select(*file_key, inline(entries))
        .groupBy(*file_key, "field_name")
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("present", "mistyped", "owed"))
        )
    )
    is_declared = field_name.isin(*ORDER_FIELDS)
    drift_columns = [
        when(~is_declared, col("present")).alias("undeclared"),
        when(is_declared, col("owed") - col("present")).alias("absent"),
        when(is_declared, col("mistyped")).alias("wrong_type"),
    ]
    partition_record_count = F.max("owed").over(Window.partitionBy(*RAW_PARTITIONS))
    return (
        file_counts_df.unpivot(
            [*RAW_PARTITIONS, "field_name", "owed"], drift_columns, "drift", "lines"
        )
        .groupBy(*RAW_PARTITIONS, "field_name", "drift")
        .agg(
            F.sum("lines").alias("line_count"),
            count_if(col("lines") > 0).alias("file_count"),
            F.sum("owed").alias("owed"),
        )
        .withColumn("line_share", try_divide("line_count", partition_record_count))
        .filter(col("line_count") > 0)
        .drop("owed")
    )


def _explode_fields(lines: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode each line into one row per top-level field, or one null-named row if it has none."""
    allow_repeated_keys(lines.sparkSession)
    records_df = lines.select(
        *passthrough_columns, expr(json_object("line_text")).alias("record")
    )
    entries_df = lines.sparkSession.tvf.variant_explode_outer(col("record").outer())
    return (
        records_df.withColumn("complete", col("record").isNotNull())
        .lateralJoin(entries_df)
        .select(
            *passthrough_columns,
            col("key").alias("field_name"),
            expr(json_type("value")).alias("kind"),
            expr("complete AND coalesce(pos, 0) = 0").alias("opens_record"),
        )
    )


def _merged_type() -> Column:
    non_null_count = col("non_null_count")
    merged_type = when(non_null_count == 0, "string")
    for field_type in _COLUMN_TYPES:
        merged_type = merged_type.when(col(field_type) == non_null_count, field_type)
    is_numeric = col("bigint") + col("double") == non_null_count
    return (
        merged_type.when(is_numeric, "double").otherwise("string").alias("merged_type")
    )
