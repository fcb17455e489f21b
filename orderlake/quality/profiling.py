"""Column profiling, for choosing quality checks and detecting distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    struct,
    trim,
    when,
)

from orderlake.functions.values import sum_or_zero

DRIFT_COLUMNS = ("status", "payment_method", "currency", "store_id", "product_id")
_PSEUDO_COUNT = 0.5


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and column, with ``column_name`` and the ``value`` as a string."""
    string_columns = [col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(id_columns), string_columns, "column_name", "value")


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null, blank and distinct counts, length range and mode.

    All metrics are derived from value counts computed in a single scan.
    """
    value, frequency = col("value"), col("count")
    column_names = explode(lit(list(columns))).alias("column_name")
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(column_names)
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("fewer"), value))
    )
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(when(value.isNull(), frequency)).alias("null_count"),
            sum_or_zero(when(trim(value) == "", frequency)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["fewer"], lit(0)).alias("top_count"),
        )
    )


def distribution_drift(
    uploads_df: DataFrame, history_df: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's population stability index (PSI) per region present in both inputs.

    The PSI sums ``(u - h) * ln(u / h)`` over smoothed proportions. Both distributions sum to 1,
    so the totals inside the logarithm cancel and the PSI is the difference of two weighted means
    of the log count ratio. This takes a single aggregation, with no join back to the totals.
    """
    unpivoted_dfs = [
        unpivot_columns(df, columns, ["region"]).withColumn("is_upload", lit(is_upload))
        for df, is_upload in ((uploads_df, True), (history_df, False))
    ]
    category_counts_df = (
        unpivoted_dfs[0]
        .unionByName(unpivoted_dfs[1])
        .groupBy("region", "column_name", "value")
        .agg(expr("count_if(is_upload) AS new"), expr("count_if(NOT is_upload) AS old"))
    )
    new_count = col("new") + _PSEUDO_COUNT
    old_count = col("old") + _PSEUDO_COUNT
    log_ratio = log(new_count / old_count)
    psi = F.sum(new_count * log_ratio) / F.sum(new_count) - F.sum(
        old_count * log_ratio
    ) / F.sum(old_count)
    return (
        category_counts_df.groupBy("region", "column_name")
        .agg(
            count("*").alias("category_count"),
            expr("count_if(old = 0) AS new_categories"),
            expr("count_if(new = 0) AS vanished_categories"),
            greatest(psi, lit(0.0)).alias("stability_index"),
        )
        .filter("greatest(new_categories, vanished_categories) < category_count")
    )
