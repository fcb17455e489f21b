"""Heavy-hitter detection in a single scan that shuffles only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Pre-merge sketches into this many buckets so that no task receives a sketch from every task.
_MERGE_BUCKETS = 256
# Report values at or above this fraction of the requested threshold, to allow for rounding.
_REPORTING_THRESHOLD_RATIO = 0.9


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Find every non-null value in at least a ``support`` fraction of rows, and none below half that.

    Returns ``column_name``, ``key_value``, ``row_estimate`` and the table's ``row_count``.
    A frequent-items sketch with m counters overestimates a count by less than 3.5 / m of the rows
    and never underestimates it. With 14 / support counters, that bound is a quarter of ``support``.
    """
    num_counters = math.ceil(14 / support)

    def apply_to_columns(function_name: str, size: int) -> list[Column]:
        return [
            call_function(function_name, col(name), lit(size)).alias(name)
            for name in columns
        ]

    string_columns = [col(name).cast("string") for name in columns]
    return (
        df.select(
            *string_columns, (spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
        )
        .groupBy("_lane")
        .agg(
            count("*").alias("_rows"),
            *apply_to_columns("approx_top_k_accumulate", num_counters)
        )
        # Group by a constant: unlike a global aggregate, this isn't evaluated on empty input.
        .groupBy(lit("all lanes"))
        .agg(
            F.sum("_rows").alias("row_count"),
            *apply_to_columns("approx_top_k_combine", num_counters)
        )
        .select(
            "row_count",
            *apply_to_columns("approx_top_k_estimate", math.ceil(2 / support))
        )
        .unpivot(["row_count"], list(columns), "column_name", "top")
        .select(
            "column_name", inline("top").alias("key_value", "row_estimate"), "row_count"
        )
        .filter(col("key_value").isNotNull())
        .filter(
            col("row_estimate")
            >= _REPORTING_THRESHOLD_RATIO * support * col("row_count")
        )
    )
