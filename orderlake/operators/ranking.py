"""Order statistics per group: first row, top N rows and exact median."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from orderlake.functions.names import unique_column_name
from orderlake.operators.joins import lookup
from orderlake.operators.skew import HOT_KEY_ROWS
from orderlake.operators.timeline import Timeline
from orderlake.sources.scratch import materialize

# Spark applies a rank limit before the shuffle up to this rank (windowGroupLimitThreshold).
_MAP_SIDE_RANK_LIMIT = 1000
_SALT_VALUES = 1024


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first full row of each group by ``order_by``; null keys form their own group."""
    rank_col = unique_column_name(df, "_rank")
    return top_per_group(df, keys, order_by, 1, rank_col).drop(rank_col)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit``: each map task emits at most ``limit`` rows
    per group, so skewed groups are reduced before the shuffle. Limits above the threshold for that
    optimization use a salted first pass instead.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > _MAP_SIDE_RANK_LIMIT:
        df = rank_and_limit(df, [*keys, pmod(xxhash64(*df.columns), lit(_SALT_VALUES))])
    return rank_and_limit(df, keys)


def lower_median(
    df: DataFrame, keys: Sequence[str], column: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the exact lower ``median`` of a non-null column and ``group_rows`` for each group.

    Only distinct values are sorted; their cumulative row counts locate the median.
    """

    def add_cumulative_count(counts_df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_total(counts_df, "_reached", col("_rows"))

    value_counts = materialize(df.groupBy(*keys, column).agg(count("*").alias("_rows")))
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_rows").alias("group_rows"))
    return (
        lookup(
            Timeline(keys, [column]).apply(
                value_counts, add_cumulative_count, hot_key_rows
            ),
            group_sizes,
            keys,
        )
        .filter("(group_rows + 1) div 2 BETWEEN _reached - _rows + 1 AND _reached")
        .select(*keys, "group_rows", col(column).alias("median"))
    )
