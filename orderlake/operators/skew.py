"""Skew-aware per-key transforms: shuffle regular keys once and spread hot keys across tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from orderlake.functions.sql_text import quoted

HOT_KEY_ROWS = 100_000
MAX_LISTED_KEYS = 10_000
# A step's hash tables and sorts can use over 1 KB of task memory per row.
ROWS_PER_TASK = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 50

Step = Callable[[DataFrame], DataFrame]


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    step: Step,
    hot_step: Step | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply a transformation that processes each key independently of all other keys.

    Most keys have too few rows to benefit from partial aggregation. They are repartitioned by key
    once, so the aggregations, windows and joins in ``step`` need no further shuffle. Hot keys skip
    that repartition to avoid overloading a single task. They use ``hot_step``, or fall back to
    ``step``, which must then consist of aggregations that Spark combines map-side.

    The partition count grows with the input, even if the session configures few shuffle partitions.
    """
    row_count, is_hot = _estimate_sizes(df, keys, hot_key_rows, MAX_LISTED_KEYS)
    if is_hot is None:
        return step(_repartition_by_key(df, keys, row_count))
    regular_df = step(_repartition_by_key(df.filter(~is_hot), keys, row_count))
    return regular_df.unionByName((hot_step or step)(df.filter(is_hot)))


def build_hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    hot_key_rows: int,
    max_listed: int = MAX_LISTED_KEYS,
) -> Column | None:
    """Return a predicate matching keys with about ``hot_key_rows`` rows or more, or None if none.

    Counts are estimated from a sample of the key columns. The estimate affects only a key's
    execution path, never its result. With more than ``max_listed`` hot keys, all keys count as hot.
    """
    return _estimate_sizes(df, keys, hot_key_rows, max_listed)[1]


def _repartition_by_key(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )


def _estimate_sizes(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int, max_listed: int
) -> tuple[float, Column | None]:
    """Estimate the row count and the :func:`build_hot_key_predicate` result from one sample."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    sample_df = df.select(*keys).sample(fraction, seed=0)
    # Hashes are never null, so the null key is the rollup's grand total, and it sorts first.
    key_counts = sample_df.select(expr(key_hash).alias("key")).rollup("key").count()
    hot_counts = key_counts.filter(
        isnull("key") | (col("count") >= hot_key_rows * fraction)
    )
    hot_keys = dict(hot_counts.orderBy("key").take(max_listed + 2))
    row_count = hot_keys.pop(None, 0) / fraction
    if not hot_keys:
        return row_count, None
    if len(hot_keys) > max_listed:
        return row_count, lit(True)
    return row_count, expr(
        f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    )
