"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    The lookup table is broadcast only if it fits Spark's broadcast threshold. Otherwise, adaptive
    query execution splits the skewed partitions of ``df`` across tasks. That requires both join
    inputs to come directly from a shuffle, which plain equality breaks when the lookup table is
    already grouped by the same key. Null-safe equality preserves the required plan shape.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
