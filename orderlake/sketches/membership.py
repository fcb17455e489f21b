"""A blocked Bloom filter of order ids, stored as a regular table (Putze, Sanders, Singler 2007).

Each id sets eight bits within one block of four 64-bit words. The filter is built by an aggregation
and probed by a join, so it scales with the data and never has to fit on one machine. It uses two
bytes per id and has a false positive rate of about 1 in 700.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

IDS_PER_BLOCK = 16
# Caps the broadcast at about 256 MB, enough for 64 million ids at the target false positive rate.
MAX_BROADCAST_BLOCKS = 4_000_000
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def build_bloom_filter(
    orders_df: DataFrame, block_count: int | None = None
) -> DataFrame:
    """Build a Bloom filter of the non-null order ids, with one row per non-empty block."""
    block_count = block_count or _compute_block_count(orders_df)
    return (
        _with_bit_masks(orders_df.select("order_id").dropna(), block_count)
        .groupBy("block")
        .agg(*(bit_or(word).alias(word) for word in _WORD_COLUMNS))
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def probe_bloom_filter(ids: DataFrame, bloom_df: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` to distinct order ids. False is definitive; true needs an exact lookup."""
    first_block = bloom_df.select("block_count").first()
    return _probe(ids, bloom_df, first_block.block_count if first_block else 1)


def prefilter_by_batch_ids(stored: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter ``stored``, without shuffling it, to rows whose order id is null or may be in ``batch_df``.

    The batch's Bloom filter is broadcast and probed during the scan. Its size is capped, so an
    oversized batch raises the false positive rate but never causes false negatives.
    """
    return BroadcastBloomFilter(batch_df).split(stored)[0]


class BroadcastBloomFilter:
    """A broadcast Bloom filter of order ids that splits a DataFrame without a shuffle."""

    def __init__(self, orders_df: DataFrame):
        self._block_count = min(_compute_block_count(orders_df), MAX_BROADCAST_BLOCKS)
        self._filter = broadcast(build_bloom_filter(orders_df, self._block_count))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches (including null ids) and definite non-matches.

        The split depends only on the id, so an order's rows fall on the same side in every table.
        """
        # Pack the caller's columns into a struct to avoid name collisions with the probe columns.
        packed_df = rows.select("order_id", struct("*").alias("whole"))
        probed_df = _probe(packed_df, self._filter, self._block_count)
        may_match = col("maybe_stored") | isnull("order_id")
        return probed_df.filter(may_match).select("whole.*"), probed_df.filter(
            ~may_match
        ).select("whole.*")


def _compute_block_count(orders_df: DataFrame) -> int:
    return max(1, math.ceil(orders_df.count() / IDS_PER_BLOCK))


def _probe(ids: DataFrame, bloom_df: DataFrame, block_count: int) -> DataFrame:
    blocks_df = bloom_df.selectExpr(
        "block", *(f"{word} AS stored_{word}" for word in _WORD_COLUMNS)
    )
    all_bits_set = " AND ".join(
        f"(stored_{word} & {word}) <=> {word}" for word in _WORD_COLUMNS
    )
    joined_df = _with_bit_masks(ids, block_count).join(blocks_df, "block", "left")
    return joined_df.select(*ids.columns, expr(all_bits_set).alias("maybe_stored"))


def _with_bit_masks(ids: DataFrame, block_count: int) -> DataFrame:
    """Add each id's ``block`` and a two-bit mask for each word."""

    def build_mask(index: int) -> Column:
        return expr(f"shiftleft(1L, int(shiftright(_positions, {6 * index}) & 63))")

    hashed_df = ids.withColumns(
        {
            "block": pmod(xxhash64("order_id"), lit(block_count)),
            "_positions": xxhash64(lit("positions"), "order_id"),
        }
    )
    masks = {
        word: build_mask(2 * i).bitwiseOR(build_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
    return hashed_df.withColumns(masks).drop("_positions")
