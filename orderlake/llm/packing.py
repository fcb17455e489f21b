"""Pack token sequences into training batches, minimizing padding for a given number of shapes.

Each sequence is padded to the upper bound of its length bucket, and a batch holds as many
sequences from one bucket as fit the token budget. Bounds are chosen by dynamic programming over
the exact length histogram, which has at most ``max_length`` entries regardless of corpus size.

Texts are tokenized once and their tokens are shuffled once. Buckets can be heavily skewed, so each
is salted into sub-partitions (``lane``) of a few batches. Cumulative lane counts give each sequence
its index in the bucket without a global sort, and only batches that span lanes are shuffled again.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from orderlake.llm.arrays import (
    to_binary_column,
    rebatch_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from orderlake.llm.expressions import null_to_empty, array_sum
from orderlake.llm.tokenizer import RankFile, Tokenizer
from orderlake.llm.workspace import materialize, reuse_worker_memory
from orderlake.operators.timeline import Timeline

SEQUENCE_SCHEMA = "doc_id long, start long, length int, tokens binary"

_ENCODED_BYTES = 5 << 20


@dataclass(frozen=True)
class BatchConfig:
    """Settings for up to ``buckets`` batch shapes, capped by ``max_length`` and ``token_budget``."""

    max_length: int = 2048
    token_budget: int = 32_768
    buckets: int = 16
    batches_per_lane: int = 16
    seed: int = 0

    def __post_init__(self):
        if min(self.buckets, self.batches_per_lane) < 1:
            raise ValueError("buckets and batches_per_lane must be positive")
        if not 1 <= self.max_length <= self.token_budget:
            raise ValueError("max_length must be positive and fit the token budget")


def optimal_bounds(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return up to ``num_buckets`` ascending bucket upper bounds that minimize padding.

    ``histogram`` maps each length to its sequence count. Ties resolve to the lower bounds.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    num_buckets = min(num_buckets, len(lengths))
    # costs[k, i] is the minimum padded size of the i shortest lengths in k + 1 buckets;
    # splits[k, i] is the start index of the last of those buckets.
    costs = np.zeros((num_buckets, len(lengths) + 1), np.int64)
    splits = np.zeros_like(costs)
    for stop, bound in enumerate(lengths, 1):
        last_bucket_costs = bound * (cum_counts[stop] - cum_counts[:stop])
        candidate_costs = costs[:-1, :stop] + last_bucket_costs
        costs[:, stop] = [last_bucket_costs[0], *candidate_costs.min(axis=1)]
        splits[1:, stop] = candidate_costs.argmin(axis=1)

    bounds, stop = [], len(lengths)
    while stop:
        bounds.append(int(lengths[stop - 1]))
        stop = splits[num_buckets - len(bounds), stop]
    return bounds[::-1]


def build_sequences(docs: DataFrame, rank_file: RankFile, max_length: int) -> DataFrame:
    """Tokenize each text and split it into :data:`SEQUENCE_SCHEMA` rows without truncation.

    Each text ends with an end-of-text token. ``start`` is the token offset in the document, and
    ``tokens`` holds token ids in the tokenizer's dtype.
    """
    reuse_worker_memory(docs.sparkSession)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(rank_file.content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(RankFile(broadcast_ranks.value))
        for texts in rebatch_by_size(batches, "text", _ENCODED_BYTES):
            ids, token_counts = tokenizer.encode(texts["text"])
            sequence_counts = -(-token_counts // max_length)
            row_indices = np.arange(len(token_counts)).repeat(sequence_counts)
            starts = (
                concat_ranges(np.zeros_like(sequence_counts), sequence_counts)
                * max_length
            )
            lengths = np.minimum(token_counts[row_indices] - starts, max_length)
            columns = {
                "doc_id": texts["doc_id"].combine_chunks().take(row_indices),
                "start": starts,
                "length": lengths.astype(np.int32),
                "tokens": to_binary_column(
                    ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return texts.mapInArrow(encode, SEQUENCE_SCHEMA)


def pack(
    docs: DataFrame,
    config: BatchConfig = BatchConfig(),
    rank_file: RankFile | None = None,
) -> DataFrame:
    """Pack documents into length-bucketed batches and return one row per batch.

    The columns are ``batch_id`` (zero-based), ``bucket``, ``padded_length``, ``n_sequences``,
    ``n_tokens``, ``n_padding``, and the arrays ``doc_ids``, ``starts``, ``lengths`` and ``tokens``.

    Only the last batch of each bucket may be partial. Padding is counted here but applied by the
    data loader. Long texts are split by :func:`build_sequences`, and a null or empty text yields
    only the end-of-text token. Duplicate rows are all packed and are shuffled like any others.
    Ids may be null, other columns are ignored, and empty input produces no batches.
    """
    sequences = build_sequences(docs, rank_file or RankFile.read(), config.max_length)
    shuffle_key = xxhash64(lit(config.seed), monotonically_increasing_id())
    materialized = materialize(sequences.withColumn("scatter", shuffle_key))

    numbered = _number_sequences(_assign_lanes(materialized, config))
    batch_id = expr("first_batch + number div capacity").alias("batch_id")
    member = struct("number", "doc_id", "start", "length", "tokens")
    shape_cols = ["bucket", "padded_length"]
    lane_batches = numbered.groupBy(*shape_cols, "lane", "capacity", batch_id).agg(
        collect_list(member).alias("members")
    )
    is_full = size("members") == col("capacity")
    merged_partials = (
        lane_batches.filter(~is_full)
        .groupBy(*shape_cols, "batch_id")
        .agg(flatten(collect_list("members")).alias("members"))
    )
    batches = (
        lane_batches.filter(is_full)
        .drop("lane", "capacity")
        .unionByName(merged_partials)
    )

    n_sequences = size("members").cast("long")
    n_tokens = array_sum(col("members.length"))
    return batches.withColumn("members", sort_array("members")).select(
        "batch_id",
        *shape_cols,
        n_sequences.alias("n_sequences"),
        n_tokens.alias("n_tokens"),
        (n_sequences * col("padded_length") - n_tokens).alias("n_padding"),
        col("members.doc_id").alias("doc_ids"),
        col("members.start").alias("starts"),
        col("members.length").alias("lengths"),
        col("members.tokens").alias("tokens"),
    )


def _assign_lanes(sequences: DataFrame, config: BatchConfig) -> DataFrame:
    """Add each sequence's ``bucket``, that bucket's metadata, and the salt column ``lane``."""
    histogram = dict(sequences.groupBy("length").count().collect())
    buckets, first_batch, prev_bound = [], 0, 0
    for bucket_id, bound in enumerate(optimal_bounds(histogram, config.buckets) or [1]):
        capacity = config.token_budget // bound
        n_sequences = sum(
            count for length, count in histogram.items() if prev_bound < length <= bound
        )
        n_batches = -(-n_sequences // capacity)
        metadata = {
            "bucket": bucket_id,
            "padded_length": bound,
            "capacity": capacity,
            "first_batch": first_batch,
            "lanes": n_batches // config.batches_per_lane + 1,
        }
        buckets.append(
            struct(*(lit(v).cast("long").alias(k) for k, v in metadata.items()))
        )
        first_batch, prev_bound = first_batch + n_batches, bound

    candidates = F.filter(
        array(*buckets), lambda bucket: col("length") <= bucket["padded_length"]
    )
    bucketed = sequences.select("*", inline(F.slice(candidates, 1, 1)))
    return bucketed.withColumn("lane", pmod("scatter", "lanes"))


def _number_sequences(bucketed: DataFrame) -> DataFrame:
    """Add ``number``, each sequence's zero-based index within its bucket, ordered by lane."""

    def add_running_total(lanes: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_total(lanes, "reached", col("count"))

    lane_keys = ["bucket", "lane"]
    lane_sizes = Timeline(["bucket"], ["lane"]).apply(
        materialize(bucketed.groupBy(*lane_keys).count()), add_running_total
    )
    lane_offsets = lane_sizes.select(
        *lane_keys, (col("reached") - col("count")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*lane_keys).orderBy("scatter", "doc_id", "start")
    )
    ranked = bucketed.withColumn("place", row_number).join(lane_offsets, lane_keys)
    return ranked.withColumn("number", col("earlier") + col("place") - 1)
