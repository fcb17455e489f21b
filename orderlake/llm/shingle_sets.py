"""Build word shingle sets, ordered by ascending frequency, for adaptive prefix filtering.

Under any global ordering, two sets with a large overlap share at least one prefix shingle. If the
prefixes are extended by ``m - 1`` shingles, they must share ``m`` (Wang, Li and Feng, "Can We Beat
the Prefix Filtering?", SIGMOD 2012). Longer prefixes need more lookups but yield fewer candidates,
so ``m`` is chosen per set from the corpus-wide frequencies of its shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import packets
from orderlake.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from orderlake.llm.documents import KEY_SCHEMA, key_columns
from orderlake.llm.word_blocks import (
    Block,
    get_block_documents,
    build_word_blocks,
    word_hashes,
)
from orderlake.llm.workspace import Workspace, group_by_shard, shard_count

SET_SCHEMA = f"{KEY_SCHEMA}, size long, set_id binary, shared array<long>, prefix long, matches long"

# Number of hash bits used to count shingles within a shard. Collisions can only inflate a count.
_COUNTED_BITS = 28


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings.

    Two sets of ``words``-word shingles match if ``100 * intersection >= percent * union``. The
    other fields tune performance and limit per-task memory; they do not affect the result.
    """

    words: int = 5
    percent: int = 80
    max_matches: int = 8
    block_bytes: int = 3 << 20
    shard_shingles: int = 800_000
    shard_links: int = 1_000_000
    tile_sets: int = 256
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.words, self.max_matches) < 1:
            raise ValueError(
                "words and max_matches must be positive, and percent 1 to 100"
            )

    def reached(self, overlap, size, other_size):
        """Return whether ``overlap`` meets the Jaccard threshold, for scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def build_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build one :data:`SET_SCHEMA` row per input row and save the result to ``workspace``.

    ``size`` counts all distinct shingles. ``shared`` holds, in global order, only the hashes of
    those that may occur in another document; the rest would sort first and can never match. A
    candidate must contain ``matches`` of the first ``prefix`` shared shingles, or its own
    ``matches`` if that is lower. ``set_id`` is null if too few shingles are shared for any match.
    """
    spark = docs.sparkSession
    with Workspace(spark) as temp_workspace:
        blocks = temp_workspace.save(
            build_word_blocks(docs, key_columns(), config.block_bytes)
        )
        n_words = blocks.agg(F.sum("n_words")).first()[0]
        n_shards = shard_count(spark, n_words, config.shard_shingles)

        def count_block_shingles(block: Block) -> pa.RecordBatch:
            distinct, counts = np.unique(
                _shingles(block, config.words)[0], return_counts=True
            )
            route = packets.Route(block, distinct, n_shards)
            return route.send([distinct >> (64 - _COUNTED_BITS), counts])

        def order_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
            shingles, sizes = _shingles(block, config.words)
            distinct, inverse = np.unique(shingles, return_inverse=True)
            (counts,) = packets.Route(block, distinct, n_shards).receive(responses, 1)
            return _build_ordered_sets(
                get_block_documents(block), shingles, counts[inverse], sizes, config
            )

        requests = group_by_shard(
            packets.build_requests(blocks.drop("documents"), count_block_shingles)
        )
        responses = temp_workspace.save(
            requests.applyInArrow(_sum_shingle_counts, packets.PACKET_SCHEMA)
        )
        return workspace.save(
            packets.cogroup_responses(blocks, responses, order_sets, SET_SCHEMA)
        )


def choose_required_matches(
    frequencies: np.ndarray, prefix: int, size: int, most: int
) -> int:
    """Return the number of required prefix matches, up to ``most``, with the lowest estimated cost.

    ``frequencies`` holds the shared shingles' frequencies in ascending order. A lookup costs one
    step per other set containing the shingle, and verifying a candidate costs one step per shingle.
    Each candidate accounts for one posting per required match.
    """
    postings = np.cumsum(frequencies[: prefix + most - 1] - 1)[prefix - 1 :]
    candidates = postings / np.arange(1, len(postings) + 1)
    # Sets containing the whole prefix always pass the filter, so verifying them is unavoidable.
    candidates = np.maximum(candidates, frequencies[0] - 1)
    return int(np.argmin(postings + candidates * size)) + 1


def _shingles(block: Block, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes (concatenated) and the set sizes."""
    lengths = packets.decode_numbers(block["lengths"])
    # Zero-pad short documents so that each yields a single shingle.
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, shingle_size), 0)
    starts = lengths_to_offsets(padded_lengths)
    token_hashes = np.zeros(starts[-1] + shingle_size - 1, np.uint64)
    token_hashes[concat_ranges(starts[:-1], lengths)] = word_hashes(block)[
        packets.decode_numbers(block["tokens"])
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes += token_hashes[offset : offset + len(hashes)]
        mix64(hashes)

    sets = []
    for start, count in zip(
        starts.tolist(), np.maximum(padded_lengths - shingle_size + 1, 0).tolist()
    ):
        doc_hashes = np.sort(hashes[start : start + count])
        sets.append(
            doc_hashes[np.append(True, doc_hashes[1:] != doc_hashes[:-1])[:count]]
        )
    return np.concatenate(sets), np.array(
        [len(doc_hashes) for doc_hashes in sets], np.int64
    )


def _sum_shingle_counts(asked: pa.Table) -> pa.Table:
    shingles, counts = packets.decode_fields(asked, 2)
    inverse = np.unique(shingles, return_inverse=True)[1]
    return packets.build_responses(
        asked, [np.bincount(inverse, counts).astype(np.int64)[inverse]]
    )


def _build_ordered_sets(
    documents: pa.Table,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    config: SimilarityConfig,
) -> pa.Table:
    offsets = lengths_to_offsets(sizes)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    min_overlap = np.maximum(-(-sizes * config.percent // 100), 1)
    can_match = n_shared >= min_overlap
    prefix_lengths = np.where(can_match, n_shared - min_overlap + 1, 0)

    set_ids = [None] * len(sizes)
    required_matches = np.ones(len(sizes), np.int64)
    shared = [np.empty(0, np.uint64)]
    for row in np.flatnonzero(can_match):
        doc_slice = slice(offsets[row], offsets[row + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")[-n_shared[row] :]
        set_ids[row] = xxhash.xxh3_128_digest(shingles[doc_slice])
        shared.append(shingles[doc_slice][order])
        required_matches[row] = choose_required_matches(
            frequencies[doc_slice][order],
            prefix_lengths[row],
            sizes[row],
            config.max_matches,
        )
    columns = {
        "size": sizes,
        "set_id": pa.array(set_ids, pa.binary()),
        "shared": to_list_column(
            np.concatenate(shared).view(np.int64), n_shared * can_match
        ),
        "prefix": prefix_lengths + required_matches - 1,
        "matches": required_matches,
    }
    return pa.table(dict(zip(documents.column_names, documents.columns)) | columns)
