"""Exact word counts and compact word ids for a training corpus with any vocabulary size."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from orderlake.llm import packets
from orderlake.llm.arrays import lengths_to_offsets, concat_ranges
from orderlake.llm.mapped_files import mmap_arrays, write_arrays
from orderlake.llm.ngram_trie import NO_WORD, lookup_codes
from orderlake.llm.word_blocks import Block, get_block_documents, word_hashes
from orderlake.llm.workspace import Workspace, shard_count

# Ids of the special tokens that delimit a document. Word ids start after these.
BEGIN, END = 1, 2
_SPECIAL_TOKENS = [NO_WORD, BEGIN, END]


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary sharded by word hash under ``folder``. Frequent words have small ids.

    ``n_tokens`` and ``n_types`` are the total and distinct training token counts, including one
    ``END`` token for each of the ``n_documents``.
    """

    folder: str
    shards: int
    n_documents: int
    n_tokens: int
    n_types: int

    @classmethod
    def count(
        cls,
        blocks_df: DataFrame,
        folder: str,
        min_count: int,
        shard_size: int,
        workspace: Workspace,
    ) -> "Vocabulary":
        """Count the words in documents flagged ``learn``. Rare words get a count but no id."""
        training_doc_count = size(
            F.filter("documents", lambda document: document["learn"])
        )
        n_entries, n_documents = blocks_df.agg(
            F.sum("n_distinct"), F.sum(training_doc_count)
        ).first()
        n_shards = shard_count(blocks_df.sparkSession, n_entries, shard_size)

        def count_block_words(block: Block) -> pa.RecordBatch:
            hashes = word_hashes(block)
            is_training = get_training_mask(block).repeat(
                packets.decode_numbers(block["lengths"])
            )
            counts = np.bincount(
                packets.decode_numbers(block["tokens"])[is_training],
                minlength=len(hashes),
            )
            keys = _hashes_to_keys(hashes[counts > 0])
            return packets.Route(block, keys, n_shards).send([keys, counts[counts > 0]])

        def write_shard(shard_packets: pa.Table) -> pa.Table:
            shard = shard_packets["shard"][0].as_py()
            keys, counts = packets.decode_fields(shard_packets, 2)
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            ids = np.empty(len(keys), np.int64)
            ids[np.argsort(-counts, kind="stable")] = (
                np.arange(len(keys)) * n_shards + shard
            )
            ids = np.where(counts >= min_count, ids + len(_SPECIAL_TOKENS), NO_WORD)
            write_arrays(
                _path(folder, shard), {"key": keys, "id": ids, "count": counts}
            )
            return pa.table({"n_tokens": [int(counts.sum())], "n_types": [len(keys)]})

        packets_df = packets.build_requests(blocks_df, count_block_words)
        by_shard = packets_df.union(
            packets.empty_packets(blocks_df.sparkSession, n_shards)
        ).groupBy("shard")
        stats_df = by_shard.applyInArrow(write_shard, "n_tokens long, n_types long")
        n_words, n_types = (
            workspace.save(stats_df).agg(F.sum("n_tokens"), F.sum("n_types")).first()
        )
        n_end_tokens = n_documents or 0
        return cls(
            folder,
            n_shards,
            n_end_tokens,
            n_words + n_end_tokens,
            n_types + min(n_end_tokens, 1),
        )

    def encode(self, blocks_df: DataFrame, workspace: Workspace) -> DataFrame:
        """Replace each block's word hashes with vocabulary ``ids`` and training ``counts``."""

        def build_route(block: Block) -> packets.Route:
            return packets.Route(
                block, _hashes_to_keys(word_hashes(block)), self.shards
            )

        def lookup_words(shard: int, fields: np.ndarray) -> list[np.ndarray]:
            vocab = mmap_arrays(_path(self.folder, shard))
            keys, inverse = np.unique(fields[0], return_inverse=True)
            positions = np.searchsorted(vocab["key"], keys)
            found = positions < np.searchsorted(vocab["key"], keys, "right")
            return [
                lookup_codes(vocab[name], positions, found, 0)[inverse]
                for name in ("id", "count")
            ]

        def attach_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
            ids, counts = build_route(block).receive(responses, 2)
            special_counts = [0, self.n_documents, self.n_documents]
            return (
                block.drop_columns("words")
                .append_column(
                    "ids", packets.encode_numbers(np.append(_SPECIAL_TOKENS, ids))
                )
                .append_column(
                    "counts", packets.encode_numbers(np.append(special_counts, counts))
                )
            )

        requests_df = packets.build_requests(
            blocks_df.select("block", "words"),
            lambda block: build_route(block).send(
                [_hashes_to_keys(word_hashes(block))]
            ),
        )
        responses_df = workspace.save(
            packets.serve_lookups(requests_df, 1, lookup_words)
        )
        schema = f"{blocks_df.drop('words').schema.toDDL()}, ids binary, counts binary"
        return packets.cogroup_responses(blocks_df, responses_df, attach_ids, schema)

    def add_one_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return Laplace-smoothed unigram probabilities. All unseen words share one extra type."""
        return (counts + 1) / (self.n_tokens + self.n_types + 1)


def get_training_mask(block: Block) -> np.ndarray:
    return get_block_documents(block)["learn"].to_numpy()


def sequence_with_special_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return an encoded block as indices into its ``ids`` and ``counts``, plus document lengths.

    Each document consists of ``BEGIN``, its words, ``END`` and a ``NO_WORD`` separator that no
    n-gram crosses. The lengths include these special tokens.
    """
    lengths = packets.decode_numbers(block["lengths"])
    offsets = lengths_to_offsets(lengths + len(_SPECIAL_TOKENS))
    sequence = np.full(offsets[-1], NO_WORD, np.int64)
    sequence[offsets[:-1]], sequence[offsets[1:] - 2] = BEGIN, END
    sequence[concat_ranges(offsets[:-1] + 1, lengths)] = packets.decode_numbers(
        block["tokens"]
    ) + len(_SPECIAL_TOKENS)
    return sequence, np.diff(offsets)


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << 63) - 1)).view(np.int64)


def _path(folder: str, shard: int) -> str:
    return f"{folder}/words-{shard}.arrow"
