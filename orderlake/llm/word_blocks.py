"""A pre-tokenized corpus format for operators that make multiple passes.

Each row is a *block* of whole documents totalling a few megabytes of text. Blocks are
dictionary-encoded: distinct words are stored as 64-bit hashes, most frequent first, and documents
as indices into that dictionary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from orderlake.llm.arrays import (
    to_binary_column,
    rebatch_by_size,
    sliding_uint64,
    factorize,
    flatten_bytes,
    to_list_column,
    mix64,
)
from orderlake.llm.expressions import null_to_empty
from orderlake.llm.packets import encode_numbers
from orderlake.llm.workspace import reuse_worker_memory

Block = pa.Table | pa.RecordBatch

# Size limit for vectorized hashing. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 64


def build_word_blocks(
    docs_df: DataFrame, passthrough_cols: list[Column], block_bytes: int
) -> DataFrame:
    """ASCII-lowercase ``text`` and split it on ASCII whitespace. Write out the result before use.

    Each row holds a ``block`` id, the ``passthrough_cols`` of its ``documents``, the counts
    ``n_words`` and ``n_distinct``, the word hashes in ``words``, and the documents' ``tokens``
    and ``lengths`` as encoded integer arrays.
    """
    reuse_worker_memory(docs_df.sparkSession)
    texts = docs_df.select(
        struct(*passthrough_cols).alias("document"), null_to_empty("text").alias("text")
    )
    schema = (
        f"documents array<{texts.schema['document'].dataType.simpleString()}>, n_words long, "
        "n_distinct long, words binary, tokens binary, lengths binary"
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_block_row, rebatch_by_size(batches, "text", block_bytes))

    blocks_df = texts.mapInArrow(tokenize_batches, schema)
    return blocks_df.withColumn("block", monotonically_increasing_id())


def get_block_documents(block: Block) -> pa.Table:
    """Return the block's passthrough columns, with one row per document."""
    return pa.Table.from_struct_array(block["documents"][0].values)


def word_hashes(block: Block) -> np.ndarray:
    return flatten_bytes(block["words"])[0].copy().view("<u8")


def _build_block_row(texts: pa.Table) -> pa.RecordBatch:
    hashes, lengths = _hash_words(*flatten_bytes(texts["text"]))
    words, tokens = factorize(hashes)
    by_frequency = np.argsort(-np.bincount(tokens, minlength=len(words)))
    rank = np.empty(len(words), np.uint32)
    rank[by_frequency] = np.arange(len(words))
    hash_bytes = words[by_frequency].astype("<u8").view(np.uint8)
    columns = {
        "documents": to_list_column(
            texts["document"].combine_chunks(), [texts.num_rows]
        ),
        "n_words": [len(tokens)],
        "n_distinct": [len(words)],
        "words": to_binary_column(hash_bytes, [0, len(hash_bytes)]),
        "tokens": encode_numbers(rank[tokens]),
        "lengths": encode_numbers(lengths),
    }
    return pa.record_batch(columns)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the number of words in each text."""
    texts = (data[start:stop] for start, stop in zip(offsets, offsets[1:]))
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]

    windows = sliding_uint64(data)
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    hashes = mix64(windows[starts] & masks[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    pending = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - byte_offset
        chunk = (
            windows[starts[pending] + byte_offset]
            & masks[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ chunk)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
