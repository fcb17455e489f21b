"""Text tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from orderlake.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that GPT-2 and its successors apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 64 << 20

# BPE merging is quadratic in word length, and long runs can overflow the regex engine's stack.
MAX_RUN_LENGTH = 4096
_OVERLONG_RUN = re.compile(
    rf"([^\S\x1c-\x1f]{{{MAX_RUN_LENGTH}}}|[\S\x1c-\x1f]{{{MAX_RUN_LENGTH}}})"
)


@dataclass(frozen=True)
class RankFile:
    """The contents of a ``.tiktoken`` file: one Base64-encoded token and its id per line."""

    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "RankFile":
        """Read a rank file on the driver, by default from the ``$TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        if file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{file} is too large to send to every executor")
        return cls(file.read_bytes())

    def ranks(self) -> dict[bytes, int]:
        lines = (line.split() for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Batch tokenizer that produces the same ids as encoding each text separately.

    The only exception is a word or whitespace run longer than :data:`MAX_RUN_LENGTH` characters,
    which is encoded in pieces of that length but still decodes losslessly.

    ``end_of_text`` is the first id after the vocabulary. Ids are stored as ``id_type``:
    little-endian uint16 if they fit, otherwise uint32.
    """

    def __init__(self, rank_file: RankFile):
        ranks = rank_file.ranks()
        self.end_of_text = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self.end_of_text, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_of_text`` after each text, and the id count per text.

        No token spans a visible ASCII character and a following space, so texts are split there.
        The chunks are mostly single words, which leaves few to encode after deduplication.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_visible_ascii(data[:-1]) & (data[1:] == 0x20)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(to_binary_column(data, chunk_offsets))
        chunk_token_ids, starts, counts = self._encode_chunks(chunks.dictionary)

        indices = chunks.indices.to_numpy()
        ids = chunk_token_ids[concat_ranges(starts[indices], counts[indices])]
        token_offsets = lengths_to_offsets(counts[indices])[
            np.searchsorted(chunk_offsets, offsets)
        ]
        return (
            np.insert(ids, token_offsets[1:], self.end_of_text),
            np.diff(token_offsets) + 1,
        )

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each chunk's start offset and token count."""
        data, offsets = flatten_bytes(chunks)
        # Adjacent short chunks can share an encoder call if pre-tokenization splits them again.
        boundaries = offsets[1:-1]
        is_long = np.diff(offsets) > MAX_RUN_LENGTH
        can_batch = _is_visible_ascii(data[boundaries - 1]) & (data[boundaries] == 0x20)
        batch_offsets = [
            0,
            *boundaries[~can_batch | is_long[1:] | is_long[:-1]].tolist(),
            len(data),
        ]
        long_starts = set(offsets[:-1][is_long].tolist())
        id_arrays = []
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            text = _decode_lossy(data[start:stop].tobytes())
            for piece in _OVERLONG_RUN.split(text) if start in long_starts else [text]:
                id_arrays.append(
                    np.array(self.encoding.encode_ordinary(piece), self.id_type)
                )
        ids = np.concatenate(id_arrays)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return ids, token_offsets[:-1], np.diff(token_offsets)


def _decode_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with ``?`` to preserve byte offsets."""
    return (
        data.decode("utf-8", "surrogateescape")
        .encode("utf-8", "replace")
        .decode("utf-8")
    )


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)
