"""Elias-Fano encoding of non-decreasing sequences.

Each value takes about ``2 + log2(universe / length)`` bits. Its low bits are stored in a packed
array. Its high bits ``h`` are unary-coded in a bit vector: the ``i``-th value sets bit ``h + i``.
Queries are vectorised and run directly on the memory-mapped arrays, without decompressing the
sequence.
"""

import numpy as np

from orderlake.llm.arrays import lengths_to_offsets

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)
_HEADER_WORDS = 4

# Select lookup table: entry 8 * byte + n is the position of that byte's n-th set bit.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(_BYTE_BITS == 0, axis=1, kind="stable").astype(np.uint8).ravel()
)


def compress(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as the bytes read by :class:`EliasFano`.

    The layout is a header, the high bits, cumulative counts of ones and of zeros per word, and
    the low bits.
    """
    values = np.asarray(values, "<i8")
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=low_bits, bitorder="little"
    )
    low = np.packbits(bits.ravel(), bitorder="little")
    low = np.pad(low, (0, 16 - len(low) % 8))

    bit_vector = np.zeros(((max_value >> low_bits) + len(values)) // 64 * 64 + 64, bool)
    bit_vector[(values >> low_bits) + np.arange(len(values))] = True
    high = np.packbits(bit_vector, bitorder="little").view("<u8")
    counts = [
        lengths_to_offsets(np.bitwise_count(words))[:-1].astype("<u4")
        for words in (high, ~high)
    ]
    header = np.array([len(values), max_value, low_bits, len(high)], "<i8")
    return np.concatenate(
        [part.view(np.uint8) for part in (header, high, *counts, low)]
    )


class EliasFano:
    """A zero-copy view of a sequence encoded by :func:`compress`."""

    def __init__(self, data: np.ndarray):
        header, data = np.split(data, [8 * _HEADER_WORDS])
        self._length, self._largest, self._low_bits, n_words = header.view(
            "<i8"
        ).tolist()
        high, ones_before, zeros_before, low = np.split(
            data, [8 * n_words, 12 * n_words, 16 * n_words]
        )
        self._high = high.view("<u8")
        self._before = {1: ones_before.view("<u4"), 0: zeros_before.view("<u4")}
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=1)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (self._select(1, indexes) - indexes) << self._low_bits | self._low_part(
            indexes
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The zeros in the bit vector delimit the bucket of values sharing a target's high bits.
        That bucket is then binary searched on the low bits.
        """
        clamped = np.minimum(targets, self._largest)
        high = clamped >> self._low_bits
        low = clamped & (1 << self._low_bits) - 1
        prev_high = np.maximum(high - 1, 0)
        start = np.where(high > 0, self._select(0, prev_high) - prev_high, 0)
        stop = self._select(0, high) - high

        is_match = np.zeros(len(targets), bool)
        pending = np.flatnonzero(start < stop)
        while len(pending):
            middle = (start[pending] + stop[pending]) >> 1
            difference = self._low_part(middle) - low[pending]
            is_match[pending[difference == 0]] = True
            start[pending] = np.where(difference < 0, middle + 1, start[pending])
            stop[pending] = np.where(difference < 0, stop[pending], middle)
            pending = pending[start[pending] < stop[pending]]
        exceeds_max = targets > self._largest
        return np.where(exceeds_max, self._length, start), is_match & ~exceeds_max

    def _low_part(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._low_bits
        return (
            self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._low_bits) - 1
        )

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` (0 or 1) with each 0-based rank."""
        cum_counts = self._before[bit]
        word_indexes = np.searchsorted(cum_counts, ranks.astype(np.uint32), "right") - 1
        words = self._high[word_indexes] if bit else ~self._high[word_indexes]
        ranks = (ranks - cum_counts[word_indexes]).view(np.uint64)
        # Each byte of the product holds the cumulative popcount through that byte (Vigna, 2008).
        byte_sums = np.bitwise_count(words.view(np.uint8)).view("<u8") * _BYTE_LOW_BITS
        shift = (
            np.bitwise_count(
                ((ranks * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_sums)
                & _BYTE_HIGH_BITS
            )
            << 3
        )
        ranks -= (byte_sums << 8 >> shift) & 0xFF
        offset_in_byte = _SELECT_IN_BYTE[
            ((words >> shift & 0xFF) << 3 | ranks).view(np.int64)
        ]
        return (word_indexes << 6) + (shift + offset_in_byte)
