"""NumPy and Arrow helpers for vectorized processing of variable-length rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the payload size, so that empty rows also count toward the batch size.
_ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    bounds = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=bounds[1:-1])
    bounds = np.flatnonzero(bounds)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each input's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place using the SplitMix64 finalizer."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset through ``len(data)``, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = column.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * column.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, flushing after the row where ``column`` reaches ``target_bytes``."""
    pending, remaining = [], target_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, stop - start))
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], target_bytes
    if pending:
        yield pa.Table.from_batches(pending)
