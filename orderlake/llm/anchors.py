"""Split texts into runs of sliding windows so identical windows are routed to the same shard.

A window's *anchor* is its fixed-length substring with the lowest hash (a minimizer; Roberts et al.,
2004). It depends only on the window's contents, so identical windows have identical anchors.
Adjacent windows usually share an anchor and can be shuffled together.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import concat_ranges, runs, mix64

# Hash windows in chunks that fit in the CPU cache, regardless of text length.
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchoredRuns(NamedTuple):
    """Parallel arrays of each run's row index, offset in the row, window count and anchor hash."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def iter_anchored_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    anchor_size: int,
    batch_size: int = 1 << 15,
) -> Iterator[AnchoredRuns]:
    """Yield batches of about ``batch_size`` runs, covering each text's windows exactly once."""
    pending, num_runs = [], 0
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        pending.append(
            _find_runs_in_chunk(data, offsets, chunk_start, window_size, anchor_size)
        )
        num_runs += len(pending[-1].row)
        if num_runs >= batch_size:
            yield AnchoredRuns(*map(np.concatenate, zip(*pending)))
            pending, num_runs = [], 0
    if num_runs:
        yield AnchoredRuns(*map(np.concatenate, zip(*pending)))


def _find_runs_in_chunk(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    window_size: int,
    anchor_size: int,
) -> AnchoredRuns:
    chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1]
    hashes = mix64(
        _sliding_reduce(chunk.astype(np.uint64), anchor_size, _combine_hashes)
    )
    position_mask = np.uint64((1 << (_CHUNK_SIZE + window_size).bit_length()) - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_reduce(
        keys, window_size - anchor_size + 1, lambda a, b, _: np.minimum(a, b)
    )
    starts, lengths = runs(min_keys)
    anchors = hashes[min_keys[starts] & position_mask].view(np.int64)

    # Split runs at row boundaries, keeping only the windows fully contained in a single text.
    starts, stops = chunk_start + starts, chunk_start + starts + lengths
    first_rows = np.searchsorted(offsets, starts, "right") - 1
    row_counts = np.searchsorted(offsets, stops, "left") - first_rows
    rows = concat_ranges(first_rows, row_counts)
    starts = np.maximum(starts.repeat(row_counts), offsets[rows])
    stops = np.minimum(stops.repeat(row_counts), offsets[rows + 1] - window_size + 1)
    columns = (rows, starts - offsets[rows], stops - starts, anchors.repeat(row_counts))
    return AnchoredRuns(*(column[starts < stops] for column in columns))


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    combined = left * np.uint64(pow(_HASH_MULTIPLIER, covered, 1 << 64))
    combined += right
    return combined
