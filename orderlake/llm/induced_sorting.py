"""The suffix array of one shard, and the common prefixes of its neighbouring suffixes.

Suffixes are sorted by SA-IS (Nong, Zhang and Chan, 2009). Its scans look sequential, but all slots
up to the first one that still waits for a suffix are final, so each such stretch induces its
predecessors in one vectorised step. Prefixes follow Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from orderlake.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges, runs


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The start of every suffix of the bytes ``data``, in ascending order of the suffixes."""
    text = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=text[:-1], dtype=np.int32)
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """In text order, how many bytes each suffix shares with the one sorted just before it.

    Where both are preceded by the same byte, the answer is one less than at the position before.
    Only the remaining, irreducible values are found by comparing, eight bytes at a time.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    neighbour = np.empty(size, np.int64)
    neighbour[suffixes] = np.concatenate([[size], suffixes[:-1]])
    irreducible = np.ones(size, bool)
    irreducible[1:] = (neighbour[1:] != neighbour[:-1] + 1) | (
        data[:-1] != data[neighbour[1:] - 1]
    )

    starts = np.flatnonzero(irreducible)
    others = neighbour[starts]
    limits = size - np.maximum(starts, others)
    shared = np.zeros(len(starts), np.int64)
    words = sliding_uint64(data)
    pending = np.arange(len(starts))
    while len(pending):
        done = shared[pending]
        difference = words[starts[pending] + done] ^ words[others[pending] + done]
        done += np.bitwise_count(~difference & (difference - 1)) >> 3
        shared[pending] = done
        pending = pending[(difference == 0) & (done < limits[pending])]

    match_ends = np.zeros(size, np.int64)
    match_ends[starts] = starts + np.minimum(shared, limits)
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """``text`` holds small positive symbols, and ends with its only zero."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    smaller = _is_s_type(text)
    is_leftmost = np.concatenate([[False], smaller[1:] & ~smaller[:-1]])
    leftmost = np.flatnonzero(is_leftmost)

    roughly = _induce(text, smaller, leftmost[_radix_sort_buckets(text[leftmost])[1]])
    index_of = np.cumsum(is_leftmost, dtype=np.int32) - 1
    by_substring = index_of[roughly[is_leftmost[roughly]]]
    names = _name_lms_substrings(text, leftmost, by_substring)
    all_differ = names[by_substring[-1]] == len(names) - 1
    return _induce(
        text, smaller, leftmost[by_substring if all_differ else _sort_suffixes(names)]
    )


def _is_s_type(text: np.ndarray) -> np.ndarray:
    starts, lengths = runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


def _name_lms_substrings(
    text: np.ndarray, leftmost: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """In text order, the rank of each substring from one leftmost-smaller suffix to the next."""
    starts = leftmost[order]
    lengths = np.append(np.diff(leftmost) + 1, 1)[order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    tied = np.flatnonzero(~differs)[1:]
    if len(tied):
        own = concat_ranges(starts[tied], lengths[tied])
        before = own + np.repeat(starts[tied - 1] - starts[tied], lengths[tied])
        mismatch = text[own] != text[before]
        differs[tied] = np.logical_or.reduceat(
            mismatch, lengths_to_offsets(lengths[tied])[:-1]
        )
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(differs)
    return names


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Larger suffixes upwards from the ordered leftmost ones, then smaller ones downwards."""
    ascending = _scan(text, ~smaller, leftmost)
    seeds = np.append(ascending[~smaller[ascending]][::-1], len(text) - 1)
    return _scan(text.max() - text, np.append(smaller[:-1], False), seeds)[::-1]


def _scan(buckets: np.ndarray, induced: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Place the ``induced`` suffixes by their successors, in each bucket before its ``seeds``."""
    seed_buckets = buckets[seeds]
    alphabet = int(buckets.max()) + 1
    induced_before = lengths_to_offsets(
        np.bincount(buckets[induced], minlength=alphabet)
    )
    heads = induced_before + lengths_to_offsets(
        np.bincount(seed_buckets, minlength=alphabet)
    )
    slots = np.empty(heads[-1], np.int64)
    waiting = bytearray(b"\x01") * int(heads[-1] + 1)
    is_waiting = np.frombuffer(waiting, np.uint8)
    places = np.arange(len(seeds)) + induced_before[1:][seed_buckets]
    slots[places], is_waiting[places] = seeds, 0

    bucket_before = np.append(np.int32(-1), np.where(induced, buckets, -1))
    start = 0
    while start < len(slots):
        stop = waiting.find(1, start)
        final = slots[start:stop]
        targets, order = _radix_sort_buckets(bucket_before[final])
        if len(order):
            firsts, counts = runs(targets)
            targets = targets[firsts]
            places = (heads[targets] - firsts).repeat(counts) + np.arange(len(order))
            slots[places], is_waiting[places] = final[order] - 1, 0
            heads[targets] += counts
        start = stop
    return slots


def _radix_sort_buckets(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that are not negative in ascending order, and where each one stood.

    NumPy orders numbers of up to 16 bits by counting, so at most two linear passes are needed.
    """
    places = (buckets >= 0).nonzero()[0]
    keys = buckets[places]
    largest = int(keys.max(initial=0))
    for shift in range(0, largest.bit_length(), 16):
        digits = (keys >> shift).astype(
            np.uint8 if largest >> shift <= 0xFF else np.uint16
        )
        order = digits.argsort(kind="stable")
        keys, places = keys[order], places[order]
    return keys, places
