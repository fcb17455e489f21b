"""One shard of an Elias-Fano n-gram trie (Pibiri and Venturini, SIGIR 2017).

Level ``k`` lists the last words of the sorted ``k``-grams. Each context's word IDs are offset by
the last value stored before them, which makes the whole level one monotonic sequence. Pointers,
also monotonic, delimit each context's range in the next level. Both are Elias-Fano encoded.

Each n-gram has two one-byte values: its discounted ``probability`` given its context, and the
``backoff`` weight applied to the lower-order model when the n-gram is itself the context.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from orderlake.llm.arrays import lengths_to_offsets, runs
from orderlake.llm.elias_fano import EliasFano, compress

# Padding ID for shorter n-grams, also used for words too rare to appear in any n-gram.
NO_WORD = 0

CERTAIN, IMPOSSIBLE = 0, 255
_QUANTISATION_SCALE = 64
# Codes are evenly spaced in sqrt(-log10 p), so quantisation error is lowest for the high
# probabilities that account for most of the mass.
PROBABILITIES = np.append(
    10.0 ** -((np.arange(IMPOSSIBLE) / _QUANTISATION_SCALE) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map positive values to the index of the approximately nearest :data:`PROBABILITIES` entry."""
    clipped = np.clip(probabilities, PROBABILITIES[IMPOSSIBLE - 1], 1.0)
    return np.rint(np.sqrt(-np.log10(clipped)) * _QUANTISATION_SCALE).astype(np.uint8)


def build_trie(
    words: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from n-grams of two or more words.

    The input must include every prefix of two or more words. ``words`` has one array per position,
    padded with :data:`NO_WORD`. ``first_word_counts`` holds the frequency of each n-gram's first
    word, which is the context count for bigrams.
    """
    sort_idx = np.lexsort(words[::-1])
    words, counts = [column[sort_idx] for column in words], counts[sort_idx]
    lengths = sum(column != NO_WORD for column in words)

    contexts = runs(words[0])[0]
    context_counts = first_word_counts[sort_idx][contexts]
    arrays = {"words_1": compress(words[0][contexts])}
    for level in range(2, len(words) + 1):
        # In sorted order, an n-gram's parent is the closest preceding context.
        nodes = np.flatnonzero(lengths == level)
        parents = np.searchsorted(contexts, nodes, "right") - 1
        pointers = lengths_to_offsets(np.bincount(parents, minlength=len(contexts)))
        last_words = words[level - 1][nodes]
        run_starts, run_lengths = runs(parents)
        bases = lengths_to_offsets(last_words[run_starts + run_lengths - 1])[
            :-1
        ].repeat(run_lengths)
        discounted_counts = counts[nodes] - discount
        arrays[f"pointers_{level - 1}"] = compress(pointers)
        arrays[f"words_{level}"] = compress(bases + last_words)
        arrays[f"probability_{level}"] = quantise(
            discounted_counts / context_counts[parents]
        )
        if level > 2:
            discounted_totals = np.bincount(parents, discounted_counts, len(contexts))
            arrays[f"backoff_{level - 1}"] = quantise(
                1 - discounted_totals / context_counts
            )
        contexts, context_counts = nodes, counts[nodes]
    return arrays


def search_trie(
    arrays: Mapping[str, np.ndarray], words: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Traverse the trie for each n-gram in ``words`` and return the codes along its path.

    The codes are the probability of the first two words, their backoff weight, the probability of
    the first three, and so on. Missing prefixes get probability 0 and backoff weight 1. Each
    distinct prefix is searched once.
    """
    n_queries = len(words[0])
    radix = max(int(column.max(initial=0)) for column in words) + 1
    first_words, prefix_idx = np.unique(words[0], return_inverse=True)
    nodes, found = EliasFano(arrays["words_1"]).successor(first_words)
    active_idx, codes = np.arange(n_queries), []
    for level in range(2, len(words) + 1):
        matched_idx = np.flatnonzero(found[prefix_idx])
        active_idx = active_idx[matched_idx]
        context_idx = (np.cumsum(found) - 1)[prefix_idx[matched_idx]]
        prefix_keys, prefix_idx = np.unique(
            context_idx * radix + words[level - 1][active_idx], return_inverse=True
        )
        nodes, found = _find_children(
            arrays, level, nodes[found], *np.divmod(prefix_keys, radix)
        )

        for name, default in (
            (f"probability_{level}", IMPOSSIBLE),
            (f"backoff_{level}", CERTAIN),
        ):
            if name in arrays:
                codes.append(np.full(n_queries, default, np.uint8))
                codes[-1][active_idx] = lookup_codes(
                    arrays[name], nodes, found, default
                )[prefix_idx]
    return codes


def lookup_codes(
    stored_codes: np.ndarray, nodes: np.ndarray, found: np.ndarray, default: int
) -> np.ndarray:
    codes = np.full(len(nodes), default, stored_codes.dtype)
    codes[found] = stored_codes[nodes[found]]
    return codes


def _find_children(
    arrays: Mapping[str, np.ndarray],
    level: int,
    contexts: np.ndarray,
    context_idx: np.ndarray,
    words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each word's child node, offsetting its ID by the value before its context's range."""
    pointers = EliasFano(arrays[f"pointers_{level - 1}"])
    level_words = EliasFano(arrays[f"words_{level}"])
    starts = pointers[contexts]
    stops = pointers[contexts + 1]
    bases = np.zeros(len(contexts), np.int64)
    bases[starts > 0] = level_words[starts[starts > 0] - 1]

    nodes = np.zeros(len(words), np.int64)
    found = np.zeros(len(words), bool)
    candidates = np.flatnonzero((starts < stops)[context_idx] & (words != NO_WORD))
    positions, is_match = level_words.successor(
        bases[context_idx[candidates]] + words[candidates]
    )
    nodes[candidates], found[candidates] = positions, is_match & (
        positions < stops[context_idx[candidates]]
    )
    return nodes, found
