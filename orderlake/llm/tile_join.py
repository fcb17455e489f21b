"""Set similarity join of two bounded tiles of shingle sets within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import factorize, lengths_to_offsets, concat_ranges
from orderlake.llm.shingle_sets import SimilarityConfig


class TilePair:
    """Joins shingle sets flagged ``probes`` against an inverted index of those flagged ``indexed``.

    In a self-join, every row has both flags set.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        shared = rows["shared"].combine_chunks()
        self._rows, self._similarity = rows, similarity
        self._size, self._prefix, self._matches = (
            rows[name].to_numpy() for name in ("size", "prefix", "matches")
        )
        self._lengths = shared.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self._lengths)
        unique_shingles, self._shingles = factorize(shared.flatten().to_numpy())
        self._marked = np.zeros(len(unique_shingles), bool)

        self._is_indexed = rows["indexed"].to_numpy()
        indexed = np.flatnonzero(self._is_indexed)
        prefix_shingles = self._shingles[
            concat_ranges(self._starts[indexed], self._prefix[indexed])
        ]
        self._postings = indexed.repeat(self._prefix[indexed])[
            np.argsort(prefix_shingles)
        ]
        self._list_sizes = np.bincount(prefix_shingles, minlength=len(unique_shingles))
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def spanning_links(self) -> pa.Table:
        """Return edges (``a``, ``b``) that span each connected component, at most one per set."""
        labels = np.arange(self._rows.num_rows)
        for probe, candidates, _ in self._candidates():
            neighbors = self._verified(
                probe, candidates[labels[candidates] != labels[probe]]
            )
            if len(neighbors):
                labels[np.isin(labels, labels[neighbors])] = labels[probe]
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        set_ids = self._rows["set_id"]
        return pa.table(
            {"a": set_ids.take(non_roots), "b": set_ids.take(labels[non_roots])}
        )

    def link_counts(self) -> pa.Table:
        """Return ``n_links`` per ``set_id``: the number of similar documents with a different set.

        A pair of sets can appear in several canopies. To avoid double counting, it is counted only
        in the canopy of its rarest common shingle.
        """
        copies = self._rows["copies"].to_numpy()
        counts = np.zeros(self._rows.num_rows, np.int64)
        for probe, candidates, first_match in self._candidates():
            in_canopy = np.isin(
                first_match, self._rows["places"][probe].values.to_numpy()
            )
            neighbors = self._verified(probe, candidates[in_canopy])
            counts[neighbors] += copies[probe]
            counts[probe] += copies[neighbors].sum()
        return pa.table({"set_id": self._rows["set_id"], "n_links": counts})

    def _candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe, the sets passing the prefix filter, and their first match positions."""
        for probe in np.flatnonzero(self._rows["probes"].to_numpy()):
            prefix = self._shingles[self._starts[probe] :][: self._prefix[probe]]
            list_sizes = self._list_sizes[prefix]
            postings = self._postings[
                concat_ranges(self._list_starts[prefix], list_sizes)
            ]
            candidates, first_posting, match_counts = np.unique(
                postings, return_index=True, return_counts=True
            )
            max_overlap = np.minimum(self._lengths[candidates], self._lengths[probe])
            mask = (
                (
                    match_counts
                    >= np.minimum(self._matches[candidates], self._matches[probe])
                )
                & self._similarity.reached(
                    max_overlap, self._size[candidates], self._size[probe]
                )
                & ((candidates < probe) | ~self._is_indexed[probe])
            )
            first_match = np.searchsorted(
                np.cumsum(list_sizes), first_posting[mask], "right"
            )
            yield probe, candidates[mask], first_match

    def _verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        probe_shingles = self._shingles[slice(*self._starts[probe : probe + 2])]
        lengths = self._lengths
        self._marked[probe_shingles] = True
        hits = self._marked[
            self._shingles[concat_ranges(self._starts[candidates], lengths[candidates])]
        ]
        self._marked[probe_shingles] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        sizes = self._size[candidates], self._size[probe]
        return candidates[self._similarity.reached(overlaps, *sizes)]
