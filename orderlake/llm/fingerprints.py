"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019).

Standard MinHash operates on a set of k-mers, so it ignores both order and repetition. Here each
occurrence of a k-mer is a distinct element, and a signature entry hashes a few minimal elements
*in text order*. Two entries match only if both texts contain those elements in the same order, so
the fraction of matching entries correlates with edit similarity.

Elements are placed on a hash ring, and entry ``j`` ranks them by distance from the ``j``-th of a
set of evenly spaced points. Each ranking is a uniformly random permutation, but all of them share
a single sort. Only built-in per-row expressions are used, with no shuffle or Python UDF.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.llm.expressions import bind, count_below, matches, null_to_empty

# Match words, or single characters in the CJK blocks, since those scripts do not use spaces.
WORD_TOKENS = r"[^\x20\x09-\x0D⺀-鿿]+|[⺀-鿿]"
CHARACTER_TOKENS = r"(?s)."

_HEX_DIGITS = 8
# An element packs a hash (high bits) and a position (low bits) into a long, to sort by hash first.
_POSITION_MASK = (1 << 31) - 1
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``entries`` tuples, each with ``tuple_size`` k-mers of ``k`` tokens."""

    k: int = 3
    tuple_size: int = 2
    entries: int = 64
    token_pattern: str = WORD_TOKENS
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.entries) < 1:
            raise ValueError("k, tuple_size and entries must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the signature of the full text, encoded as eight hex digits per entry.

        A text with fewer than ``k`` tokens is treated as a single k-mer. Null, empty and blank
        texts all get the fingerprint of an empty token sequence.
        """
        kmers = bind(
            matches(null_to_empty(text), self.token_pattern), self._sorted_kmers
        )
        return bind(bind(kmers, _sorted_elements), self._signature)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching entries (0 to 1), or null if either input is null."""
        entries = [
            matches(signature, f".{{{_HEX_DIGITS}}}") for signature in (left, right)
        ]
        matching = F.filter(
            zip_with(*entries, lambda a, b: a == b), lambda is_equal: is_equal
        )
        return array_size(matching) / lit(self.entries)

    def _sorted_kmers(self, tokens: Column) -> Column:
        def hash_kmer(position: Column) -> Column:
            kmer_tokens = [get(tokens, position + offset) for offset in range(self.k)]
            return _pack_element(xxhash64(lit(self.seed), *kmer_tokens), position)

        last_start = greatest(size(tokens) - self.k, lit(0))
        return sort_array(transform(sequence(lit(0), last_start), hash_kmer))

    def _signature(self, ring: Column) -> Column:
        def build_entry(start: Column) -> Column:
            selected = [
                ring[(start + offset) % size(ring)] for offset in range(self.tuple_size)
            ]
            unpacked = [
                struct(_position(e).alias("at"), _element_hash(e).alias("hash"))
                for e in selected
            ]
            ordered_hashes = sort_array(array(*unpacked))["hash"]
            digest = shiftrightunsigned(xxhash64(ordered_hashes), 64 - 4 * _HEX_DIGITS)
            return lpad(F.hex(digest), _HEX_DIGITS, "0")

        point_values = (
            (j << 64) // self.entries - (1 << 63) for j in range(self.entries)
        )
        points = array(
            *(lit(point & _HASH_MASK).cast("long") for point in point_values)
        )
        starts = transform(points, lambda point: count_below(ring, point))
        return lower(array_join(transform(starts, build_entry), ""))


def with_fingerprint(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full text.

    Identical texts get identical fingerprints, and null text is treated as empty. Duplicate rows
    are kept, other columns pass through unchanged, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def _sorted_elements(kmers: Column) -> Column:
    """Rehash sorted k-mers with their occurrence index in the text, then sort them again."""

    def hash_occurrence(kmer: Column, index: Column) -> Column:
        is_repeat = _element_hash(get(kmers, index - 1)) == _element_hash(kmer)
        occurrence = when(
            is_repeat, index - count_below(kmers, _element_hash(kmer))
        ).otherwise(0)
        return _pack_element(xxhash64(_element_hash(kmer), occurrence), _position(kmer))

    return sort_array(transform(kmers, hash_occurrence))


def _pack_element(digest: Column, position: Column) -> Column:
    return _element_hash(digest).bitwiseOR(position)


def _element_hash(element: Column) -> Column:
    return element.bitwiseAND(_HASH_MASK)


def _position(element: Column) -> Column:
    return element.bitwiseAND(_POSITION_MASK)
