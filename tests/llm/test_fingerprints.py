import struct
from collections import Counter

import pytest
import xxhash

from orderlake.llm.fingerprints import CHARACTER_TOKENS, OrderMinHash, with_fingerprint
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def spark_hash(*parts):
    """Reproduce Spark's xxhash64, which seeds each part's hash with the previous digest."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def brute_force(tokens, scheme):
    """Compute a reference fingerprint by ranking all (k-mer, occurrence) pairs for each entry."""
    occurrences, hashes = Counter(), []
    for start in range(max(len(tokens) - scheme.k, 0) + 1):
        encoded_tokens = (token.encode() for token in tokens[start : start + scheme.k])
        kmer = spark_hash(struct.pack("<i", scheme.seed), *encoded_tokens) >> 31 << 31
        hashes.append(
            spark_hash(struct.pack("<Q", kmer), struct.pack("<i", occurrences[kmer]))
            >> 31
        )
        occurrences[kmer] += 1
    entries = []
    for entry in range(scheme.entries):
        ring_offset = ((entry << 64) // scheme.entries + (1 << 63)) >> 31
        ranked = sorted(
            range(len(hashes)), key=lambda i: (hashes[i] - ring_offset) % (1 << 33)
        )
        selected = sorted((ranked * scheme.tuple_size)[: scheme.tuple_size])
        entries.append(
            spark_hash(*(struct.pack("<Q", hashes[i] << 31) for i in selected)) >> 32
        )
    return "".join(f"{entry:08x}" for entry in entries)


def compute_similarities(spark, scheme, text, other_texts):
    pairs = spark.createDataFrame(
        [(text, other) for other in other_texts], "a string, b string"
    )
    similarity = scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return [row[0] for row in pairs.select(similarity).collect()]


@pytest.mark.parametrize(
    "scheme, tokenize",
    [
        (OrderMinHash(), words_of),
        (OrderMinHash(2, 3, 5, CHARACTER_TOKENS, seed=9), list),
    ],
    ids=["words", "characters"],
)
def test_fingerprints_match_brute_force(spark, scheme, tokenize):
    rows = [
        (1, generate_text(1, 400, vocabulary=2), "web"),
        (2, "ha " * 70, "web"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS fingerprint"
    )
    actual = with_fingerprint(docs, scheme).collect()
    assert [row.fingerprint for row in actual] == [
        brute_force(tokenize(text or ""), scheme) for _, text, _ in rows
    ]


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text("original", 1000)
    other_texts = [
        *(make_near_duplicate(text, 1, n_edits) for n_edits in (0, 10, 80, 250)),
        generate_text("other", 1000),
    ]
    identical, few_edits, some_edits, many_edits, unrelated = compute_similarities(
        spark, OrderMinHash(entries=256), text, other_texts
    )
    assert 1 == identical > few_edits > some_edits > many_edits > unrelated == 0


def test_similarity_depends_on_word_order_and_repetition(spark):
    words = [f"w{i}" for i in range(1000)]
    other_texts = [
        " ".join(other) for other in (words[500:] + words[:500], words[::-1], words * 4)
    ]
    scheme = OrderMinHash(k=1, entries=256)
    swapped_score, reversed_score, repeated_score = compute_similarities(
        spark, scheme, " ".join(words), other_texts
    )
    assert (
        swapped_score == pytest.approx(0.5, abs=0.12)
        and reversed_score == 0
        and repeated_score < 0.15
    )


def test_text_without_spaces_uses_character_tokens(spark):
    text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(600))
    assert compute_similarities(spark, OrderMinHash(), text, [text[1:]])[0] > 0.9


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
