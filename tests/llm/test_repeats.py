from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from orderlake.llm.repeats import (
    RepeatSearchConfig,
    bytes_outside_spans,
    remove_repeats,
    with_repeats,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, window_size):
    """Yield each row's ID, the spans covered by repeated windows, and the remaining bytes."""
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        t[start : start + window_size]
        for t in texts
        for start in range(len(t) - window_size + 1)
    )
    for (doc_id, _, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], remaining_bytes


def corpus():
    passage = generate_text("passage", 60)
    ascii_text = generate_text("run", 90).replace("é", "e")
    texts = [
        f"{generate_text(n, n % 40)} {passage} {generate_text(-n, n % 7)}"
        for n in range(60)
    ]
    texts += [f"{delimiter}{ascii_text[:200]}{delimiter}" for delimiter in "<>"]
    texts += [f"{delimiter}{ascii_text[210:409]}{delimiter}" for delimiter in "[]"]
    texts += [
        generate_text("own", 50) + " and again " + generate_text("own", 50),
        "ab" * 101,
        "ab" * 100,
    ]
    text_to_split = generate_text("halves", 45)
    texts += [
        text_to_split[:150],
        text_to_split[150:],
        text_to_split,
        *[generate_text("copy", 80)] * 5,
    ]
    return [
        (doc_id, text, "web") for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(200, 20_000, max_pieces_per_anchor=2),
        RepeatSearchConfig(min_bytes=9),
    ],
    ids=["default", "crowded anchors", "short windows"],
)
def test_spans_match_brute_force(spark, search):
    rows = corpus()
    annotated_df = with_repeats(documents(spark, rows), search)
    remaining_col = bytes_outside_spans(col("text"), col("removed_spans"))
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in annotated_df.select(
            "doc_id", "removed_spans", remaining_col
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, search.min_bytes))


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # The characters adjacent to the passage share one UTF-8 byte: é and © before it, é and è after it.
    rows = ["1é0123456789é2", "3©0123456789è4", "0123456789", "short", "", None]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeats(docs_df, RepeatSearchConfig(min_bytes=10))
    assert cleaned_df.columns == docs_df.columns
    assert {row.doc_id: (row.text, row.spans) for row in cleaned_df.collect()} == {
        0: ("12", "own"),
        1: ("34", "own"),
        3: ("short", "own"),
        4: ("", "own"),
        5: (None, "own"),
    }


def test_empty_input_produces_no_rows(spark):
    assert with_repeats(documents(spark, [])).collect() == []
