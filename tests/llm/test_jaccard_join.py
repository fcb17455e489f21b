import random

import numpy as np
import pytest

from orderlake.llm import jaccard_join
from orderlake.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from orderlake.llm.shingle_sets import SimilarityConfig, choose_required_matches
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    tokenize_lowercase,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, similarity):
    """Compare all pairs and yield each row's id, shingle count, component id and link count."""
    shingle_sets = []
    for _, text, _ in rows:
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - similarity.words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    adjacency = [
        {j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    for index, shingles in enumerate(shingle_sets):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield rows[index][0], len(shingles), min(ids, default=None), len(
            adjacency[index]
        )


def corpus():
    base = generate_text("base", 200)
    omitted_base = generate_text("orphan", 200)
    chain_words = generate_text("chain", 400).split()
    rng = random.Random(0)
    texts = [make_near_duplicate(base, n, n % 9) for n in range(90)]
    texts += [make_near_duplicate(omitted_base, n, 2 + n % 2) for n in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(120)]
    texts += [
        base.upper().replace("É", "é"),
        base.replace(" ", "\n\t"),
        "ONE",
        "É",
        "é",
    ]
    # These have 20, 17 and 14 four-word shingles, so only the first two reach 85% similarity.
    texts += [
        " ".join(generate_text("edge", 23).split()[:size]) for size in (23, 20, 17)
    ]
    rng.shuffle(texts)
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)] + [
        (None, base, None),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(2, 60, block_bytes=9000, shard_links=400, tile_sets=7),
    ],
    ids=["one tile", "many blocks, tiles and shards"],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    rows = corpus()
    actual = cluster_similar_documents(
        documents(spark, rows), similarity, count_links=True
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, similarity))


def test_keeps_one_unchanged_row_per_cluster(spark):
    base = generate_text("base", 300)
    rows = [
        (7, base, "a"),
        (3, make_near_duplicate(base, 1, 2), "b"),
        (None, base, "c"),
        *make_edge_case_rows(),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    expected_df = with_conflicting_columns(
        documents(spark, [rows[1], *set(make_edge_case_rows())])
    )
    assert deduped_df.columns == expected_df.columns
    assert sort_rows(deduped_df.collect()) == sort_rows(expected_df.collect())


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    base = generate_text("base", 300)
    min_set_sizes = []
    original_tile_pairs = jaccard_join._tile_pairs

    def spy_tile_pairs(*args):
        pairs = original_tile_pairs(*args)
        min_set_sizes.extend(row[-1] for row in pairs.min("size").collect())
        return pairs

    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    excerpts = [" ".join(base.split()[start : start + 100]) for start in (0, 100, 200)]
    docs = documents(
        spark, [*(make_near_duplicate(base, n, 1) for n in range(600)), *excerpts]
    )
    clusters = cluster_similar_documents(docs, SimilarityConfig(tile_sets=8)).collect()
    assert {row.component_id for row in clusters} == {0, 600, 601, 602}
    # Every compared tile pair contains one of the excerpts.
    assert set(min_set_sizes) <= {96}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []


def test_prefix_is_extended_only_while_it_reduces_candidates():
    def get_required_matches(*frequencies):
        return choose_required_matches(
            np.array(frequencies), prefix=3, size=100, most=4
        )

    assert get_required_matches(2, 50, 50, 50, 50, 50, 50) == 4
    assert get_required_matches(2, 50, 50, 50, 9000, 9000, 9000) == 2
    assert get_required_matches(2, 2, 2, 9000, 9000, 9000, 9000) == 1
    assert get_required_matches(2, 50, 50) == 1
