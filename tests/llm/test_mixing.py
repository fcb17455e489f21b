import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderlake.llm.mixing import (
    COPIES_PER_TASK,
    mix,
    poisson_quantile,
    repetition_rates,
)
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


def reference_quantile(probability, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def sources(spark, **doc_counts):
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, f"{doc_id:010}", name) for doc_id, name in enumerate(names)]
    )


def test_poisson_quantile_is_exact_for_small_and_large_rates(spark):
    probabilities = [1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999]
    cases = [
        (p, rate)
        for p in probabilities
        for rate in (0.0, 0.01, 1.0, 7.5, 500.0, 501.0, 9e4)
    ]
    quantile = poisson_quantile(col("p"), col("rate"))
    actual = (
        spark.createDataFrame(cases, "p double, rate double").select(quantile).collect()
    )
    assert [row[0] for row in actual] == [reference_quantile(*case) for case in cases]


def test_mix_matches_weights_and_shuffles_deterministically(spark):
    docs_df = sources(spark, web=8000, books=1500, code=400, unlisted=100)
    weights = {"web": 5, "books": 3, "code": 2, "absent": 9}
    rows = mix(docs_df, weights, epochs=2).collect()
    expected = {"web": 10_000, "books": 6000, "code": 4000}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.05)
    assert Counter(row.source for row in rows[:2000])["code"] == pytest.approx(
        400, rel=0.2
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert mix(docs_df.repartition(7), weights, epochs=2).collect() == rows
    assert mix(docs_df, weights, epochs=2, seed=1).collect() != rows


def test_exponent_smooths_source_distribution(spark):
    rates = repetition_rates(
        sources(spark, large=900, small=100), exponent=0.5
    ).collect()
    assert {row.source: row.rate for row in rates} == pytest.approx(
        {"large": 5 / 6, "small": 2.5}
    )


def test_upsamples_small_source_to_target_weight(spark):
    rows = mix(sources(spark, web=5000, gem=1), {"gem": 1}).collect()
    assert len(rows) == pytest.approx(5001, rel=0.05) and len(rows) > COPIES_PER_TASK
    assert sorted(row["copy"] for row in rows) == list(range(len(rows)))


def test_edge_case_rows_are_copied_unchanged(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixed_df = mix(docs_df, exponent=1, epochs=12, annotate=False)
    assert mixed_df.columns == docs_df.columns
    assert set(mixed_df.collect()) == set(docs_df.collect())
    assert {row.source for row in mix(docs_df, {None: 1}, epochs=0.1).collect()} == {
        None
    }


def test_mix_is_empty_without_text_or_weights(spark):
    assert mix(documents(spark, [])).collect() == []
    assert mix(documents(spark, ["", None])).collect() == []
    assert mix(documents(spark, ["text"]), weights={}).collect() == []
    with pytest.raises(ValueError):
        mix(documents(spark, ["text"]), weights={"web": -1})
