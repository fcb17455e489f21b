import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from orderlake.llm.quality_rules import BetaPrior, drop_rejected, judge, text_signals
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    consecutive_repeats = sum(
        word == previous for previous, word in zip(words, words[1:])
    )
    repeat_counts = (
        len(lines) - len(set(lines)),
        len(repeated_positions),
        consecutive_repeats,
    )
    return len(words), len("".join(words)), symbol_count, len(lines), *repeat_counts


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "\n", "\r\n", " ", "#", "é", " ", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    docs_df = documents(
        spark, [*texts, "a a a a a", "a a a a a a", *make_edge_case_rows()]
    )
    for text, signals in docs_df.select("text", text_signals("text")).collect():
        assert tuple(signals) == brute_force(text)


def test_rules_fail_only_beyond_their_thresholds(spark):
    repeated_phrase = "one two three four five"
    expected = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["too_short"],
        f"{repeated_phrase} {generate_text(2, 40)} {repeated_phrase}": [],
        f"{repeated_phrase} {generate_text(2, 39)} {repeated_phrase}": [
            "repeated_words"
        ],
        "we we say say it it twice twice or not": [],
        "we we say say it it twice twice too too": ["stuttering"],
        generate_text(3, 20) + "##": [],
        generate_text(3, 20) + "###": ["symbols"],
        "buy now\n" * 3 + generate_text(4, 30): [],
        "buy\n" * 4 + generate_text(4, 30): ["repeated_lines"],
        "a b c d e f g h i j k": ["word_length"],
    }
    results = judge(documents(spark, list(expected))).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == list(expected.values())
    assert [row.kept for row in results] == [
        not failed_rules for failed_rules in expected.values()
    ]


def test_blocks_host_only_with_sufficient_evidence(spark):
    host_stats = {f"site{n}": (2 + n % 5, 40) for n in range(30)}
    host_stats |= {"farm": (36, 40), "newcomer": (2, 3), None: (30, 31)}
    rows = [
        (None, "junk" if index < failed else generate_text(f"{host}{index}", 30), host)
        for host, (failed, total) in host_stats.items()
        for index in range(total)
    ]
    results = judge(documents(spark, rows)).collect()
    assert {row.host for row in results if row.host_blocked} == {"farm"}
    assert Counter(row.host for row in results if row.kept) == {
        host: total - failed
        for host, (failed, total) in host_stats.items()
        if host != "farm"
    }


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng, host_stats = random.Random(0), []
    for _ in range(4000):
        failure_rate, total = rng.betavariate(2, 8), rng.randrange(1, 60)
        host_stats.append(
            (total, sum(rng.random() < failure_rate for _ in range(total)))
        )
    prior = BetaPrior.fit(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_filtering_preserves_accepted_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("kept", lit(False))
    expected = [row for row in docs_df.collect() if len(words_of(row.text)) >= 10]
    assert sort_rows(drop_rejected(docs_df).collect()) == sort_rows(expected)


def test_empty_input_produces_no_rows(spark):
    assert judge(documents(spark, [])).collect() == []
