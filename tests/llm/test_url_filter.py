"""All URLs in these tests are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm.url_filter import ALLOW, BLOCK, Rule, UrlClassifier, entropy
from tests.llm.corpora import with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield labelled URLs. Each blocked URL has one of three signals, so no single feature separates the classes."""
    rng = random.Random(seed)
    words = ["garden", "daily", "science", "city", "recipes", "museum"]
    for _ in range(count):
        host = "".join(rng.sample(words, 2))
        suffix = rng.choice(["example", "test"])
        path = "/".join(rng.sample(words, rng.randrange(1, 4)))
        signal = rng.randrange(7)
        if signal == 0:
            host = f"{rng.getrandbits(44):x}"
        elif signal == 1:
            path += "?" + "&".join(f"p{n}={n}" for n in range(rng.randrange(4, 8)))
        elif signal == 2:
            suffix = "invalid"
        yield f"https://{host}.{suffix}/{path}", signal < 3


def test_classifier_generalizes_to_unseen_urls(spark):
    rows = [
        *generate_labelled_urls(0, 3000),
        (None, True),
        ("https://city.test/", None),
    ]
    classifier = UrlClassifier.fit(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), max_training_rows=1000
    )
    edge_cases = [(None, None), ("", None), ("http://" + "a-1." * 50_000, None)] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [*generate_labelled_urls(1, 500), *edge_cases], LABELLED_URL_SCHEMA
        )
    )
    classified_df = classifier.judge(pages_df.withColumn("verdict", lit(0)))
    assert classified_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    rows = classified_df.collect()
    assert len(rows) == 506 and {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 485
    assert classifier.judge(pages_df.limit(0)).collect() == []


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule(ALLOW, "test"),
        Rule(BLOCK, "shop.test", "/cart"),
        Rule(ALLOW, "shop.test", "/cart/help"),
        Rule(ALLOW, "tie.test"),
        Rule(BLOCK, "tie.test"),
    ]
    expected = [
        (
            "http://Shop.TEST/cart/1?x#y",
            "shop.test",
            "/cart/1",
            "shop.test/cart",
            BLOCK,
        ),
        (
            "http://m.shop.test/cart/help",
            "m.shop.test",
            "/cart/help",
            "shop.test/cart/help",
            ALLOW,
        ),
        ("http://myshop.test/cart", "myshop.test", "/cart", "test/", ALLOW),
        ("http://shop.test/Cart", "shop.test", "/Cart", "test/", ALLOW),
        ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
        ("http://É.test?to=http://a.test/", "É.test", "", None, BLOCK),
        ("shop.test/cart", "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
    ]
    block_all_classifier = UrlClassifier.fit(
        spark.createDataFrame([("http://a.test/", True)], LABELLED_URL_SCHEMA)
    )
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert (
        block_all_classifier.judge(pages_df, rules).drop("block_score").collect()
        == expected
    )


def test_allows_all_urls_without_training_data(spark):
    classifier = UrlClassifier.fit(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    assert classifier.judge(pages_df).first().verdict == ALLOW


def test_entropy_is_in_bits_per_character(spark):
    texts = ["", "aaaa", "abab", "mississippi", "é\U0001f600é"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [
        row[0] for row in df.select(entropy(col("text"))).collect()
    ] == pytest.approx(
        [
            sum(n / len(t) * math.log2(len(t) / n) for n in Counter(t).values())
            for t in texts
        ]
    )
