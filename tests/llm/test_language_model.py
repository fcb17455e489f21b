import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm.language_model import (
    TrainingConfig,
    LanguageModel,
    train,
    train_and_score,
)
from orderlake.llm.mapped_files import mmap_arrays
from orderlake.llm.ngram_trie import PROBABILITIES, quantise
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
    with_conflicting_columns,
)


def quantised(probability):
    return PROBABILITIES[quantise(np.array(probability))]


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram model.

    Whitespace characters serve as the start and end tokens, since no word contains them.
    """

    def __init__(self, texts, config, stored=quantised):
        self.order, self.counts = config.order, Counter()
        for tokens in map(self.tokens, texts):
            for size in range(1, self.order + 1):
                self.counts.update(
                    tokens[i : i + size] for i in range(len(tokens) - size + 1)
                )
        self.words = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("\t",)
        ]
        self.mass = sum(self.counts[word,] for word in self.words) + len(self.words) + 1
        self.own, context_mass = {}, defaultdict(float)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= config.min_count:
                discounted_prob = (count - config.discount) / self.counts[ngram[:-1]]
                self.own[ngram] = stored(discounted_prob)
                context_mass[ngram[:-1]] += discounted_prob
        self.backoff = {
            context: stored(1 - mass) for context, mass in context_mass.items()
        }

    @staticmethod
    def tokens(text):
        return ("\t", *tokenize_lowercase(text), "\n")

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.mass
        return self.own.get(ngram, 0) + self.backoff.get(
            ngram[:-1], 1
        ) * self.probability(ngram[1:])

    def scores(self, text):
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (word_id * 7 + rng.choice([1, 1, 1, 2, 3, rng.randrange(300)])) % 300
        words.append(f"W{word_id}" * (1 + 30 * (word_id % 50 == 0)))
    return " ".join(words)


def assert_scores(actual, rows, reference_model):
    expected = [(doc_id, *reference_model.scores(text)) for doc_id, text, _ in rows]

    def sort_key(row):
        return repr(row[:3]), round(row[3], 3)

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


@pytest.mark.parametrize(
    "estimation",
    [
        TrainingConfig(),
        TrainingConfig(2),
        TrainingConfig(4, 1, 0.7, block_bytes=20_000, shard_records=5000),
    ],
    ids=["trigrams", "bigrams", "unpruned in many shards"],
)
def test_scores_match_reference_model(spark, estimation):
    rows = [
        (n, generate_markov_text(n, n * 3), "web") for n in range(100)
    ] + make_edge_case_rows(1001)
    docs = with_conflicting_columns(documents(spark, rows))
    _, scores = train_and_score(docs, col("doc_id") % 4 != 0, estimation)
    training_texts = [
        text for doc_id, text, _ in rows if doc_id is not None and doc_id % 4
    ]
    assert_scores(scores.collect(), rows, ReferenceModel(training_texts, estimation))


def test_probabilities_sum_to_one_within_quantisation_error():
    texts = [generate_markov_text(n, 200) for n in range(50)]
    for quantiser, tolerance in ((float, 1e-9), (quantised, 0.03)):
        model = ReferenceModel(texts, TrainingConfig(), quantiser)
        for context in [("\t",), ("\t", "w1"), ("w1", "w8"), ("unseen", "w8")]:
            probabilities = (
                model.probability((*context, word)) for word in [*model.words, "unseen"]
            )
            assert sum(probabilities) == pytest.approx(1, abs=tolerance)


def test_saved_model_scores_held_out_text_above_reversed_text(spark, tmp_path):
    texts = [generate_markov_text(n, 300) for n in range(60)]
    model_dir = str(tmp_path / "a model")
    train(documents(spark, texts), folder=model_dir)
    model = LanguageModel.load(spark, model_dir)
    assert not mmap_arrays(model.shard_path("trie", 0))["words_2"].flags.writeable

    held_out = generate_markov_text("held out", 300)
    rows = [(0, held_out, "web"), (1, " ".join(reversed(held_out.split())), "web")]
    original_row, reversed_row = actual = sorted(
        model.score(documents(spark, rows)).collect()
    )
    assert_scores(actual, rows, ReferenceModel(texts, TrainingConfig()))
    assert (
        original_row.score > 0.6 * original_row.unigram_score
        and reversed_row.score < original_row.unigram_score
    )
    with pytest.raises(FileExistsError):
        train(documents(spark, texts), folder=model_dir)


def test_train_and_score_handles_empty_input(spark):
    model, scores = train_and_score(documents(spark, []), lit(True))
    assert scores.collect() == []
    assert model.score(documents(spark, ["any words"])).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
