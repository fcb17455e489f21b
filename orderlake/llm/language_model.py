"""An n-gram language model that is trained on a full corpus and used to score documents.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994)::

    P(w | h) = (count(h w) - discount) / count(h) + backoff(h) * P(w | h without its first word)

N-grams seen fewer than ``min_count`` times are pruned and their mass goes to ``backoff``. The base
case is a unigram model with add-one smoothing. N-grams are stored in Elias-Fano tries, sharded by
their first two words, as files in the shared folder. The model grows with the corpus, so it is
never collected or broadcast: blocks of documents send n-gram lookup requests to the shards and
receive one-byte quantised codes.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlake.llm import packets
from orderlake.llm.arrays import lengths_to_offsets, runs, mix64
from orderlake.llm.elias_fano import EliasFano, compress
from orderlake.llm.mapped_files import mmap_arrays, write_arrays
from orderlake.llm.ngram_trie import (
    CERTAIN,
    NO_WORD,
    PROBABILITIES,
    build_trie,
    lookup_codes,
    quantise,
    search_trie,
)
from orderlake.llm.vocabulary import (
    BEGIN,
    Vocabulary,
    get_training_mask,
    sequence_with_special_tokens,
)
from orderlake.llm.word_blocks import Block, get_block_documents, build_word_blocks
from orderlake.llm.workspace import Workspace, group_by_shard, materialize, shard_count
from orderlake.sources.filesystem import FileSystem
from orderlake.sources.scratch import new_scratch_path

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``block_bytes`` and ``shard_records`` affect memory use, not scores."""

    order: int = 3
    min_count: int = 2
    discount: float = 0.9
    block_bytes: int = 6 << 20
    shard_records: int = 1_000_000

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < self.min_count:
            raise ValueError(
                "order must be at least 2, and discount between 0 and min_count"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored in the same folder as its vocabulary."""

    estimation: TrainingConfig
    vocabulary: Vocabulary
    shards: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        fs = FileSystem(spark, folder)
        metadata = json.loads(fs.read_text(f"{folder}/{_METADATA_FILE}"))
        vocabulary = Vocabulary(
            **metadata["vocabulary"] | {"folder": fs.qualify(folder)}
        )
        return cls(
            TrainingConfig(**metadata["estimation"]), vocabulary, metadata["shards"]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one :data:`SCORE_SCHEMA` row per input row, with log10 probabilities of its text.

        Text is tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending an end
        token; null or empty text has only the end token. ``n_known`` counts the tokens seen in
        training, and ``unigram_score`` ignores context. IDs may be null, and duplicate rows get
        identical scores. Long texts are not truncated, other columns are ignored, and empty input
        returns no rows.
        """
        with Workspace(docs.sparkSession) as workspace:
            with Workspace(docs.sparkSession) as staging:
                blocks = staging.save(_build_blocks(docs, lit(False), self.estimation))
                encoded = workspace.save(self.vocabulary.encode(blocks, staging))
            return _score(self, encoded, workspace)

    def shard_path(self, kind: str, shard: int) -> str:
        return f"{self.vocabulary.folder}/{kind}-{shard}.arrow"


def train(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    folder: str | None = None,
) -> LanguageModel:
    """Train on all rows, including duplicates, and save the model to a new ``folder``.

    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``. With no training rows,
    the vocabulary contains only the unknown token, so every text has probability 1.
    """
    with Workspace(docs.sparkSession) as workspace:
        return _train(docs, lit(True), config, folder, workspace)[0]


def train_and_score(
    docs: DataFrame, is_training: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``is_training`` is true and score all rows, tokenising only once."""
    with Workspace(docs.sparkSession) as workspace:
        model, encoded = _train(docs, is_training, config, None, workspace)
        return model, _score(model, encoded, workspace)


def _build_blocks(
    docs: DataFrame, is_training: Column, config: TrainingConfig
) -> DataFrame:
    passthrough_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        is_training.eqNullSafe(True).alias("learn"),
    ]
    return build_word_blocks(docs, passthrough_cols, config.block_bytes)


def _train(
    docs: DataFrame,
    is_training: Column,
    config: TrainingConfig,
    folder: str | None,
    workspace: Workspace,
) -> tuple[LanguageModel, DataFrame]:
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    fs = FileSystem(spark, folder)
    if fs.has_data_files(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)

    with Workspace(spark) as staging:
        blocks = staging.save(_build_blocks(docs, is_training, config))
        vocabulary = Vocabulary.count(
            blocks, fs.qualify(folder), config.min_count, config.shard_records, staging
        )
        encoded = workspace.save(vocabulary.encode(blocks, staging))
    with Workspace(spark) as staging:
        n_count_shards = shard_count(spark, vocabulary.n_tokens, config.shard_records)
        levels = [
            staging.save(
                _count_frequent_ngrams(encoded, length, n_count_shards, config)
            )
            for length in range(2, config.order + 1)
        ]
        ngrams = reduce(DataFrame.unionByName, levels)
        n_ngrams = ngrams.agg(F.sum("records")).first()[0]
        n_shards = shard_count(spark, n_ngrams, config.shard_records)
        model = LanguageModel(config, vocabulary, n_shards)
        for pending_write in (
            _write_tries(model, ngrams),
            _write_backoffs(model, levels[0]),
        ):
            pending_write.write.format("noop").mode("append").save()
    fs.create_text(f"{folder}/{_METADATA_FILE}", json.dumps(asdict(model), indent=2))
    return model, encoded


def _count_frequent_ngrams(
    encoded: DataFrame, length: int, n_shards: int, config: TrainingConfig
) -> DataFrame:
    """Count n-grams of one length, pre-aggregating per block before sharding by n-gram hash.

    Each shard emits one packet of the n-grams that meet ``min_count``. A record holds the word
    IDs padded to the model order, the n-gram count and, for bigrams, the first word's count.
    """
    is_bigram = length == 2

    def count_block_ngrams(block: Block) -> pa.RecordBatch:
        sequence, sizes = sequence_with_special_tokens(block)
        sequence, ids = sequence[
            get_training_mask(block).repeat(sizes)
        ], packets.decode_numbers(block["ids"])
        starts = _starts_without_gap(ids[sequence], length)
        windows = [sequence[starts + offset] for offset in range(length)]
        unique_idx, counts = _count_unique_rows(windows, np.ones(len(starts), np.int64))
        words = [ids[column[unique_idx]] for column in windows]
        first_word_counts = (
            [packets.decode_numbers(block["counts"])[windows[0][unique_idx]]]
            if is_bigram
            else []
        )
        return packets.Route(block, _hash_rows(words), n_shards).send(
            [*words, counts, *first_word_counts]
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        fields = packets.decode_fields(partial_counts, length + 1 + is_bigram)
        unique_idx, counts = _count_unique_rows(fields[:length], fields[length])
        is_frequent = counts >= config.min_count
        fields = fields[:, unique_idx[is_frequent]]
        padding = np.full(fields.shape[1], NO_WORD)
        words = [*fields[:length], *[padding] * (config.order - length)]
        records = [*words, counts[is_frequent], fields[-1] if is_bigram else padding]
        return pa.table(packets.Route(partial_counts, padding, 1).send(records))

    grouped = group_by_shard(packets.build_requests(encoded, count_block_ngrams))
    return grouped.applyInArrow(merge_counts, packets.PACKET_SCHEMA)


def _write_tries(model: LanguageModel, ngrams: DataFrame) -> DataFrame:
    n_fields = model.estimation.order + 2

    def route_by_first_bigram(packet: pa.RecordBatch) -> pa.RecordBatch:
        fields = packets.decode_fields(packet, n_fields)
        return packets.Route(packet, _hash_rows(fields[:2]), model.shards).send(fields)

    def build_trie_shard(shard_packets: pa.Table) -> dict[str, np.ndarray]:
        *words, counts, first_word_counts = packets.decode_fields(
            shard_packets, n_fields
        )
        return build_trie(words, counts, first_word_counts, model.estimation.discount)

    return _write_shards(
        model,
        "trie",
        packets.build_requests(ngrams, route_by_first_bigram),
        build_trie_shard,
    )


def _write_backoffs(model: LanguageModel, bigrams: DataFrame) -> DataFrame:
    """Aggregate and store unigram backoff weights separately, as a word's bigrams span many tries."""

    def sum_by_word(
        words: np.ndarray, word_counts: np.ndarray, *value_columns: np.ndarray
    ) -> list:
        unique_words, first_idx, inverse = np.unique(
            words, return_index=True, return_inverse=True
        )
        sums = (
            np.bincount(inverse, values).astype(np.int64) for values in value_columns
        )
        return [unique_words, word_counts[first_idx], *sums]

    def route_by_first_word(packet: pa.RecordBatch) -> pa.RecordBatch:
        words, *_, bigram_counts, word_counts = packets.decode_fields(
            packet, model.estimation.order + 2
        )
        fields = sum_by_word(words, word_counts, bigram_counts, np.ones(len(words)))
        return packets.Route(packet, fields[0], model.shards).send(fields)

    def build_backoff_shard(shard_packets: pa.Table) -> dict[str, np.ndarray]:
        words, word_counts, bigram_counts, n_successors = sum_by_word(
            *packets.decode_fields(shard_packets, 4)
        )
        discounted_totals = bigram_counts - model.estimation.discount * n_successors
        return {
            "words": compress(words),
            "backoff": quantise(1 - discounted_totals / word_counts),
        }

    return _write_shards(
        model,
        "backoffs",
        packets.build_requests(bigrams, route_by_first_word),
        build_backoff_shard,
    )


def _write_shards(
    model: LanguageModel,
    kind: str,
    routed_packets: DataFrame,
    build_arrays: Callable[[pa.Table], dict[str, np.ndarray]],
) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes one file per shard, including empty shards."""

    def write_shard(shard_packets: pa.Table) -> pa.Table:
        path = model.shard_path(kind, shard_packets["shard"][0].as_py())
        write_arrays(path, build_arrays(shard_packets))
        return pa.table({"path": [path]})

    all_packets = routed_packets.union(
        packets.empty_packets(routed_packets.sparkSession, model.shards)
    )
    return group_by_shard(all_packets).applyInArrow(write_shard, "path string")


def _score(model: LanguageModel, encoded: DataFrame, workspace: Workspace) -> DataFrame:
    order = model.estimation.order

    def lookup_ngrams(shard: int, words: np.ndarray) -> list[np.ndarray]:
        return search_trie(mmap_arrays(model.shard_path("trie", shard)), words)

    def lookup_backoffs(shard: int, words: np.ndarray) -> list[np.ndarray]:
        arrays = mmap_arrays(model.shard_path("backoffs", shard))
        unique_words, inverse = np.unique(words[0], return_inverse=True)
        nodes, found = EliasFano(arrays["words"]).successor(unique_words)
        return [lookup_codes(arrays["backoff"], nodes, found, CERTAIN)[inverse]]

    def request_ngrams(block: Block) -> pa.RecordBatch:
        _, words = _extract_ngrams(
            packets.decode_numbers(block["ids"])[
                sequence_with_special_tokens(block)[0]
            ],
            order,
        )
        return packets.Route(block, _hash_rows(words[:2]), model.shards).send(words)

    def request_backoffs(block: Block) -> pa.RecordBatch:
        ids = packets.decode_numbers(block["ids"])
        return packets.Route(block, ids[ids != NO_WORD], model.shards).send(
            [ids[ids != NO_WORD]]
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _document_scores(model, block, responses)

    token_blocks = encoded.select("block", "ids", "tokens", "lengths")
    ngram_codes = packets.serve_lookups(
        packets.build_requests(token_blocks, request_ngrams), order, lookup_ngrams
    )
    backoff_codes = packets.serve_lookups(
        packets.build_requests(encoded.select("block", "ids"), request_backoffs),
        1,
        lookup_backoffs,
    )
    responses = workspace.save(
        ngram_codes.withColumn("on_words", lit(False))
    ).unionByName(workspace.save(backoff_codes.withColumn("on_words", lit(True))))
    return materialize(
        packets.cogroup_responses(encoded, responses, score_block, SCORE_SCHEMA)
    )


def _document_scores(
    model: LanguageModel, block: pa.Table, responses: pa.Table
) -> pa.Table:
    order = model.estimation.order
    is_word_response = responses["on_words"].to_numpy()
    ids = packets.decode_numbers(block["ids"])
    counts = packets.decode_numbers(block["counts"])
    sequence, sizes = sequence_with_special_tokens(block)
    starts, bigrams = _extract_ngrams(ids[sequence], 2)
    bigram_route = packets.Route(block, _hash_rows(bigrams), model.shards)
    codes = iter(
        bigram_route.receive(responses.filter(~is_word_response), 2 * order - 3)
    )
    word_route = packets.Route(block, ids[ids != NO_WORD], model.shards)
    word_backoffs = np.ones(len(ids))
    word_backoffs[ids != NO_WORD] = PROBABILITIES[
        word_route.receive(responses.filter(is_word_response), 1)[0]
    ]

    # Codes are indexed by n-gram start position, ``context_len`` words before the predicted word.
    unigram_probs = model.vocabulary.add_one_probability(counts)[sequence]
    smoothed = unigram_probs.copy()
    backoffs = word_backoffs[sequence]
    for context_len in range(1, order):
        if context_len > 1:
            backoffs = np.ones(len(sequence))
            backoffs[starts] = PROBABILITIES[next(codes)]
        discounted = np.zeros(len(sequence))
        discounted[starts] = PROBABILITIES[next(codes)]
        smoothed[context_len:] = (
            discounted[:-context_len] + backoffs[:-context_len] * smoothed[context_len:]
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(sequence > BEGIN, values, 0), lengths_to_offsets(sizes)[:-1]
        )

    columns = {
        "doc_id": get_block_documents(block)["doc_id"],
        "n_tokens": sum_by_document(np.int64(1)),
        "n_known": sum_by_document((counts > 0).astype(np.int64)[sequence]),
        "unigram_score": sum_by_document(np.log10(unigram_probs)),
        "score": sum_by_document(np.log10(smoothed)),
    }
    return pa.table(columns)


def _extract_ngrams(ids: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the start positions of in-vocabulary bigrams and the ``order`` IDs starting at each."""
    starts = _starts_without_gap(ids, 2)
    padded = np.append(ids, np.full(order, NO_WORD))
    return starts, [padded[starts + offset] for offset in range(order)]


def _starts_without_gap(ids: np.ndarray, length: int) -> np.ndarray:
    cumulative_gaps = lengths_to_offsets(ids == NO_WORD)
    return np.flatnonzero(cumulative_gaps[length:] == cumulative_gaps[:-length])


def _hash_rows(columns: packets.Fields) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.view(np.uint64)
        mix64(hashes)
    return hashes


def _count_unique_rows(
    columns: packets.Fields, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total weight for each distinct row."""
    keys = np.zeros(len(weights), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    sort_idx = np.argsort(keys)
    run_starts, _ = runs(keys[sort_idx])
    return sort_idx[run_starts], np.diff(
        lengths_to_offsets(weights[sort_idx])[np.append(run_starts, len(sort_idx))]
    )
