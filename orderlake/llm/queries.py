"""Run the corpus operators with production settings on a folder of named Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from orderlake.llm import (
    jaccard_join,
    language_model,
    mixing,
    packing,
    quality_rules,
    repeats,
)
from orderlake.llm.expressions import null_to_empty
from orderlake.llm.main_text import with_main_text
from orderlake.llm.shingle_sets import SimilarityConfig


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing all duplicated 200-byte substrings."""
    text = col("text")
    spans = col("removed_spans")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.with_repeats(docs, repeats.RepeatSearchConfig(min_bytes=200)).select(
        "doc_id",
        octet_length(null_to_empty(text)).cast("long").alias("n_bytes"),
        repeats.count_removed_bytes(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(repeats.bytes_outside_spans(text, spans), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with at least 85% Jaccard similarity on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard_join.cluster_similar_documents(
        docs, SimilarityConfig(words=4, percent=85)
    )


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into token batches using optimal length buckets."""
    return packing.pack(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix with each source weighted by the square root of its size."""
    return mixing.mix(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_table(spark, folder, "documents")
    model, scores = language_model.train_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    basic_rules = lit(["too_short", "repeated_words"])
    return quality_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", basic_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )
