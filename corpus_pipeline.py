"""Build training batches from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, including extra columns of any name. Every stage
handles nulls in any column, duplicate rows and texts of any length, as documented by its
operator, and returns an empty table for empty input.

Run it as ``spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm import jaccard_join, mixing, packing, quality_rules, repeats
from orderlake.llm.queries import read_table
from orderlake.llm.shingle_sets import SimilarityConfig
from orderlake.llm.workspace import Workspace
from orderlake.session import job_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty) or have a blocked source."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(
        docs, SimilarityConfig(words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents left empty."""
    deduped = repeats.remove_repeats(docs, repeats.RepeatSearchConfig(min_bytes=200))
    return deduped.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle rows, weighting each source by the square root of its size."""
    return mixing.mix(docs, annotate=False)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return token-budget batches with their document ids."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, saving intermediate Parquet output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        # Packing reads its input eagerly, so the batches stay valid after workspace cleanup.
        return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training batches."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("batches", help="the folder to write, which must not exist yet")
    args = parser.parse_args(argv)
    run(job_session("corpus-pipeline"), args.corpus).write.parquet(args.batches)


if __name__ == "__main__":
    main()
