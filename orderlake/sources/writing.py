"""Shared writer settings for appends."""

import secrets
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, col, desc, lit, spark_partition_id, xxhash64

from orderlake.session import sql_settings

MAX_LISTED_FOLDERS = 10_000


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that cannot commit orphaned output from a failed run.

    Hadoop's committer stages every append to a directory under ``_temporary/0`` and commits all
    completed tasks it finds there, including those of a run that failed before committing. A
    retried load would duplicate their rows. A random attempt ID isolates each write.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def with_default_compression(
    writer: DataFrameWriter, spark: SparkSession
) -> DataFrameWriter:
    """Configure a Parquet writer to use Zstandard, unless the session specifies a codec.

    Random IDs take up most of an order table, and Spark's default, Snappy, cannot compress them.
    """
    codec = spark.conf.get("spark.sql.parquet.compression.codec", None)
    return writer.option("compression", codec or "zstd")


def repartition_for_write(
    scan_df: DataFrame,
    partition_columns: Sequence[str],
    min_file_rows: int,
    extra_df: DataFrame | None = None,
) -> DataFrame:
    """Prepare a file scan for a partitioned write, shuffling only the small table partitions.

    Partitions averaging at least ``min_file_rows`` rows per task are written without a shuffle. All
    other rows, including those of ``extra_df``, are rebalanced to avoid small files.
    ``scan_df`` is evaluated several times, so it must be cheap and deterministic.
    """
    is_large_partition = _build_large_partition_predicate(
        scan_df, partition_columns, min_file_rows
    )
    to_rebalance_df = (
        scan_df if is_large_partition is None else scan_df.filter(~is_large_partition)
    )
    if extra_df is not None:
        to_rebalance_df = to_rebalance_df.unionByName(
            extra_df, allowMissingColumns=True
        )
    rebalanced_df = to_rebalance_df.hint("rebalance", *partition_columns)
    if is_large_partition is None:
        return rebalanced_df
    return scan_df.filter(is_large_partition).unionByName(
        rebalanced_df, allowMissingColumns=True
    )


def concurrent_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Temporarily allow each task ``max_writers`` open file writers before it falls back to sorting."""
    return sql_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
    )


def _build_large_partition_predicate(
    scan_df: DataFrame, partition_columns: Sequence[str], min_file_rows: int
) -> Column | None:
    partition_hash = xxhash64(lit(0), *partition_columns)
    assignments_df = scan_df.select(
        partition_hash.alias("folder"), spark_partition_id().alias("task")
    )
    rows_per_task_df = assignments_df.groupBy("folder", "task").count()
    avg_rows_df = rows_per_task_df.groupBy("folder").agg(avg("count").alias("rows"))
    large_partitions = (
        avg_rows_df.filter(col("rows") >= min_file_rows)
        .orderBy(desc("rows"))
        .take(MAX_LISTED_FOLDERS)
    )
    return (
        partition_hash.isin([row.folder for row in large_partitions])
        if large_partitions
        else None
    )
