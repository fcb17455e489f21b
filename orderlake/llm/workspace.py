"""Intermediate tables for jobs in which every step moves about as much data as the whole corpus.

Tables are stored in the shared checkpoint directory, so losing an executor only reruns its active
tasks. Shuffle files are cleaned up once a step is written, which limits disk usage to one step.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from orderlake.sources.scratch import Scratch, new_scratch_path

# Keep text batches small: they cannot spill, and transfer to Python holds several copies in memory.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# A row can hold megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# NumPy, Arrow and glibc allocator settings that allow freed memory to be reused.
_WORKER_MEMORY_ENV = {
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}


class Workspace(Scratch):
    """A scratch directory for intermediate tables, deleted when the ``with`` block exits."""

    def save(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, self.new_path())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back lazily. As with a checkpoint, the files are retained."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "corpus"))


def reuse_worker_memory(spark: SparkSession) -> None:
    """Configure Python workers to reuse freed memory, unless overridden by ``spark.executorEnv``.

    Tasks allocate many short-lived arrays of a few megabytes. Requesting new pages from the kernel
    for each one can cost more than the computation itself, especially on virtual machines.
    """
    for name, value in _WORKER_MEMORY_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(spark: SparkSession, total_size: int | None, shard_size: int) -> int:
    """Return the number of shards needed to hold ``total_size``, with at least one per core."""
    return max(
        -(-(total_size or 0) // shard_size), spark.sparkContext.defaultParallelism
    )


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group by ``shard``, assigning shards to partitions round-robin to avoid hash skew."""
    typed_df = df.withColumn("shard", col("shard").cast("int"))
    return typed_df.repartitionById(
        shuffle_partitions(df.sparkSession), "shard"
    ).groupBy("shard")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _step_settings(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    for key, value in _STEP_SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
