"""Working space in the folder that the cluster shares as ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor and gives Spark their true size when it chooses how to join them.
"""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.filesystem import FileSystem
from orderlake.sources.writing import with_default_compression

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode falls back to a temp directory removed at exit."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="orderlake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
        spark.conf.set(CHECKPOINT_DIR_KEY, checkpoint_dir)
    return FileSystem(spark, checkpoint_dir).qualify(checkpoint_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/orderlake-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. As with a checkpoint, the files are retained."""
    return _write_and_read(
        df.sparkSession, df, new_scratch_path(df.sparkSession, "result")
    )


class Scratch:
    """A temporary directory for one job's intermediate tables, removed on exiting the context."""

    def __init__(self, spark: SparkSession):
        scratch_root = get_scratch_root(spark)
        self._spark = spark
        self._files = FileSystem(spark, scratch_root)
        self._folder = self._files.make_own_folder(scratch_root, "orderlake-scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._files.remove_own_folder(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The returned DataFrame is only valid inside the ``with`` block."""
        return _write_and_read(self._spark, df, self.new_path())


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    with_default_compression(df.write, spark).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
