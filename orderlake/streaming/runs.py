"""Helpers for running a streaming query until all available data is processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless another is set.

    Per-order state outgrows the executor heap, where Spark stores it by default.
    """
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if not spark.conf.get(key, None)
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived since ``checkpoint`` was last used, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process all available data with ``handler``.

    The handler must be idempotent, because the last batch may be replayed.
    """
    run_available_now(
        stream.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint
    )
