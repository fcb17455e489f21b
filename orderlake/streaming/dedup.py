"""Streaming deduplication of retried orders, across all history or within a time horizon.

Both jobs deduplicate against the output table, so batch replays are idempotent and no state store
is needed for ids. Neither uses a watermark, so a record with a bad timestamp cannot cause other
records to be dropped as late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, to_date

from orderlake.functions.dates import epoch_micros
from orderlake.operators.cleaning import clean
from orderlake.operators.dedup import get_earliest_uploads
from orderlake.plans.merges import append_new_orders
from orderlake.schemas import DATE, struct_of
from orderlake.sketches.membership import prefilter_by_batch_ids
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable
from orderlake.streaming.runs import run_foreach_batch

RETRY_HORIZON_HOURS = 72

_MICROS_PER_HOUR = 3_600_000_000


def clean_stream(uploads: DataFrame, table: PartitionedTable, checkpoint: str) -> None:
    """Clean each micro-batch and append the orders that are not already in the table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_new_orders(clean(batch_df).select(*table.schema.names), table)

    run_foreach_batch(uploads, process_batch, checkpoint)


def dedup_stream(
    uploads: DataFrame,
    output_path: str,
    checkpoint: str,
    horizon_hours: int = RETRY_HORIZON_HOURS,
) -> None:
    """Append each order's earliest upload per batch, unless the output has one within the horizon.

    The output is partitioned by ``upload_day``, and each batch reads only the partitions within the
    horizon of its own upload days. Older ids are not checked, so the cost per batch does not grow
    with the output. Rows with a null ``order_id`` are dropped.
    """
    spark = uploads.sparkSession
    horizon_days = -(-horizon_hours // 24)
    schema = struct_of(uploads.schema, upload_day=DATE)
    output_table = PartitionedTable(spark, output_path, schema, ["upload_day"])
    day = col("upload_day")
    upload_micros = epoch_micros(col("uploaded_at"))
    offsets = explode(sequence(lit(-horizon_days), lit(horizon_days))).alias("offset")
    is_retry = (col("order_id") == col("_id")) & (
        F.abs(upload_micros - col("_at")) < horizon_hours * _MICROS_PER_HOUR
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = get_earliest_uploads(batch_df.filter(col("order_id").isNotNull()))
        with Scratch(spark) as scratch:
            staged_df = scratch.save(
                deduped_df.withColumn("upload_day", to_date("uploaded_at"))
            )
            day_offsets_df = staged_df.select(day).distinct().select(day, offsets)
            partitions = output_table.partitions_of(
                day_offsets_df.withColumn("upload_day", date_add(day, "offset"))
            )
            recent_df = prefilter_by_batch_ids(
                output_table.read_partitions(partitions), staged_df
            )
            existing_df = recent_df.select(
                col("order_id").alias("_id"), upload_micros.alias("_at")
            )
            output_table.append(staged_df.join(existing_df, is_retry, "left_anti"))

    run_foreach_batch(uploads, process_batch, checkpoint)
