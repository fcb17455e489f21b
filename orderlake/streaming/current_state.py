"""Streaming upserts of each order's latest upload, and the daily revenue derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from orderlake.analytics.sales import daily_revenue
from orderlake.operators.cleaning import standardize
from orderlake.operators.dedup import latest_uploads
from orderlake.operators.joins import lookup
from orderlake.plans.merges import locate_stored_orders
from orderlake.schemas import (
    BIGINT,
    CURATED,
    DATE,
    DOUBLE,
    INT,
    ORDER_KEY,
    RAW_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    struct_of,
)
from orderlake.sketches.membership import BroadcastBloomFilter
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable, is_in_files
from orderlake.streaming.runs import run_foreach_batch

# The raw price is also stored, as it is a tiebreaker for uploads with the same timestamp.
CURRENT_ORDERS = struct_of(CURATED, uploaded_at=TIMESTAMP_NTZ, price_text=STRING)
DAILY_REVENUE = struct_of(
    region=STRING,
    order_day=DATE,
    currency_clean=STRING,
    order_count=BIGINT,
    revenue=DOUBLE,
    year=INT,
    month=INT,
)
_UPLOAD_COLUMNS = (*RAW_COLUMNS, "uploaded_at")


def get_current_orders_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, CURRENT_ORDERS)


def get_revenue_totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, DAILY_REVENUE)


def upsert_stream(uploads_df: DataFrame, orders_path: str, checkpoint: str) -> None:
    """Upsert the latest upload for each order, even when uploads arrive out of order."""
    run_foreach_batch(
        uploads_df,
        _BatchUpserter(get_current_orders_table(uploads_df.sparkSession, orders_path)),
        checkpoint,
    )


def revenue_stream(
    uploads_df: DataFrame, orders_path: str, totals_path: str, checkpoint: str
) -> None:
    """Upsert orders like :func:`upsert_stream` and maintain daily revenue for completed orders.

    The months affected by a batch are fully recomputed. A refund or date correction therefore
    retracts its order exactly, without the rounding error that incremental updates accumulate.
    """
    spark = uploads_df.sparkSession
    upserter = _BatchUpserter(
        get_current_orders_table(spark, orders_path),
        get_revenue_totals_table(spark, totals_path),
    )
    run_foreach_batch(uploads_df, upserter, checkpoint)


@dataclass(frozen=True)
class _BatchUpserter:
    """Upserts a micro-batch. The merge is idempotent and independent of arrival order.

    Only existing rows whose ID is in the batch are compared, and only their files are rewritten.
    A run therefore archives at most one copy of the table, regardless of the number of batches.
    New orders and the other rows in those files are copied without going through a join.
    """

    orders: PartitionedTable
    totals: PartitionedTable | None = None

    def __call__(self, batch_df: DataFrame, _: int) -> None:
        orders = self.orders
        with orders.change() as change, Scratch(orders.spark) as scratch:
            incoming_df = scratch.save(
                _get_latest_orders(batch_df.select(*_UPLOAD_COLUMNS))
            )
            locations_df = scratch.save(locate_stored_orders(incoming_df, orders))
            if affected_files := orders.files_of(locations_df):
                stored_df = orders.read_files(affected_files)
                matched_keys_df = locations_df.select(*ORDER_KEY)
                passthrough_df, merged_df = _merge(
                    stored_df, incoming_df, matched_keys_df
                )
                change.staged.append_scan(passthrough_df, also=merged_df)
            else:
                change.staged.append_scan(incoming_df)
            # Update totals first: once orders are published, a replay cannot find their old partitions.
            if self.totals is not None:
                self._sum_afresh(change.staged, affected_files)
            change.publish_for_files(affected_files)

    def _sum_afresh(self, staged: PartitionedTable, affected_files: set[str]) -> None:
        orders, totals = self.orders, self.totals
        is_affected = orders.is_partition_among(
            staged.partitions() | orders.partitions_with(affected_files)
        )
        unchanged_df = (
            orders.read_with_file()
            .filter(is_affected & ~is_in_files(affected_files))
            .drop("_file")
        )
        revenue_df = _daily_revenue_with_partitions(
            staged.read().unionByName(unchanged_df)
        )
        totals.rewrite_files(
            revenue_df, totals.files_of(totals.read_with_file().filter(is_affected))
        )


def _merge(
    stored: DataFrame, incoming_df: DataFrame, matched_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge to one row per order. Return a scan of rows the Bloom filter rules out, and the rest.

    ``matched_keys_df`` holds the IDs on both sides, whose rows are deduplicated on raw upload values.
    """
    bloom_filter = BroadcastBloomFilter(matched_keys_df)
    (stored_candidates_df, unchanged_df), (incoming_candidates_df, inserts_df) = (
        bloom_filter.split(stored),
        bloom_filter.split(incoming_df),
    )
    versions_df = lookup(
        stored_candidates_df, matched_keys_df, ORDER_KEY, "left_semi"
    ).unionByName(incoming_candidates_df)
    latest_df = _get_latest_orders(
        versions_df.withColumn("unit_price", col("price_text")).select(*_UPLOAD_COLUMNS)
    )
    false_positives_df = lookup(
        stored_candidates_df, matched_keys_df, ORDER_KEY, "left_anti"
    )
    return unchanged_df.unionByName(inserts_df), latest_df.unionByName(
        false_positives_df
    )


def _get_latest_orders(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each order, standardized to the table schema."""
    latest_df = standardize(
        latest_uploads(uploads_df).withColumn("price_text", col("unit_price"))
    )
    return latest_df.select(*CURRENT_ORDERS.names)


def _daily_revenue_with_partitions(orders_df: DataFrame) -> DataFrame:
    order_day = col("order_day")
    return daily_revenue(orders_df).withColumns(
        {"year": year(order_day), "month": month(order_day)}
    )
