"""Streaming alerts on uploads: hourly data quality and overdue pending orders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, when

from orderlake.functions.dates import hour_start
from orderlake.operators.cleaning import standardize
from orderlake.operators.joins import lookup
from orderlake.plans.merges import append_new_orders, locate_stored_orders
from orderlake.quality.drilldown import (
    FAILURE_METRICS,
    build_failure_aggregates,
    verdict,
)
from orderlake.schemas import BIGINT, DATE, ORDER_KEY, STRING, TIMESTAMP_NTZ, struct_of
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable
from orderlake.streaming.runs import run_foreach_batch, state_on_disk

PENDING_LIMIT_HOURS = 72
SETTLED_STATUSES = ("completed", "cancelled", "refunded")

HOURLY_QUALITY = struct_of(
    region=STRING,
    hour_start=TIMESTAMP_NTZ,
    row_count=BIGINT,
    **dict.fromkeys(FAILURE_METRICS, BIGINT),
    alert=STRING,
)
OVERDUE_ORDER = struct_of(
    order_id=STRING, region=STRING, pending_since=TIMESTAMP_NTZ, deadline=TIMESTAMP_NTZ
)

_HOURLY_KEY = ("region", "hour_start")
_PENDING_ORDER_STATE = struct_of(OVERDUE_ORDER, clock=TIMESTAMP_NTZ, deadline_day=DATE)


def get_hourly_results_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, struct_of(HOURLY_QUALITY, day=DATE), ["day"])


def get_overdue_alerts_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, OVERDUE_ORDER, partition_columns=())


def hourly_quality(uploads_df: DataFrame) -> DataFrame:
    """Compute failure counts and an alert level per region and upload hour, in batch or streaming."""
    orders_df = standardize(uploads_df)
    return orders_df.groupBy(
        "region", hour_start(col("uploaded_at")).alias("hour_start")
    ).agg(
        count("*").alias("row_count"),
        *build_failure_aggregates(orders_df.schema),
        verdict(
            orders_df.schema, critical="critical", warning="warning", passed="ok"
        ).alias("alert"),
    )


def monitor_stream(uploads_df: DataFrame, results_path: str, checkpoint: str) -> None:
    """Incrementally upsert :func:`hourly_quality` results into a table.

    There is no watermark, so late data is always counted. State is one row of counters per region
    and hour, regardless of order volume, and each batch rewrites only the affected day partitions.
    """
    results_table = get_hourly_results_table(uploads_df.sparkSession, results_path)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        results_table.recover()
        with Scratch(results_table.spark) as scratch:
            updates_df = scratch.save(batch_df.withColumn("day", to_date("hour_start")))
            is_affected = results_table.is_partition_among(
                results_table.partitions_of(updates_df)
            )
            affected_files = results_table.files_of(
                results_table.read_with_file().filter(is_affected)
            )
            unchanged_df = lookup(
                results_table.read_files(affected_files),
                updates_df.select(*_HOURLY_KEY),
                _HOURLY_KEY,
                "left_anti",
            )
            results_table.rewrite_files(
                unchanged_df.unionByName(updates_df), affected_files
            )

    run_foreach_batch(
        hourly_quality(uploads_df), upsert_batch, checkpoint, output_mode="update"
    )


def overdue_stream(
    uploads_df: DataFrame,
    alerts_path: str,
    checkpoint: str,
    limit_hours: int = PENDING_LIMIT_HOURS,
) -> None:
    """Emit one alert per order that isn't settled within ``limit_hours`` of first being pending.

    Upload time is the event time, and uploads are expected to arrive in that order. State retains a
    few timestamps per order indefinitely, as a settled order may be re-sent as pending at any time.
    """
    spark = uploads_df.sparkSession
    status = col("status")
    uploaded_at = col("uploaded_at")
    milestones_df = uploads_df.groupBy(*ORDER_KEY).agg(
        F.min(when(status == "pending", struct(uploaded_at, "region"))).alias(
            "pending"
        ),
        F.min(when(status.isin(*SETTLED_STATUSES), uploaded_at)).alias("settled_at"),
        F.max(uploaded_at).alias("last_seen"),
    )
    state_table = PartitionedTable(
        spark, f"{checkpoint}/watched", _PENDING_ORDER_STATE, ["deadline_day"]
    )
    tracker = _OverdueOrderTracker(
        state_table, get_overdue_alerts_table(spark, alerts_path), limit_hours
    )
    with state_on_disk(spark):
        run_foreach_batch(milestones_df, tracker, checkpoint, output_mode="update")


@dataclass(frozen=True)
class _OverdueOrderTracker:
    """Tracks open orders across micro-batches, since they can become overdue without an update.

    State is partitioned by deadline day, and each batch rewrites only the files with updated or
    overdue orders. A sentinel row with a null ID stores the latest upload time in ``clock``.
    Alerts are written before the state is updated, so a replay neither loses nor duplicates them.
    """

    watched: PartitionedTable
    alerts: PartitionedTable
    limit_hours: int

    def __call__(self, milestones_df: DataFrame, _: int) -> None:
        state_table = self.watched
        state_table.recover()
        with Scratch(state_table.spark) as scratch:
            updates_df = scratch.save(
                milestones_df.selectExpr(
                    "order_id",
                    "pending.region",
                    "pending.uploaded_at AS pending_since",
                    f"timestampadd(HOUR, {self.limit_hours}, pending.uploaded_at) AS deadline",
                    "settled_at",
                    "last_seen AS clock",
                )
            )
            state_df = state_table.read_with_file()
            is_sentinel = col("deadline_day").isNull()
            event_times_df = updates_df.select("clock").union(
                state_df.filter(is_sentinel).select("clock")
            )
            max_event_time = lit(
                event_times_df.agg(F.max("clock").cast("string")).first()[0]
            ).cast(TIMESTAMP_NTZ)
            is_overdue = (col("deadline_day") <= to_date(max_event_time)) & (
                col("deadline") < max_event_time
            )
            locations_df = state_df.filter(is_overdue | is_sentinel).select(
                "order_id", "_file"
            )
            affected_files = state_table.files_of(
                locations_df.union(locate_stored_orders(updates_df, state_table))
            )

            previous_state_df = state_table.read_files(affected_files)
            unsettled_df = updates_df.filter(
                "settled_at IS NULL OR settled_at > deadline"
            )
            open_orders_df = (
                lookup(
                    previous_state_df,
                    updates_df.select(*ORDER_KEY),
                    ORDER_KEY,
                    "left_anti",
                )
                .unionByName(unsettled_df, allowMissingColumns=True)
                .select(*OVERDUE_ORDER.names, to_date("deadline").alias("deadline_day"))
                .dropna(subset=["order_id", "deadline"])
            )
            append_new_orders(
                open_orders_df.filter(is_overdue).drop("deadline_day"), self.alerts
            )
            sentinel_df = state_table.spark.range(1, numPartitions=1).select(
                max_event_time.alias("clock")
            )
            new_state_df = open_orders_df.filter(~is_overdue).unionByName(
                sentinel_df, allowMissingColumns=True
            )
            state_table.rewrite_files(new_state_df, affected_files)
