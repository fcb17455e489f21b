"""Run the streaming jobs on a lake's uploads in time order, restarting between deliveries."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.schemas import CURATED_COLUMNS
from orderlake.sources.lake import Location
from orderlake.sources.raw_zone import UNLIMITED_FILE_AGE
from orderlake.sources.sandbox import Sandbox, split_by_arrival_time
from orderlake.sources.writing import create_append_writer, with_default_compression
from orderlake.streaming import alerts, current_state, dedup, routing

# Each stream runs at these times and once more after the last upload.
RUN_TIMES = ("2026-09-21", "2026-10-01")


def stream_clean_orders(
    spark: SparkSession, lake: Location, run_times: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Return the table that the cleaning stream builds from JSON Lines files, one row per order."""
    sandbox = Sandbox(spark, lake)
    for _ in sandbox.replay_uploads(run_times):
        dedup.clean_stream(
            sandbox.zone.stream(), sandbox.curated, sandbox.path("checkpoint")
        )
    return sandbox.curated.read()


def stream_dedup_within_horizon(
    spark: SparkSession, lake: Location, run_times: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Return the uploads after deduplicating retries within 72 hours."""
    sandbox = Sandbox(spark, lake)
    for uploads in _replay_orders(sandbox, run_times):
        input_df = uploads.select(
            "order_id", "uploaded_at", "upload_id", "region", "status"
        )
        dedup.dedup_stream(input_df, sandbox.path("output"), sandbox.path("checkpoint"))
    return (
        spark.read.schema(input_df.schema)
        .parquet(sandbox.path("output"))
        .select(*input_df.columns)
    )


def stream_route_lines(
    spark: SparkSession, lake: Location, run_days: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Return the route of every non-blank line, combining the accepted and dead-letter outputs."""
    sandbox = Sandbox(spark, lake)
    lines = sandbox.load("raw_lines")
    output_path = sandbox.path("routed")
    for batch_df in split_by_arrival_time(lines, "date", run_days):
        routing.route_stream(
            _append_to_stream(sandbox, batch_df),
            output_path,
            sandbox.path("checkpoint"),
        )
    origin_schema = lines.drop("line_text").schema
    rejected_df = routing.dead_letters(spark, output_path, origin_schema).drop(
        "line_text"
    )
    accepted_df = routing.read_accepted_records(spark, output_path, origin_schema)
    labelled_df = accepted_df.withColumn("route", lit(routing.ACCEPTED)).select(
        *rejected_df.columns
    )
    return labelled_df.unionByName(rejected_df)


def stream_upsert_latest(
    spark: SparkSession, lake: Location, run_times: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Upsert the uploads and return the current state of every order."""
    sandbox = Sandbox(spark, lake)
    orders_table = current_state.get_current_orders_table(
        spark, sandbox.path("current")
    )
    for uploads in _replay_orders(sandbox, run_times):
        current_state.upsert_stream(
            uploads, orders_table.path, sandbox.path("checkpoint")
        )
    return orders_table.read().select(*CURATED_COLUMNS, "uploaded_at")


def stream_daily_revenue(
    spark: SparkSession, lake: Location, run_times: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Return live daily revenue, with retries deduplicated and net of refunds and corrections."""
    sandbox = Sandbox(spark, lake)
    totals_table = current_state.get_revenue_totals_table(
        spark, sandbox.path("revenue")
    )
    for uploads in _replay_orders(sandbox, run_times):
        current_state.revenue_stream(
            uploads,
            sandbox.path("current"),
            totals_table.path,
            sandbox.path("checkpoint"),
        )
    return totals_table.read().drop("year", "month")


def stream_quality_monitor(
    spark: SparkSession, lake: Location, run_times: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Return hourly data quality error counts and alert levels for each region's uploads."""
    sandbox = Sandbox(spark, lake)
    for uploads in _replay_orders(sandbox, run_times):
        alerts.monitor_stream(
            uploads, sandbox.path("hours"), sandbox.path("checkpoint")
        )
    return (
        alerts.get_hourly_results_table(spark, sandbox.path("hours")).read().drop("day")
    )


def stream_overdue_pending(
    spark: SparkSession, lake: Location, run_times: Sequence[str] = RUN_TIMES
) -> DataFrame:
    """Return alerts for orders pending for more than 72 hours, measured in upload time."""
    sandbox = Sandbox(spark, lake)
    for uploads in _replay_orders(sandbox, run_times):
        alerts.overdue_stream(
            uploads, sandbox.path("alerts"), sandbox.path("checkpoint")
        )
    return alerts.get_overdue_alerts_table(spark, sandbox.path("alerts")).read()


def _replay_orders(sandbox: Sandbox, run_times: Sequence[str]) -> Iterator[DataFrame]:
    for batch_df in split_by_arrival_time(
        sandbox.load("raw_orders"), "uploaded_at", run_times
    ):
        yield _append_to_stream(sandbox, batch_df)


def _append_to_stream(sandbox: Sandbox, df: DataFrame) -> DataFrame:
    """Append ``df`` to the sandbox's inbox directory and return a new stream that reads it."""
    with_default_compression(create_append_writer(df), sandbox.spark).parquet(
        sandbox.path("inbox")
    )
    reader = sandbox.spark.readStream.schema(df.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.parquet(sandbox.path("inbox"))
