"""CLI commands. Every parameter except ``spark`` is exposed as a command-line option."""

import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlake import notices, registry
from orderlake.functions.dates import ORDER_DATE_FORMATS
from orderlake.plans import maintenance, merges, quarantine, report_history
from orderlake.plans.cleaning_job import run_cleaning_job
from orderlake.plans.gated_load import GatedLoad
from orderlake.plans.quality_job import run_quality_job
from orderlake.plans.withdrawal import (
    read_active_upload_stream,
    read_active_uploads,
    withdraw_uploads,
)
from orderlake.quality.checks import ORDER_CHECKS, Check
from orderlake.quality.rules import checks_from_table
from orderlake.schemas import QUALITY_RULES
from orderlake.sources import catalog, crawler, serving
from orderlake.sources.lake import Lake
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.table import PartitionedTable
from orderlake.streaming import alerts, current_state, dedup, routing

log = logging.getLogger(__name__)


def daily_load(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    report_folder: str,
    database: str,
    rules_path: str | None = None,
    notice_folder: str | None = None,
    date_formats: Sequence[str] = ORDER_DATE_FORMATS,
    carry_undeclared: bool = False,
) -> None:
    """Crawl, clean and validate new uploads, and publish them if the critical checks pass."""
    load = GatedLoad(
        spark,
        target_path,
        report_folder,
        database,
        checks=_load_checks(spark, rules_path),
        date_formats=date_formats,
        notify=_create_notifier(spark, notice_folder),
        carry_undeclared=carry_undeclared,
    )
    result = load.run_daily(raw_folder)
    log.info("Published %d new orders; see %s", result.staged_rows, result.report.path)


def clean(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    raw_folder: str | None = None,
    date_formats: Sequence[str] = ORDER_DATE_FORMATS,
) -> None:
    """Clean a catalog table incrementally from the job's bookmark, without a quality gate."""
    _register_tables(spark, source_database, raw_folder, None)
    run_cleaning_job(
        spark, job_name, source_database, source_table, target_path, date_formats
    )


def check(
    spark: SparkSession,
    target_path: str,
    report_folder: str,
    rules_path: str | None = None,
    notice_folder: str | None = None,
) -> None:
    """Run the standard checks or a rules file on a curated table; fail if a critical one fails."""
    checks = _load_checks(spark, rules_path)
    notify = _create_notifier(spark, notice_folder)
    run_quality_job(spark, target_path, report_folder, checks, notify)


def ingest(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    quarantine_path: str,
    database: str | None = None,
    carry_undeclared: bool = False,
) -> None:
    """Load new uploads, quarantining lines that are malformed or have no order ID."""
    paths = raw_folder, target_path, quarantine_path
    quarantine.ingest_lines(
        spark, *paths, database=database, carry_undeclared=carry_undeclared
    )


def publish_valid(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    quarantine_path: str,
    report_folder: str,
) -> None:
    """Publish a batch rejected by daily-load, excluding the rows that fail critical checks."""
    quarantine.release_rejected_uploads(
        spark, raw_folder, target_path, quarantine_path, report_folder
    )


def crawl_raw(spark: SparkSession, raw_folder: str, database: str) -> None:
    """Infer the schema of new uploads and register or update the raw table."""
    crawler.crawl_raw_zone(RawZone(spark, raw_folder), database).read().printSchema()


def crawl_curated(spark: SparkSession, target_path: str, database: str) -> None:
    """Register or refresh the orders table using the merged schema of the curated files."""
    table = PartitionedTable(spark, target_path)
    catalog.crawl_curated_folder(table, database).read().printSchema()


def sql(
    spark: SparkSession,
    text: str,
    database: str,
    output_folder: str,
    raw_folder: str | None = None,
    target_path: str | None = None,
) -> None:
    """Run a SQL query against a database and save the result as CSV."""
    _register_tables(spark, database, raw_folder, target_path)
    print(serving.export_query(spark, text, database, output_folder).path)


def preview(
    spark: SparkSession,
    database: str,
    table: str,
    raw_folder: str | None = None,
    target_path: str | None = None,
) -> None:
    """Show ten arbitrary rows from the raw or orders table."""
    _register_tables(spark, database, raw_folder, target_path)
    catalog.CatalogTable(spark, database, table).preview().show()


def backfill(spark: SparkSession, raw_folder: str, target_path: str) -> None:
    """Overwrite every region and month partition for which the raw folder contains orders."""
    table = PartitionedTable(spark, target_path).for_rewrite()
    merges.backfill(read_active_uploads(RawZone(spark, raw_folder), table), table)


def upsert(spark: SparkSession, raw_folder: str, target_path: str) -> None:
    """Upsert the latest upload of each order from the raw folder, keeping one row per order."""
    table = PartitionedTable(spark, target_path).for_rewrite()
    merges.upsert_latest(read_active_uploads(RawZone(spark, raw_folder), table), table)


def withdraw(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    upload_folders: Sequence[str],
) -> None:
    """Remove rows loaded from bad upload folders and replace them with rows from other uploads."""
    partitions = [folder.rpartition("/")[::2] for folder in upload_folders]
    withdraw_uploads(spark, raw_folder, target_path, partitions)


def import_reports(spark: SparkSession, report_folder: str, history_path: str) -> None:
    """Append new JSON quality reports, compact or multiline, as one table row per check result."""
    report_history.import_reports(spark, report_folder, history_path)


def repair_keys(spark: SparkSession, target_path: str, side_path: str) -> None:
    """Move rows with a null or duplicate order ID to a side output folder."""
    maintenance.repair_keys(_open_table_for_maintenance(spark, target_path), side_path)


def reparse_dates(
    spark: SparkSession,
    target_path: str,
    date_formats: Sequence[str] = maintenance.RECOVERY_FORMATS,
) -> None:
    """Retry unparsed order dates with more formats and move recovered rows to their partitions."""
    maintenance.reparse_dates(
        _open_table_for_maintenance(spark, target_path), date_formats
    )


def compact(
    spark: SparkSession,
    target_path: str,
    max_rows_per_file: int = maintenance.MAX_ROWS_PER_FILE,
) -> None:
    """Compact the small files that daily loads leave in each partition."""
    maintenance.compact(
        _open_table_for_maintenance(spark, target_path), max_rows_per_file
    )


def stream_clean(
    spark: SparkSession, raw_folder: str, target_path: str, checkpoint: str
) -> None:
    """Stream available uploads into the curated table, skipping orders that already exist."""
    table = PartitionedTable(spark, target_path)
    dedup.clean_stream(
        read_active_upload_stream(RawZone(spark, raw_folder), table), table, checkpoint
    )


def stream_dedup(
    spark: SparkSession, raw_folder: str, output_path: str, checkpoint: str
) -> None:
    """Stream available uploads into a folder, deduplicating retries within 72 hours."""
    dedup.dedup_stream(RawZone(spark, raw_folder).stream(), output_path, checkpoint)


def stream_route(
    spark: SparkSession, raw_folder: str, output_path: str, checkpoint: str
) -> None:
    """Route available lines to an accepted-records folder or a dead-letter folder."""
    routing.route_stream(
        RawZone(spark, raw_folder).stream_lines(), output_path, checkpoint
    )


def stream_state(
    spark: SparkSession,
    raw_folder: str,
    orders_path: str,
    checkpoint: str,
    totals_path: str | None = None,
) -> None:
    """Upsert available uploads into the order state table and optionally update daily revenue."""
    uploads = RawZone(spark, raw_folder).stream()
    if totals_path:
        current_state.revenue_stream(uploads, orders_path, totals_path, checkpoint)
    else:
        current_state.upsert_stream(uploads, orders_path, checkpoint)


def stream_monitor(
    spark: SparkSession, raw_folder: str, output_path: str, checkpoint: str
) -> None:
    """Aggregate available uploads into hourly error counts and alert levels per region."""
    alerts.monitor_stream(RawZone(spark, raw_folder).stream(), output_path, checkpoint)


def stream_overdue(
    spark: SparkSession, raw_folder: str, output_path: str, checkpoint: str
) -> None:
    """Process available uploads and alert on orders that stay pending for more than 72 hours."""
    alerts.overdue_stream(RawZone(spark, raw_folder).stream(), output_path, checkpoint)


def query(
    spark: SparkSession,
    name: str,
    snapshot: str | None = None,
    raw_folder: str | None = None,
    target_path: str | None = None,
    report_folder: str | None = None,
    output_path: str | None = None,
) -> None:
    """Run a report, audit or model on live data or a snapshot; show it or save it as Parquet."""
    result = registry.find(name)(
        spark, Lake(snapshot, raw_folder, target_path, report_folder)
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def queries() -> None:
    """List the available queries and their descriptions."""
    for package in registry.PACKAGES:
        print(f"{package}:")
        for name, query_fn in registry.queries(package).items():
            print(f"  {name:<31}{inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = (
    daily_load,
    clean,
    check,
    ingest,
    publish_valid,
    crawl_raw,
    crawl_curated,
    sql,
    preview,
    backfill,
    upsert,
    withdraw,
    import_reports,
    repair_keys,
    reparse_dates,
    compact,
    stream_clean,
    stream_dedup,
    stream_route,
    stream_state,
    stream_monitor,
    stream_overdue,
    query,
    queries,
)


def _open_table_for_maintenance(
    spark: SparkSession, target_path: str
) -> PartitionedTable:
    """Recover the table before checking for files, as an interrupted swap can make it look empty."""
    table = PartitionedTable(spark, target_path)
    table.recover()
    return table.require_files()


def _load_checks(spark: SparkSession, rules_path: str | None) -> Sequence[Check]:
    if rules_path is None:
        return ORDER_CHECKS
    return checks_from_table(
        spark.read.schema(QUALITY_RULES).json(rules_path, mode="FAILFAST")
    )


def _create_notifier(
    spark: SparkSession, notice_folder: str | None
) -> notices.Notifier:
    return (
        notices.create_outbox_notifier(spark, notice_folder)
        if notice_folder
        else notices.log_notice
    )


def _register_tables(
    spark: SparkSession, database: str, raw_folder: str | None, target_path: str | None
) -> None:
    """Register tables from their folders, since they are session-scoped without a metastore."""
    if raw_folder:
        crawler.catalog_raw_folders(RawZone(spark, raw_folder), database)
    if target_path:
        catalog.crawl_curated_folder(PartitionedTable(spark, target_path), database)
