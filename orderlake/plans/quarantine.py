"""Loads that quarantine invalid records so that they don't block valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    to_variant_object,
    when,
)

from orderlake.functions import json_lines
from orderlake.notices import Notifier, log_notice
from orderlake.operators.cleaning import (
    clean,
    require_rows,
    standardize,
    with_numeric_price,
)
from orderlake.operators.dedup import deduplicate
from orderlake.plans.merges import append_idempotent, append_new_orders
from orderlake.quality.checks import KEY_PRESENT, QUANTITY_POSITIVE
from orderlake.quality.report import QualityReport, check_and_report
from orderlake.schemas import (
    FILE_VERSION,
    ORDER_KEY,
    RAW_COLUMNS,
    RAW_PARTITIONS,
    STRING,
    UNDECLARED,
    UPLOAD_FOLDER,
    UPLOADED_ORDERS,
    VARIANT,
    struct_of,
)
from orderlake.sources import catalog, crawler
from orderlake.sources.bookmark import DAILY_JOB, Bookmark
from orderlake.sources.file_versions import VERSION_COLUMNS, source_id, source_version
from orderlake.sources.raw_zone import RawZone, select_upload_columns
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable


def get_quarantined_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of rejected lines: original text, folder, file and rejection reason."""
    schema = struct_of(UPLOAD_FOLDER, FILE_VERSION, line_text=STRING, reason=STRING)
    return PartitionedTable(spark, path, schema, ["reason"])


def get_quarantined_rows_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of rejected rows: all raw columns and the rejection reason."""
    return PartitionedTable(
        spark, path, struct_of(UPLOADED_ORDERS, reason=STRING), ["reason"]
    )


def ingest_lines(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    quarantine_path: str,
    job_name: str = "ingest",
    database: str | None = None,
    carry_undeclared: bool = False,
) -> None:
    """Load new JSON Lines uploads, quarantining invalid lines as ``malformed`` or ``no_key``.

    Orders are deduplicated by earliest upload date. If no line is valid, the rejected lines are
    still quarantined and ``RawDataEmpty`` is raised. If ``database`` is given, the uploads are
    crawled first and the table is registered in the catalog. ``carry_undeclared`` also stores all
    fields outside the declared schema in the variant column ``undeclared``.
    """
    zone = RawZone(spark, raw_folder)
    bookmark = Bookmark.of_job(spark, target_path, job_name)
    extra_columns = {UNDECLARED: VARIANT} if carry_undeclared else {}
    table = PartitionedTable(spark, target_path).with_columns(**extra_columns)
    listing = zone.list_files()
    if database:
        crawler.crawl_raw_zone(zone, database, listing)
    with Scratch(spark) as scratch:
        files = scratch.save(bookmark.pending(listing))
        parsed = scratch.save(
            _parse_lines(zone.read_lines(files), keep_text=carry_undeclared)
        )

        quarantine_table = get_quarantined_lines_table(spark, quarantine_path)
        rejected = parsed.filter(col("reason").isNotNull()).select(
            *quarantine_table.schema.names
        )
        append_idempotent(rejected, quarantine_table, origin=VERSION_COLUMNS)

        valid_records = require_rows(parsed.filter(col("reason").isNull()), raw_folder)
        raw_orders = with_numeric_price(valid_records.select(*RAW_COLUMNS, "line_text"))
        sort_order = [asc_nulls_last(name) for name in ("date", *raw_orders.columns)]
        extra_fields = to_variant_object(
            expr(json_lines.undeclared_fields("line_text"))
        )
        orders = standardize(deduplicate(raw_orders, ORDER_KEY, sort_order)).withColumn(
            UNDECLARED, extra_fields
        )
        append_new_orders(orders.select(*table.schema.names), table)
        if database:
            catalog.register_curated_table(table, database, table.partition_folders())
        bookmark.commit(files)


def publish_valid_rows(
    raw: DataFrame,
    table: PartitionedTable,
    quarantine_path: str,
    report_folder: str,
    notify: Notifier = log_notice,
) -> QualityReport:
    """Quarantine rows that fail a critical check, publish the rest, and write a quality report.

    Validation runs before deduplication, so a valid duplicate can replace an invalid first upload.
    """
    reason = when(KEY_PRESENT.is_unexpected(raw.schema), "null_key").when(
        QUANTITY_POSITIVE.is_unexpected(raw.schema), "bad_quantity"
    )
    rejected = raw.filter(reason.isNotNull()).withColumn("reason", reason)
    append_idempotent(
        rejected,
        get_quarantined_rows_table(table.spark, quarantine_path),
        origin=["upload_id"],
    )
    append_new_orders(
        clean(raw.filter(reason.isNull())).select(*table.schema.names), table
    )
    return check_and_report(table.read(), table.path, report_folder, notify=notify)


def release_rejected_uploads(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    quarantine_path: str,
    report_folder: str,
    job_name: str = DAILY_JOB,
) -> QualityReport:
    """Unblock a gated load: publish the valid rows of its pending files, then commit the files."""
    zone = RawZone(spark, raw_folder)
    table = PartitionedTable(spark, target_path)
    bookmark = Bookmark.of_job(spark, target_path, job_name)
    with Scratch(spark) as scratch:
        files = scratch.save(bookmark.pending(zone.list_files()))
        records = require_rows(zone.read(files), raw_folder)
        raw = select_upload_columns(records, source_id().alias("upload_id"))
        report = publish_valid_rows(raw, table, quarantine_path, report_folder)
        bookmark.commit(files)
    return report


def _parse_lines(lines: DataFrame, keep_text: bool) -> DataFrame:
    """Parse non-blank lines into orders. Rejected lines get a ``reason`` and keep their text."""
    json_lines.allow_repeated_keys(lines.sparkSession)
    record = expr(json_lines.order_record("line_text")).alias("record")
    reason = when(isnull("record"), "malformed").when(isnull("order_id"), "no_key")
    text = when(col("reason").isNotNull() | keep_text, col("line_text"))
    return (
        lines.filter(json_lines.is_non_blank("line_text"))
        .select("line_text", *RAW_PARTITIONS, *source_version(), record)
        .selectExpr("*", *json_lines.order_fields("record"))
        .withColumn("reason", reason)
        .withColumn("line_text", text)
        .drop("record")
    )
