"""Lake queries for scans, crawls, bookmarks and SQL serving."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from orderlake.operators.cleaning import require_rows
from orderlake.schemas import CURATED_PARTITIONS, RAW_COLUMNS, RAW_PARTITIONS
from orderlake.sources import catalog, crawler, file_versions, schema_discovery, serving
from orderlake.sources.bookmark import Bookmark
from orderlake.sources.lake import Location, load_table, load_tables
from orderlake.sources.sandbox import Sandbox
from orderlake.sources.scratch import materialize
from orderlake.sources.table import read_months

MONTHLY_REVENUE_SQL = """
SELECT region, year, month, currency_clean,
       count(*) AS order_count,
       coalesce(sum(quantity), 0) AS units,
       coalesce(sum(line_total) FILTER (WHERE abs(line_total) < double('inf')), 0) AS revenue
FROM orders
WHERE status = 'completed' AND order_date_parsed IS NOT NULL
GROUP BY region, year, month, currency_clean
"""

STATUS_BY_ZONE_SQL = """
SELECT region, status,
       count_if(zone = 'raw') AS uploaded_rows,
       count_if(zone = 'curated') AS published_rows
FROM (SELECT 'raw' AS zone, region, status FROM raw
      UNION ALL
      SELECT 'curated', region, status FROM orders)
GROUP BY region, status
"""


def scan_raw_jsonl(spark: SparkSession, lake: Location) -> DataFrame:
    """Read the unparsed uploads from partitioned JSON Lines with the declared schema."""
    return Sandbox(spark, lake).restore_lines().read().select(*RAW_COLUMNS)


def write_raw_jsonl(spark: SparkSession, lake: Location) -> DataFrame:
    """Write raw orders as JSON Lines partitioned by region and upload date, then read them back."""
    sandbox = Sandbox(spark, lake)
    sandbox.zone.write(sandbox.load("raw_orders").select(*RAW_COLUMNS))
    return sandbox.zone.read().select(*RAW_COLUMNS)


def discover_raw_schema(spark: SparkSession, lake: Location) -> DataFrame:
    """Infer a common type for each top-level field in the unparsed uploads."""
    return schema_discovery.profile_fields(load_table(spark, lake, "raw_lines"))


def schema_drift_report(spark: SparkSession, lake: Location) -> DataFrame:
    """Report undeclared fields, missing fields and type mismatches per raw partition."""
    return schema_discovery.detect_schema_drift(load_table(spark, lake, "raw_lines"))


def crawl_raw_zone(spark: SparkSession, lake: Location) -> DataFrame:
    """Crawl the unparsed uploads, then count records and orders per partition of ``raw``."""
    sandbox = Sandbox(spark, lake)
    raw = crawler.crawl_raw_zone(sandbox.restore_lines(), sandbox.database).read()
    return raw.groupBy(*RAW_PARTITIONS).agg(
        count("*").alias("record_count"),
        count("order_id").alias("keyed_count"),
        count_distinct("order_id").alias("order_count"),
    )


def crawl_new_uploads(
    spark: SparkSession,
    lake: Location,
    run_dates: Sequence[str] = ("2026-09-19", "2026-09-29"),
) -> DataFrame:
    """Run incremental crawls and report the raw table's schema changes for each run."""
    sandbox = Sandbox(spark, lake)
    run_results, previous_fields = [], None
    for run_no in sandbox.replay_lines(run_dates):
        listing = sandbox.zone.list_files()
        crawler.crawl_raw_zone(sandbox.zone, sandbox.database, listing)
        current_fields = materialize(crawler.get_crawled_fields(sandbox.zone, listing))
        changes = schema_discovery.detect_type_changes(
            current_fields, previous_fields or current_fields.limit(0)
        )
        run_results.append(changes.select(lit(run_no).alias("run_no"), "*"))
        previous_fields = current_fields
    return reduce(DataFrame.unionByName, run_results)


def scan_catalog_table(spark: SparkSession, lake: Location) -> DataFrame:
    """Read the ``raw`` catalog table, failing with ``RAW_DATA_EMPTY`` if it has no rows."""
    raw_table = Sandbox(spark, lake).attach_raw()
    return require_rows(raw_table.read(), raw_table.name).select(*RAW_COLUMNS)


def write_partitioned_parquet(spark: SparkSession, lake: Location) -> DataFrame:
    """Write curated data as Parquet partitioned by region, year and month, then read it back."""
    return Sandbox(spark, lake).restore_curated().require_files().read()


def publish_curated_table(
    spark: SparkSession, lake: Location, first_crawl_date: str = "2026-08-16"
) -> DataFrame:
    """Crawl curated data as of ``first_crawl_date``, then in full, and summarize ``orders``."""
    sandbox = Sandbox(spark, lake)
    curated_orders = sandbox.load("curated_orders")
    is_before_first_crawl = col("date") < first_crawl_date
    for batch_filter in (is_before_first_crawl, ~is_before_first_crawl):
        sandbox.curated.append(curated_orders.filter(batch_filter))
        orders = catalog.register_curated_table(
            sandbox.curated.with_schema_of_files(), sandbox.database
        ).read()
    return orders.groupBy(*CURATED_PARTITIONS).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("order_date_parsed").alias("first_order_at"),
        F.max("order_date_parsed").alias("last_order_at"),
    )


def scan_curated_partitions(
    spark: SparkSession,
    lake: Location,
    regions: Sequence[str] = ("EU", "UK"),
    start_month: tuple[int, int] = (2025, 11),
    end_month: tuple[int, int] = (2026, 2),
) -> DataFrame:
    """Read curated data for the given regions and month range using partition pruning."""
    return read_months(
        Sandbox(spark, lake).restore_curated(), regions, start_month, end_month
    )


def pending_raw_files(spark: SparkSession, lake: Location) -> DataFrame:
    """List new, missed and rewritten uploads with their record counts, then bookmark them."""
    sandbox = Sandbox(spark, lake)
    bookmark = Bookmark(spark, sandbox.path("ledger"))
    bookmark.ledger.append(sandbox.load("file_ledger"))
    record_counts = (
        sandbox.load("raw_orders")
        .groupBy("upload_id")
        .agg(expr("count(*) record_count"))
    )
    pending_files = materialize(
        bookmark.explain_pending(
            file_versions.current_uploads(sandbox.load("raw_files"))
        )
        .join(record_counts, "upload_id", "left")
        .fillna({"record_count": 0})
    )
    bookmark.commit(pending_files)
    return pending_files.select(
        "upload_id", "file_path", "modified_at", "reason", "record_count"
    )


def incremental_scan(
    spark: SparkSession, lake: Location, first_run_date: str = "2026-10-01"
) -> DataFrame:
    """Read the raw zone incrementally using a bookmark, tagging each record with its run number."""
    sandbox = Sandbox(spark, lake)
    zone = sandbox.zone
    bookmark = Bookmark(spark, sandbox.path("ledger"))
    run_results = []
    for run_no in sandbox.replay_uploads([first_run_date]):
        pending_files = materialize(bookmark.pending(zone.list_files()))
        records = zone.read(pending_files)
        run_results.append(records.select(*RAW_COLUMNS, lit(run_no).alias("run_no")))
        bookmark.commit(pending_files)
    return reduce(DataFrame.unionByName, run_results)


def raw_zone_as_of(
    spark: SparkSession, lake: Location, as_of: datetime = datetime(2026, 10, 1, 2)
) -> DataFrame:
    """Return a point-in-time view of the raw table for replaying a past nightly run."""
    raw, history = load_tables(spark, lake, "raw_orders", "raw_files")
    return file_versions.records_as_of(raw, history, as_of)


def preview_raw(spark: SparkSession, lake: Location) -> DataFrame:
    """Return up to ten arbitrary rows from the ``raw`` table."""
    return Sandbox(spark, lake).attach_raw().preview().select(*RAW_COLUMNS)


def preview_curated(spark: SparkSession, lake: Location) -> DataFrame:
    """Return up to ten arbitrary rows from the ``orders`` table."""
    return Sandbox(spark, lake).attach_curated().preview()


def adhoc_sql(
    spark: SparkSession, lake: Location, query: str = STATUS_BY_ZONE_SQL
) -> DataFrame:
    """Run SQL against ``raw`` and ``orders``. Defaults to row counts per region and status."""
    sandbox = Sandbox(spark, lake)
    sandbox.attach_raw()
    sandbox.attach_curated()
    return serving.run_sql(spark, query, sandbox.database)


def sql_query_export(
    spark: SparkSession, lake: Location, query: str = MONTHLY_REVENUE_SQL
) -> DataFrame:
    """Run SQL against the catalog, export the result as CSV and read it back.

    The default query computes monthly revenue from completed orders.
    """
    sandbox = Sandbox(spark, lake)
    sandbox.attach_raw()
    sandbox.attach_curated()
    return serving.export_query(
        spark, query, sandbox.database, sandbox.path("results")
    ).read()
