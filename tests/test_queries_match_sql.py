"""Compare query results row by row with the equivalent SQL run in DuckDB."""

import pytest

from orderlake.plain_sql import load_statement
from orderlake.registry import queries
from tests.comparison import assert_matches_sql

QUERIES = queries()

# Overrides for SQL statements named after their result rather than the query.
SQL_STATEMENT_NAMES = {
    "adhoc_sql": "status_by_zone",
    "clean_orders_job": "clean_orders",
    "crawl_raw_zone": "raw_folder_counts",
    "incremental_scan": "records_by_run",
    "publish_curated_table": "curated_partition_counts",
    "quality_check_job": "curated_check_report",
    "scan_catalog_table": "raw_records",
    "sql_query_export": "published_monthly_revenue",
    "stream_clean_orders": "clean_orders",
    "stream_daily_revenue": "current_daily_revenue",
    "stream_overdue_pending": "overdue_orders",
    "stream_quality_monitor": "hourly_quality",
    "stream_route_lines": "line_routes",
    "stream_upsert_latest": "latest_uploads",
    "write_partitioned_parquet": "curated_records",
    "write_raw_jsonl": "raw_records",
}

# These queries have multiple valid results, so their own test modules check invariants instead.
NON_EXACT_QUERIES = {
    "dedup_by_key",
    "preview_raw",
    "preview_curated",
    "stream_dedup_within_horizon",
    *queries("sketches", "models"),
}
EXACT_QUERIES = [name for name in QUERIES if name not in NON_EXACT_QUERIES]
CORE_PIPELINE_QUERIES = [
    "scan_raw_jsonl",
    "ingest_jsonl_orders",
    "clean_orders_job",
    "quality_check_job",
    "quality_rule_suite",
    "uploads_to_revenue",
]


@pytest.mark.parametrize("name", CORE_PIPELINE_QUERIES)
def test_core_query_matches_sql_on_realistic_data(spark, small_data, name):
    sql = load_statement(SQL_STATEMENT_NAMES.get(name, name))
    assert_matches_sql(QUERIES[name](spark, small_data), sql, small_data)
