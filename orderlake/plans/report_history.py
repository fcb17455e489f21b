"""A table of all check outcomes, imported from an archive of JSON reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, zeroifnull

from orderlake.functions.dates import parse_time
from orderlake.operators.ranking import first_per_group
from orderlake.plans.merges import append_idempotent
from orderlake.quality.history import STAMP_FORMAT
from orderlake.schemas import (
    BIGINT,
    CHECK_METRICS,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    struct_of,
)
from orderlake.session import sql_settings
from orderlake.sources.bookmark import Bookmark
from orderlake.sources.file_versions import filter_by_versions, select_versions
from orderlake.sources.reports import REPORT_FILES, parse_reports, read_report_texts
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable

REPORT_KEY = ["target_path", "timestamp_utc"]
CHECK_HISTORY = struct_of(
    struct_of(
        target_path=STRING, timestamp_utc=STRING, entry_no=INT, checked_at=TIMESTAMP_NTZ
    ),
    struct_of(row_count=BIGINT, overall_success=BOOLEAN),
    struct_of(
        expectation_type=STRING, column_name=STRING, severity=STRING, success=BOOLEAN
    ),
    CHECK_METRICS,
)

# Spark's default open cost of 4 MB per file would create a task for every few reports.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def get_check_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the history table: one row per report entry, numbered from 1 (0 for empty reports)."""
    return PartitionedTable(spark, path, CHECK_HISTORY, partition_columns=())


def import_reports(spark: SparkSession, report_folder: str, history_path: str) -> None:
    """Append new reports to the history table, reading only files not yet bookmarked.

    An unreadable report fails the import with an error naming the file, and nothing is appended.
    """
    bookmark = Bookmark.of_job(spark, history_path, "import-reports")
    with Scratch(spark) as scratch, sql_settings(spark, _SMALL_FILES_CONF):
        raw_reports = read_report_texts(spark, report_folder)
        files = scratch.save(bookmark.pending(select_versions(raw_reports)))
        reports = parse_reports(filter_by_versions(raw_reports, files))
        deduplicated = first_per_group(reports, REPORT_KEY, reports.columns)
        append_idempotent(
            _explode_report_entries(deduplicated),
            get_check_history_table(spark, history_path),
            origin=REPORT_KEY,
        )
        bookmark.commit(files)


def _explode_report_entries(reports: DataFrame) -> DataFrame:
    entries = reports.select(
        "*", posexplode_outer("results").alias("position", "entry")
    )
    return entries.select(
        "*",
        "entry.*",
        "entry.result.*",
        zeroifnull(col("position") + 1).alias("entry_no"),
        parse_time(col("timestamp_utc"), STAMP_FORMAT).alias("checked_at"),
    ).select(*CHECK_HISTORY.names)
