"""Incremental job that cleans new raw records and writes them as partitioned Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from orderlake.functions.dates import ORDER_DATE_FORMATS
from orderlake.plans.batch import Batch, DedupCounts
from orderlake.sources.bookmark import Bookmark, FileSource
from orderlake.sources.catalog import CatalogTable
from orderlake.sources.crawler import get_file_source
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable


def run_cleaning_job(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    date_formats: Sequence[str] = ORDER_DATE_FORMATS,
) -> DedupCounts:
    """Clean and load the catalog table's files that ``job_name`` has not processed yet."""
    return load_new_uploads(
        get_file_source(CatalogTable(spark, source_database, source_table)),
        PartitionedTable(spark, target_path),
        Bookmark.of_job(spark, target_path, job_name),
        date_formats,
    )


def load_new_uploads(
    source: FileSource,
    target_table: PartitionedTable,
    bookmark: Bookmark,
    date_formats: Sequence[str] = ORDER_DATE_FORMATS,
    audit_values: Mapping[str, object] | None = None,
) -> DedupCounts:
    """Append orders from uncommitted files to the target table, then commit those files.

    Only new orders are inserted, so the load is idempotent: a run that fails before its commit can
    be retried, rereading the same files and inserting any orders still missing.
    ``audit_values``, such as a run number, are stored as extra columns on the inserted rows.
    """
    with Scratch(target_table.spark) as scratch:
        batch = Batch(source, bookmark, scratch)
        with target_table.change() as change:
            counts = batch.stage(
                target_table, change.staged, date_formats, audit_values
            )
            change.publish()
        batch.commit()
    return counts
