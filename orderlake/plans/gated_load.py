"""The daily load: catalog, clean and check new uploads, and publish them only if they pass."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import LoadFailed
from orderlake.functions.dates import ORDER_DATE_FORMATS
from orderlake.notices import Notifier, log_notice, send
from orderlake.plans.batch import Batch, DedupCounts
from orderlake.quality.checks import ORDER_CHECKS, Check
from orderlake.quality.incremental import evaluate_with_batch
from orderlake.quality.report import QualityReport, validate_checks, write_report
from orderlake.schemas import UNDECLARED, VARIANT
from orderlake.sources import catalog, crawler
from orderlake.sources.bookmark import DAILY_JOB, Bookmark, FileSource
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Result of a gated load. ``staged_rows`` counts the orders not already in the table."""

    counts: DedupCounts
    staged_rows: int
    report: QualityReport

    @property
    def accepted(self) -> bool:
        return self.report.overall_success


@dataclass(frozen=True)
class GatedLoad:
    """Quality-gated load into the table at ``target_path``, registered as ``<database>.orders``.

    With ``carry_undeclared``, fields outside the declared schema are published in the variant
    column ``undeclared``. Once loaded, they can be queried in SQL, e.g. ``undeclared:coupon_code``.
    """

    spark: SparkSession
    target_path: str
    report_folder: str
    database: str
    job_name: str = DAILY_JOB
    checks: Sequence[Check] = ORDER_CHECKS
    date_formats: Sequence[str] = ORDER_DATE_FORMATS
    notify: Notifier = log_notice
    carry_undeclared: bool = False

    def run_daily(self, raw_folder: str) -> LoadResult:
        """Load new uploads from the raw zone into the curated table.

        Any failure, including empty input or a rejected batch, sends one notification and
        raises :class:`LoadFailed` with the step, the error and its cause.
        """
        zone = RawZone(self.spark, raw_folder)
        try:
            with _load_step("catalog"):
                listing = zone.list_files()
                crawler.crawl_raw_zone(zone, self.database, listing)
            result = self.attempt(zone, listing)
            with _load_step("check"):
                result.report.enforce()
        except LoadFailed as exc:
            app_id = self.spark.sparkContext.applicationId
            send(self.notify, f"{self.job_name} failed", f"In {app_id}, {exc.detail}")
            raise
        return result

    def attempt(
        self, source: FileSource, listing: DataFrame | None = None
    ) -> LoadResult:
        """Stage a source's new orders, validate them together with existing rows, and publish.

        Readers cannot see staged rows until the critical checks have passed. A rejected batch
        leaves the table and bookmark unchanged, so the next run retries its files.
        """
        extra_columns = {UNDECLARED: VARIANT} if self.carry_undeclared else {}
        table = PartitionedTable(self.spark, self.target_path).with_columns(
            **extra_columns
        )
        bookmark = Bookmark.of_job(self.spark, self.target_path, self.job_name)
        with ExitStack() as stack:
            with _load_step("clean"):
                batch = Batch(
                    source, bookmark, stack.enter_context(Scratch(self.spark)), listing
                )
                change = stack.enter_context(table.change())
                counts = batch.stage(table, change.staged, self.date_formats)
            with _load_step("check"):
                checks = validate_checks(self.checks)
                outcomes, staged_rows = evaluate_with_batch(
                    table, change.staged, checks
                )
                report = write_report(
                    self.spark,
                    outcomes,
                    self.target_path,
                    self.report_folder,
                    self.notify,
                )
                result = LoadResult(counts, staged_rows, report)
            if not result.accepted:
                log.error(
                    "Rejected %d new orders: %s",
                    result.staged_rows,
                    report.critical_names,
                )
                return result
            with _load_step("publish"):
                # Register partitions first: a rerun after publishing would have no rows to stage.
                catalog_table = catalog.register_curated_table(
                    table, self.database, change.staged.partition_folders()
                )
                change.publish()
                catalog_table.forget_cached_files()
            with _load_step("commit"):
                batch.commit()
        return result


@contextmanager
def _load_step(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as exc:
        raise LoadFailed(name, exc) from exc
