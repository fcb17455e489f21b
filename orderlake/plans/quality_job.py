"""The quality job: check the full curated table, report, warn, and raise on critical failures."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlake.errors import OrderLakeError
from orderlake.notices import Notifier, log_notice, send
from orderlake.quality.checks import ORDER_CHECKS, Check
from orderlake.quality.report import QualityReport, check_and_report
from orderlake.sources.table import PartitionedTable


def run_quality_job(
    spark: SparkSession,
    target_path: str,
    report_folder: str,
    checks: Sequence[Check] = ORDER_CHECKS,
    notify: Notifier = log_notice,
) -> QualityReport:
    """Run the quality checks on the full table.

    An empty folder raises ``ProcessedDataEmpty`` without writing a report. A failed critical
    check raises ``QualityGateFailed``, but only after the report is written and any warning
    is sent. Either error also sends its own notification.
    """
    try:
        orders = PartitionedTable(spark, target_path).require_files().read()
        report = check_and_report(orders, target_path, report_folder, checks, notify)
        report.enforce()
    except OrderLakeError as exc:
        send(notify, "check failed", f"On {target_path}: {exc}")
        raise
    return report
