"""JSON quality reports, warning notifications and the quality gate."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import posexplode

from orderlake.errors import InvalidRules, QualityGateFailed
from orderlake.functions.dates import utc_stamp
from orderlake.notices import Notifier, log_notice, send
from orderlake.quality.checks import (
    CRITICAL,
    NOT_NULL,
    ORDER_CHECKS,
    ROW_COUNT,
    WARNING,
    Check,
    evaluate,
)
from orderlake.schemas import CHECK_METRICS, QUALITY_REPORT
from orderlake.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# Notification templates for a failed check, formatted with its expectation type and column.
WARNING_LINE_FORMAT = "  - %s on '%s'"
CRITICAL_NAME_FORMAT = "%s(%s)"


@dataclass(frozen=True)
class CheckResult:
    """The result of one check; ``result`` holds the metrics that apply to its expectation type."""

    expectation_type: str
    column_name: str | None
    severity: str
    success: bool
    result: dict[str, int | float | None]

    def __str__(self) -> str:
        name = CRITICAL_NAME_FORMAT % (self.expectation_type, self.column_name)
        return f"{self.severity} check {name} {'passed' if self.success else 'failed'}"


@dataclass(frozen=True)
class QualityReport:
    """The results of one validation run, saved at ``path``."""

    path: str
    timestamp_utc: str
    target_path: str
    row_count: int
    results: tuple[CheckResult, ...]

    @property
    def overall_success(self) -> bool:
        """Whether every critical check passed; warnings are ignored."""
        return not self.critical_names

    @property
    def critical_names(self) -> str:
        return ", ".join(self._failures(CRITICAL, CRITICAL_NAME_FORMAT))

    @property
    def warning_lines(self) -> str:
        return "\n".join(self._failures(WARNING, WARNING_LINE_FORMAT))

    def enforce(self) -> None:
        """Raise :class:`QualityGateFailed` listing the failed critical checks, if any."""
        if not self.overall_success:
            raise QualityGateFailed(f"{self.critical_names}; see {self.path}")

    def to_json(self) -> str:
        """Serialize to single-line JSON so that Spark can read a folder of reports as JSON Lines."""
        fields = {**asdict(self), "overall_success": self.overall_success}
        return json.dumps({name: fields[name] for name in QUALITY_REPORT.names})

    def _failures(self, severity: str, template: str) -> list[str]:
        return [
            template % (result.expectation_type, result.column_name)
            for result in self.results
            if result.severity == severity and not result.success
        ]


def check_and_report(
    df: DataFrame,
    target_path: str,
    report_folder: str,
    checks: Sequence[Check] = ORDER_CHECKS,
    notify: Notifier = log_notice,
) -> QualityReport:
    """Run every check, save the report regardless of outcome, and notify on warnings.

    To fail on critical results, the caller must call :meth:`QualityReport.enforce`.
    """
    outcomes = evaluate(df, validate_checks(checks)).collect()
    return write_report(df.sparkSession, outcomes, target_path, report_folder, notify)


def write_report(
    spark: SparkSession,
    outcomes: Sequence[Row],
    target_path: str,
    report_folder: str,
    notify: Notifier = log_notice,
) -> QualityReport:
    """Save a table's check outcomes as a report, and notify on warnings."""
    outcomes = sorted(outcomes, key=lambda outcome: outcome.check_no)
    fs = FileSystem(spark, report_folder)
    timestamp = utc_stamp()
    report = QualityReport(
        path=_get_unique_path(
            fs, f"{report_folder.rstrip('/')}/quality_report_{timestamp}"
        ),
        timestamp_utc=timestamp,
        target_path=target_path,
        row_count=outcomes[0].row_count,
        results=tuple(map(_to_check_result, outcomes)),
    )
    fs.create_text(report.path, report.to_json() + "\n")
    log.info(
        "Checked %d rows of %s; see %s", report.row_count, target_path, report.path
    )
    for result in report.results:
        log.info("%s", result)
    if report.warning_lines:
        heading = f"These checks failed on {target_path} but don't block it:"
        send(notify, "Order data quality warning", f"{heading}\n{report.warning_lines}")
    return report


def explode_report_outcomes(reports_df: DataFrame) -> DataFrame:
    """Explode reports into one row per check, numbered in report order."""
    return reports_df.select(
        "*", posexplode("results").alias("position", "entry")
    ).selectExpr(
        "position + 1 AS check_no",
        "entry.expectation_type",
        "entry.column_name",
        "entry.severity",
        "row_count",
        "entry.result.element_count - coalesce(entry.result.missing_count, 0) AS checked_count",
        "entry.result.unexpected_count",
        "entry.success",
        "overall_success",
    )


def validate_checks(checks: Sequence[Check]) -> Sequence[Check]:
    """Require a non-empty suite in which every check has a number and a valid severity.

    An empty suite or a mistyped severity would otherwise let every table pass.
    """
    if not checks:
        raise InvalidRules("there is no check to run")
    for check in checks:
        if check.check_no is None or check.severity not in (CRITICAL, WARNING):
            raise InvalidRules(
                f"{check} needs a number and the severity {CRITICAL} or {WARNING}"
            )
    return checks


def _to_check_result(outcome: Row) -> CheckResult:
    metrics = dict.fromkeys(CHECK_METRICS.names)
    checked_count = outcome.checked_count
    unexpected_count = outcome.unexpected_count
    if outcome.expectation_type == ROW_COUNT:
        metrics["observed_value"] = outcome.row_count
    elif checked_count is not None:
        metrics["element_count"] = outcome.row_count
        metrics["unexpected_count"] = unexpected_count
        metrics["unexpected_percent"] = (
            100 * unexpected_count / checked_count if checked_count else None
        )
        if outcome.expectation_type != NOT_NULL:
            metrics["missing_count"] = outcome.row_count - checked_count
    return CheckResult(
        outcome.expectation_type,
        outcome.column_name,
        outcome.severity,
        outcome.success,
        metrics,
    )


def _get_unique_path(fs: FileSystem, stem: str) -> str:
    """Return an unused path, suffixed if needed so that runs in the same second don't collide."""
    candidates = (
        f"{stem}.json" if suffix == 1 else f"{stem}_{suffix}.json"
        for suffix in count(1)
    )
    return next(path for path in candidates if not fs.exists(path))
