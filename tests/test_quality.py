import json
from pathlib import Path

import pytest

from orderlake.errors import InvalidRules, ProcessedDataEmpty
from orderlake.plans.quality_job import run_quality_job
from orderlake.quality import checks, rules
from orderlake.quality.checks import Check, evaluate
from orderlake.quality.report import check_and_report
from tests.samples import curated, create_dataframe, stop, stored_order, values


@pytest.mark.parametrize(
    "check, tolerated, fault",
    [
        (checks.KEY_PRESENT, 0, {"order_id": None}),
        (checks.QUANTITY_POSITIVE, 1, {"quantity": 0}),
        (checks.PRICE_PRESENT, 10, {"unit_price": float("nan")}),
        (checks.CURRENCY_WELL_FORMED, 10, {"currency_clean": "USD\n"}),
        (checks.DATE_PARSED, 10, {"order_date_parsed": None}),
    ],
)
def test_check_passes_at_threshold_and_fails_one_row_above(
    spark, check, tolerated, fault
):
    rows = [
        stored_order(f"id-{i}", region=region) | (fault if i < invalid_count else {})
        for region, invalid_count in (("at", tolerated), ("beyond", tolerated + 1))
        for i in range(100)
    ]
    results_df = evaluate(curated(spark, *rows), [check], by=["region"])
    assert values(results_df, "region", "unexpected_count", "success") == [
        ("at", tolerated, True),
        ("beyond", tolerated + 1, False),
    ]


def test_uniqueness_check_counts_all_duplicate_rows_and_ignores_nulls(spark):
    ids_df = create_dataframe(
        spark, "order_id string", [("a",), ("a",), ("A",), (None,), (None,)]
    )
    results_df = evaluate(ids_df, [checks.KEY_UNIQUE])
    assert values(results_df, "row_count", "checked_count", "unexpected_count") == [
        (5, 3, 2)
    ]


def test_empty_table_fails_only_row_count_check(spark):
    assert values(evaluate(curated(spark)), "check_no", "success") == [
        (check_no, check_no != checks.HAS_ROWS.check_no) for check_no in range(1, 8)
    ]


def test_checks_round_trip_through_rule_table(spark):
    rules_df = rules.checks_as_table(spark, checks.ORDER_CHECKS)
    assert tuple(rules.checks_from_table(rules_df)) == checks.ORDER_CHECKS
    assert rules.evaluate_rules(curated(spark), rules_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "suite", [[], [Check(1, checks.NOT_NULL, "order_id", "Critical")]]
)
def test_rejects_empty_suite_or_invalid_severity(spark, tmp_path, suite):
    with pytest.raises(InvalidRules):
        check_and_report(curated(spark), "orders", str(tmp_path), suite)


def test_large_suite_is_evaluated_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(checks, "CHECKS_PER_PASS", 3)
    suite = [
        Check(minimum, checks.BETWEEN, "quantity", min_value=minimum)
        for minimum in range(8)
    ]
    results_df = checks.evaluate(curated(spark, stored_order("a", quantity=4)), suite)
    assert values(results_df, "check_no", "success") == [
        (minimum, minimum <= 4) for minimum in range(8)
    ]


def test_job_fails_without_writing_report_when_table_has_no_files(
    spark, table, tmp_path
):
    with pytest.raises(ProcessedDataEmpty):
        run_quality_job(spark, table.path, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_each_passing_run_writes_report_without_notifying(spark, table, tmp_path):
    table.append(curated(spark, stored_order("a")))
    notifications = []
    report_dir = tmp_path / "reports"
    for _ in range(2):
        report = run_quality_job(
            spark,
            table.path,
            str(report_dir),
            notify=lambda *args: notifications.append(args),
        )
    saved_report = json.loads(Path(report.path).read_text())
    assert (saved_report["target_path"], saved_report["row_count"]) == (table.path, 1)
    assert saved_report["overall_success"] and len(saved_report["results"]) == 7
    assert len(list(report_dir.glob("quality_report_*.json"))) == 2
    assert notifications == []


def test_warnings_and_notification_errors_do_not_fail_job(spark, table, tmp_path):
    table.append(curated(spark, stored_order("a")))
    warning_suite = [Check(1, checks.NOT_NULL, "no_such_column", checks.WARNING)]
    report = run_quality_job(
        spark, table.path, str(tmp_path / "reports"), warning_suite, notify=stop
    )
    assert report.overall_success and report.warning_lines
