"""Tests for reading and importing report archives. Valid and corrupt reports are synthetic."""

import json
from datetime import datetime

import pytest

from orderlake.plans import report_history
from orderlake.plans.report_history import get_check_history_table, import_reports
from tests.samples import values


def report(day, percent, column_key="column", **overrides):
    result = {
        "unexpected_percent": percent,
        "partial_unexpected_list": [{"a": 1}, {"b": "}\n{"}],
    }
    entry = {"expectation_type": "not_null", column_key: "unit_price", "result": result}
    timestamp = f"202609{day:02}T020000Z"
    return {
        "timestamp_utc": timestamp,
        "target_path": "orders",
        "results": [entry],
    } | overrides


@pytest.fixture
def archive(tmp_path):
    report_dir = tmp_path / "reports"
    report_dir.mkdir()
    (report_dir / "indented.json").write_text(json.dumps(report(1, 2.0), indent=2))
    (report_dir / "one line.json").write_text(
        json.dumps(report(3, 5, "column_name")) + "\n"
    )
    return report_dir


def test_each_report_is_imported_once(spark, archive, tmp_path):
    history = get_check_history_table(spark, str(tmp_path / "history"))
    import_reports(spark, str(archive), history.path)
    (archive / "copy.json").write_text(json.dumps(report(1, 2.0)))
    (archive / "empty.json").write_text(json.dumps(report(31, 0, results=[])))
    for _ in range(2):
        import_reports(spark, str(archive), history.path)
    assert values(history.read(), "checked_at", "entry_no", "unexpected_percent") == [
        (None, 0, None),
        (datetime(2026, 9, 1, 2), 1, 2.0),
        (datetime(2026, 9, 3, 2), 1, 5.0),
    ]


def test_corrupt_report_aborts_import_without_writing(spark, archive, tmp_path):
    history = get_check_history_table(spark, str(tmp_path / "history"))
    (archive / "damaged.json").write_text("{")
    with pytest.raises(Exception, match="UNREADABLE_REPORT: .*damaged.json"):
        import_reports(spark, str(archive), history.path)
    assert not history.has_files()
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_small_reports_are_packed_into_few_partitions(
    spark, archive, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "16m"})
    for i in range(200):
        (archive / f"{i}.json").write_text(json.dumps(report(1, 0, target_path=f"{i}")))
    partition_counts = []
    original_parse = report_history.parse_reports

    def parse_spy(raw_reports_df):
        partition_counts.append(raw_reports_df.rdd.getNumPartitions())
        return original_parse(raw_reports_df)

    monkeypatch.setattr(report_history, "parse_reports", parse_spy)
    history = get_check_history_table(spark, str(tmp_path / "history"))
    import_reports(spark, str(archive), history.path)
    assert history.read().count() == 202
    assert 0 < sum(partition_counts) <= 8
