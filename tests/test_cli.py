import json
from pathlib import Path

import pytest

from orderlake.cli import main
from orderlake.commands import COMMANDS
from orderlake.session import job_session
from orderlake.sources.filesystem import FileSystem
from tests.samples import (
    Stop,
    curated,
    order,
    stop,
    stored_order,
    write_raw_file,
    values,
)


@pytest.fixture
def run(spark):
    def run_job(job: str, *flags: str, **options) -> int:
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([job, *flags, *option_args], spark)

    return run_job


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_existing_session_config_overrides_defaults(spark):
    assert job_session().conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_queries_are_listed_without_a_session(capsys):
    assert main(["queries"]) == 0
    assert "uploads_to_revenue" in capsys.readouterr().out


def test_daily_load_sql_and_audit_end_to_end(
    spark, run, zone, table, database, tmp_path, capsys
):
    write_raw_file(
        zone,
        "day1.jsonl",
        order("a", order_date="21.09.2026"),
        order("b", order_date=None),
    )
    lake_options = {"raw_folder": zone.folder, "target_path": table.path}
    notices_dir = tmp_path / "notices"
    audit_path = tmp_path / "audit"
    load_options = {
        "report_folder": tmp_path / "reports",
        "notice_folder": notices_dir,
        "database": database,
    }

    assert (
        run("daily-load", **lake_options, **load_options, date_formats="dd.MM.yyyy")
        == 0
    )
    assert run("daily-load", **lake_options, **load_options) == 1
    subjects = {
        json.loads(file.read_text())["subject"] for file in notices_dir.glob("*.json")
    }
    assert subjects == {"Order data quality warning", "daily-load failed"}

    query = "SELECT order_id, line_total FROM orders WHERE month = 9"
    assert (
        run("sql", text=query, database=database, output_folder=tmp_path / "results")
        == 0
    )
    (result_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert result_file.read_text() == "order_id,line_total\na,9.0\n"

    assert (
        run(
            "query",
            name="reconcile_raw_curated",
            **lake_options,
            output_path=audit_path,
        )
        == 0
    )
    assert values(spark.read.parquet(str(audit_path)), "verdict") == ["same", "same"]


@pytest.mark.parametrize(
    "job, output, others",
    [
        ("backfill", "target_path", []),
        ("upsert", "target_path", []),
        ("ingest", "target_path", ["quarantine_path"]),
        ("publish-valid", "target_path", ["quarantine_path", "report_folder"]),
        ("stream-clean", "target_path", ["checkpoint"]),
        ("stream-dedup", "output_path", ["checkpoint"]),
        ("stream-route", "output_path", ["checkpoint"]),
        ("stream-monitor", "output_path", ["checkpoint"]),
        ("stream-state", "orders_path", ["checkpoint"]),
    ],
)
def test_job_writes_upload_to_new_output_path(
    spark, run, zone, tmp_path, job, output, others
):
    write_raw_file(zone, "day1.jsonl", order("a"))
    path_options = {option: str(tmp_path / option) for option in (output, *others)}
    assert run(job, raw_folder=zone.folder, **path_options) == 0
    assert spark.read.parquet(path_options[output]).count() == 1


def test_withdrawal_and_upsert_preserve_undeclared_fields(
    spark, run, zone, table, tmp_path
):
    def read_coupons():
        return values(
            spark.read.parquet(table.path).selectExpr("undeclared:coupon::string")
        )

    for day, coupon in (("2026-09-22", "faulty"), ("2026-09-23", "sound")):
        write_raw_file(
            zone, "1.jsonl", json.dumps({"order_id": "a", "coupon": coupon}), date=day
        )
    lake_options = {"raw_folder": zone.folder, "target_path": table.path}
    assert (
        run(
            "ingest",
            "--carry-undeclared",
            **lake_options,
            quarantine_path=tmp_path / "side",
        )
        == 0
    )
    assert read_coupons() == [("faulty",)]
    assert run("withdraw", **lake_options, upload_folders="US/2026-09-22") == 0
    assert read_coupons() == [("sound",)]
    assert run("upsert", **lake_options) == 0
    assert read_coupons() == [("sound",)]


def test_cleaning_stream_excludes_withdrawn_uploads(run, zone, table, tmp_path):
    lake_options = {"raw_folder": zone.folder, "target_path": table.path}
    write_raw_file(zone, "streamed.jsonl", order("a"), region="EU")
    write_raw_file(zone, "sound.jsonl", order("b"))
    assert run("stream-clean", **lake_options, checkpoint=tmp_path / "first") == 0
    write_raw_file(zone, "not yet streamed.jsonl", order("c"), region="EU")
    assert run("withdraw", **lake_options, upload_folders="EU/2026-09-22") == 0

    write_raw_file(zone, "corrected.jsonl", order("a", quantity=7), region="EU")
    for checkpoint in ("first", "from the start"):
        assert (
            run("stream-clean", **lake_options, checkpoint=tmp_path / checkpoint) == 0
        )
        assert values(table.read(), "order_id", "quantity") == [("a", 7), ("b", 2)]


def test_failed_check_writes_notification_and_importable_report(
    spark, run, table, tmp_path
):
    table.append(curated(spark, stored_order(None)))
    reports_dir, notices_dir, history_path = (
        tmp_path / name for name in ("reports", "notices", "history")
    )
    assert (
        run(
            "check",
            target_path=table.path,
            report_folder=reports_dir,
            notice_folder=notices_dir,
        )
        == 1
    )
    (notice_file,) = notices_dir.glob("*.json")
    assert "not_null(order_id)" in json.loads(notice_file.read_text())["message"]
    assert (
        run("import-reports", report_folder=reports_dir, history_path=history_path) == 0
    )
    assert values(
        spark.read.parquet(str(history_path)).filter("NOT success"), "entry_no"
    ) == [1]


def test_compaction_rerun_recovers_from_interrupted_partition_swap(
    spark, run, table, monkeypatch
):
    for order_id in "ab":
        table.append(curated(spark, stored_order(order_id)))
    original_move = FileSystem.move_folder
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            FileSystem, "move_folder", lambda *args: stop(original_move(*args))
        )
        run("compact", target_path=table.path)
    assert not table.has_files()

    assert run("compact", target_path=table.path) == 0
    assert values(table.read(), "order_id") == ["a", "b"]


def test_rules_file_overrides_default_checks(spark, run, table, tmp_path):
    table.append(curated(spark, stored_order("a")))
    rule = {"rule_id": 1, "kind": "row_count", "min_value": 5, "severity": "critical"}
    (tmp_path / "rules.jsonl").write_text(json.dumps(rule))
    path_options = {"target_path": table.path, "report_folder": tmp_path / "reports"}
    assert run("check", **path_options) == 0
    assert run("check", **path_options, rules_path=tmp_path / "rules.jsonl") == 1


def test_known_errors_exit_with_status_one_and_log_error_code(run, table, caplog):
    assert run("compact", target_path=table.path) == 1
    assert run("query", name="no_such_query") == 1
    assert "PROCESSED_DATA_EMPTY" in caplog.text and "UNKNOWN_QUERY" in caplog.text
