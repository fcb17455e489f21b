"""Test bookmarks, quality gates and quarantine across load runs. Malformed lines are synthetic."""

import os
from dataclasses import replace

import pytest

from orderlake.errors import LoadFailed, RawDataEmpty
from orderlake.plans import maintenance, merges, quarantine
from orderlake.plans.batch import DedupCounts
from orderlake.plans.cleaning_job import load_new_uploads, run_cleaning_job
from orderlake.plans.gated_load import GatedLoad
from orderlake.plans.withdrawal import withdraw_uploads
from orderlake.quality import checks
from orderlake.quality.checks import UNIQUE, Check
from orderlake.quality.report import check_and_report
from orderlake.sources import catalog, crawler
from orderlake.sources.bookmark import Bookmark
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.table import Change
from tests.samples import (
    Stop,
    curated,
    data_files,
    hours,
    order,
    raw,
    stop,
    stored_order,
    write_raw_file,
    values,
)


@pytest.fixture
def notices():
    return []


@pytest.fixture
def load(spark, table, tmp_path, database, notices):
    reports_dir = str(tmp_path / "reports")
    return GatedLoad(
        spark,
        table.path,
        reports_dir,
        database,
        notify=lambda subject, _: notices.append(subject),
    )


def test_cleaning_job_loads_only_new_files_and_preserves_existing_data(
    spark, zone, table, database
):
    def run_job():
        return run_cleaning_job(spark, "nightly", database, "raw", table.path)

    write_raw_file(zone, "day1.jsonl", order("a"), order("a"), order("b"))
    crawler.catalog_raw_folders(zone, database)
    assert run_job() == DedupCounts(rows_before=3, rows_after=2)
    initial_files = data_files(table.path)

    write_raw_file(
        zone,
        "day2.jsonl",
        order("b", order_date="08-01-2026"),
        order("c"),
        date="2026-09-23",
    )
    assert run_job() == DedupCounts(rows_before=2, rows_after=2)
    assert values(table.read(), "order_id", "month") == [("a", 9), ("b", 9), ("c", 9)]
    assert initial_files < data_files(table.path)

    with pytest.raises(RawDataEmpty, match=f"{database}.raw"):
        run_job()


def test_failure_before_bookmark_commit_causes_no_data_loss_or_duplicates(
    spark, zone, table, database, monkeypatch
):
    write_raw_file(zone, "day1.jsonl", order("a"), order(None), order(None))
    crawler.catalog_raw_folders(zone, database)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Bookmark, "commit", stop)
        run_cleaning_job(spark, "nightly", database, "raw", table.path)

    assert run_cleaning_job(spark, "nightly", database, "raw", table.path).removed == 1
    assert values(table.read(), "order_id") == [None, "a"]


def test_rejected_batch_is_not_published_until_corrected(spark, zone, load, notices):
    write_raw_file(zone, "day1.jsonl", order("a"))
    assert load.run_daily(zone.folder).accepted
    published_files = data_files(load.target_path, "**/*.parquet")

    write_raw_file(zone, "good.jsonl", order("b", unit_price=None))
    write_raw_file(zone, "bad.jsonl", order("c", quantity=-10))
    with pytest.raises(LoadFailed) as exc_info:
        load.run_daily(zone.folder)
    assert (exc_info.value.step, exc_info.value.error) == (
        "check",
        "CRITICAL_CHECKS_FAILED",
    )
    assert "between(quantity)" in exc_info.value.cause
    assert notices == ["Order data quality warning", "daily-load failed"]
    assert data_files(load.target_path, "**/*.parquet") == published_files

    write_raw_file(zone, "bad.jsonl", order("c"))
    assert load.run_daily(zone.folder).staged_rows == 2
    assert values(spark.table(f"{load.database}.orders"), "order_id") == ["a", "b", "c"]


def test_daily_load_without_uploads_fails_and_notifies(zone, load, notices):
    with pytest.raises(LoadFailed) as exc_info:
        load.run_daily(zone.folder)
    assert (exc_info.value.step, exc_info.value.error) == ("clean", "RAW_DATA_EMPTY")
    assert notices == ["daily-load failed"]


def test_load_rerun_recovers_from_publish_failure(spark, zone, load, monkeypatch):
    write_raw_file(zone, "day1.jsonl", order("a"))
    with monkeypatch.context() as patch, pytest.raises(
        LoadFailed, match="'publish'.*Stop"
    ):
        original_publish = Change.publish
        patch.setattr(Change, "publish", lambda change: stop(original_publish(change)))
        load.attempt(zone)

    assert load.run_daily(zone.folder).staged_rows == 0
    assert values(spark.table(f"{load.database}.orders"), "order_id") == ["a"]


def test_invalid_lines_are_quarantined_verbatim_exactly_once(
    spark, zone, table, tmp_path, monkeypatch
):
    malformed_lines = [
        '{"order_id": "x"',
        '{"order_id": "x"} tail',
        '[{"order_id": "x"}]',
        "7",
        "7",
    ]
    missing_key_lines = ['{"order_id": null}', '{"Order_ID": "x"}', "{}"]
    write_raw_file(
        zone, "day1.jsonl", order("a"), "", *malformed_lines, *missing_key_lines
    )
    ingest_args = (spark, zone.folder, table.path, str(tmp_path / "quarantine"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Bookmark, "commit", stop)
        quarantine.ingest_lines(*ingest_args)
    quarantine.ingest_lines(*ingest_args)

    assert values(table.read(), "order_id") == ["a"]
    quarantined_df = quarantine.get_quarantined_lines_table(
        spark, ingest_args[-1]
    ).read()
    assert values(quarantined_df.filter("reason = 'malformed'"), "line_text") == sorted(
        malformed_lines
    )
    assert values(quarantined_df.filter("reason = 'no_key'"), "line_text") == sorted(
        missing_key_lines
    )
    with pytest.raises(RawDataEmpty):
        quarantine.ingest_lines(*ingest_args)


def test_valid_duplicate_is_published_when_first_upload_is_quarantined(
    spark, table, tmp_path
):
    raw_df = raw(spark, order("a", quantity=0), order("a", quantity=3), order(None))
    quarantine_path = str(tmp_path / "quarantine")
    report = quarantine.publish_valid_rows(
        raw_df, table, quarantine_path, str(tmp_path / "reports")
    )
    assert report.overall_success
    assert values(table.read(), "order_id", "quantity") == [("a", 3)]
    assert values(
        quarantine.get_quarantined_rows_table(spark, quarantine_path).read(),
        "order_id",
        "reason",
    ) == [
        (None, "null_key"),
        ("a", "bad_quantity"),
    ]


def test_releasing_rejected_batch_unblocks_daily_load(
    spark, zone, table, load, tmp_path
):
    write_raw_file(zone, "day1.jsonl", order("a"), order("b", quantity=0))
    assert not load.attempt(zone).accepted

    quarantine_path = str(tmp_path / "quarantine")
    quarantine.release_rejected_uploads(
        spark, zone.folder, table.path, quarantine_path, load.report_folder
    )
    write_raw_file(zone, "day2.jsonl", order("c"))

    assert load.attempt(zone).accepted
    assert values(table.read(), "order_id") == ["a", "c"]
    assert values(
        quarantine.get_quarantined_rows_table(spark, quarantine_path).read(), "order_id"
    ) == ["b"]


def test_restarted_load_sets_audit_values_only_on_new_orders(spark, zone, table):
    bookmark = Bookmark.of_job(spark, table.path, "nightly")
    write_raw_file(zone, "day1.jsonl", order("a"))
    load_new_uploads(
        zone, table, Bookmark.of_job(spark, table.path, "lost"), audit_values={"n": 1}
    )
    write_raw_file(zone, "day2.jsonl", order("a"), order("b"))
    load_new_uploads(zone, table, bookmark, audit_values={"n": 2})
    assert values(table.with_schema_of_files().read(), "order_id", "n") == [
        ("a", 1),
        ("b", 2),
    ]


def test_full_uniqueness_check_runs_only_after_external_changes_to_stored_ids(
    spark, zone, table, load, tmp_path, monkeypatch
):
    full_check_calls = []
    original_tally_repeats = checks._tally_repeats

    def load_triggers_full_check(order_id):
        write_raw_file(zone, f"{order_id}.jsonl", order(order_id), order("old"))
        full_check_calls.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                checks,
                "_tally_repeats",
                lambda *args: full_check_calls.append(args)
                or original_tally_repeats(*args),
            )
            report = load.attempt(zone).report
        assert (
            report.results
            == check_and_report(table.read(), "", str(tmp_path / "own")).results
        )
        return bool(full_check_calls)

    table.append(curated(spark, stored_order("old", unit_price=None)))
    assert load_triggers_full_check("a")
    merges.upsert_latest(raw(spark, order("a", order_date="01-01-2026")), table)
    assert not load_triggers_full_check("b")
    merges.backfill(
        raw(spark, *(order(id_, order_date="01-02-2026") for id_ in "bz")), table
    )
    maintenance.repair_keys(table, str(tmp_path / "removed"))
    assert load_triggers_full_check("c")


def test_replaced_file_with_same_size_and_mtime_fails_next_uniqueness_check(
    zone, table, load
):
    write_raw_file(zone, "day1.jsonl", order("a"))
    write_raw_file(zone, "day1.jsonl", order("b"), region="EU")
    assert load.attempt(zone).accepted

    target_file, source_file = sorted(data_files(table.path))
    original_stat = target_file.stat()
    target_file.write_bytes(source_file.read_bytes())
    target_file.with_name(f".{target_file.name}.crc").unlink()
    os.utime(target_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert target_file.stat().st_size == original_stat.st_size

    write_raw_file(zone, "day2.jsonl", order("c"))
    assert load.attempt(zone).report.critical_names == "unique(order_id)"


def test_incremental_load_lists_raw_zone_once_and_skips_table_repair(
    spark, zone, load, monkeypatch
):
    write_raw_file(zone, "day1.jsonl", order("a"))
    load.run_daily(zone.folder)
    list_calls = []
    original_list_files = RawZone.list_files
    monkeypatch.setattr(
        RawZone,
        "list_files",
        lambda self: list_calls.append(self) or original_list_files(self),
    )
    monkeypatch.setattr(catalog.CatalogTable, "refresh", stop)

    write_raw_file(zone, "day2.jsonl", order("b"))
    write_raw_file(zone, "day2.jsonl", order("c", order_date=None), region="E U%2F1")
    load.run_daily(zone.folder)
    assert len(list_calls) == 1
    for table_name in ("raw", "orders"):
        table_df = spark.table(f"{load.database}.{table_name}")
        assert values(table_df, "order_id", "region") == [
            ("a", "US"),
            ("b", "US"),
            ("c", "E U/1"),
        ]
    assert values(table_df.filter("year IS NULL"), "order_id") == ["c"]


def test_withdrawal_falls_back_to_other_uploads_and_prevents_reload(
    spark, zone, table, load
):
    write_raw_file(
        zone, "bad.jsonl", order("a", order_date="01-01-2026"), order("b"), region="EU"
    )
    write_raw_file(zone, "sound.jsonl", order("a", uploaded_at=hours(1)), order("c"))
    load.attempt(zone)
    unaffected_files = data_files(table.path, "region=US/**/*.parquet")
    write_raw_file(zone, "never loaded.jsonl", order("d"), region="EU")

    for _ in range(2):
        withdraw_uploads(spark, zone.folder, table.path, [("EU", "2026-09-22")])
        assert values(table.read(), "order_id", "month") == [("a", 9), ("c", 9)]
    assert unaffected_files < data_files(table.path)

    write_raw_file(zone, "bad.jsonl", order("b", quantity=7), region="EU")
    replace(load, job_name="another job").attempt(zone)
    assert values(table.read(), "order_id", "quantity") == [
        ("a", 2),
        ("b", 7),
        ("c", 2),
    ]


def test_non_key_uniqueness_is_checked_across_history_and_batch(
    spark, zone, table, load
):
    table.append(curated(spark, stored_order("old")))
    write_raw_file(zone, "day1.jsonl", order("a"))
    unique_customer_load = replace(load, checks=[Check(1, UNIQUE, "customer_id")])
    assert not unique_customer_load.attempt(zone).accepted
