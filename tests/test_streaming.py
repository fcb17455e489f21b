"""Tests for streaming jobs across restarts and batch replays. Malformed lines are synthetic."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from orderlake.sources.lake import load_table
from orderlake.streaming import alerts, current_state, dedup, routing
from orderlake.streaming.queries import stream_dedup_within_horizon
from tests.samples import data_files, hours, order, write_raw_file, values


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_clean_stream_writes_no_duplicate_ids(zone, table, checkpoint):
    write_raw_file(zone, "1.jsonl", order("a"), order(None))
    dedup.clean_stream(zone.stream(), table, checkpoint)
    delete_last_commit(checkpoint)
    write_raw_file(
        zone, "2.jsonl", order("a", quantity=9, uploaded_at=hours(9000)), order(None)
    )
    write_raw_file(zone, "3.jsonl", order("late", uploaded_at=hours(-9000)))
    dedup.clean_stream(zone.stream(max_files_per_batch=1), table, checkpoint)
    assert values(table.read(), "order_id", "quantity") == [
        (None, 2),
        ("a", 2),
        ("late", 2),
    ]


def test_dedup_stream_drops_duplicates_only_within_horizon(
    spark, zone, output, checkpoint
):
    for hour in (0, 71, 72):
        write_raw_file(zone, f"{hour}.jsonl", order("a", uploaded_at=hours(hour)))
        dedup.dedup_stream(zone.stream(), output, checkpoint)
    delete_last_commit(checkpoint)
    dedup.dedup_stream(zone.stream(), output, checkpoint)
    assert values(spark.read.parquet(output), "uploaded_at") == [hours(0), hours(72)]


def test_future_timestamp_does_not_cause_dropped_records(
    spark, zone, output, checkpoint
):
    write_raw_file(
        zone, "1.jsonl", order("a"), order("ahead", uploaded_at=hours(900_000))
    )
    dedup.dedup_stream(zone.stream(), output, checkpoint)
    write_raw_file(
        zone, "2.jsonl", *map(order, "ab"), order("c", uploaded_at=hours(-9000))
    )
    dedup.dedup_stream(zone.stream(), output, checkpoint)
    assert values(spark.read.parquet(output), "order_id") == ["a", "ahead", "b", "c"]


def test_multi_batch_upsert_retains_at_most_one_backup_copy(zone, table, checkpoint):
    def get_size_bytes(pattern):
        return sum(file.stat().st_size for file in data_files(table.path, pattern))

    write_raw_file(zone, "first.jsonl", *(order(f"{i}") for i in range(100)))
    current_state.upsert_stream(zone.stream(), table.path, checkpoint)
    for i in range(20):
        write_raw_file(
            zone, f"{i}.jsonl", order(f"{i}", quantity=5, uploaded_at=hours(1))
        )
    current_state.upsert_stream(
        zone.stream(max_files_per_batch=1), table.path, checkpoint
    )

    assert values(table.read(), "quantity") == [2] * 80 + [5] * 20
    assert get_size_bytes("**/*.parquet") <= 2 * get_size_bytes("region=*/**/*.parquet")


def test_dedup_emits_every_id_without_duplicates_within_horizon(spark, odd_data):
    result_df = stream_dedup_within_horizon(spark, odd_data)
    input_rows = set(
        values(load_table(spark, odd_data, "raw_orders"), *result_df.columns)
    )
    times_by_id = defaultdict(list)
    for row in values(result_df):
        assert row in input_rows
        times_by_id[row[0]].append(row[1])
    assert set(times_by_id) == {row[0] for row in input_rows} - {None}
    gaps = [
        later - earlier
        for times in times_by_id.values()
        for earlier, later in pairwise(times)
    ]
    assert all(gap >= timedelta(hours=72) for gap in gaps)


def test_each_line_is_routed_to_one_sink_exactly_once(spark, zone, output, checkpoint):
    bad_type_line = '{"order_id": "b", "quantity": "2"}'
    write_raw_file(zone, "1.jsonl", order("a"), order("a"), " ", "oops", bad_type_line)
    routing.route_stream(zone.stream_lines(), output, checkpoint)
    delete_last_commit(checkpoint)
    write_raw_file(zone, "2.jsonl", '{"order_id": 5}')
    routing.route_stream(zone.stream_lines(), output, checkpoint)

    assert (
        values(routing.read_accepted_records(spark, output), "order_id", "quantity")
        == [("a", 2)] * 2
    )
    assert values(
        routing.dead_letters(spark, output), "route", "order_id", "line_text"
    ) == [
        ("bad_type", "b", bad_type_line),
        ("malformed", None, "oops"),
        ("no_key", None, '{"order_id": 5}'),
    ]


def test_revenue_stream_applies_refunds_and_corrections_and_ignores_stale_uploads(
    spark, zone, table, output, checkpoint
):
    def run_stream():
        current_state.revenue_stream(zone.stream(), table.path, output, checkpoint)
        return values(
            current_state.get_revenue_totals_table(spark, output).read(),
            "order_day",
            "revenue",
        )

    write_raw_file(
        zone, "1.jsonl", order("a", order_date="07-01-2026"), order("b"), order("c")
    )
    assert run_stream() == [(date(2026, 7, 1), 9.0), (date(2026, 9, 21), 18.0)]

    write_raw_file(
        zone,
        "2.jsonl",
        order("a", order_date="08-01-2026", uploaded_at=hours(1)),
        order("b", status="refunded", uploaded_at=hours(1)),
        order("c", status="pending", uploaded_at=hours(-1)),
    )
    corrected_totals = [(date(2026, 8, 1), 9.0), (date(2026, 9, 21), 9.0)]
    assert run_stream() == corrected_totals
    delete_last_commit(checkpoint)
    assert run_stream() == corrected_totals
    assert values(table.read(), "order_id", "month") == [("a", 8), ("b", 9), ("c", 9)]


def test_monitor_stream_applies_late_rows_and_is_idempotent_on_replay(
    spark, zone, output, checkpoint
):
    write_raw_file(zone, "1.jsonl", order("a"), order("b", uploaded_at=hours(500)))
    alerts.monitor_stream(zone.stream(), output, checkpoint)
    delete_last_commit(checkpoint)
    alerts.monitor_stream(zone.stream(), output, checkpoint)
    unaffected_files = data_files(output, "day=2026-10-12/*.parquet")
    write_raw_file(zone, "2.jsonl", order(None, uploaded_at=hours(0.5)))
    alerts.monitor_stream(zone.stream(), output, checkpoint)
    assert unaffected_files and unaffected_files < data_files(output, "day=*/*.parquet")
    results_df = alerts.get_hourly_results_table(spark, output).read()
    assert values(results_df, "hour_start", "row_count", "alert") == [
        (hours(0), 2, "critical"),
        (hours(500), 1, "ok"),
    ]


def test_order_is_overdue_once_event_time_passes_deadline(
    spark, zone, output, checkpoint
):
    def run_stream(hour, **statuses):
        orders = [
            order(id_, status=status, uploaded_at=hours(hour))
            for id_, status in statuses.items()
        ]
        write_raw_file(zone, f"{hour}.jsonl", *orders)
        alerts.overdue_stream(zone.stream(), output, checkpoint)
        return values(
            alerts.get_overdue_alerts_table(spark, output).read(),
            "order_id",
            "deadline",
        )

    assert (
        run_stream(
            0, silent="pending", just_in_time="pending", settled_first="completed"
        )
        == []
    )
    assert run_stream(72, just_in_time="cancelled", settled_first="pending") == []
    assert run_stream(73, other="completed") == [("silent", hours(72))]
    delete_last_commit(checkpoint)
    assert run_stream(500, silent="completed") == [("silent", hours(72))]
