"""Test that large loads and merges join or shuffle only the affected rows and copy the rest."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from orderlake.operators.joins import lookup
from orderlake.plans import merges, withdrawal
from orderlake.plans.cleaning_job import load_new_uploads
from orderlake.sources.bookmark import Bookmark
from orderlake.streaming import current_state
from tests.samples import data_files, hours, order, raw, write_raw_file, values

LARGE_ROW_COUNT = 60_000
SMALL_ROW_COUNT = LARGE_ROW_COUNT // 100


def generate_bulk_orders(spark, prefix):
    ids_df = spark.range(LARGE_ROW_COUNT, numPartitions=2).select(
        concat(lit(prefix), "id").alias("order_id")
    )
    return ids_df.crossJoin(raw(spark, order(None)).drop("order_id"))


@pytest.fixture
def watch_moves(spark, monkeypatch):
    """Return a function that records input row counts for rebalances and given modules' lookups."""
    dataframe_cls = type(spark.range(0))
    row_counts, original_hint = [], dataframe_cls.hint

    def spy_hint(df, name, *columns):
        if name == "rebalance":
            row_counts.append(df.count())
        return original_hint(df, name, *columns)

    def spy_lookup(df, *args):
        row_counts.append(df.count())
        return lookup(df, *args)

    def install_spies(*modules):
        monkeypatch.setattr(dataframe_cls, "hint", spy_hint)
        for module in modules:
            monkeypatch.setattr(module, "lookup", spy_lookup)
        return row_counts

    return install_spies


def test_upsert_stream_shuffles_only_resent_orders(
    spark, zone, table, tmp_path, watch_moves
):
    zone.write(generate_bulk_orders(spark, "old"))
    current_state.upsert_stream(zone.stream(), table.path, str(tmp_path / "checkpoint"))
    zone.write(generate_bulk_orders(spark, "new"))
    corrected_order = order("old1", order_date="08-01-2026", uploaded_at=hours(1))
    write_raw_file(
        zone,
        "again.jsonl",
        corrected_order,
        order("old2", quantity=9, uploaded_at=hours(-1)),
    )

    shuffled_row_counts = watch_moves(current_state)
    current_state.upsert_stream(zone.stream(), table.path, str(tmp_path / "checkpoint"))
    assert max(shuffled_row_counts) < SMALL_ROW_COUNT
    assert (
        table.read().count()
        == table.read().select("order_id").distinct().count()
        == 2 * LARGE_ROW_COUNT
    )
    assert values(table.read().filter("month = 8 OR quantity = 9"), "order_id") == [
        "old1"
    ]


@pytest.mark.parametrize("configured, used", [(None, "ZSTD"), ("gzip", "GZIP")])
def test_revenue_stream_compresses_state_with_configured_codec_or_zstd(
    spark, zone, table, tmp_path, configure, configured, used
):
    configure({"spark.sql.parquet.compression.codec": configured} if configured else {})
    write_raw_file(zone, "1.jsonl", order("a"), order("b"))
    totals_table = current_state.get_revenue_totals_table(
        spark, str(tmp_path / "totals")
    )
    current_state.revenue_stream(
        zone.stream(), table.path, totals_table.path, str(tmp_path / "progress")
    )
    assert values(totals_table.read(), "revenue") == [18.0]
    files = data_files(table.path) | data_files(totals_table.path)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {used}


def test_load_shuffles_only_orders_that_may_already_exist(
    spark, zone, table, watch_moves
):
    bookmark = Bookmark.of_job(spark, table.path, "load")
    write_raw_file(zone, "1.jsonl", order("new1", quantity=9), order(None, quantity=9))
    load_new_uploads(zone, table, bookmark)
    zone.write(generate_bulk_orders(spark, "new"))
    write_raw_file(zone, "2.jsonl", order(None), order("late", order_date="08-01-2026"))

    shuffled_row_counts = watch_moves(merges)
    load_new_uploads(zone, table, bookmark, audit_values={"block": 7})
    assert max(shuffled_row_counts) < SMALL_ROW_COUNT
    stored_df = table.with_schema_of_files().read()
    assert values(stored_df.groupBy("block", "month", "quantity").count()) == [
        (None, 9, 9, 2),
        (7, 8, 2, 1),
        (7, 9, 2, LARGE_ROW_COUNT - 1),
    ]


def test_write_scan_shuffles_only_small_partitions(spark, zone, watch_moves):
    small_df = raw(
        spark, order("a", region="EU"), order("b", region="EU"), order("c", region="")
    )
    shuffled_row_counts = watch_moves()
    zone.write_scan(generate_bulk_orders(spark, "new").unionByName(small_df))
    assert shuffled_row_counts == [3]
    assert values(zone.read().groupBy("region").count()) == [
        ("", 1),
        ("EU", 2),
        ("US", LARGE_ROW_COUNT),
    ]
    assert len(data_files(zone.folder, "region=EU/*/*.json")) == 1


def test_initial_load_and_withdrawal_shuffle_few_orders(
    spark, zone, table, watch_moves
):
    zone.write(generate_bulk_orders(spark, "sound"))
    bad_orders = order("sound1", quantity=9, uploaded_at=hours(-1)), order(
        "gone", quantity=9
    )
    write_raw_file(zone, "bad.jsonl", *bad_orders, date="2026-09-21")

    shuffled_row_counts = watch_moves(withdrawal)
    load_new_uploads(zone, table, Bookmark.of_job(spark, table.path, "load"))
    withdrawal.withdraw_uploads(
        spark, zone.folder, table.path, [("US", "2026-09-21")], "replaced"
    )
    assert max(shuffled_row_counts) < SMALL_ROW_COUNT
    stored_df = table.with_schema_of_files().read()
    assert values(stored_df.groupBy("quantity").count()) == [(2, LARGE_ROW_COUNT)]
    assert values(stored_df.filter("replaced"), "order_id") == ["sound1"]
