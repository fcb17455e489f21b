import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from orderlake.plans import maintenance, merges
from orderlake.sources.filesystem import FileSystem
from orderlake.sources.table import PartitionedTable
from tests.samples import (
    Stop,
    curated,
    data_files,
    order,
    raw,
    stop,
    stored_order,
    values,
)

JANUARY_PARTITION_GLOB = "region=*/*/month=1/*.parquet"


@pytest.fixture
def january(spark, table):
    """Write a January partition and return its files, which no job under test should modify."""
    table.append(curated(spark, stored_order("jan", 1)))
    return data_files(table.path, JANUARY_PARTITION_GLOB)


def test_append_new_orders_is_idempotent(spark, table, january):
    batch_df = curated(
        spark, stored_order("jan", 9), stored_order("JAN", 9), stored_order(None, 9)
    )
    for _ in range(2):
        merges.append_new_orders(batch_df, table)
        assert values(table.read(), "order_id", "month") == [
            (None, 9),
            ("JAN", 9),
            ("jan", 1),
        ]


def test_upsert_moves_order_to_new_partition_and_drops_empty_partitions(
    spark, table, january
):
    table.append(curated(spark, stored_order("a", 7), stored_order("a", None)))
    for _ in range(2):
        merges.upsert_latest(raw(spark, order("a", region="EU"), order(None)), table)
        assert values(table.read(), "order_id", "region") == [
            ("a", "EU"),
            ("jan", "US"),
        ]
    assert table.partitions() == {("EU", "2026", "9"), ("US", "2026", "1")}
    assert data_files(table.path, JANUARY_PARTITION_GLOB) == january


def test_upsert_preserves_unaffected_files_in_partition(spark, table):
    special_char_region = {"region": "50% é/+"}
    table.append(curated(spark, stored_order("other", **special_char_region)))
    unaffected_files = data_files(table.path)
    table.append(
        curated(
            spark, *(stored_order(order_id, **special_char_region) for order_id in "ab")
        )
    )
    merges.upsert_latest(
        raw(spark, order("a", quantity=9, **special_char_region)), table
    )
    assert values(table.read(), "order_id", "quantity") == [
        ("a", 9),
        ("b", 2),
        ("other", 2),
    ]
    assert unaffected_files < data_files(table.path)


def test_recover_completes_interrupted_upsert(spark, table, monkeypatch):
    table.append(curated(spark, stored_order("a"), stored_order("b")))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FileSystem, "move_folder", stop)
        merges.upsert_latest(raw(spark, order("a", quantity=9)), table)
    table.recover()
    assert values(table.read(), "order_id", "quantity") == [("a", 9), ("b", 2)]


def test_backfill_overwrites_only_partitions_in_batch(spark, table, january):
    table.append(curated(spark, stored_order("old", 9), stored_order("undated", None)))
    merges.backfill(
        raw(spark, order("new"), order("new-undated", order_date=None)), table
    )
    merges.backfill(raw(spark), table)
    assert values(table.read(), "order_id") == ["jan", "new", "new-undated"]
    assert data_files(table.path, JANUARY_PARTITION_GLOB) == january


def test_restarted_key_repair_archives_removed_rows_exactly_once(
    spark, table, january, tmp_path, monkeypatch
):
    later_duplicate = stored_order("jan", 5, date="2026-10-01")
    table.append(
        curated(spark, later_duplicate, *[stored_order("a")] * 3, stored_order(None))
    )
    removed_path = str(tmp_path / "removed")
    original_rewrite = PartitionedTable.rewrite

    def fail_on_main_table(target, *args, **kwargs):
        (original_rewrite if target.path == removed_path else stop)(
            target, *args, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(PartitionedTable, "rewrite", fail_on_main_table)
        maintenance.repair_keys(table, removed_path)
    maintenance.repair_keys(table, removed_path)

    assert values(table.read(), "order_id", "month") == [("a", 9), ("jan", 1)]
    removed_df = maintenance.get_removed_rows_table(table, removed_path).read()
    assert values(removed_df, "order_id", "month") == [
        (None, 9),
        ("a", 9),
        ("a", 9),
        ("jan", 5),
    ]
    assert data_files(table.path, JANUARY_PARTITION_GLOB) == january


def test_reparse_dates_moves_rows_to_month_partition_and_is_idempotent(
    spark, table, january
):
    table.append(curated(spark, stored_order("a", None, order_date="15.01.2026 10:30")))
    maintenance.reparse_dates(table)
    first_run_files = data_files(table.path)
    maintenance.reparse_dates(table)
    assert values(table.read(), "order_id", "month") == [("a", 1), ("jan", 1)]
    assert january < first_run_files == data_files(table.path)


def test_compaction_respects_row_limit_and_preserves_undeclared_columns(
    spark, table, january
):
    for load_no in range(6):
        batch_df = curated(spark, *[stored_order("same")] * 4)
        table.append(batch_df.withColumn("load_no", lit(load_no)))
    rows_before = values(table.with_schema_of_files().read())

    maintenance.compact(table, max_rows_per_file=10)

    rows_per_file = [
        pq.read_metadata(file).num_rows for file in data_files(table.path) - january
    ]
    assert 3 <= len(rows_per_file) < 6 and max(rows_per_file) <= 10
    assert values(table.with_schema_of_files().read()) == rows_before
    assert data_files(table.path, JANUARY_PARTITION_GLOB) == january


def test_maintenance_on_empty_table_is_noop(table, tmp_path):
    maintenance.repair_keys(table, str(tmp_path / "removed"))
    maintenance.reparse_dates(table)
    maintenance.compact(table)
    assert not table.has_files()
