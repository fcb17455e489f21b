from itertools import count
from pathlib import Path

import pytest

from orderlake.errors import ProcessedDataEmpty
from orderlake.sources.filesystem import FileSystem
from orderlake.sources.scratch import Scratch, get_scratch_root
from orderlake.sources.table import PartitionedTable, read_months
from tests.samples import Stop, curated, data_files, stored_order, values


def test_append_and_rewrite_preserve_special_partition_values(spark, table):
    regions = ["007", "a/b=c", "50% é", "x y+z"]
    df = curated(
        spark, *(stored_order("old", None, region=region) for region in regions)
    )
    table.append(df)
    assert values(table.read()) == values(df)

    table.rewrite(table.read().replace("old", "new"), table.partitions_of(df))
    assert values(table.read()) == values(df.replace("old", "new"))


def test_rewrite_overwrites_clears_and_appends_to_partitions(spark, table):
    table.append(
        curated(spark, *(stored_order(f"old-{month}", month) for month in (1, 2, 3, 4)))
    )
    unaffected_files = data_files(table.path, "region=*/*/month=[34]/*.parquet")
    new_df = curated(spark, stored_order("new-1", 1), stored_order("new-3", 3))

    table.rewrite(new_df, replacing={("US", "2026", "1"), ("US", "2026", "2")})

    assert values(table.read(), "order_id") == ["new-1", "new-3", "old-3", "old-4"]
    assert unaffected_files < data_files(table.path)
    (retired_dir,) = Path(table.path, "_retired").iterdir()
    assert values(PartitionedTable(spark, str(retired_dir)).read(), "order_id") == [
        "old-1",
        "old-2",
    ]
    assert not data_files(table.path, "_staging/*")


def test_rewrite_matches_zero_padded_partition_directories(spark, table):
    table.append(curated(spark, stored_order("old")))
    year_dir = Path(table.path, "region=US", "year=2026")
    (year_dir / "month=9").rename(year_dir / "month=09")
    table.rewrite(
        curated(spark, stored_order("new")), table.partitions_of(table.read())
    )
    assert values(table.read(), "order_id") == ["new"]


def test_rewrite_is_atomic_after_recovery_from_failure_at_any_step(
    spark, tmp_path, monkeypatch
):
    old_df = curated(
        spark, *(stored_order(f"old-{month}", month) for month in (1, 2, 3))
    )
    new_df = curated(spark, stored_order("new-1", 1), stored_order("new-3", 3))
    original_rename, outcomes = FileSystem.rename, []
    for failure_step in count():
        table = PartitionedTable(spark, str(tmp_path / f"stop-{failure_step}"))
        table.append(old_df)
        step_counter = count()

        def rename_or_fail(*args):
            if next(step_counter) == failure_step:
                raise Stop
            original_rename(*args)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "rename", rename_or_fail)
            try:
                table.rewrite(
                    new_df, replacing={("US", "2026", "1"), ("US", "2026", "2")}
                )
            except Stop:
                pass
            else:
                break
        PartitionedTable(spark, table.path).recover()
        outcomes.append(values(table.read(), "order_id"))

    assert outcomes[0] == ["old-1", "old-2", "old-3"]
    # Ten failure points: four data moves, five journal updates and the journal finalization.
    assert outcomes[1:] == [["new-1", "new-3", "old-3"]] * 10


def test_staged_rows_are_invisible_and_discarded_unless_published(spark, table):
    table.append(curated(spark, stored_order("old")))
    with table.change() as change:
        change.staged.append(curated(spark, stored_order("new")))
        assert values(change.staged.read(), "order_id") == ["new"]
        assert values(table.read(), "order_id") == ["old"]
    assert data_files(table.path, "**/*.parquet") == data_files(table.path)


def test_append_does_not_commit_orphaned_task_output(spark, table):
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202609220000_0001_m_000000"
    PartitionedTable(spark, orphaned_task_dir).append(
        curated(spark, stored_order("leftover"))
    )
    table.append(curated(spark, stored_order("a")))
    assert values(table.read(), "order_id") == ["a"]


def test_pruned_partitions_are_not_read(spark, table):
    table.append(curated(spark, *map(stored_order, "abc", (1, 2, None))))
    for file in data_files(table.path) - data_files(
        table.path, "*/*/month=2/*.parquet"
    ):
        file.write_text("made-up damage, which no reader would get past")

    assert values(read_months(table, ["US"], (2026, 2), (2027, 1)), "order_id") == ["b"]
    assert values(read_months(table, ["EU"], (2026, 1), (2026, 12)), "order_id") == []
    assert values(table.read_partitions({("US", "2026", "2")}), "order_id") == ["b"]


def test_table_without_data_files_is_empty(spark, table):
    assert table.read().isEmpty()
    table.append(curated(spark))
    with pytest.raises(ProcessedDataEmpty, match="PROCESSED_DATA_EMPTY"):
        read_months(table, ["US"], (2026, 1), (2026, 12))


def test_cannot_remove_directory_created_by_another_run(spark, tmp_path):
    previous_run_dir = FileSystem(spark, str(tmp_path)).make_own_folder(
        str(tmp_path), "earlier"
    )
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_own_folder(previous_run_dir)
    assert Path(previous_run_dir).is_dir()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)
