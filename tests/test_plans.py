"""Tests for physical plan properties that affect job scalability."""

import os
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from orderlake.operators.cleaning import clean
from orderlake.plans import merges
from orderlake.quality.checks import evaluate
from orderlake.registry import queries
from orderlake.sketches import membership
from orderlake.sources.bookmark import Bookmark
from orderlake.sources.file_versions import filter_by_versions
from orderlake.sources.lake import load_table
from orderlake.sources.raw_zone import select_upload_columns
from orderlake.sources.scratch import materialize
from orderlake.streaming.routing import route_lines
from tests.samples import (
    curated,
    create_dataframe,
    order,
    stored_order,
    write_raw_file,
    values,
)


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize("name", queries("analytics"))
def test_analytics_plans_have_no_broadcasts_cross_joins_or_python_udfs(
    spark, odd_data, name
):
    plan = get_query_plan(queries("analytics")[name](spark, odd_data))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


@pytest.mark.parametrize(
    "name",
    ["clean_orders", "order_status_history", "reconcile_raw_curated"],
)
def test_per_order_queries_use_single_shuffle(spark, odd_data, name):
    assert get_query_plan(queries()[name](spark, odd_data)).count("Exchange") == 1


def test_partial_deduplication_runs_before_shuffle(spark, odd_data):
    plan = get_query_plan(clean(load_table(spark, odd_data, "raw_orders")))
    steps = re.findall(r"Exchange hashpartitioning|Final$|Partial$", plan, re.M)
    assert steps == ["Final", "Exchange hashpartitioning", "Partial"]


def test_append_computes_batch_once_without_shuffling_target(
    spark, zone, table, monkeypatch
):
    table.append(curated(spark, stored_order("a")))
    write_raw_file(zone, "day2.jsonl", order("a"), order("b"))
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    merges.append_new_orders(
        clean(select_upload_columns(zone.read())).select(*table.schema.names), table
    )
    (target_plan,) = (plan for plan in plans if table.path in plan)
    plan_above_scan, _, _ = target_plan.partition(table.path)
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert "".join(plans).count("from_json(") == 1


@pytest.mark.parametrize("max_blocks, most_let_through", [(1000, 410), (1, 1001)])
def test_bounded_prefilter_has_no_false_negatives(
    spark, monkeypatch, max_blocks, most_let_through
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_BLOCKS", max_blocks)
    stored_df = create_dataframe(
        spark, "order_id string", [(None,), *((f"{n}",) for n in range(1000))]
    )
    batch_df = create_dataframe(
        spark, "order_id string", [(f"{n}",) for n in range(600, 1600)]
    )
    candidate_ids = values(
        membership.prefilter_by_batch_ids(stored_df, batch_df), "order_id"
    )
    assert {None, *map(str, range(600, 1000))} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_let_through


def test_default_checks_use_two_column_pruned_scans(spark, odd_data):
    plan = get_query_plan(evaluate(load_table(spark, odd_data, "curated_orders")))
    columns_per_scan = [
        schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert columns_per_scan == [5, 1]


def test_route_lines_parses_json_once(spark, odd_data):
    assert (
        get_query_plan(route_lines(load_table(spark, odd_data, "raw_lines"))).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize("max_listed", [1, 10])
def test_committed_files_are_not_reopened(spark, zone, tmp_path, max_listed):
    bookmark = Bookmark(spark, str(tmp_path / "ledger"))
    committed_file = write_raw_file(zone, "old.jsonl", order("old"), date="2026-09-01")
    bookmark.commit(zone.list_files())
    write_raw_file(zone, "new.jsonl", order("new"))
    os.utime(write_raw_file(zone, "backdated.jsonl", order("backdated")), (1000, 1000))
    pending_files_df = materialize(bookmark.pending(zone.list_files()))
    pending_records_df = filter_by_versions(zone.read(), pending_files_df, max_listed)
    committed_file.unlink()
    assert values(pending_records_df, "order_id") == ["backdated", "new"]
