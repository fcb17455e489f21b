"""Tests for the raw zone, bookmarks, catalog and SQL serving. Malformed lines are synthetic."""

import os
from datetime import datetime

import pytest

from orderlake.errors import CatalogConflict, RawDataEmpty, TableNotLocated
from orderlake.schemas import RAW_COLUMNS
from orderlake.sources import catalog, crawler, queries, serving
from orderlake.sources.bookmark import Bookmark
from orderlake.sources.file_versions import filter_by_versions
from orderlake.sources.lake import TABLES, Lake, load_table
from orderlake.sources.raw_zone import RawZone, select_upload_columns
from tests.samples import (
    curated,
    create_dataframe,
    order,
    raw,
    stored_order,
    write_raw_file,
    values,
)


def test_scan_tolerates_malformed_lines_and_skips_temp_files(zone):
    write_raw_file(
        zone, "a.jsonl", '{"order_id": "a", "quantity": "2", "unit_price": 9.50}', "  "
    )
    write_raw_file(
        zone, "b.json", '{"extra": [1], "quantity": 3, "order_id": "b"}', region="007"
    )
    write_raw_file(
        zone,
        "c.jsonl",
        '{"order_id": "cut", "quanti',
        '{"order_id": "cut", "unit_price": {"a"',
    )
    write_raw_file(zone, "d.jsonl.tmp", order("unfinished"))
    assert values(zone.read(), "order_id", "quantity", "unit_price", "region") == [
        (None, None, None, "US"),
        (None, None, None, "US"),
        ("a", None, "9.50", "US"),
        ("b", 3, None, "007"),
    ]


def test_missing_upload_time_defaults_to_file_modification_time(zone):
    os.utime(write_raw_file(zone, "a.jsonl", '{"order_id": "a"}'), (86_400, 86_400))
    assert values(select_upload_columns(zone.read()), "uploaded_at") == [
        datetime(1970, 1, 2)
    ]


def test_empty_partition_values_round_trip(spark, zone):
    zone.write(raw(spark, order("a", region=""), order("b", date="")))
    assert values(zone.read(), "region", "date") == [("", "2026-09-22"), ("US", "")]


def test_fractional_quantity_in_user_table_becomes_null(spark, tmp_path):
    create_dataframe(spark, "quantity double", [(2.0,), (2.9,)]).write.parquet(
        str(tmp_path / "own")
    )
    assert values(
        select_upload_columns(spark.read.parquet(str(tmp_path / "own"))), "quantity"
    ) == [None, 2]


def test_curated_crawl_merges_file_schemas(spark, table, database):
    table.append(curated(spark, stored_order("early")).drop("line_total"))
    table.append(curated(spark, stored_order("late")).selectExpr("*", "7 AS points"))
    catalog_df = catalog.crawl_curated_folder(table, database).read()
    actual = values(catalog_df, "order_id", "line_total", "points")
    assert actual == [("early", None, None), ("late", 9.0, 7)]


@pytest.mark.parametrize("max_listed", [0, 1, 10])
def test_bookmark_detects_new_backdated_and_rewritten_files(
    spark, zone, tmp_path, max_listed
):
    bookmark = Bookmark(spark, str(tmp_path / "ledger"))
    write_raw_file(zone, "done.jsonl", order("done"))
    write_raw_file(zone, "two words.jsonl", order("first"))
    bookmark.commit(zone.list_files())
    assert bookmark.pending(zone.list_files()).isEmpty()

    write_raw_file(zone, "two words.jsonl", order("rewritten"))
    os.utime(write_raw_file(zone, "late.jsonl", order("backdated")), (1000, 1000))
    pending_files_df = bookmark.explain_pending(zone.list_files())
    assert values(pending_files_df, "reason") == ["changed", "new"]
    records_df = select_upload_columns(
        filter_by_versions(zone.read(), pending_files_df, max_listed)
    )
    assert values(records_df, "order_id") == ["backdated", "rewritten"]


def test_missing_raw_directory_raises_and_is_not_created(spark, tmp_path, database):
    with pytest.raises(RawDataEmpty, match="does not exist"):
        crawler.catalog_raw_folders(RawZone(spark, str(tmp_path / "typo")), database)
    assert not (tmp_path / "typo").exists()


def test_recrawl_adds_new_partitions_and_columns(spark, zone, database):
    write_raw_file(
        zone, "a.jsonl", '{"order_id": "a", "currency": "USD"}', '{"Currency": "EUR"}'
    )
    assert values(crawler.crawl_raw_zone(zone, database).read(), "currency") == [
        None,
        "USD",
    ]

    write_raw_file(
        zone, "b.jsonl", '{"order_id": "b", "ship": {"to": "Oslo"}}', date="2026-09-23"
    )
    for _ in range(2):
        crawler.crawl_raw_zone(zone, database)
    result_df = serving.run_sql(
        spark, "SELECT order_id, date, ship:to::string FROM raw", database
    )
    assert values(result_df) == [
        (None, "2026-09-22", None),
        ("a", "2026-09-22", None),
        ("b", "2026-09-23", "Oslo"),
    ]


def test_crawl_does_not_overwrite_conflicting_table(spark, table, database):
    catalog.create_database(spark, database)
    spark.range(1).write.saveAsTable(f"{database}.orders")
    table.append(curated(spark, stored_order("a")))
    with pytest.raises(CatalogConflict):
        catalog.crawl_curated_folder(table, database)
    assert values(spark.table(f"{database}.orders")) == [(0,)]


def test_run_sql_binds_parameters_and_restores_current_database(spark, table, database):
    table.append(curated(spark, stored_order("a", 1), stored_order("b", 2)))
    catalog.crawl_curated_folder(table, database)
    sql = "SELECT order_id FROM orders WHERE month = :month"
    assert values(serving.run_sql(spark, sql, database, {"month": 2})) == [("b",)]
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("columns", [["text"], ["text", "number"]])
def test_csv_export_preserves_nulls_empty_strings_and_special_characters(
    spark, tmp_path, columns
):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#hash",
        "text",
    ]
    df = create_dataframe(
        spark, "text string, number double", [(text, 0.1 + 0.2) for text in texts]
    )
    csv_export = serving.save_csv(df.select(*columns), str(tmp_path))
    assert values(csv_export.read()) == values(df.select(*columns))


def test_previews_return_ten_complete_source_rows(spark, odd_data):
    raw_df = load_table(spark, odd_data, "raw_orders").select(*RAW_COLUMNS)
    curated_df = load_table(spark, odd_data, "curated_orders")
    for preview, source_df in (
        (queries.preview_raw, raw_df),
        (queries.preview_curated, curated_df),
    ):
        preview_df = preview(spark, odd_data)
        assert preview_df.count() == 10
        assert preview_df.exceptAll(source_df).count() == 0


def test_lake_reads_live_directories_with_snapshot_schemas(spark, zone):
    write_raw_file(zone, "a.jsonl", order("a"), order("b"))
    lake = Lake(raw_folder=zone.folder)
    tables = {
        name: lake.read(spark, name)
        for name in ("raw_orders", "raw_lines", "raw_files")
    }
    for name, df in tables.items():
        assert df.schema.simpleString() == TABLES[name].simpleString()
    upload_ids = values(tables["raw_files"], "upload_id")
    assert values(tables["raw_orders"], "upload_id") == upload_ids * 2
    assert values(tables["raw_lines"], "file_id") == upload_ids * 2
    with pytest.raises(TableNotLocated, match="stores"):
        lake.read(spark, "stores")
