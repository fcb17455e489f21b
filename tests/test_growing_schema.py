"""Test schema evolution from the crawler to the published table, using synthetic records."""

import json

from orderlake.plans.gated_load import GatedLoad
from orderlake.sources import crawler, serving
from orderlake.sources.schema_discovery import MAX_UNDECLARED_COLUMNS
from tests.samples import order, write_raw_file, values


def test_new_field_is_queryable_as_soon_as_it_is_loaded(
    spark, zone, table, database, tmp_path
):
    load = GatedLoad(
        spark, table.path, str(tmp_path / "reports"), database, carry_undeclared=True
    )
    write_raw_file(zone, "1.jsonl", order("a"))
    load.run_daily(zone.folder)
    write_raw_file(
        zone, "2.jsonl", '{"order_id": "b", "coupon": 10}', date="2026-09-23"
    )
    load.run_daily(zone.folder)

    for sql_fragment in ("coupon FROM raw", "undeclared:coupon::bigint FROM orders"):
        result_df = serving.run_sql(spark, f"SELECT order_id, {sql_fragment}", database)
        assert values(result_df) == [("a", None), ("b", 10)]


def test_crawler_reads_only_new_files_and_discards_replaced_file_schemas(
    zone, database, monkeypatch
):
    scanned_lines = []
    original_kind_counts = crawler.schema_discovery.kind_counts

    def spy_kind_counts(lines, file):
        scanned_lines.append(values(lines, "line_text"))
        return original_kind_counts(lines, file)

    def crawl():
        return values(crawler.crawl_raw_zone(zone, database).read(), "points")

    monkeypatch.setattr(crawler.schema_discovery, "kind_counts", spy_kind_counts)
    int_line = '{"points": 1}'
    string_line = '{"points": "many"}'
    replacement_line = '{"points": 22}'
    write_raw_file(zone, "1.jsonl", int_line)
    assert crawl() == [1]
    write_raw_file(zone, "2.jsonl", string_line, region="a [b] %7Bc%7D")
    assert crawl() == ["1", "many"]
    write_raw_file(zone, "2.jsonl", replacement_line, region="a [b] %7Bc%7D")
    assert crawl() == crawl() == [1, 22]
    assert scanned_lines == [[int_line], [string_line], [replacement_line]]


def test_second_catalog_registers_previously_crawled_partitions(zone, database):
    for day in ("2026-09-22", "2026-09-23"):
        write_raw_file(zone, "1.jsonl", order(day), date=day)
        first_table, second_table = (
            crawler.crawl_raw_zone(zone, name) for name in (database, f"{database}2")
        )
    assert values(second_table.read(), "date") == values(first_table.read(), "order_id")


def test_undeclared_fields_beyond_column_limit_are_preserved(spark, zone, database):
    fields = {f"f{i}": i for i in range(10_001)} | {"": 1, "a`'b": 2, "Status": 3}
    write_raw_file(zone, "wide.jsonl", json.dumps(fields), '{"f9999": 0}')
    raw_df = crawler.crawl_raw_zone(zone, database).read()

    assert (
        sum(name.startswith("f") for name in raw_df.columns) == MAX_UNDECLARED_COLUMNS
    )
    (undeclared_json,) = (
        raw_df.filter("f9999 = 9999").selectExpr("to_json(undeclared)").first()
    )
    assert json.loads(undeclared_json) == fields
