"""Compare Spark's JSON parsing with Python's strict parser on synthetic malformed lines."""

import json

from orderlake.functions import json_lines
from orderlake.plans import quarantine
from orderlake.plans.cleaning_job import run_cleaning_job
from orderlake.sources import crawler, schema_discovery
from orderlake.sources.lake import Lake
from orderlake.streaming.routing import route_lines
from tests.samples import create_dataframe, write_raw_file, values

SAMPLE_LINE = (
    r'{"order_id": "aé", "quantity": -12, "unit_price": 1.5e2, "currency": {"code": [1]},'
    r' "note": "x\"y", "gift": true, "status": null, "product_name": "Tä"}'
)

# Maps each valid line to its expected (order_id, quantity).
VALID_LINES = {
    ' {"order_id":"a","quantity":2}\r': ("a", 2),
    '{"order_id":"b","quantity":2.9,"unit_price":10}': ("b", None),
    '{"order_id":"first","order_id":"c"}': ("c", None),
    '{"order_id":"d","x":1,"x":2,"quantity":{"y":1,"y":2}}': ("d", None),
}
MALFORMED_LINES = [
    '{"order_id":"x"} tail',
    "{'order_id':'x'}",
    '{"order_id":"x"}{"order_id":"x"}',
    '{"order_id":"x"},{"order_id":"x"}',
    '{"order_id":"x"},"status":"completed"',
    '{"order_id":"x"}]}',
    '{"order_id":"x"}],"status":[1',
    '{"order_id":"x","unit_price":NaN}',
    '{"order_id":"x","unit_price":1.}',
    '[{"order_id":"x"},{"order_id":"x"}]',
    '{"order_id":"cut","product_name":{"a"',
    "null",
]


def is_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def parse_field_values(spark, field_name, raw_values):
    lines_df = create_dataframe(
        spark,
        "sent string, line string",
        [(value, f'{{"{field_name}": {value} }}') for value in raw_values],
    )
    parsed_df = lines_df.selectExpr(
        "sent", f"{json_lines.order_record('line')} AS record"
    )
    return dict(
        values(
            parsed_df.selectExpr("sent", *json_lines.order_fields("record")),
            "sent",
            field_name,
        )
    )


def test_corrupted_line_parses_if_and_only_if_it_is_a_complete_object(spark):
    corrupted_lines = {
        line
        for pos in range(len(SAMPLE_LINE))
        for line in (
            SAMPLE_LINE[:pos],
            SAMPLE_LINE[pos:],
            SAMPLE_LINE[:pos] + SAMPLE_LINE[pos + 1 :],
            SAMPLE_LINE + SAMPLE_LINE[pos:],
        )
    } | {SAMPLE_LINE + character for character in SAMPLE_LINE}
    lines_df = create_dataframe(
        spark, "line string", [(line,) for line in corrupted_lines]
    )
    for parse in (json_lines.order_record, json_lines.json_object):
        parsed_lines = values(lines_df.filter(f"{parse('line')} IS NOT NULL"), "line")
        assert parsed_lines == sorted(filter(is_object, corrupted_lines))


def test_quantity_accepts_only_unquoted_64_bit_integers(spark):
    quantities = {str(number): number for number in (0, -3, 2**63 - 1, -(2**63))}
    quantities |= dict.fromkeys(
        [str(2**63), "2.0", "1e2", '"2"', "true", "[1]", "null"]
    )
    assert parse_field_values(spark, "quantity", quantities) == quantities


def test_string_fields_preserve_numeric_literals_verbatim(spark):
    literals = [
        "9.50",
        "950e-2",
        "1E+2",
        "-0",
        "17",
        "12345678.9",
        "0.00001",
        str(10**30),
    ]
    for field_name in ("unit_price", "order_id"):
        assert parse_field_values(spark, field_name, literals) == dict(
            zip(literals, literals)
        )


def test_all_readers_agree_on_valid_and_malformed_lines(
    spark, zone, table, database, tmp_path
):
    write_raw_file(zone, "mixed.jsonl", *VALID_LINES, "", " \t", *MALFORMED_LINES)
    expected_orders = sorted(VALID_LINES.values())
    null_rows = [(None, None)]

    crawled_df = crawler.crawl_raw_zone(zone, database).read()
    for df in (zone.read(), crawled_df):
        assert (
            values(df, "order_id", "quantity")
            == null_rows * len(MALFORMED_LINES) + expected_orders
        )
    run_cleaning_job(spark, "nightly", database, "raw", table.path)
    assert values(table.read(), "order_id", "quantity") == null_rows + expected_orders

    ingested_path = str(tmp_path / "ingested")
    quarantine_path = str(tmp_path / "quarantine")
    quarantine.ingest_lines(spark, zone.folder, ingested_path, quarantine_path)
    assert (
        values(spark.read.parquet(ingested_path), "order_id", "quantity")
        == expected_orders
    )
    assert values(
        quarantine.get_quarantined_lines_table(spark, quarantine_path).read(),
        "line_text",
    ) == sorted(MALFORMED_LINES)

    lines_df = Lake(raw_folder=zone.folder).read(spark, "raw_lines")
    assert values(
        route_lines(lines_df).filter("route = 'malformed'"), "line_text"
    ) == sorted(MALFORMED_LINES)
    field_counts = values(
        schema_discovery.profile_fields(lines_df), "field_name", "present_count"
    )
    assert field_counts == [
        ("order_id", 4),
        ("quantity", 3),
        ("unit_price", 1),
        ("x", 1),
    ]
    drift_df = schema_discovery.detect_schema_drift(lines_df).filter(
        "drift = 'undeclared'"
    )
    assert values(drift_df, "field_name", "line_share") == [("x", 0.25)]
