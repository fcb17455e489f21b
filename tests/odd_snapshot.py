"""Generate a synthetic snapshot with frequent nulls, ties, duplicates and malformed text.

Values are sampled from short lists to force collisions, and one hot key covers a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.plain_sql import load_statement
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.lake import TABLES

NAN = float("nan")
HOT_ID = "00000000-0000-0000-0000-00000000abcd"
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "é",
    "😀",
    "￮",
    HOT_ID.upper(),
    HOT_ID.replace("-", ""),
    "f" * 32,
]
COLUMN_VALUE_CHOICES = {
    "customer_id": [None, "", "c1", *["C0"] * 5, "C1", "C2", "C3", "C4", "C5"],
    "product_id": [None, "P1", "P1", "P1", "P2", "P3", "p1", "P9"],
    "product_name": [None, "", "Kettle", 'a "b",\\\nc', "Tässe"],
    "quantity": [None, *[1] * 6, 2, 400],
    "unit_price": [
        None,
        "",
        " 2.5 ",
        "3",
        "3",
        "4",
        "0",
        "-1",
        "950e-2",
        "4000",
        "NaN",
        "Infinity",
    ]
    + ["12,5", "$9.5", "1,200.00", "1,200", "free"],
    "currency": [
        None,
        "",
        "  ",
        "\t",
        *["USD"] * 6,
        " eur ",
        "US$",
        "$",
        "ＵＳＤ",
        "USD\n",
    ],
    "order_date": [
        None,
        "",
        "soon",
        "2026-03-08 02:30:00",
        "2026-03-08T02:35:00",
        "02-30-2026",
    ]
    + [
        "08/03/2026 02:41",
        "09-14-2026",
        "09-21-2026",
        "2026-08-31T23:59:59",
        "1970-01-01 00:00:00",
    ]
    + [
        "2026-09-20",
        "2026-09-20T10:00:00Z",
        "20.09.2026 10:00",
        " 09-21-2026",
        "9-2-2026",
    ]
    + ["31/12/2025 23:59"],
    "store_id": [None, "S1", "S1", "S1", "S2", "S9"],
    "payment_method": [None, "", "wallet", "credit_card"],
    "status": [None, *["completed"] * 4, "Completed", "pending", "pending", "refunded"],
}
EDGE_CASE_LINES = [
    "",
    " \t",
    "not json",
    "{}",
    "null",
    "42",
    '"text"',
    '{"order_id": "cut", "quan',
]
EDGE_CASE_FIELDS = [
    {},
    {"quantity": "2"},
    {"quantity": 2.5},
    {"quantity": 2.0},
    {"quantity": 2**63},
    {"order_id": 17},
    {"unit_price": 7.25},
    {"Currency": "EUR"},
    {"note": None, "mixed": 1, "tags": ["a"]},
    {"shipping": {"order_id": "inner"}, "mixed": "one", "gift": True},
]
QUALITY_RULES = [
    ("not_null", "unit_price", None, None, None, 0.5),
    ("not_null", "no_such_column", None, None, None, None),
    ("unique", "line_total", None, None, None, 0.01),
    ("row_count", None, 1, 10, None, None),
    ("row_count", "ignored", None, None, None, None),
    ("between", "unit_price", 0, None, None, 0.9),
    ("between", "quantity", None, None, None, None),
    ("between", "status", 0, 1, None, None),
    ("regex", "status", None, None, "ed", 0.5),
    ("regex", "status", None, None, "(", None),
    ("regex", "status", None, None, None, None),
    ("regex", "quantity", None, None, "1", None),
    ("no_such_kind", "status", None, None, None, None),
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    files = _files(rng)
    raw_orders = _generate_orders(rng, files, first_id=0)
    tables = {
        "raw_files": files,
        "file_ledger": _generate_ledger(rng, files),
        "raw_orders": raw_orders,
        "raw_lines": _generate_raw_lines(rng, raw_orders),
        "curated_orders": _standardize_uploads(
            _generate_orders(rng, files, first_id=70) + raw_orders[:40]
        ),
        "quality_reports": _generate_reports(rng),
        "quality_rules": [
            (rule_id, *rule, "warning") for rule_id, rule in enumerate(QUALITY_RULES)
        ],
        "stores": [("S1", "US", "USD"), ("S2", "EU", "EUR"), ("S3", "EU", "EUR")],
        "products": [(f"P{number}", "Kettle", 3.0) for number in range(1, 6)],
    }
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def _to_arrow_table(table_name: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(TABLES[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _files(rng: random.Random) -> list[dict]:
    return [
        {
            "upload_id": upload_id,
            "file_path": f"raw/{rng.randrange(5)}.{rng.choice(['jsonl', 'json', 'jsonl.tmp'])}",
            "modified_at": datetime(2026, 9, 19, 2)
            + timedelta(days=3 * rng.randrange(8)),
            "size_bytes": rng.choice([0, 10]),
        }
        for upload_id in range(40)
    ]


def _generate_ledger(rng: random.Random, files: list[dict]) -> list[dict]:
    overrides = [{}, {}, {"size_bytes": 7}, {"file_path": "raw/gone.jsonl"}]
    processed_files = [
        file | rng.choice(overrides) for file in rng.choices(files, k=25)
    ]
    return [
        file | {"committed_at": file["modified_at"] + timedelta(days=1)}
        for file in processed_files
    ]


def _generate_orders(
    rng: random.Random, files: list[dict], first_id: int
) -> list[dict]:
    def get_upload_metadata(file: dict) -> dict:
        modified_at = file["modified_at"]
        return {
            "upload_id": file["upload_id"],
            "uploaded_at": modified_at,
            "date": f"{modified_at:%Y-%m-%d}",
        }

    rows = []
    for _ in range(360):
        candidate_ids = [
            HOT_ID,
            rng.choice(EDGE_CASE_IDS),
            f"order-{first_id + rng.randrange(90)}",
        ]
        row = {
            column: rng.choice(choices)
            for column, choices in COLUMN_VALUE_CHOICES.items()
        }
        row |= {
            "order_id": rng.choices(candidate_ids, [4, 1, 7])[0],
            "region": rng.choice(["US", "EU"]),
        }
        row |= get_upload_metadata(rng.choice(files[4:]))
        # Inject critical violations only from October onward so earlier loads pass quality checks.
        if row["date"] < "2026-10":
            row["order_id"] = row["order_id"] or ""
        elif rng.random() < 0.1:
            row["quantity"] = rng.choice([0, -3])
        rows.append(row)
    resent_rows = [
        row | get_upload_metadata(files[0]) for row in rows if row["upload_id"] == 9
    ]
    overlapping_rows = [
        row | get_upload_metadata(rng.choice(files[10:20])) for row in rows[:12]
    ]
    return rows + rows[:30] + resent_rows + overlapping_rows


def _standardize_uploads(uploads: list[dict]) -> list[dict]:
    connection = duckdb.connect()
    connection.register("raw_orders", _to_arrow_table("raw_orders", uploads))
    return (
        connection.sql(load_statement("standardized_uploads"))
        .to_arrow_table()
        .to_pylist()
    )


def _generate_raw_lines(rng: random.Random, uploads: list[dict]) -> list[tuple]:
    lines = list(EDGE_CASE_LINES)
    for row in uploads[:150]:
        payload = {
            field: row[field] for field in rng.sample(ORDER_FIELDS, rng.choice([9, 11]))
        }
        lines.append(
            json.dumps(
                payload | rng.choice(EDGE_CASE_FIELDS), ensure_ascii=rng.random() < 0.5
            )
        )
    file_partitions = [
        (1, "US", "2026-09-20"),
        (2, "US", "2026-09-20"),
        (3, "EU", "2026-10-02"),
    ]
    return [
        (file_id, line_no, region, date, line)
        for line_no, line in enumerate(lines + lines[:20], start=1)
        for file_id, region, date in [rng.choice(file_partitions)]
    ]


def _generate_reports(rng: random.Random) -> list[tuple]:
    def generate_check_result() -> dict | None:
        unexpected_percent = rng.choice([None, NAN, 0.0, 1.5, 40.0])
        check_result = {
            "expectation_type": rng.choice([None, "not_null", "not_null"]),
            "column_name": rng.choice([None, "order_id"]),
            "severity": rng.choice([None, "warning", "critical"]),
            "success": rng.choice([None, True, False, False]),
            "result": rng.choice(
                [None, *[{"unexpected_percent": unexpected_percent}] * 3]
            ),
        }
        return check_result if rng.random() < 0.9 else None

    timestamps = [
        f"202603{day:02}T{hour:02}3000Z" for day in range(1, 15) for hour in (2, 14)
    ]
    return [
        (
            timestamp,
            target,
            5,
            True,
            [generate_check_result() for _ in range(rng.randrange(6))],
        )
        for target, run_count in {"a": 24, "b": 8, "c": 1}.items()
        for timestamp in [*rng.sample(timestamps, run_count), "20260230T000000Z"]
    ]
