"""Check every audit and analytics query against hand-computed results on small synthetic inputs."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.registry import queries
from orderlake.sources.lake import TABLES
from tests.samples import START, hours, order, stored_order, values

QUERIES = queries("audits", "analytics")
UUID = "00000000-0000-0000-0000-00000000abcd"
MASTER_DATA = {
    "stores": [
        {"store_id": "S1", "region": "US", "currency": "USD"},
        {"store_id": "S2", "region": "EU", "currency": "EUR"},
    ],
    "products": [{"product_id": "P1", "product_name": "Kettle", "list_price": 4.5}],
}


def sent(order_id, upload_id, **overrides):
    """Build a raw order for the given upload, timestamped `upload_id` hours after START."""
    return order(
        order_id, upload_id=upload_id, uploaded_at=hours(upload_id), **overrides
    )


def make_stored_order(order_id, *date_parts, **overrides):
    """Build a curated order worth 9.0, placed in 2026 at (month, day[, hour[, minute]])."""
    return stored_order(
        order_id,
        date_parts[0],
        order_date_parsed=datetime(2026, *date_parts),
        **overrides,
    )


def make_file_version(upload_id, path, size=10):
    timestamp = hours(upload_id)
    metadata = {
        "upload_id": upload_id,
        "file_path": path,
        "modified_at": timestamp,
        "size_bytes": size,
    }
    return metadata | {"committed_at": timestamp}


def example(*expected, raw=(), stored=(), **tables):
    return MASTER_DATA | {"raw_orders": raw, "curated_orders": stored} | tables, list(
        expected
    )


STATUS_UPDATES = [
    sent("a", 0, status="pending"),
    sent("a", 1, status="pending"),
    sent("a", 4),
]
EXAMPLES = {
    "conflicting_retries": example(
        ("a", 3, 2, 2, "quantity,status", START, hours(1)),
        raw=[sent("a", 0), sent("a", 0), sent("a", 1, quantity=3, status=None)]
        + [sent("b", 0), sent("b", 1)],
    ),
    "resent_uploads": example(
        (1, 3, 2, 0, None),
        (2, 2, 2, 2, 1),
        (3, 2, 2, 1, None),
        raw=[
            sent(id_, upload_id)
            for upload_id, ids in enumerate(["aab", "ba", "bc"], 1)
            for id_ in ids
        ],
    ),
    "retry_upload_groups": example(
        *((upload_id, 1, 3, hours(1)) for upload_id in (1, 2, 3)),
        (4, 4, 1, hours(4)),
        raw=[
            sent("a", 1),
            sent("a", 2),
            sent("b", 2),
            sent("b", 3),
            sent("b", 4, quantity=9),
        ],
    ),
    "order_status_history": example(
        ("a", 1, "pending", START, hours(4), False, 2),
        ("a", 2, "completed", hours(4), None, True, 1),
        raw=STATUS_UPDATES,
    ),
    "status_transitions": example(
        ("pending", "completed", 2, 3.0, 4.0),
        raw=[*STATUS_UPDATES, sent("b", 1, status="pending"), sent("b", 3)],
    ),
    "double_submitted_orders": example(
        ("b", "C1", "S1", "P1", 2, datetime(2026, 9, 1, 8, 5), "a", 300),
        stored=[
            make_stored_order("a", 9, 1, 8, 0),
            make_stored_order("b", 9, 1, 8, 5),
            make_stored_order("c", 9, 1, 8, 11),
        ],
    ),
    "reference_integrity": example(
        ("US", "2026-09-22", 5, 1, 2, 1, 1, 1, 1),
        raw=[
            order("a"),
            order("b", store_id=None, product_id="P9"),
            order("c", store_id="s1", product_id=None),
            order("d", store_id="S2", product_name="Pot"),
            order("e", store_id="S9", product_name=None),
        ],
    ),
    "date_format_census": example(
        ("S1", "day_first", 2, 0.5, 1, START, hours(1)),
        ("S1", "missing", 1, 0.25, 0, hours(2), hours(2)),
        ("S1", "unparsed", 1, 0.25, 0, hours(3), hours(3)),
        raw=[
            sent("a", upload_id, order_date=text)
            for upload_id, text in enumerate(
                ["03/04/2026 00:00", "13/04/2026 00:00", None, ""]
            )
        ],
    ),
    "currency_mapping_audit": example(
        ("US", " ", 1, None, True, False, False),
        ("US", " eur ", 1, "EUR", False, True, False),
        ("US", "US$", 1, "US", False, False, False),
        ("US", "usd", 2, "USD", False, True, True),
        raw=[order("a", currency=text) for text in (" ", " eur ", "US$", "usd", "usd")],
    ),
    "late_arrival_profile": example(
        ("US", "month", 2, 0.5, 31, 1),
        ("US", "next_day", 1, 0.25, 1, 0),
        ("US", "unknown", 1, 0.25, None, 0),
        stored=[
            make_stored_order("a", 9, 21),
            make_stored_order("b", 9, 14),
            make_stored_order("c", 8, 22),
        ]
        + [stored_order("d", None)],
    ),
    "store_upload_gaps": example(
        ("S1", "US", date(2026, 9, 23), date(2026, 9, 24), 2, False),
        ("S2", "EU", date(2026, 9, 22), date(2026, 9, 25), 4, True),
        raw=[sent("a", 23), sent("b", 72)],
    ),
    "reconcile_raw_curated": example(
        ("a", 2, 1, "same"),
        ("b", 1, 1, "differs"),
        ("c", 1, 0, "raw_only"),
        ("d", 0, 1, "stored_only"),
        raw=[*map(order, "aabc")],
        stored=[stored_order("a"), stored_order("b", quantity=None), stored_order("d")],
    ),
    "overwrite_loss_audit": example(
        ("US", 2026, 9, 2, 3, 2, 1, False),
        raw=[*map(order, "aab")],
        stored=[*map(stored_order, ["a", "lost", None]), stored_order("b", 1)],
    ),
    "price_outliers": example(
        ("0.0", "US", "P1", "USD", 0.0, 4.0, 6, "not_positive"),
        ("0.5", "US", "P1", "USD", 0.5, 4.0, 6, "low"),
        ("17.0", "US", "P1", "USD", 17.0, 4.0, 6, "high"),
        stored=[
            stored_order(f"{p}", unit_price=p) for p in (0.0, 0.5, 4.0, 5.0, 16.0, 17.0)
        ],
    ),
    "fill_missing_prices": example(
        ("a", "US", "P1", "USD", datetime(2026, 9, 3), 7.0, datetime(2026, 9, 2), 14.0),
        stored=[
            make_stored_order("a", 9, day, unit_price=p)
            for day, p in enumerate([6, 7, None, 8], 1)
        ],
    ),
    "fill_currency_from_store": example(
        ("a", "S2", "USD", "USD", "order", True),
        ("b", "S2", "US", "EUR", "store", False),
        ("c", "S9", None, None, "none", False),
        stored=[
            stored_order("a", store_id="S2"),
            stored_order("b", store_id="S2", currency_clean="US"),
            stored_order("c", store_id="S9", currency_clean=None),
        ],
    ),
    "misspelled_order_ids": example(
        (UUID.upper(), 2, 0, UUID, True),
        raw=[order(UUID.upper())] * 2,
        stored=[stored_order(UUID)],
    ),
    "recover_price_texts": example(
        ("a", 1, "S1", "$9.50", "currency_symbol", 9.5),
        ("a", 1, "S1", "1,200", "ambiguous", None),
        ("a", 1, "S1", "12,5", "decimal_comma", 12.5),
        ("a", 1, "S1", "9.99d", "unreadable", None),
        raw=[
            order("a", unit_price=text)
            for text in ("$9.50", "1,200", "12,5", "9.99d", "4.5")
        ],
    ),
    "rewritten_file_changes": example(
        (2, "x.jsonl", hours(2), 1, 2, 1, 1, 1),
        raw=[*(sent(id_, 1) for id_ in "abc"), *(sent(id_, 2) for id_ in "ade")]
        + [sent("b", 2, quantity=9)],
        raw_files=[make_file_version(1, "x.jsonl"), make_file_version(2, "x.jsonl")],
    ),
    "bookmark_audit": example(
        ("gone.json", "vanished", 1, 0, hours(3)),
        ("grown.json", "outdated", 1, 0, hours(2)),
        ("same.json", "current", 1, 1, hours(1)),
        file_ledger=[
            *[make_file_version(1, "same.json")] * 2,
            make_file_version(2, "grown.json"),
        ]
        + [make_file_version(3, "gone.json")],
        raw_files=[
            make_file_version(1, "same.json"),
            make_file_version(2, "grown.json", size=11),
        ],
    ),
    "uploads_to_revenue": example(
        ("US", 2026, 9, "USD", 2, 5, 9.0, 1),
        raw=[
            sent("b", 0),
            sent("b", 1, quantity=50),
            sent("c", 0, quantity=3, unit_price="free"),
        ]
        + STATUS_UPDATES,
    ),
    "revenue_rollup": example(
        ("currency", "USD", None, None, None, 3, 2, 27.0),
        ("month", "USD", "US", 2026, 8, 1, 1, 9.0),
        ("month", "USD", "US", 2026, 9, 2, 2, 18.0),
        ("region", "USD", "US", None, None, 3, 2, 27.0),
        ("year", "USD", "US", 2026, None, 3, 2, 27.0),
        stored=[
            stored_order("a", 8),
            stored_order("b"),
            stored_order("c", customer_id="C2"),
        ],
    ),
    "daily_revenue_trend": example(
        ("US", "USD", date(2026, 8, 26), 2, 18.0, 18.0, 18.0, 0.0),
        ("US", "USD", date(2026, 9, 1), 1, 9.0, 27.0, 9.0, 0.0),
        ("US", "USD", date(2026, 9, 2), 1, 9.0, 18.0, 18.0, 18.0),
        stored=[
            make_stored_order("a", 8, 26),
            make_stored_order("b", 8, 26),
            make_stored_order("c", 9, 1),
            make_stored_order("d", 9, 2),
        ],
    ),
    "store_scorecard": example(
        ("S1", 2026, 9, 4, 1, 0, 1, 1, 1, 0.5, 0.25),
        stored=[
            stored_order("a", status=status)
            for status in ("refunded", "pending", "Pending")
        ]
        + [stored_order("b", price_missing=True)],
    ),
    "payment_mix": example(
        ("US", date(2026, 8, 1), "wallet", 1, 1.0, None),
        ("US", date(2026, 9, 1), None, 3, 0.75, 0.75),
        ("US", date(2026, 9, 1), "wallet", 1, 0.25, -0.75),
        stored=[stored_order("a", 8), stored_order("b")]
        + [stored_order("c", payment_method=None)] * 3,
    ),
    "customer_value": example(
        ("C1", "USD", 3, 27.0, datetime(2026, 9, 1), datetime(2026, 9, 13), 10, 3),
        ("C2", "USD", 1, 9.0, datetime(2026, 9, 5), datetime(2026, 9, 5), None, 1),
        stored=[
            *(make_stored_order("a", 9, day) for day in (1, 3, 13)),
            make_stored_order("b", 9, 5, customer_id="C2"),
        ],
    ),
    "cohort_retention": example(
        (date(2026, 7, 1), 0, 2, 2, 1.0),
        (date(2026, 7, 1), 2, 1, 2, 0.5),
        stored=[
            stored_order("a", 7),
            stored_order("b", 9),
            stored_order("c", 7, customer_id="C2"),
        ],
    ),
    "top_products": example(
        ("US", 2026, 9, 1, "P9", None, 5, 1),
        ("US", 2026, 9, 2, "P1", "Kettle", 4, 2),
        stored=[
            *map(stored_order, "ab"),
            stored_order("c", product_id="P9", quantity=5),
        ],
    ),
    "product_affinity": example(
        ("x", "y", 3, 4, 3, 1.25),
        stored=[
            stored_order("a", customer_id=f"C{i}", product_id=product)
            for i, basket in enumerate(["xy", "xyy", "xyz", "xz", "z"])
            for product in basket
        ],
    ),
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    for table_name, rows in tables.items():
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLES[table_name])
        )
        pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
    assert values(QUERIES[name](spark, str(tmp_path))) == expected
