from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderlake.errors import RawDataEmpty
from orderlake.functions.dates import parse_time
from orderlake.functions.values import record_digest
from orderlake.operators import cleaning, dedup
from orderlake.operators.queries import dedup_by_key
from orderlake.schemas import RAW_COLUMNS
from orderlake.sources.lake import load_table
from tests.samples import create_dataframe, hours, order, raw, values

DATE_CASES = {
    "2026-05-17T21:04:09": datetime(2026, 5, 17, 21, 4, 9),
    "2026-05-17 21:04:09": datetime(2026, 5, 17, 21, 4, 9),
    "03/04/2026 07:30": datetime(2026, 4, 3, 7, 30),
    "03-04-2026": datetime(2026, 3, 4),
    "02-29-2024": datetime(2024, 2, 29),
    "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    "02-29-2026": None,
    "2026-05-17 24:00:00": None,
    "2026-05-17T21:04:09Z": None,
    "2026-05-17": None,
    "3-4-2026": None,
    " 03-04-2026": None,
    "03-04-2026\n": None,
    "０3-04-2026": None,
    "yesterday": None,
    "": None,
    None: None,
}
CURRENCY_CASES = {
    "gbp": "GBP",
    "INR₹": "INR",
    " e.u.r ": "EUR",
    "US$": "US",
    "$": "",
    "\t": "",
    "ＵＳＤ": "",
    "  ": None,
    "": None,
    None: None,
}
PRICE_CASES = {
    "12.75": 12.75,
    " 3 ": 3.0,
    "950e-2": 9.5,
    "-5": -5.0,
    "Infinity": float("inf"),
    "12,5": None,
    "$9.5": None,
    "": None,
    None: None,
}
CLEANING_STEPS = {
    "order_date": (
        cleaning.with_order_time,
        DATE_CASES,
        "order_date_parsed",
        "date_parse_failed",
    ),
    "currency": (
        cleaning.with_currency_code,
        CURRENCY_CASES,
        "currency_clean",
        "currency_invalid",
    ),
    "unit_price": (
        cleaning.with_numeric_price,
        PRICE_CASES,
        "unit_price",
        "price_missing",
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", CLEANING_STEPS)
def test_values_are_standardized_or_flagged(spark, configure, column, ansi):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        }
    )
    transform, cases, result_col, flag_col = CLEANING_STEPS[column]
    cleaned_df = transform(
        create_dataframe(
            spark, f"sent string, {column} string", [(text, text) for text in cases]
        )
    )
    actual = {
        row.sent: (row[result_col], row[flag_col]) for row in cleaned_df.collect()
    }
    assert actual == {text: (value, value is None) for text, value in cases.items()}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=20, max_size=40))
def test_parse_time_round_trips_formatted_timestamps(spark, timestamps):
    truncated_timestamps = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    texts_df = create_dataframe(
        spark, "text string", [(f"{ts:%d/%m/%Y %H:%M}",) for ts in truncated_timestamps]
    )
    parsed_df = texts_df.select(
        parse_time(col("text"), "dd/MM/yyyy HH:mm").alias("time")
    )
    assert parsed_df.toArrow()["time"].to_pylist() == truncated_timestamps


@pytest.mark.parametrize(
    "formats, text, expected",
    [
        ([], "03-04-2026", None),
        (["MM/dd/yyyy", "dd/MM/yyyy"], "13/04/2026", datetime(2026, 4, 13)),
        (["d MMM yyyy"], "8 Mar 2026", datetime(2026, 3, 8)),
        (["yyyy-MM-dd[ HH:mm]"], "2026-03-08 02:30", datetime(2026, 3, 8, 2, 30)),
        (
            ["yyyy-MM-dd HH:mmXXX"],
            "2026-03-08 02:30+01:00",
            datetime(2026, 3, 8, 1, 30),
        ),
    ],
)
def test_supports_custom_date_formats(spark, formats, text, expected):
    parsed_df = cleaning.with_order_time(
        create_dataframe(spark, "order_date string", [(text,)]), formats
    )
    assert values(parsed_df, "order_date_parsed") == [expected]


def test_cleaning_removes_duplicates_and_retains_dirty_rows(spark):
    dirty_order = order("b", order_date="someday", currency=" ", unit_price="n/a")
    cleaned_df = cleaning.clean(
        raw(spark, order("a"), order("a"), dirty_order, order("c", quantity=None))
    )
    assert values(
        cleaned_df, "order_id", "line_total", "year", "month", "price_missing"
    ) == [
        ("a", 9.0, 2026, 9, False),
        ("b", None, None, None, True),
        ("c", None, 2026, 9, False),
    ]


def test_earliest_and_latest_uploads_break_ties_by_value_with_nulls_last(spark):
    duplicates_df = raw(
        spark,
        order("a", customer_id=None),
        order("a", customer_id="C2"),
        order("a", customer_id="c0", uploaded_at=hours(1)),
        order("a", customer_id="C3", uploaded_at=hours(1)),
        order(None, customer_id="C8"),
        order(None, customer_id="C9"),
    )
    assert values(dedup.get_earliest_uploads(duplicates_df), "customer_id") == [
        "C2",
        "C8",
    ]
    assert values(dedup.latest_uploads(duplicates_df), "customer_id") == ["C3"]


def test_unordered_deduplication_keeps_one_whole_row_per_exact_key(spark, odd_data):
    raw_rows = values(load_table(spark, odd_data, "raw_orders"), *RAW_COLUMNS)
    deduplicated_rows = values(dedup_by_key(spark, odd_data))
    assert set(deduplicated_rows) <= set(raw_rows)
    assert [row[0] for row in deduplicated_rows] == list(
        dict.fromkeys(row[0] for row in raw_rows)
    )


def test_digests_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    digests_df = create_dataframe(spark, "x string, y string", pairs * 2).select(
        record_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(pairs)


def test_empty_input_raises_error_with_source_name(spark):
    cleaning.require_rows(raw(spark, order("a")), "shop.raw")
    with pytest.raises(RawDataEmpty, match="RAW_DATA_EMPTY: shop.raw"):
        cleaning.require_rows(raw(spark), "shop.raw")


def test_duplicate_counts_are_zero_for_empty_input(spark):
    assert values(dedup.count_duplicates(raw(spark))) == [(None, None, 0, 0, 0, 0)]


def test_price_parsing_accepts_only_plain_floating_point_literals(spark):
    valid_prices = {
        "950e-2": "9.5",
        " .5\t": "0.5",
        "+7.": "7.0",
        "NaN": "nan",
        "-Infinity": "-inf",
    }
    invalid_prices = ["9.99d", "5f", "0x1p3", "inf", "nan", "1e", ".", "1_0"]
    raw_df = create_dataframe(
        spark, "sent string", [(text,) for text in (*valid_prices, *invalid_prices)]
    )
    parsed_df = cleaning.with_numeric_price(
        raw_df.selectExpr("sent", "sent AS unit_price")
    )
    actual = {
        text: (repr(price), is_missing)
        for text, price, is_missing in parsed_df.collect()
    }
    expected = {text: (price, False) for text, price in valid_prices.items()}
    assert actual == expected | dict.fromkeys(invalid_prices, ("None", True))
