"""Cleaning and deduplication applied to a lake's raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import first_matching_format
from orderlake.operators import cleaning, dedup
from orderlake.schemas import CURATED_COLUMNS, ORDER_KEY, RAW_COLUMNS
from orderlake.sources.lake import Location, load_table

# Tries month-first before day-first for slash-separated dates, and accepts date-only values.
MONTH_FIRST_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "MM-dd-yyyy",
    "yyyy-MM-dd",
)


def dedup_by_key(
    spark: SparkSession, lake: Location, keys: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Deduplicate raw orders, keeping one arbitrary full row per key."""
    return dedup.deduplicate(
        load_table(spark, lake, "raw_orders").select(*RAW_COLUMNS), keys
    )


def dedup_stats(spark: SparkSession, lake: Location) -> DataFrame:
    """Count rows before, after and removed by deduplication, per raw partition and overall."""
    return dedup.count_duplicates(load_table(spark, lake, "raw_orders"))


def parse_dates_custom_formats(
    spark: SparkSession, lake: Location, formats: Sequence[str] = MONTH_FIRST_FORMATS
) -> DataFrame:
    """Parse order dates using ``formats``, and report the number of the first matching format."""
    return cleaning.with_order_time(
        load_table(spark, lake, "raw_orders"), formats
    ).select(
        "order_id",
        "upload_id",
        "order_date",
        first_matching_format(col("order_date"), formats).alias("format_no"),
        "order_date_parsed",
        "date_parse_failed",
    )


def parse_timestamps(spark: SparkSession, lake: Location) -> DataFrame:
    """Parse order dates using the four standard formats, flagging parse failures."""
    raw_df = load_table(spark, lake, "raw_orders")
    return cleaning.with_order_time(
        raw_df.select("order_id", "upload_id", "order_date")
    )


def standardize_currency(spark: SparkSession, lake: Location) -> DataFrame:
    """Return raw and normalized currency codes, flagging null or blank values."""
    raw_df = load_table(spark, lake, "raw_orders")
    return cleaning.with_currency_code(
        raw_df.select("order_id", "upload_id", "currency")
    )


def coerce_price(spark: SparkSession, lake: Location) -> DataFrame:
    """Return raw and numeric prices, flagging missing or unparseable values."""
    raw_df = load_table(spark, lake, "raw_orders")
    prices = raw_df.selectExpr(
        "order_id", "upload_id", "unit_price AS price_text", "unit_price"
    )
    return cleaning.with_numeric_price(prices)


def line_total(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute price times quantity for each raw row."""
    raw_df = load_table(spark, lake, "raw_orders")
    amounts = raw_df.select("order_id", "upload_id", "unit_price", "quantity")
    return cleaning.with_line_total(cleaning.with_numeric_price(amounts)).drop(
        "price_missing"
    )


def calendar_partitions(spark: SparkSession, lake: Location) -> DataFrame:
    """Return each raw row's upload date and curated partition values."""
    parsed_df = cleaning.with_order_time(load_table(spark, lake, "raw_orders"))
    return cleaning.with_order_month(parsed_df).select(
        "order_id", "upload_id", "date", "region", "year", "month"
    )


def clean_orders(spark: SparkSession, lake: Location) -> DataFrame:
    """Clean the raw table into the curated schema without writing any output."""
    return cleaning.clean(load_table(spark, lake, "raw_orders")).select(
        *CURATED_COLUMNS
    )
