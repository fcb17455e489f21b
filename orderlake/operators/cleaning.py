"""Standardization of raw orders. Invalid values are flagged; only deduplication removes rows.

Each standardization step is a projection that requires only the columns it references and also
supports streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, month, to_date, year

from orderlake.errors import RawDataEmpty
from orderlake.functions.dates import ORDER_DATE_FORMATS, parse_time_with_fallback
from orderlake.functions.values import clean_currency, parse_price
from orderlake.operators.dedup import get_earliest_uploads
from orderlake.schemas import CURATED_COLUMNS, STRING, UNDECLARED


def clean(
    raw_df: DataFrame, date_formats: Sequence[str] = ORDER_DATE_FORMATS
) -> DataFrame:
    """Deduplicate to each order's earliest upload and standardize it, in a single shuffle."""
    return standardize(get_earliest_uploads(raw_df), date_formats)


def standardize(
    raw_df: DataFrame, date_formats: Sequence[str] = ORDER_DATE_FORMATS
) -> DataFrame:
    """Cast the price to double and add the eight derived columns of the curated table."""
    typed_df = with_numeric_price(
        with_currency_code(with_order_time(raw_df, date_formats))
    )
    return with_order_month(with_line_total(typed_df))


def with_order_time(
    rows: DataFrame, formats: Sequence[str] = ORDER_DATE_FORMATS
) -> DataFrame:
    """Add ``order_date_parsed`` using the first matching format, and ``date_parse_failed``."""
    parsed = parse_time_with_fallback(col("order_date"), formats)
    return _derive_and_flag(rows, "order_date_parsed", parsed, "date_parse_failed")


def with_currency_code(rows: DataFrame) -> DataFrame:
    """Add ``currency_clean``, and ``currency_invalid`` for a null or blank currency."""
    currency_code = clean_currency(col("currency"))
    return _derive_and_flag(rows, "currency_clean", currency_code, "currency_invalid")


def with_numeric_price(rows: DataFrame) -> DataFrame:
    """Cast ``unit_price`` to double, and add ``price_missing`` for null or unparseable values."""
    raw_price = col("unit_price")
    is_string = rows.schema["unit_price"].dataType == STRING
    price = parse_price(raw_price) if is_string else raw_price.try_cast("double")
    return _derive_and_flag(rows, "unit_price", price, "price_missing")


def with_line_total(rows: DataFrame) -> DataFrame:
    """Add an unrounded ``line_total`` in the row's currency; null if price or quantity is null."""
    return rows.withColumn("line_total", col("unit_price") * col("quantity"))


def with_order_month(rows: DataFrame) -> DataFrame:
    """Add the curated table's ``year`` and ``month`` partition columns."""
    order_date = to_date("order_date_parsed")
    return rows.withColumns({"year": year(order_date), "month": month(order_date)})


def select_published_columns(orders: DataFrame) -> DataFrame:
    """Select the curated columns of standardized orders, plus undeclared fields if present."""
    return orders.select(*CURATED_COLUMNS, *{UNDECLARED}.intersection(orders.columns))


def require_rows(rows: DataFrame, source_name: str) -> DataFrame:
    """Return ``rows``, or raise :class:`RawDataEmpty` so empty input never succeeds silently."""
    if rows.isEmpty():
        raise RawDataEmpty(f"{source_name} has no records to load")
    return rows


def _derive_and_flag(
    rows: DataFrame, output_col: str, value: Column, flag_col: str
) -> DataFrame:
    return rows.withColumn(output_col, value).withColumn(flag_col, isnull(output_col))
