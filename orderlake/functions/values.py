"""Column expressions for currencies, prices, statuses and record hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from orderlake.functions.sql_text import quoted

# A well-formed currency code. ``\z`` is used because ``$`` also matches before a line break.
CURRENCY_CODE = r"\A[A-Z]{3}\z"

# Validate before casting: Spark also accepts forms such as ``9.99d``, ``0x1p3`` and ``inf``.
_NUMBER = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_FLOATING_POINT = rf"\A\s*+[+-]?(?:{_NUMBER}|NaN|Infinity)\s*+\z"


def parse_price(text: Column) -> Column:
    """Parse a plain float literal as a double, ignoring outer whitespace; null if invalid."""
    return when(text.rlike(_FLOATING_POINT), text.try_cast("double"))


def clean_currency(currency: Column) -> Column:
    """Keep only a currency's ASCII letters, uppercased; null if it is null, empty or all spaces.

    A value without letters, such as ``$``, becomes an empty string for quality checks to catch.
    """
    return when(trim(currency) != "", upper(regexp_replace(currency, "[^A-Za-z]", "")))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def is_null_or_nan(value: Column) -> Column:
    """Check whether a value is null or NaN."""
    return value.isNull() | isnan(value)


def is_usable_price(price: Column) -> Column:
    """Check that a price is positive and finite; null for null input."""
    return (price > 0) & is_finite(price)


def is_completed() -> Column:
    """Check whether the order status is exactly ``completed``."""
    return col("status") == "completed"


def is_flagged() -> Column:
    """Check whether cleaning flagged the date, currency or price of a curated row."""
    return col("date_parse_failed") | col("currency_invalid") | col("price_missing")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def revenue() -> Column:
    """Sum only finite line totals, so that a single NaN cannot propagate through a report."""
    line_total = col("line_total")
    return sum_or_zero(when(is_finite(line_total), line_total))


def record_digest(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the columns to shuffle and compare instead of the full record.

    The probability of any collision among a trillion distinct records is about 10^-15.
    Spark's hash functions skip nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
