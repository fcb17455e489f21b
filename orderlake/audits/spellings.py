"""Audits of ids and prices in recognizable formats that cleaning does not normalize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

from orderlake.functions.values import parse_price
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

_UUID_GROUPS = r"\A([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})\z"

# Price formats in match order. In "1,200" the comma could be a decimal or thousands separator.
PRICE_FORMAT_PATTERNS = {
    "ambiguous": r"[0-9]{1,3},[0-9]{3}",
    "currency_symbol": r"[0-9]+(\.[0-9]+)?",
    "decimal_comma": r"[0-9]+,[0-9]+",
    "thousands_comma": r"[0-9]{1,3}(,[0-9]{3})++(\.[0-9]+)?",
}
_CURRENCY_SYMBOL = r"\A[$€£₹] *"


def canonical_id(order_id: Column) -> Column:
    """Normalize the id to a lowercase, hyphenated UUID, or return null if it is not a UUID."""
    digits = lower(replace(trim(order_id), lit("-")))
    hyphenated = regexp_replace(digits, _UUID_GROUPS, "$1-$2-$3-$4-$5")
    return when(digits.rlike(_UUID_GROUPS), hyphenated)


def find_noncanonical_ids(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Find order ids that are not canonical UUIDs and flag those whose canonical form also exists.

    Ids are matched exactly, so an order sent in both formats is stored twice and still passes the
    uniqueness check.
    """
    ids = (
        raw.selectExpr("order_id", "true AS is_raw")
        .unionByName(stored.selectExpr("order_id", "false AS is_raw"))
        .dropna()
    )
    noncanonical = materialize(
        ids.filter(~col("order_id").rlike(_UUID_GROUPS.replace(")(", ")-(")))
        .groupBy("order_id")
        .agg(
            expr("count_if(is_raw) AS raw_rows"),
            expr("count_if(NOT is_raw) AS stored_rows"),
        )
        .withColumn("canonical_id", canonical_id(col("order_id")))
    )
    canonical_ids = noncanonical.selectExpr("canonical_id AS order_id").distinct()
    matched_ids = lookup(ids, canonical_ids, ["order_id"], "left_semi").selectExpr(
        "order_id AS canonical_id", "true AS has_twin"
    )
    return lookup(noncanonical, matched_ids.distinct(), ["canonical_id"]).fillna(
        False, "has_twin"
    )


def recover_unparsed_prices(raw: DataFrame) -> DataFrame:
    """Detect the format of each price that cleaning cannot parse and try to recover its value."""
    raw_price = col("unit_price")
    number = col("number")
    style = col("price_style")
    styles = [
        when(number.rlike(rf"\A-?{pattern}\z"), name)
        for name, pattern in PRICE_FORMAT_PATTERNS.items()
    ]
    comma_replacement = when(style == "decimal_comma", ".").otherwise("")
    parsed_price = replace(number, lit(","), comma_replacement).try_cast("double")
    return (
        raw.filter(raw_price.isNotNull() & parse_price(raw_price).isNull())
        .select("order_id", "upload_id", "store_id", raw_price)
        .withColumn("number", regexp_replace(trim(raw_price), _CURRENCY_SYMBOL, ""))
        .withColumn("price_style", coalesce(*styles, lit("unreadable")))
        .withColumn(
            "recovered_price",
            when(~style.isin("ambiguous", "unreadable"), parsed_price),
        )
        .drop("number")
    )
