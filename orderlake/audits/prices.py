"""Price outlier detection and suggested imputations for missing prices and currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from orderlake.functions.values import is_null_or_nan, is_finite, is_usable_price
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import lower_median
from orderlake.operators.skew import HOT_KEY_ROWS
from orderlake.operators.timeline import Timeline
from orderlake.sources.scratch import materialize

# Prices are only comparable within the same region, product and currency.
MARKET_KEY = ("region", "product_id", "currency_clean")


def find_price_outliers(
    orders: DataFrame, factor: float = 4.0, min_rows: int = 5
) -> DataFrame:
    """Find prices that are non-positive or beyond ``factor`` of their market's exact median."""
    price = col("unit_price")
    median = col("median")
    priced = orders.select("order_id", *MARKET_KEY, price).filter(is_finite(price))
    priced = priced.dropna(subset=["product_id", "currency_clean"])
    medians = materialize(lower_median(priced, MARKET_KEY, "unit_price"))
    has_baseline = (col("group_rows") >= min_rows) & (median > 0)
    reason = (
        when(price <= 0, "not_positive")
        .when(has_baseline & (price > median * factor), "high")
        .when(has_baseline & (price < median / factor), "low")
    )
    return (
        lookup(priced, medians, MARKET_KEY)
        .select(
            *priced.columns,
            median.alias("median_price"),
            "group_rows",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def get_last_known_prices(
    orders: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the latest market price at or before the timestamp of each unpriced order.

    The as-of join is a single forward fill over each market's distinct timestamps. Known prices
    sort before unpriced orders with the same timestamp.
    """
    price = col("unit_price")
    order_ts = col("order_date_parsed")
    join_key = [*MARKET_KEY, "order_date_parsed"]
    eligible = orders.dropna(subset=join_key).filter(
        is_usable_price(price) | is_null_or_nan(price)
    )

    def forward_fill(df: DataFrame, timeline: Timeline) -> DataFrame:
        events = df.groupBy(*join_key, is_null_or_nan(price).alias("is_request")).agg(
            F.min(price).alias("price")
        )
        quote = when(~col("is_request"), struct("price", order_ts.alias("as_of")))
        return timeline.previous(events, "quote", quote).filter("is_request")

    timeline = Timeline(MARKET_KEY, ["order_date_parsed", "is_request"])
    as_of_prices = timeline.apply(eligible, forward_fill, hot_key_rows)
    return lookup(
        orders.filter(is_null_or_nan(price)), as_of_prices, join_key
    ).selectExpr(
        "order_id",
        *join_key,
        "quote.price AS filled_price",
        "quote.as_of AS price_as_of",
        "quote.price * quantity AS filled_total",
    )


def impute_currencies_from_stores(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep an order's currency if any store uses it, else fall back to its store's currency."""
    defaults = stores.selectExpr("store_id", "currency AS home_code")
    codes = stores.selectExpr(
        "currency AS currency_clean", "currency AS known_code"
    ).distinct()
    return lookup(
        lookup(orders, defaults, ["store_id"]), codes, ["currency_clean"]
    ).selectExpr(
        "order_id",
        "store_id",
        "currency_clean",
        "coalesce(known_code, home_code) AS currency_final",
        "CASE WHEN known_code IS NOT NULL THEN 'order' WHEN home_code IS NOT NULL THEN 'store'"
        " ELSE 'none' END AS currency_source",
        "coalesce(known_code <> home_code, false) AS differs_from_store",
    )
