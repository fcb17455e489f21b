"""Entry points that run the business reports against a data lake."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import customers, products, sales
from orderlake.operators.cleaning import clean
from orderlake.sources.lake import Location, load_table, load_tables


def uploads_to_revenue(spark: SparkSession, lake: Location) -> DataFrame:
    """Clean raw uploads and sum completed revenue by region, month and currency in one job."""
    return sales.monthly_revenue(clean(load_table(spark, lake, "raw_orders")))


def revenue_rollup(spark: SparkSession, lake: Location) -> DataFrame:
    """Roll up completed revenue, orders and customers per currency by region, year and month."""
    return sales.revenue_rollup(load_table(spark, lake, "curated_orders"))


def daily_revenue_trend(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute daily completed revenue with its rolling 7-day sum, month to date and 7-day lag."""
    return sales.revenue_trend(load_table(spark, lake, "curated_orders"))


def store_scorecard(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute order counts by status, refund rate and flagged row share per store and month."""
    return sales.store_scorecard(load_table(spark, lake, "curated_orders"))


def payment_mix(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute each payment method's share of regional sales and its month-over-month change."""
    return sales.payment_mix(load_table(spark, lake, "curated_orders"))


def customer_value(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute recency, frequency and spend (RFM) per customer and currency."""
    return customers.customer_value(load_table(spark, lake, "curated_orders"))


def cohort_retention(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by month of first purchase."""
    return customers.cohort_retention(load_table(spark, lake, "curated_orders"))


def top_products(spark: SparkSession, lake: Location) -> DataFrame:
    """Return the top ten products by units sold per region and month."""
    return products.get_best_sellers(
        *load_tables(spark, lake, "curated_orders", "products")
    )


def product_affinity(spark: SparkSession, lake: Location) -> DataFrame:
    """Return product pairs with at least three shared buyers, with their lift."""
    return products.compute_product_affinity(load_table(spark, lake, "curated_orders"))
