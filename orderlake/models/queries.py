"""Queries that train and apply the models on a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import (
    anomalies,
    forecast,
    prices,
    recommendations,
    refunds,
    rule_suggestions,
    segments,
)
from orderlake.operators.cleaning import clean
from orderlake.sources.lake import Location, load_table, load_tables


def refund_risk_model(
    spark: SparkSession, lake: Location, train_before: str = "2026-07-01"
) -> DataFrame:
    """Predict refund probabilities for orders since the cut-off, training on earlier orders."""
    return refunds.predict_refund_risk(
        load_table(spark, lake, "curated_orders"), train_before
    )


def price_imputation_model(
    spark: SparkSession, lake: Location, train_before: str = "2026-08-01"
) -> DataFrame:
    """Estimate a selling price per region, store and product to impute missing upload prices."""
    return prices.predict_prices(
        load_table(spark, lake, "curated_orders"), train_before
    )


def daily_order_forecast(
    spark: SparkSession,
    lake: Location,
    train_start: date = date(2025, 9, 1),
    train_end: date = date(2026, 8, 13),
) -> DataFrame:
    """Forecast four weeks of daily orders per region, as a baseline to detect incomplete loads."""
    return forecast.forecast_daily_orders(
        load_table(spark, lake, "curated_orders"), train_start, train_end
    )


def customer_segments(
    spark: SparkSession, lake: Location, as_of_date: date = date(2026, 9, 11)
) -> DataFrame:
    """Group customers into five segments by frequency, recency and refund behaviour."""
    return segments.segment_customers(
        load_table(spark, lake, "curated_orders"), as_of_date
    )


def product_recommendations(
    spark: SparkSession, lake: Location, train_before: str = "2026-07-01"
) -> DataFrame:
    """Recommend the ten products that each customer is most likely to buy for the first time."""
    orders_df, products_df = load_tables(spark, lake, "curated_orders", "products")
    return recommendations.recommend(orders_df, products_df, train_before)


def upload_anomaly_scores(spark: SparkSession, lake: Location) -> DataFrame:
    """Score each store's daily upload for anomalies in volume, quality and value distribution."""
    return anomalies.score_store_days(
        *load_tables(spark, lake, "raw_orders", "curated_orders")
    )


def suggest_quality_rules(spark: SparkSession, lake: Location) -> DataFrame:
    """Infer data quality rules from the published history and evaluate them on cleaned uploads."""
    history_df, raw_df = load_tables(spark, lake, "curated_orders", "raw_orders")
    return rule_suggestions.evaluate_suggested_checks(
        rule_suggestions.suggest_checks(history_df), clean(raw_df)
    )
