"""Approximate lake queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderlake.sketches import distinct, frequent, membership, quantiles, sampling
from orderlake.sources.lake import Location, load_table, load_tables
from orderlake.sources.scratch import materialize

KEY_COLUMNS = ("order_id", "customer_id", "product_id", "store_id")


def approx_distinct_counts(spark: SparkSession, lake: Location) -> DataFrame:
    """Estimate distinct customers and orders per month, per region and overall from stored sketches."""
    orders_df = load_table(spark, lake, "curated_orders")
    return distinct.estimate_distinct_counts(
        materialize(distinct.build_partition_sketches(orders_df))
    )


def approx_order_value_quantiles(spark: SparkSession, lake: Location) -> DataFrame:
    """Estimate the median and upper percentiles of completed order values per region and currency."""
    return quantiles.order_value_quantiles(load_table(spark, lake, "curated_orders"))


def approx_hot_keys(spark: SparkSession, lake: Location) -> DataFrame:
    """Find the order, customer, product and store ids that appear in at least 0.1% of uploaded rows."""
    raw_df = load_table(spark, lake, "raw_orders")
    return frequent.frequent_values(raw_df, KEY_COLUMNS).drop("row_count")


def approx_seen_orders(spark: SparkSession, lake: Location) -> DataFrame:
    """Flag uploaded orders that may already be published, using a stored Bloom filter."""
    raw_df, published_df = load_tables(spark, lake, "raw_orders", "curated_orders")
    ids_df = (
        raw_df.select("order_id")
        .dropna()
        .groupBy("order_id")
        .agg(count("*").alias("raw_rows"))
    )
    return membership.probe_bloom_filter(
        ids_df, materialize(membership.build_bloom_filter(published_df))
    )


def stratified_audit_sample(
    spark: SparkSession, lake: Location, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted sample of flagged and unflagged orders from each region."""
    return sampling.draw_audit_sample(
        load_table(spark, lake, "curated_orders"), size, seed
    )
