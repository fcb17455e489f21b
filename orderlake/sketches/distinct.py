"""Approximate distinct customer and order counts from per-partition HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from orderlake.functions.values import sum_or_zero
from orderlake.schemas import CURATED_PARTITIONS

# 2^14 buckets: at most 16 KB per sketch, for a standard error of 0.8%.
LOG2_BUCKETS = 14


def build_partition_sketches(orders_df: DataFrame) -> DataFrame:
    """Return each partition's exact row count and HLL sketches of its customer and order ids."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty-string ids, which sketches otherwise ignore, are counted.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), LOG2_BUCKETS
        )

    return orders_df.groupBy(*CURATED_PARTITIONS).agg(
        count("*").alias("rows"),
        build_sketch("customer_id").alias("customers"),
        build_sketch("order_id").alias("orders"),
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per region and overall by merging partition sketches."""
    grain = when(grouping("month") == 1, "region").otherwise("month")
    aggregates = [
        sum_or_zero("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
    ]
    grouped = sketches_df.groupingSets(
        [CURATED_PARTITIONS, ["region"]], *CURATED_PARTITIONS
    )
    overall_df = sketches_df.agg(lit("all").alias("grain"), *aggregates)
    return (
        grouped.agg(grain.alias("grain"), *aggregates)
        .unionByName(overall_df, allowMissingColumns=True)
        .select(
            "grain",
            *CURATED_PARTITIONS,
            "row_count",
            "customer_estimate",
            "order_estimate"
        )
    )
