"""Deterministic stratified sampling of orders for manual inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from orderlake.functions.values import is_flagged
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import top_per_group

STRATUM_COLUMNS = ("region", "flagged")


def draw_audit_sample(
    orders_df: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` flagged and ``size`` unflagged order ids per region, with weights.

    The ids with the lowest seeded hash are selected, so the sample is deterministic for a given
    seed, regardless of row order, file layout or duplicate rows.
    """
    population_df = (
        orders_df.filter(col("order_id").isNotNull())
        .select("region", is_flagged().alias("flagged"), "order_id")
        .distinct()
    )
    stratum_sizes_df = population_df.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_orders")
    )
    order_by = [xxhash64(lit(seed), "order_id"), "order_id"]
    sample_df = top_per_group(
        population_df, STRATUM_COLUMNS, order_by, size, "draw_no"
    ).drop("draw_no")
    weight = col("stratum_orders") / least("stratum_orders", lit(size))
    return lookup(sample_df, stratum_sizes_df, STRATUM_COLUMNS).withColumn(
        "weight", weight
    )
