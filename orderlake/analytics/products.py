"""Best seller and product affinity reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from orderlake.functions.values import is_completed, sum_or_zero
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import top_per_group
from orderlake.schemas import CURATED_PARTITIONS
from orderlake.sources.scratch import materialize

PRODUCTS_PER_TILE = 256


def get_best_sellers(
    orders: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by units sold per region and month, with their catalog names."""
    product_sales = (
        orders.filter(is_completed())
        .dropna(subset=["product_id", "year", "month"])
        .groupBy(*CURATED_PARTITIONS, "product_id")
        .agg(sum_or_zero("quantity").alias("units"), count("*").alias("order_count"))
    )
    order_by = [desc("units"), "product_id"]
    top_products = top_per_group(
        product_sales, CURATED_PARTITIONS, order_by, limit, "product_rank"
    )
    return lookup(top_products, products, ["product_id"]).select(
        *CURATED_PARTITIONS,
        "product_rank",
        "product_id",
        "product_name",
        "units",
        "order_count"
    )


def compute_product_affinity(
    orders: DataFrame, min_buyers: int = 3, products_per_tile: int = PRODUCTS_PER_TILE
) -> DataFrame:
    """Return every product pair with at least ``min_buyers`` shared buyers, with its lift.

    Counts are exact, but no pairs are generated from the largest baskets, such as the guest
    account's. A pair with ``min_buyers`` buyers must have one outside the ``min_buyers - 1``
    largest baskets, so the remaining baskets generate all candidate pairs and the largest are
    added to the counts with a lookup.
    """
    purchases = materialize(
        orders.filter(is_completed())
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )
    baskets = purchases.groupBy("customer_id").agg(count("*").alias("basket_size"))
    largest_baskets = baskets.orderBy(desc("basket_size"), "customer_id").take(
        min_buyers - 1
    )
    is_top_buyer = col("customer_id").isin([row.customer_id for row in largest_baskets])
    frequent_items = materialize(
        purchases.groupBy("product_id")
        .agg(
            count("*").alias("buyers"),
            collect_list(when(is_top_buyer, col("customer_id"))).alias(
                "largest_buyers"
            ),
        )
        .filter(col("buyers") >= min_buyers)
    )

    items = lookup(
        purchases.filter(~is_top_buyer), frequent_items, ["product_id"], "left_semi"
    )
    items = lookup(items, baskets.filter("basket_size > 1"), ["customer_id"], "inner")
    pairs = _count_shared_buyers(items, products_per_tile)
    pairs = lookup(
        pairs, frequent_items.toDF("product_a", "a_count", "a_largest"), ["product_a"]
    )
    pairs = lookup(
        pairs, frequent_items.toDF("product_b", "b_count", "b_largest"), ["product_b"]
    )
    both_count = expr("count + size(array_intersect(a_largest, b_largest))")
    return (
        pairs.withColumn("both_count", both_count)
        .filter(col("both_count") >= min_buyers)
        .withColumn("customers", baskets.agg(count("*")).scalar())
        .selectExpr(
            "product_a",
            "product_b",
            "both_count",
            "a_count",
            "b_count",
            "double(both_count) * customers / (double(a_count) * b_count) AS lift",
        )
    )


def _count_shared_buyers(items: DataFrame, products_per_tile: int) -> DataFrame:
    """Count shared buyers per product pair as a sparse co-occurrence matrix, built in blocks.

    Each basket is split into tiles, and each pair of tiles forms a block of bounded size that
    any task can process. Counts are partially aggregated within the task before the shuffle.
    """
    tiles = (
        items.withColumn("tiles", ceil(col("basket_size") / products_per_tile))
        .groupBy(
            "customer_id", "tiles", pmod(xxhash64("product_id"), "tiles").alias("tile")
        )
        .agg(collect_list("product_id").alias("products"))
    )
    diagonal = tiles.selectExpr(
        "products AS rows", "products AS columns", "true AS on_diagonal"
    )
    off_diagonal = (
        tiles.filter("tiles > 1")
        .withColumn(
            "other", expr("explode(array_remove(sequence(0, tiles - 1), tile))")
        )
        .groupBy("customer_id", least("tile", "other"), greatest("tile", "other"))
        .agg(collect_list("products").alias("sides"))
        .filter("size(sides) = 2")
        .selectExpr(
            "get(sides, 0) AS rows", "get(sides, 1) AS columns", "false AS on_diagonal"
        )
    )
    return (
        diagonal.unionByName(off_diagonal)
        .selectExpr("explode(rows) AS a", "columns", "on_diagonal")
        .selectExpr("a", "explode(columns) AS b", "on_diagonal")
        .filter("a < b OR NOT on_diagonal")
        .groupBy(
            least("a", "b").alias("product_a"), greatest("a", "b").alias("product_b")
        )
        .count()
    )
