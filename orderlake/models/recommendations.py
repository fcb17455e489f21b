"""Recommendations from association rules between consecutive first purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lead,
    lit,
    sqrt,
    try_divide,
)

from orderlake.functions.values import is_completed
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import top_per_group
from orderlake.operators.timeline import Timeline
from orderlake.sources.scratch import materialize

# A pair must occur more than once and exceed its expected count by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 2.0
# Even weak associations are significant on large datasets, so also require a minimum confidence.
_MIN_CONFIDENCE = 0.01
# Added to the confidence denominator to penalize rules with low support.
_CONFIDENCE_SMOOTHING = 10
_POPULARITY_WEIGHT = 0.5


def recommend(
    orders: DataFrame, products: DataFrame, train_before: str, limit: int = 10
) -> DataFrame:
    """Return the catalog products each customer is most likely to buy for the first time.

    A product's score is the summed confidence of all rules linking the customer's purchases to it,
    plus its weighted popularity. Products without a rule score on popularity alone, so the exact
    top ``limit`` are always among the rule matches and the ``limit + basket size`` most popular
    products. Cost therefore scales with purchases and avoids a customer-product cross join.
    """
    order_time = col("order_date_parsed")
    train_df = orders.filter(
        is_completed() & (order_time < lit(train_before).cast("timestamp_ntz"))
    )
    grouped = train_df.dropna(subset=["customer_id"]).groupBy(
        "customer_id", "product_id"
    )
    product_ids = products.select("product_id")
    # At most one row per customer and catalog product, regardless of order count.
    purchases = materialize(
        lookup(
            grouped.agg(F.min(order_time).alias("first_at")),
            product_ids,
            ["product_id"],
            "left_semi",
        )
    )
    candidate_lookup = materialize(
        _build_candidate_lookup(
            purchases, materialize(_rank_by_popularity(purchases, product_ids))
        )
    )

    score = coalesce(F.sum("confidence"), lit(0.0)) + _POPULARITY_WEIGHT * F.max(
        "popularity"
    )
    candidates = (
        lookup(
            _build_candidate_keys(purchases, limit),
            candidate_lookup,
            ["source", "place"],
            "inner",
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.round(score, 12).alias("score"),
            expr("count_if(source = product_id) AS owned"),
        )
        .filter("owned = 0")
    )
    order_by = [desc("score"), "product_id"]
    return top_per_group(
        candidates, ["customer_id"], order_by, limit, "product_rank"
    ).select("customer_id", "product_rank", "product_id", "score")


def mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Return (``source``, ``product_id``) pairs bought consecutively more often than by chance."""
    window = Window.partitionBy("customer_id").orderBy("first_at", "product_id")
    pairs = purchases.select("product_id", lead("product_id").over(window)).toDF(
        "a", "b"
    )
    pair_counts = materialize(
        pairs.dropna()
        .selectExpr("stack(2, a, b, b, a) AS (source, product_id)")
        .groupBy("source", "product_id")
        .count()
    )
    observed = col("count")
    source_total = F.sum(observed).over(Window.partitionBy("source"))
    target_total = F.sum(observed).over(Window.partitionBy("product_id"))
    expected = (
        col("arriving") / pair_counts.agg(F.sum(observed)).scalar() * col("leaving")
    )
    return (
        pair_counts.withColumns({"leaving": source_total, "arriving": target_total})
        .filter(
            (observed > 1)
            & (observed > expected + _SIGNIFICANCE_THRESHOLD * sqrt(expected))
        )
        .select(
            "source",
            "product_id",
            (observed / (col("leaving") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
        )
        .filter(col("confidence") >= _MIN_CONFIDENCE)
    )


def _rank_by_popularity(purchases: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return each catalog product's share of first purchases and its 1-based rank (``place``)."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    product_counts = product_ids.join(buyer_counts, "product_id", "left").fillna(
        {"buyers": 0}
    )
    with_sort_keys = product_counts.withColumns(
        {"catalog": lit(0), "fewer": -col("buyers")}
    )
    timeline = Timeline(["catalog"], ["fewer", "product_id"])
    ranked = timeline.running_total(with_sort_keys, "place", lit(1))
    popularity = try_divide("buyers", purchases.agg(count("*")).scalar())
    return ranked.select("product_id", "place", popularity.alias("popularity"))


def _build_candidate_keys(purchases: DataFrame, limit: int) -> DataFrame:
    """Build each customer's join keys: purchases (``source``) and top popularity ranks (``place``).

    Both key types come from one aggregation, so candidates are scored in the customer's partition.
    """
    source_keys = (
        "transform(basket, bought -> struct(bought AS source, bigint(NULL) AS place))"
    )
    top_ranks = f"sequence(1L, size(basket) + {limit})"
    rank_keys = f"transform({top_ranks}, place -> struct(string(NULL) AS source, place AS place))"
    baskets = purchases.groupBy("customer_id").agg(
        collect_list("product_id").alias("basket")
    )
    return baskets.selectExpr(
        "customer_id", f"inline(concat({source_keys}, {rank_keys}))"
    )


def _build_candidate_lookup(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map purchases and popularity ranks to candidate products; a product also maps to itself."""
    rule_candidates = lookup(
        mine_association_rules(purchases),
        catalog.drop("place"),
        ["product_id"],
        "inner",
    )
    self_pairs = catalog.selectExpr("product_id AS source", "product_id")
    return rule_candidates.unionByName(catalog, allowMissingColumns=True).unionByName(
        self_pairs, allowMissingColumns=True
    )
