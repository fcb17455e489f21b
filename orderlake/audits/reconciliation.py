"""Read-only reconciliation of raw uploads against the published table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, struct, when

from orderlake.functions.values import record_digest, sum_or_zero
from orderlake.operators.cleaning import clean
from orderlake.operators.joins import lookup
from orderlake.operators.skew import HOT_KEY_ROWS, apply_per_key
from orderlake.schemas import CURATED_PARTITIONS, ORDER_KEY
from orderlake.sources.scratch import materialize

RECONCILED_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "order_date",
    "status",
    "region",
)


def reconcile(
    raw: DataFrame, stored: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Classify each order id as ``raw_only``, ``stored_only``, ``same`` or ``differs``.

    An order is ``same`` when both sides have the same set of versions. The sides are unioned and
    aggregated rather than joined, so duplicates cannot cause a join fan-out.
    """

    def hash_rows(df: DataFrame, is_raw: bool) -> DataFrame:
        digest = record_digest(RECONCILED_COLUMNS).alias("digest")
        keyed = df.filter(col("order_id").isNotNull())
        return keyed.select("order_id", digest, lit(is_raw).alias("is_raw"))

    both_sides = hash_rows(raw, is_raw=True).unionByName(
        hash_rows(stored, is_raw=False)
    )
    return apply_per_key(
        both_sides, ORDER_KEY, _classify_orders, hot_key_rows=hot_key_rows
    )


def _classify_orders(both_sides: DataFrame) -> DataFrame:
    versions = both_sides.groupBy("order_id", "digest").agg(
        expr("count_if(is_raw) AS raw_copies"),
        expr("count_if(NOT is_raw) AS stored_copies"),
    )
    raw_count = F.sum("raw_copies")
    stored_count = F.sum("stored_copies")
    status = (
        when(stored_count == 0, "raw_only")
        .when(raw_count == 0, "stored_only")
        .when(F.min(least("raw_copies", "stored_copies")) > 0, "same")
        .otherwise("differs")
    )
    return versions.groupBy("order_id").agg(
        raw_count.alias("raw_rows"),
        stored_count.alias("stored_rows"),
        status.alias("verdict"),
    )


def compute_overwrite_impact(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows a backfill would delete or duplicate, per overwritten partition."""
    partition = struct(*CURATED_PARTITIONS)
    batch = materialize(clean(raw).select("order_id", *CURATED_PARTITIONS))
    replaced = materialize(
        batch.groupBy(*CURATED_PARTITIONS).agg(count("*").alias("batch_rows"))
    )

    # Group all partitions that are not overwritten under a single null key.
    stored_in = when(col("batch_rows").isNotNull(), partition).alias("stored_in")
    existing = (
        lookup(stored, replaced, CURATED_PARTITIONS)
        .groupBy("order_id", stored_in)
        .count()
    )
    joined = existing.join(
        batch.select("order_id", partition.alias("lands_in")), "order_id", "left"
    )
    with_partition = joined.withColumn("place", coalesce("stored_in", "lands_in"))
    order_impact = with_partition.filter("place IS NOT NULL").selectExpr(
        "place.*",
        "if(stored_in IS NOT NULL, count, 0) AS stored_rows",
        "if(lands_in IS NULL, count, 0) AS lost_rows",
        "if(stored_in IS NULL, 1, 0) AS duplicated_rows",
    )
    count_columns = ("batch_rows", "stored_rows", "lost_rows", "duplicated_rows")
    return (
        replaced.unionByName(order_impact, allowMissingColumns=True)
        .groupBy(*CURATED_PARTITIONS)
        .agg(*(sum_or_zero(name).alias(name) for name in count_columns))
        .withColumn("is_safe", expr("lost_rows + duplicated_rows = 0"))
    )
