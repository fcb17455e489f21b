"""Audits of retried uploads, and of what deduplication by order id loses or misses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    struct,
)

from orderlake.functions.dates import epoch_micros
from orderlake.functions.values import record_digest
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.skew import HOT_KEY_ROWS, apply_per_key
from orderlake.operators.timeline import Timeline
from orderlake.schemas import ORDER_FIELDS, ORDER_KEY
from orderlake.sources.scratch import materialize

COMPARED_COLUMNS = (*ORDER_FIELDS[1:], "region")
PURCHASE_KEY = ("customer_id", "store_id", "product_id", "quantity")
_MICROS_PER_SECOND = 1_000_000


def find_conflicting_duplicates(
    raw: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Find orders with conflicting duplicates and list the columns that differ."""
    keyed = raw.filter(col("order_id").isNotNull())
    return apply_per_key(
        keyed, ORDER_KEY, _find_resent_conflicts, _find_conflicts, hot_key_rows
    )


def _find_resent_conflicts(keyed: DataFrame) -> DataFrame:
    """Find conflicts after filtering to duplicated order ids.

    Most orders are sent once, and counting rows is far cheaper than comparing their columns.
    """
    counted = keyed.withColumn(
        "times_sent", count("*").over(Window.partitionBy("order_id"))
    )
    return _find_conflicts(counted.filter("times_sent > 1"))


def _find_conflicts(keyed: DataFrame) -> DataFrame:
    versions = keyed.groupBy("order_id", *COMPARED_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
    )

    def name_if_differs(name: str) -> Column:
        partly_null = f"count({name}) BETWEEN 1 AND count(*) - 1"
        return F.expr(
            f"if(min({name}) <> max({name}) OR {partly_null}, '{name}', NULL)"
        )

    conflicts = versions.groupBy("order_id").agg(
        F.sum("copies").alias("copy_count"),
        count("*").alias("version_count"),
        concat_ws(",", *map(name_if_differs, COMPARED_COLUMNS)).alias(
            "differing_columns"
        ),
        F.min("first_at").alias("first_uploaded_at"),
        F.max("last_at").alias("last_uploaded_at"),
    )
    uploads = keyed.groupBy("order_id").agg(
        count_distinct("upload_id").alias("upload_count")
    )
    return (
        conflicts.filter("version_count > 1")
        .join(uploads, "order_id")
        .select(*conflicts.columns[:3], "upload_count", *conflicts.columns[3:])
    )


def resent_uploads(raw: DataFrame) -> DataFrame:
    """Count previously sent records per upload and identify the original of each duplicate file.

    To avoid pairwise comparison, each record is attributed to the first upload that contained it,
    and uploads with the same records are matched on the XOR of their record digests.
    """
    records = materialize(
        raw.groupBy("upload_id", record_digest(ORDER_FIELDS).alias("digest")).agg(
            count("*").alias("copies"), F.min("uploaded_at").alias("sent_at")
        )
    )
    fingerprint = {field: bit_xor(f"digest.{field}") for field in ("high", "low")}
    uploads = materialize(
        records.groupBy("upload_id").agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("record_count"),
            F.min("sent_at").alias("started_at"),
            *(expr.alias(name) for name, expr in fingerprint.items()),
        )
    )
    first_upload_id = F.min(struct("started_at", "upload_id"))["upload_id"]
    new_record_counts = (
        lookup(
            records, uploads.select("upload_id", "started_at"), ["upload_id"], "inner"
        )
        .groupBy("digest")
        .agg(first_upload_id.alias("upload_id"))
        .groupBy("upload_id")
        .agg(count("*").alias("new_count"))
    )
    content_key = ["record_count", *fingerprint]
    originals = uploads.groupBy(*content_key).agg(first_upload_id.alias("original"))
    return (
        lookup(uploads, originals, content_key)
        .join(new_record_counts, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "row_count",
            "record_count",
            "record_count - coalesce(new_count, 0) AS resent_count",
            "nullif(original, upload_id) AS same_as",
        )
    )


def group_retried_uploads(raw: DataFrame) -> DataFrame:
    """Group uploads into connected components linked by identical records with an order id."""
    records = (
        raw.filter(col("order_id").isNotNull())
        .select(record_digest(ORDER_FIELDS).alias("digest"), "upload_id")
        .distinct()
    )
    # Linking a record's uploads to the lowest upload id gives the same components as all pairs.
    hubs = records.groupBy("digest").agg(
        F.min("upload_id").alias("hub"), count("*").alias("n")
    )
    edges = lookup(records, hubs.filter("n > 1"), ["digest"], "inner")
    components = connected_components(edges.selectExpr("upload_id AS a", "hub AS b"))
    uploads = (
        raw.groupBy("upload_id")
        .agg(F.min("uploaded_at").alias("started_at"))
        .join(components.withColumnRenamed("node", "upload_id"), "upload_id", "left")
        .withColumn("component", coalesce("component", "upload_id"))
    )
    groups = uploads.groupBy("component").agg(
        F.min("upload_id").alias("group_id"),
        count("*").alias("group_size"),
        F.min("started_at").alias("group_started_at"),
    )
    return lookup(uploads, groups, ["component"]).drop("component", "started_at")


def find_double_submissions(
    orders: DataFrame, within_seconds: int = 300, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Find orders within ``within_seconds`` of the previous identical purchase, with another id."""
    order_ts = col("order_date_parsed")

    def add_previous(purchases: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(
            purchases.distinct(), "before", struct("order_id", order_ts)
        )

    candidates = orders.select("order_id", *PURCHASE_KEY, order_ts).dropna()
    timeline = Timeline(PURCHASE_KEY, ["order_date_parsed", "order_id"])
    gap_micros = epoch_micros(order_ts) - epoch_micros(col("before.order_date_parsed"))
    return (
        timeline.apply(candidates, add_previous, hot_key_rows)
        .withColumn("gap", gap_micros)
        .filter(
            f"before.order_id <> order_id AND gap <= {within_seconds * _MICROS_PER_SECOND}"
        )
        .selectExpr(
            *candidates.columns,
            "before.order_id AS previous_order_id",
            f"gap div {_MICROS_PER_SECOND} AS gap_seconds",
        )
    )
