"""Audits of store uploads: master data, date formats, currencies, late arrivals and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    lead,
    lit,
    struct,
    substring,
    to_date,
    try_element_at,
    when,
)

from orderlake.functions.dates import first_matching_format, month_start, parse_time
from orderlake.functions.values import CURRENCY_CODE
from orderlake.operators.cleaning import with_currency_code
from orderlake.operators.joins import lookup
from orderlake.schemas import RAW_PARTITIONS

# Labels for the standard order date formats, in the same order as ORDER_DATE_FORMATS.
DATE_FORMAT_NAMES = ("iso", "spaced", "day_first", "month_first")
# Inclusive upper bound, in days, of each upload lag bucket.
LAG_BUCKETS = {"ahead": -1, "same_day": 0, "next_day": 1, "week": 7, "month": 31}


def count_master_data_mismatches(
    raw: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows per upload partition whose store or product does not match the master data."""
    enriched = lookup(
        raw, stores.selectExpr("store_id", "region AS listed_region"), ["store_id"]
    )
    product_names = products.selectExpr("product_id", "product_name AS listed_name")
    conditions = {
        "missing_store": "store_id IS NULL",
        "unknown_store": "store_id IS NOT NULL AND listed_region IS NULL",
        "wrong_region": "listed_region <> region",
        "missing_product": "product_id IS NULL",
        "unknown_product": "product_id IS NOT NULL AND listed_name IS NULL",
        "name_mismatch": "listed_name <> product_name",
    }
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    ]
    by_partition = lookup(enriched, product_names, ["product_id"]).groupBy(
        *RAW_PARTITIONS
    )
    return by_partition.agg(count("*").alias("row_count"), *counts)


def profile_date_formats(raw: DataFrame) -> DataFrame:
    """Profile each store's date formats and count dates with an ambiguous day and month."""
    date_str = col("order_date")
    format_name = try_element_at(
        lit(list(DATE_FORMAT_NAMES)), first_matching_format(date_str)
    )
    failure_reason = when(date_str.isNull(), "missing").otherwise("unparsed")
    # Day-first and month-first dates both start with two two-digit fields, one being the month.
    first = substring(date_str, 1, 2)
    second = substring(date_str, 4, 2)
    is_ambiguous = (greatest(first, second) <= "12") & (first != second)
    counts = (
        raw.withColumn("date_style", coalesce(format_name, failure_reason))
        .groupBy("store_id", "date_style")
        .agg(
            count("*").alias("row_count"),
            count_if(is_ambiguous).alias("swappable"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )
    return counts.selectExpr(
        "store_id",
        "date_style",
        "row_count",
        "row_count / sum(row_count) OVER (PARTITION BY store_id) AS store_share",
        "if(date_style IN ('day_first', 'month_first'), swappable, 0) AS ambiguous_count",
        "first_seen",
        "last_seen",
    )


def profile_currency_mappings(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Map raw currency values to cleaned codes and check whether each is valid for its region."""
    currency_counts = raw.groupBy("region", "currency").agg(
        count("*").alias("row_count")
    )
    cleaned = with_currency_code(currency_counts).withColumn(
        "well_formed", col("currency_clean").rlike(CURRENCY_CODE)
    )
    expected = stores.selectExpr(
        "region", "currency AS currency_clean", "true AS home_currency"
    )
    joined = lookup(cleaned, expected.distinct(), ["region", "currency_clean"])
    return joined.fillna(False, ["well_formed", "home_currency"])


def summarize_late_arrivals(orders: DataFrame) -> DataFrame:
    """Summarize upload lag per region and count orders that arrive after their month has ended."""
    order_day = to_date("order_date_parsed").alias("order_day")
    daily_counts = orders.groupBy("region", "date", order_day).count()
    lag_days = datediff("upload_day", "order_day")
    bucket = when(lag_days.isNull(), "unknown")
    for name, max_days in LAG_BUCKETS.items():
        bucket = bucket.when(lag_days <= max_days, name)
    is_earlier_month = col("order_day") < month_start(col("upload_day"))
    return (
        daily_counts.withColumn(
            "upload_day", to_date(parse_time(col("date"), "yyyy-MM-dd"))
        )
        .groupBy("region", bucket.otherwise("older").alias("lag_band"))
        .agg(
            F.sum("count").alias("row_count"),
            F.max(lag_days).alias("max_lag_days"),
            F.sum(when(is_earlier_month, col("count")).otherwise(0)).alias(
                "earlier_month_count"
            ),
        )
        .selectExpr(
            "region",
            "lag_band",
            "row_count",
            "row_count / sum(row_count) OVER (PARTITION BY region) AS region_share",
            "max_lag_days",
            "earlier_month_count",
        )
    )


def find_upload_gaps(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Find date ranges within the overall upload period in which a known store sent no data."""
    active_days = raw.select("store_id", to_date("uploaded_at").alias("day")).distinct()
    # Give every store sentinel dates just outside the period, so each gap lies between two rows.
    sentinels = active_days.agg(
        expr(
            "array(struct(date_sub(min(day), 1) AS day, false AS is_end),"
            " struct(date_add(max(day), 1) AS day, true AS is_end))"
        )
    ).scalar()
    known_stores = stores.select("store_id", "region")
    timeline = (
        known_stores.withColumn("fences", sentinels)
        .select("store_id", "region", inline("fences"))
        .unionByName(
            known_stores.join(active_days, "store_id").withColumn("is_end", lit(False))
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    return (
        timeline.withColumn("next", lead(struct("day", "is_end")).over(store_window))
        .selectExpr(
            "store_id",
            "region",
            "date_add(day, 1) AS gap_start",
            "date_sub(next.day, 1) AS gap_end",
            "datediff(next.day, day) - 1 AS gap_days",
            "next.is_end AS ongoing",
        )
        .filter("gap_days > 0")
    )
