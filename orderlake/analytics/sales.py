"""Revenue, store and payment reports. Windows run over daily or monthly totals, never orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from orderlake.functions.dates import month_start
from orderlake.functions.values import (
    is_completed,
    is_finite,
    is_flagged,
    revenue,
    sum_or_zero,
)
from orderlake.schemas import CURATED_PARTITIONS

STATUSES = ("completed", "cancelled", "refunded", "pending")


def filter_dated_sales(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null order timestamp."""
    return orders.filter(is_completed() & col("order_date_parsed").isNotNull())


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and unpriced orders by region, month and currency."""
    priced_count = count_if(is_finite(col("line_total")))
    return (
        filter_dated_sales(orders)
        .groupBy(*CURATED_PARTITIONS, "currency_clean")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("quantity").alias("units"),
            revenue().alias("revenue"),
            (F.count("*") - priced_count).alias("unpriced_count"),
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by region, currency and day."""
    return (
        filter_dated_sales(orders)
        .groupBy(
            "region", "currency_clean", to_date("order_date_parsed").alias("order_day")
        )
        .agg(F.count("*").alias("order_count"), revenue().alias("revenue"))
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, customers and revenue per currency by region, year and month."""
    levels = ["currency_clean", *CURATED_PARTITIONS]
    per_customer = (
        orders.filter(is_completed())
        .groupBy(*levels, "customer_id")
        .agg(F.count("*").alias("orders"), revenue().alias("amount"))
    )
    grains = lit(["month", "year", "region", "currency"])
    return (
        per_customer.groupingSets([levels[:depth] for depth in (1, 2, 3, 4)], *levels)
        .agg(
            grains[bit_count(grouping_id())].alias("grain"),
            F.sum("orders").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").alias("revenue"),
        )
        .select("grain", *levels, "order_count", "customer_count", "revenue")
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with its rolling 7-day sum, month to date and 7-day lag."""
    keys = ["region", "currency_clean"]
    by_day = Window.partitionBy(*keys).orderBy(unix_date("order_day"))
    mtd_window = Window.partitionBy(*keys, trunc("order_day", "month")).orderBy(
        "order_day"
    )
    total = F.sum("revenue")
    return daily_revenue(orders).withColumns(
        {
            "revenue_7d": total.over(by_day.rangeBetween(-6, 0)),
            "month_to_date": total.over(mtd_window),
            "revenue_week_before": coalesce(
                total.over(by_day.rangeBetween(-7, -7)), lit(0.0)
            ),
        }
    )


def store_scorecard(orders: DataFrame) -> DataFrame:
    """Compute order counts by status, refund rate and flagged row share per store and month."""
    order_count = F.count("*")
    status_counts = {status: count_if(col("status") == status) for status in STATUSES}
    paid_count = status_counts["completed"] + status_counts["refunded"]
    return orders.groupBy("store_id", "year", "month").agg(
        order_count.alias("order_count"),
        *(count.alias(f"{status}_count") for status, count in status_counts.items()),
        (order_count - sum(status_counts.values())).alias("other_count"),
        try_divide(status_counts["refunded"], paid_count).alias("refund_rate"),
        (count_if(is_flagged()) / order_count).alias("flagged_share"),
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Compute each payment method's share of regional sales and its month-over-month change."""
    month = col("order_month")

    def lag_one_month(column: str, *keys: str) -> Column:
        by_month = Window.partitionBy(*keys).orderBy(year(month) * 12 + F.month(month))
        return F.sum(column).over(by_month.rangeBetween(-1, -1))

    method_counts = (
        filter_dated_sales(orders)
        .withColumn("order_month", month_start(col("order_date_parsed")))
        .groupBy("region", month, "payment_method")
        .agg(F.count("*").alias("order_count"))
    )
    monthly_totals = (
        method_counts.groupBy("region", month)
        .agg(F.sum("order_count").alias("month_orders"))
        .withColumn("has_past", lag_one_month("month_orders", "region").isNotNull())
    )
    prev_share = coalesce(
        lag_one_month("order_share", "region", "payment_method"), lit(0.0)
    )
    return (
        method_counts.join(monthly_totals, ["region", "order_month"])
        .withColumn("order_share", col("order_count") / col("month_orders"))
        .withColumn(
            "share_change", when(col("has_past"), col("order_share") - prev_share)
        )
        .drop("month_orders", "has_past")
    )
