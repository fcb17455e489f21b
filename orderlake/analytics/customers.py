"""Customer reports. Orders are pre-aggregated by day or month to reduce guest account skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    lag,
    months_between,
    to_date,
)

from orderlake.analytics.sales import filter_dated_sales
from orderlake.functions.dates import month_start
from orderlake.functions.values import revenue
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize


def customer_value(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency, spend and frequency quintile per customer and currency.

    Quintiles come from a histogram of order counts, which avoids ranking all customers of a
    currency in a single task.
    """
    order_ts = col("order_date_parsed")
    customer_key = ["customer_id", "currency_clean"]
    daily_totals = (
        _sales_with_customer_id(orders)
        .groupBy(*customer_key, to_date(order_ts).alias("day"))
        .agg(
            count("*").alias("orders"),
            revenue().alias("amount"),
            F.min(order_ts).alias("first_at"),
            F.max(order_ts).alias("last_at"),
        )
    )
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*customer_key).orderBy("day"))
    )
    customers = materialize(
        daily_totals.withColumn("gap", gap)
        .groupBy(*customer_key)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("amount").alias("revenue"),
            F.min("first_at").alias("first_order_at"),
            F.max("last_at").alias("last_order_at"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    histogram_key = ["currency_clean", "order_count"]
    window = Window.partitionBy("currency_clean")
    quintiles = (
        customers.groupBy(*histogram_key)
        .count()
        .select(
            *histogram_key,
            F.sum("count").over(window).alias("everyone"),
            (F.sum("count").over(window.orderBy("order_count")) - col("count")).alias(
                "rarer"
            ),
        )
        .selectExpr(
            *histogram_key, "int(1 + 5 * rarer div everyone) AS frequency_quintile"
        )
    )
    return lookup(customers, quintiles, histogram_key)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by month of first purchase."""
    active_months = collect_set(month_start(col("order_date_parsed"))).alias("months")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        _sales_with_customer_id(orders)
        .groupBy("customer_id")
        .agg(active_months)
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _sales_with_customer_id(orders: DataFrame) -> DataFrame:
    return filter_dated_sales(orders).filter(col("customer_id").isNotNull())
