"""Daily order forecasts per region: a linear trend with multiplicative day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)


def forecast_daily_orders(
    orders_df: DataFrame, train_start: date, train_end: date, horizon: int = 28
) -> DataFrame:
    """Fit on ``train_start`` to ``train_end`` inclusive and forecast the next ``horizon`` days.

    Orders are aggregated by region and day first, so each window partition has one row per day.
    """
    day = col("order_day")
    forecast_end = train_end + timedelta(days=horizon)
    daily_counts_df = (
        orders_df.select("region", to_date("order_date_parsed").alias("order_day"))
        .filter(day.between(train_start, forecast_end))
        .groupBy("region", day)
        .count()
    )
    date_spine_df = (
        daily_counts_df.groupBy("region")
        .agg(map_from_entries(collect_list(struct(day, "count"))).alias("by_day"))
        .filter(array_min(map_keys("by_day")) <= train_end)
        .withColumn("order_day", explode(sequence(lit(train_start), lit(forecast_end))))
        .select(
            "region",
            day,
            zeroifnull(try_element_at("by_day", day)).alias("actual_orders"),
        )
    )

    is_training = day <= train_end
    train_orders = when(is_training, col("actual_orders"))
    day_index = datediff(day, lit(train_start))
    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", dayofweek(day))
    slope = regr_slope(train_orders, day_index).over(region_window)
    linear_fit = (
        regr_intercept(train_orders, day_index).over(region_window) + slope * day_index
    )
    trend = col("trend")
    seasonal_factor = try_divide(
        F.sum(train_orders).over(weekday_window),
        F.sum(when(is_training, trend)).over(weekday_window),
    )
    return (
        date_spine_df.withColumn("trend", greatest(linear_fit, lit(0.0)))
        .withColumn("forecast_orders", trend * coalesce(seasonal_factor, lit(1.0)))
        .filter(~is_training)
        .drop("trend")
    )
