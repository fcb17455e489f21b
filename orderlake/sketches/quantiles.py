"""Approximate percentiles of order values, computed without a full sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from orderlake.functions.values import is_completed, is_finite

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Maximum rank error of an estimate, as a fraction of its group's row count.
RANK_ERROR = 0.0005


def order_value_quantiles(orders_df: DataFrame) -> DataFrame:
    """Return the exact range and approximate percentiles of completed totals per region and currency."""
    line_total = col("line_total")
    estimates = percentile_approx(
        line_total, list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    return (
        orders_df.filter(is_completed() & is_finite(line_total))
        .groupBy("region", "currency_clean")
        .agg(
            count("*").alias("order_count"),
            F.min(line_total).alias("min_total"),
            F.max(line_total).alias("max_total"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
