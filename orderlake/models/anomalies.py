"""Anomaly detection for daily store uploads, using each store's published history as a baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from orderlake.operators.cleaning import standardize
from orderlake.operators.dedup import get_earliest_uploads
from orderlake.operators.joins import lookup
from orderlake.quality.drilldown import FAILURE_METRICS
from orderlake.sources.scratch import materialize

# The store's share of a day's orders. It is unaffected by uniform growth across stores.
VOLUME = "volume_share"
VALUE_MIX = {
    "completed_share": "status = 'completed'",
    "cancelled_share": "status = 'cancelled'",
    "refunded_share": "status = 'refunded'",
    "card_share": "payment_method IN ('credit_card', 'debit_card')",
    "unknown_payment_share": "payment_method IS NULL",
}
ANOMALY_SCORE = 4.0
# Prior weight, in orders, for smoothing a store's baseline shares towards the overall shares.
_PRIOR_ORDERS = 100
# Median of the chi-squared(1) distribution, i.e. the median deviance from sampling noise alone.
_CHI_SQUARED_MEDIAN = 0.455


def score_store_days(raw_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the most anomalous signal and its score for each store and upload date.

    Each signal is a proportion: of daily volume, invalid rows, a status or a payment method.
    ``anomaly_score`` is comparable to an absolute z-score. Stores with history are also scored on
    days when they uploaded nothing.
    """
    history_counts_df = materialize(_aggregate_store_days(history_df))
    has_order_id = col("order_id").isNotNull()
    deduped_df = get_earliest_uploads(
        raw_df.filter(has_order_id), ["order_id", "date"]
    ).unionByName(raw_df.filter(~has_order_id))
    upload_counts_df = materialize(_aggregate_store_days(standardize(deduped_df)))

    upload_dates = upload_counts_df.agg(collect_set("date")).scalar()
    expected_df = (
        history_counts_df.select("store_id")
        .distinct()
        .withColumn("dates", upload_dates)
    )
    store_days_df = expected_df.select("store_id", explode("dates").alias("date"))
    signals_df = _unpivot_signals(
        store_days_df.join(upload_counts_df, ["store_id", "date"], "full").fillna(0)
    )

    scored_signal = struct("anomaly_score", "signal", "observed", "usual")
    return (
        _with_score(
            _with_baseline_share(signals_df.filter("trials > 0"), history_counts_df)
        )
        .groupBy("store_id", "date", "order_count")
        .agg(F.max(scored_signal).alias("worst"))
        .select("store_id", "date", "order_count", "worst.*")
        .withColumn("is_anomalous", col("anomaly_score") >= ANOMALY_SCORE)
    )


def _with_baseline_share(
    signals_df: DataFrame, history_counts_df: DataFrame
) -> DataFrame:
    """Add ``usual``: the store's all-time share, smoothed towards the share across all stores."""
    count_cols = ["order_count", *FAILURE_METRICS, *VALUE_MIX]
    store_totals_df = history_counts_df.groupBy("store_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    history_df = _unpivot_signals(store_totals_df.withColumn("date", lit("all")))
    store_history_df = history_df.selectExpr(
        "store_id", "signal", "hits AS past_hits", "trials AS past_trials"
    )
    prior_df = history_df.groupBy("signal").agg(
        expr("(sum(hits) + 0.5) / (sum(trials) + 1) AS prior")
    )
    hits = zeroifnull("past_hits") + _PRIOR_ORDERS * col("prior")
    trials = zeroifnull("past_trials") + _PRIOR_ORDERS
    joined_df = lookup(
        lookup(signals_df, store_history_df, ["store_id", "signal"]),
        prior_df,
        ["signal"],
        "inner",
    )
    return joined_df.withColumn("usual", hits / trials)


def _aggregate_store_days(orders_df: DataFrame) -> DataFrame:
    conditions = {
        name: check.is_unexpected(orders_df.schema)
        for name, check in FAILURE_METRICS.items()
    }
    conditions |= {name: expr(condition) for name, condition in VALUE_MIX.items()}
    count_cols = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    by_store_day = orders_df.dropna(subset=["store_id"]).groupBy("store_id", "date")
    return by_store_day.agg(count("*").alias("order_count"), *count_cols)


def _unpivot_signals(store_days_df: DataFrame) -> DataFrame:
    """Unpivot to one row per store, date and ``signal``, with ``hits`` and ``trials`` counts."""
    daily_totals_df = store_days_df.groupBy("date").agg(
        F.sum("order_count").alias("all_orders")
    )
    count_cols = [col("order_count").alias(VOLUME), *FAILURE_METRICS, *VALUE_MIX]
    return (
        lookup(store_days_df, daily_totals_df, ["date"])
        .unpivot(
            ["store_id", "date", "order_count", "all_orders"],
            count_cols,
            "signal",
            "hits",
        )
        .withColumn("trials", expr(f"if(signal = '{VOLUME}', all_orders, order_count)"))
    )


def _with_score(signals_df: DataFrame) -> DataFrame:
    """Add the ``observed`` share and ``anomaly_score``, the square root of its binomial deviance.

    Real data is overdispersed, so with enough orders every day would be flagged. To correct for
    this, each signal's deviances are scaled down until their median is in line with sampling noise.
    """

    def kl_term(share: Column, expected: Column) -> Column:
        return when(share > 0, share * log(share / expected)).otherwise(0.0)

    observed = col("hits") / col("trials")
    baseline = col("usual")
    kl_divergence = greatest(
        kl_term(observed, baseline) + kl_term(1 - observed, 1 - baseline), lit(0.0)
    )
    deviances_df = materialize(
        signals_df.withColumns(
            {"observed": observed, "deviance": 2 * col("trials") * kl_divergence}
        )
    )
    dispersion = percentile_approx("deviance", 0.5) / _CHI_SQUARED_MEDIAN
    dispersion_df = deviances_df.groupBy("signal").agg(
        greatest(dispersion, lit(1.0)).alias("noise")
    )
    joined_df = lookup(deviances_df, dispersion_df, ["signal"])
    return joined_df.withColumn("anomaly_score", sqrt(col("deviance") / col("noise")))
