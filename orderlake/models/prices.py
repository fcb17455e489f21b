"""Price model with multiplicative region, store and product effects, fitted by median polish."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    log,
    percentile_approx,
    signum,
    when,
)

from orderlake.functions.values import is_null_or_nan, is_usable_price
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import Scratch, materialize

OFFER_KEY = ("region", "store_id", "product_id")
_EFFECT_KEYS = {
    "region_effect": ("region",),
    "product_effect": ("product_id",),
    "store_effect": ("region", "store_id"),
}
_BACKFIT_ORDER = (
    "region_effect",
    "product_effect",
    "store_effect",
    "product_effect",
    "store_effect",
)
# Log prices are clipped to this magnitude so that exp() stays finite and positive.
_MAX_LOG_PRICE = 700.0


def predict_prices(orders_df: DataFrame, train_before: str) -> DataFrame:
    """Predict a price per region, store and product from rows uploaded before ``train_before``.

    The log transform makes exchange rates and mark-ups additive, and medians are robust to outliers
    such as prices that are off by 100x. An unseen store or product contributes no effect.
    """
    price = col("unit_price")
    is_training = col("date") < train_before
    offer_stats_df = (
        orders_df.dropna(subset=["store_id", "product_id"])
        .groupBy(*OFFER_KEY)
        .agg(
            count_if(is_null_or_nan(price)).alias("missing_rows"),
            count_if(is_usable_price(price) & ~is_training).alias("held_out_rows"),
            _median(when(is_usable_price(price) & is_training, log(price))).alias(
                "log_price"
            ),
        )
    )
    with Scratch(orders_df.sparkSession) as scratch:
        offers_df = scratch.save(offer_stats_df)
        train_df = offers_df.filter(col("log_price").isNotNull())
        effects: dict[str, DataFrame] = {}
        for name in _BACKFIT_ORDER:
            other_effects = {
                other: df for other, df in effects.items() if other != name
            }
            residual = col("log_price") - sum(map(col, other_effects))
            by_effect_key = _with_effects(train_df, other_effects).groupBy(
                *_EFFECT_KEYS[name]
            )
            effects[name] = scratch.save(
                by_effect_key.agg(_median(residual).alias(name))
            )

        mean_region_effect = effects["region_effect"].agg(avg("region_effect")).scalar()
        log_price = expr(
            "coalesce(region_effect, any_region) + nvl(product_effect, 0) + nvl(store_effect, 0)"
        )
        clipped_log_price = signum(log_price) * least(
            F.abs(log_price), lit(_MAX_LOG_PRICE)
        )
        return materialize(
            _with_effects(offers_df, effects)
            .withColumn("any_region", mean_region_effect)
            .withColumn("predicted_price", exp(clipped_log_price))
            .select(*OFFER_KEY, "missing_rows", "held_out_rows", "predicted_price")
        )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, accuracy=1000)


def _with_effects(offers_df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    for name, effect_df in effects.items():
        offers_df = lookup(offers_df, effect_df, _EFFECT_KEYS[name])
    return offers_df
