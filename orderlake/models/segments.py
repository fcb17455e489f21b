"""K-means customer segmentation by frequency, recency and refund behaviour."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    to_date,
)

from orderlake.sources.scratch import Scratch, materialize

PROFILE_FEATURES = ("order_count", "recency_days", "refund_share")
MAX_RECENCY_DAYS = 365
_RESTARTS = 3


def segment_customers(
    orders: DataFrame, as_of_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's profile and segment, using the lowest-cost of several seeded fits.

    Identical profiles are aggregated into one weighted point, so k-means iterates over the much
    smaller set of distinct profiles.
    """
    days_since_order = datediff(lit(as_of_date), to_date(F.max("order_date_parsed")))
    recency = least(greatest(days_since_order, lit(0)), lit(MAX_RECENCY_DAYS))
    profiles = materialize(
        orders.dropna(subset=["customer_id", "order_date_parsed"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            recency.alias("recency_days"),
            (count_if(col("status") == "refunded") / count("*")).alias("refund_share"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = _standardize_features(profiles).alias("features")
    with Scratch(orders.sparkSession) as scratch:
        train_df = scratch.save(
            profiles.groupBy(*PROFILE_FEATURES).count().select(features, "count")
        )
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
            tol=0.01,
        )
        models = [
            estimator.setSeed(seed + restart).fit(train_df)
            for restart in range(_RESTARTS)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.select("*", features)).drop("features")


def _standardize_features(profiles: DataFrame) -> Column:
    """Build a feature vector scaled to zero mean and unit variance; constant features become 0."""
    features = [log("order_count"), col("recency_days"), col("refund_share")]
    feature_stats = profiles.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    return array_to_vector(array(*scaled))
