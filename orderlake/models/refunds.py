"""Refund risk prediction for paid orders, using logistic regression on order features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit

from orderlake.functions.values import sum_or_zero
from orderlake.sources.scratch import Scratch

CATEGORIES = ("region", "store_id", "product_id", "payment_method")
_USUAL_MAX_QUANTITY = 5
_NUM_HASH_FEATURES = 2**15
# Gaussian prior variance per coefficient, in log-odds. Regularization weakens with more orders.
_EFFECT_VARIANCE = 0.25


def predict_refund_risk(orders: DataFrame, train_before: str) -> DataFrame:
    """Train on orders before ``train_before``; return predictions and labels for later orders.

    Training rows with identical features and label are aggregated into weighted samples, so cost
    per iteration scales with distinct feature combinations rather than with orders. Feature
    hashing makes unseen categories neutral.
    """
    order_time = col("order_date_parsed")
    clipped_quantity = least(greatest("quantity", lit(1)), lit(_USUAL_MAX_QUANTITY))
    paid_df = orders.filter(col("status").isin("completed", "refunded")).select(
        "order_id",
        (order_time < lit(train_before).cast("timestamp_ntz")).alias("trains"),
        (col("status") == "refunded").cast("double").alias("label"),
        clipped_quantity.cast("double").alias("units"),
        *(coalesce(name, lit("(none)")).alias(name) for name in CATEGORIES),
    )
    labelled_df = paid_df.filter(col("order_id").isNotNull())
    feature_cols = [*CATEGORIES, "units"]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    test_df = labelled_df.filter("NOT trains")

    with Scratch(orders.sparkSession) as scratch:
        train_df = scratch.save(
            labelled_df.filter("trains").groupBy(*feature_cols, "label").count()
        )
        row_count, refund_count = train_df.agg(
            sum_or_zero("count"), sum_or_zero(col("count") * col("label"))
        ).first()
        if 0 < refund_count < row_count:
            estimator = LogisticRegression(
                weightCol="count",
                regParam=1 / (_EFFECT_VARIANCE * row_count),
                standardization=False,
                maxIter=30,
                tol=1e-4,
            )
            # Save and reload to drop the training summary, whose session is not serializable.
            model_path = scratch.new_path()
            estimator.fit(hasher.transform(train_df)).save(model_path)
            scored_df = LogisticRegressionModel.load(model_path).transform(
                hasher.transform(test_df)
            )
            scored_df = scored_df.withColumn("risk", vector_to_array("probability")[1])
        else:
            scored_df = test_df.withColumn(
                "risk", lit((refund_count + 1) / (row_count + 2))
            )
    return scored_df.groupBy("order_id").agg(
        (F.max("label") == 1).alias("refunded"), avg("risk").alias("refund_probability")
    )
