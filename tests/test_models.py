"""Evaluate models on held-out data and check that they produce valid output on edge cases."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat

from orderlake.models import (
    anomalies,
    forecast,
    prices,
    queries,
    refunds,
    rule_suggestions,
)
from orderlake.quality.checks import evaluate
from orderlake.sources.lake import load_table
from tests.comparison import connect_duckdb
from tests.samples import curated, create_dataframe, order, raw, stored_order, values

PURCHASES_CTE = """
    purchases AS (
        SELECT customer_id, product_id, min(order_date_parsed) < '2026-07-01' AS trains
        FROM curated_orders SEMI JOIN products USING (product_id)
        WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date_parsed IS NOT NULL
        GROUP BY ALL),
    owned AS (FROM purchases WHERE trains),
    unbought AS (
        FROM (FROM (SELECT DISTINCT customer_id FROM owned), (SELECT product_id FROM products))
        ANTI JOIN owned USING (customer_id, product_id))
"""


def test_refund_risk_meets_auc_and_calibration_thresholds(spark, large_data):
    scores_pdf = queries.refund_risk_model(spark, large_data).toArrow().to_pandas()
    num_positives = scores_pdf.refunded.sum()
    num_negatives = (~scores_pdf.refunded).sum()
    rank_sum = scores_pdf.refund_probability.rank()[scores_pdf.refunded].sum()
    auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert auc >= 0.65
    assert (
        abs(scores_pdf.refund_probability.mean() - scores_pdf.refunded.mean()) <= 0.03
    )
    assert scores_pdf.order_id.is_unique


def test_refund_risk_scores_unseen_and_null_inputs(spark):
    null_features = dict.fromkeys(
        ["store_id", "product_id", "payment_method", "quantity"]
    )
    held_out_orders = [
        stored_order("x", 8, region="new", **null_features),
        stored_order("x", 9, status="refunded"),
    ]
    for training_orders in (
        [],
        [stored_order("a", 1), stored_order("b", 1, status="refunded")],
    ):
        (score,) = refunds.predict_refund_risk(
            curated(spark, *training_orders, *held_out_orders), "2026-07-01"
        ).collect()
        assert score.refunded and 0 <= score.refund_probability <= 1


def test_most_held_out_prices_are_predicted_within_ten_percent(spark, large_data):
    share_within_tolerance = connect_duckdb(
        large_data, result=queries.price_imputation_model(spark, large_data)
    ).sql(
        """
        SELECT avg((abs(predicted_price - unit_price) <= 0.1 * unit_price)::INTEGER)
        FROM curated_orders JOIN result USING (region, store_id, product_id)
        WHERE date >= '2026-08-01' AND isfinite(unit_price) AND unit_price > 0"""
    )
    assert share_within_tolerance.fetchall()[0][0] >= 0.5


def test_price_model_excludes_held_out_and_invalid_prices_from_training(spark):
    orders_df = curated(
        spark,
        stored_order("a", date="2026-01-01", unit_price=8.0),
        stored_order("b", date="2026-01-01", unit_price=float("nan")),
        stored_order("c", date="2026-01-01", unit_price=-1.0),
        stored_order(
            "d", unit_price=999.0, region="new", store_id="new", product_id="new"
        ),
    )
    predictions_df = prices.predict_prices(orders_df, train_before="2026-08-01")
    assert values(
        predictions_df, "region", "missing_rows", "held_out_rows", "predicted_price"
    ) == [
        ("US", 1, 0, pytest.approx(8.0)),
        ("new", 0, 1, pytest.approx(8.0)),
    ]


def test_forecast_wape_is_at_most_18_percent(spark, large_data):
    forecast_rows = queries.daily_order_forecast(spark, large_data).collect()
    total_abs_error = sum(
        abs(row.forecast_orders - row.actual_orders) for row in forecast_rows
    )
    assert len(forecast_rows) == 28 * len({row.region for row in forecast_rows})
    assert total_abs_error <= 0.18 * sum(row.actual_orders for row in forecast_rows)


def test_forecast_is_zero_for_inactive_region_and_omits_unseen_region(spark):
    orders_df = curated(spark, stored_order("a", 1), stored_order("b", 8, region="new"))
    forecast_df = forecast.forecast_daily_orders(
        orders_df, date(2026, 1, 1), date(2026, 8, 13)
    )
    assert set(values(forecast_df, "region", "forecast_orders")) == {("US", 0.0)}


@pytest.mark.parametrize("data", ["large_data", "odd_data"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, request, data):
    segments_pdf = (
        queries.customer_segments(spark, request.getfixturevalue(data))
        .toArrow()
        .to_pandas()
    )
    features = np.column_stack(
        [
            np.log(segments_pdf.order_count),
            segments_pdf.recency_days,
            segments_pdf.refund_share,
        ]
    )
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-12
    )
    labels, assignments = np.unique(segments_pdf.segment, return_inverse=True)
    centroids = np.array(
        [features[segments_pdf.segment == label].mean(axis=0) for label in labels]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) <= set(range(5))
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    hits = connect_duckdb(
        large_data, result=queries.product_recommendations(spark, large_data)
    ).sql(
        f"""
        WITH {PURCHASES_CTE},
        popular AS (
            FROM unbought
            LEFT JOIN (SELECT product_id, count(*) AS n FROM owned GROUP BY ALL) USING (product_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) <= 10)
        SELECT (SELECT count(DISTINCT customer_id) FROM result NATURAL JOIN purchases),
               (SELECT count(DISTINCT customer_id) FROM popular NATURAL JOIN purchases)"""
    )
    [(model_hits, baseline_hits)] = hits.fetchall()
    assert model_hits > baseline_hits


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, request, data):
    data_dir = request.getfixturevalue(data)
    candidates_sql = f"WITH {PURCHASES_CTE} SELECT customer_id, list(product_id) FROM unbought GROUP BY ALL"
    candidates_by_customer = dict(
        connect_duckdb(data_dir).sql(candidates_sql).fetchall()
    )
    recommendations_by_customer = defaultdict(list)
    for customer_id, *recommendation in values(
        queries.product_recommendations(spark, data_dir)
    ):
        recommendations_by_customer[customer_id].append(recommendation)
    assert set(recommendations_by_customer) == set(candidates_by_customer)
    for customer_id, recommendations in recommendations_by_customer.items():
        ranks, products, scores = zip(*recommendations)
        assert ranks == tuple(
            range(1, min(10, len(candidates_by_customer[customer_id])) + 1)
        )
        assert len(set(products) & set(candidates_by_customer[customer_id])) == len(
            products
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


def test_stores_with_no_uploads_or_missing_prices_are_anomalous(spark):
    stores = ["silent", "unpriced", *(f"usual-{i}" for i in range(8))]
    history = [
        stored_order("old", store_id=store) for store in stores for _ in range(200)
    ]
    uploads = [
        order(
            f"{store}-{i}",
            store_id=store,
            unit_price=None if store == "unpriced" else "1",
        )
        for store in stores[1:]
        for i in range(40)
    ]
    scores_df = anomalies.score_store_days(
        raw(spark, *uploads), curated(spark, *history)
    )
    assert values(scores_df.where("is_anomalous"), "store_id", "signal") == [
        ("silent", "volume_share"),
        ("unpriced", "missing_prices"),
    ]


def test_normal_variation_is_not_anomalous_at_high_volume(spark):
    def replicate_orders(template_df, volumes):
        stores_df = create_dataframe(spark, "store string, orders int", volumes.items())
        orders_df = stores_df.selectExpr(
            "store", "explode(sequence(1, orders)) AS n"
        ).join(template_df)
        return orders_df.withColumns(
            {"store_id": col("store"), "order_id": concat("store", "n")}
        )

    history_df = replicate_orders(
        curated(spark, stored_order("old")), dict.fromkeys("abcdefgh", 5000)
    )
    volumes = dict(zip("abcdefgh", [4500, 5500, 4600, 5400, 4400, 5600, 5000, 100]))
    uploads_df = replicate_orders(raw(spark, order("new")), volumes)
    scores_df = anomalies.score_store_days(uploads_df, history_df)
    assert values(scores_df.where("is_anomalous"), "store_id") == ["h"]


def test_anomaly_scores_are_finite_on_edge_cases(spark, odd_data):
    scores = values(queries.upload_anomaly_scores(spark, odd_data), "anomaly_score")
    assert scores and all(math.isfinite(score) and score >= 0 for score in scores)


def test_suggested_rules_accept_history_and_detect_invalid_status(spark, small_data):
    history_df = load_table(spark, small_data, "curated_orders")
    suggested_checks = rule_suggestions.suggest_checks(history_df)
    assert {check.kind for check in suggested_checks} == {
        "not_null",
        "unique",
        "between",
        "regex",
    }
    corrupted_df = history_df.replace("completed", "done", "status")
    failed_checks_df = evaluate(corrupted_df, suggested_checks).where("NOT success")
    assert values(failed_checks_df, "expectation_type", "column_name") == [
        ("regex", "status")
    ]


def test_all_suggested_rules_can_be_evaluated_on_edge_cases(spark, odd_data):
    checked_counts = values(
        queries.suggest_quality_rules(spark, odd_data), "checked_count"
    )
    assert checked_counts and None not in checked_counts
