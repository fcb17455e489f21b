"""Compare estimates with exact results on edge cases and on data exceeding sketch capacity."""

import pytest

from orderlake.sketches import frequent, membership, queries, sampling
from orderlake.sources.lake import load_table
from tests.comparison import connect_duckdb
from tests.samples import curated, create_dataframe, values


@pytest.fixture(params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    violations = connect_duckdb(
        data, result=queries.approx_distinct_counts(spark, data)
    ).sql(
        """
        WITH exact AS (
            SELECT CASE grouping(region, month) WHEN 0 THEN 'month' WHEN 1 THEN 'region'
                        ELSE 'all' END AS grain,
                   region, year, month, count(*) AS n,
                   count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
            FROM curated_orders GROUP BY GROUPING SETS ((region, year, month), (region), ()))
        FROM exact e FULL JOIN result r
            ON (e.grain, e.region, e.year, e.month)
               IS NOT DISTINCT FROM (r.grain, r.region, r.year, r.month)
        WHERE row_count IS DISTINCT FROM n
           OR abs(customer_estimate - customers) > greatest(2, 0.05 * customers)
           OR abs(order_estimate - orders) > greatest(2, 0.05 * orders)"""
    )
    assert violations.fetchall() == []


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = connect_duckdb(data).sql("""
        SELECT (region, currency_clean), list(line_total ORDER BY line_total) FROM curated_orders
        WHERE status = 'completed' AND isfinite(line_total) GROUP BY ALL""")
    totals_by_group = dict(groups.fetchall())
    for row in queries.approx_order_value_quantiles(spark, data).collect():
        totals = totals_by_group.pop((row.region, row.currency_clean))
        size = len(totals)
        tolerance = 0.002 * len(totals) + 1
        assert (row.order_count, row.min_total, row.max_total) == (
            size,
            totals[0],
            totals[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = totals.index(estimate)
            assert (
                rank + 1 - tolerance
                <= quantile * size
                <= rank + totals.count(estimate) + tolerance
            )
    assert not totals_by_group


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data):
    violations = connect_duckdb(data, result=queries.approx_hot_keys(spark, data)).sql(
        """
        WITH exact AS (
            SELECT column_name, key_value, count(*) AS n
            FROM (UNPIVOT raw_orders ON order_id, customer_id, product_id, store_id
                  INTO NAME column_name VALUE key_value)
            GROUP BY ALL)
        SELECT *, (SELECT count(*) FROM raw_orders) AS total
        FROM exact FULL JOIN result USING (column_name, key_value)
        WHERE if(row_estimate IS NULL, n >= 0.001 * total,
                 coalesce(n, 0) < 0.0005 * total OR abs(row_estimate - n) > 0.0005 * total)"""
    )
    assert violations.fetchall() == []


def test_merging_full_sketches_retains_value_at_frequency_threshold(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "if(id % 1000 = 0, -1, id) AS key"
    )
    [hot_key] = frequent.frequent_values(df, ["key"]).collect()
    assert hot_key.key_value == "-1" and abs(hot_key.row_estimate - 400) <= 200


def test_empty_table_has_no_frequent_values(spark):
    assert frequent.frequent_values(curated(spark), ["order_id"]).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data):
    counts = connect_duckdb(data, result=queries.approx_seen_orders(spark, data)).sql(
        """
        SELECT count(*) FILTER (is_stored AND NOT maybe_stored),
               count(*) FILTER (maybe_stored AND NOT is_stored),
               count(*) FILTER (NOT is_stored),
               count(*) FILTER (raw_rows IS DISTINCT FROM n OR maybe_stored IS NULL)
        FROM (SELECT order_id, count(*) AS n,
                     (order_id IN (SELECT order_id FROM curated_orders)) IS TRUE AS is_stored
              FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id)
        FULL JOIN result USING (order_id)"""
    )
    [(false_negatives, false_positives, new_id_count, mismatches)] = counts.fetchall()
    assert false_negatives == mismatches == 0
    assert false_positives <= max(5, 0.01 * new_id_count)


def test_empty_bloom_filter_reports_every_order_as_new(spark):
    ids_df = create_dataframe(spark, "order_id string", [("a",)])
    assert values(
        membership.probe_bloom_filter(
            ids_df, membership.build_bloom_filter(curated(spark))
        )
    ) == [("a", False)]


def test_stratified_sample_has_exact_sizes_and_weights(spark, data):
    violations = connect_duckdb(
        data, result=queries.stratified_audit_sample(spark, data)
    ).sql(
        """
        WITH population AS (
            SELECT DISTINCT region, order_id, true AS listed,
                   date_parse_failed OR currency_invalid OR price_missing AS flagged
            FROM curated_orders WHERE order_id IS NOT NULL)
        SELECT region, flagged FROM population FULL JOIN result USING (region, flagged, order_id)
        GROUP BY ALL
        HAVING count(listed) < count(*) OR count(weight) <> least(100, count(*))
            OR max(stratum_orders) <> count(*) OR abs(sum(weight) - count(*)) > 1e-6"""
    )
    assert violations.fetchall() == []


def test_sample_is_deterministic_for_given_seed(spark, odd_data):
    orders_df = load_table(spark, odd_data, "curated_orders")
    sample = values(sampling.draw_audit_sample(orders_df, size=5, seed=1))
    assert (
        values(
            sampling.draw_audit_sample(
                orders_df.union(orders_df).repartition(3), 5, seed=1
            )
        )
        == sample
    )
    assert values(sampling.draw_audit_sample(orders_df, size=5, seed=2)) != sample
