"""Test that skew handling for hot keys preserves results and distributes rows across tasks."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from orderlake.analytics.products import compute_product_affinity
from orderlake.audits import files
from orderlake.operators import ranking, skew
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.timeline import Timeline
from orderlake.plain_sql import load_statement
from orderlake.sources.lake import load_table
from tests.comparison import assert_matches_sql
from tests.samples import create_dataframe, values

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on key 0 and make Spark treat it as large."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


@pytest.fixture
def small_segments(configure):
    """Disable AQE partition coalescing so that small range partitions stay separate."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def count_rows_per_task(df) -> list[int]:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def test_product_affinity_is_independent_of_tile_size(spark, odd_data):
    pairs_df = compute_product_affinity(
        load_table(spark, odd_data, "curated_orders"), products_per_tile=1
    )
    assert_matches_sql(pairs_df, load_statement("product_affinity"), odd_data)


def test_hot_key_predicate_matches_hot_keys_or_all_keys_when_over_limit(skewed):
    assert (
        values(
            skewed.filter(skew.build_hot_key_predicate(skewed, ["key"], 2000)), "key"
        )
        == [0] * 20_000
    )
    assert skew.build_hot_key_predicate(skewed, ["id"], 2000) is None
    assert (
        skewed.filter(
            skew.build_hot_key_predicate(skewed, ["key"], 2000, max_listed=0)
        ).count()
        == ROW_COUNT
    )


@pytest.mark.parametrize("key", ["id", "if(id % 6 = 0, 0, id)"])
def test_partition_count_scales_with_row_count(spark, configure, key):
    configure({"spark.sql.shuffle.partitions": "2"})
    df = spark.range(1_200_000).selectExpr(f"{key} AS key")
    rows_per_task = count_rows_per_task(
        skew.apply_per_key(df, ["key"], lambda subset_df: subset_df)
    )
    assert sum(rows_per_task) == 1_200_000
    assert max(rows_per_task) < 250_000


def test_timeline_distributes_hot_key_across_tasks(skewed):
    timeline = Timeline(["key"], ["id"])
    lagged_df = timeline.apply(
        skewed, lambda df, window: window.previous(df, "before", col("id")), 2000
    )
    assert max(count_rows_per_task(lagged_df)) < ROW_COUNT / 6
    assert lagged_df.filter("before = id - 3").count() == ROW_COUNT / 3 - 1


def test_lookup_distributes_hot_key_across_tasks(skewed):
    rows_per_task = count_rows_per_task(
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )
    assert sum(rows_per_task) == ROW_COUNT
    assert max(rows_per_task) < ROW_COUNT / 6


def test_top_per_group_is_exact_for_large_n(skewed):
    top_df = ranking.top_per_group(
        skewed.filter("key = 0"), ["key"], ["id"], 1500, "place"
    )
    assert values(top_df, "place", "id") == [(i + 1, 3 * i) for i in range(1500)]


@pytest.mark.parametrize("hot_key_rows", [5, skew.HOT_KEY_ROWS])
def test_lower_medians_are_exact(spark, small_segments, hot_key_rows):
    rng = random.Random(0)
    groups = {
        size: [round(rng.gauss(0, 50), 1) for _ in range(size)]
        for size in (1, 2, 5, 400)
    }
    groups[None] = [1e300, -1e300, 0.0, 1e-300, 7.0, 7.0000001]
    df = create_dataframe(
        spark, "key int, x double", [(key, x) for key in groups for x in groups[key]]
    )
    medians = dict(
        values(ranking.lower_median(df, ["key"], "x", hot_key_rows), "key", "median")
    )
    assert medians == {
        key: statistics.median_low(group) for key, group in groups.items()
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(500, node) for node in range(501, 540)]
    edges_df = create_dataframe(
        spark,
        "a bigint, b bigint",
        [*chain_edges, *star_edges, (900, 901), (901, 900), (999, 999)],
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    assert sorted(sorted(row[1]) for row in components_df.collect()) == [
        list(range(121)),
        list(range(500, 540)),
        [900, 901],
    ]
