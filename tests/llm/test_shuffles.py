import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from orderlake.llm.documents import key_columns, deduplicate_excluding
from orderlake.llm.quality_rules import drop_rejected
from orderlake.llm.workspace import group_by_shard, materialize
from tests.llm.corpora import documents, generate_text


def test_shards_are_partitioned_evenly_in_one_shuffle(spark, configure, capsys):
    def count_rows(shard: pa.Table) -> pa.Table:
        return pa.table({"rows": [shard.num_rows]})

    configure({"spark.sql.shuffle.partitions": "5"})
    df = spark.range(100).selectExpr("id % 10 AS shard")
    shard_sizes_df = group_by_shard(df).applyInArrow(count_rows, "rows long")
    shard_partitions_df = shard_sizes_df.select(spark_partition_id(), "rows")
    assert sorted(shard_partitions_df.collect()) == [
        (partition, 10) for partition in range(5) for _ in range(2)
    ]
    shard_sizes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_deduplication_shuffles_text_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(spark, ["a", "b"])
    deduplicate_excluding(
        docs_df, materialize(docs_df.select(*key_columns()))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_quality_filter_does_not_shuffle_text(spark, capsys):
    drop_rejected(documents(spark, ["junk", generate_text(1, 20)])).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_materialize_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes = [
        row.size
        for row in materialize(
            texts_df.mapInArrow(get_batch_sizes, "size long")
        ).collect()
    ]
    assert sum(batch_sizes) >= 200 * 100_000 and max(batch_sizes) < 3 << 20
    assert spark.conf.get(config_key) == original_value
