from orderlake.operators.ranking import first_per_group


def test_first_per_group_avoids_rank_column_name_collisions(spark):
    df = spark.createDataFrame(
        [("a", 2, "later", 0), ("a", 1, "first", 0)],
        "id string, at int, _Rank string, _rank_ int",
    )
    assert first_per_group(df, ["id"], ["at"]).collect() == [("a", 1, "first", 0)]
