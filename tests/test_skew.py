from pyspark.sql.functions import col, spark_partition_id

from accrue.operators.skew import find_hot_keys, salted_join
from tests.support import assert_same_rows, make_df


def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, like_a_cluster
):
    skewed_df = make_df(
        spark, key=["hot"] * 95 + ["mild"] * 3 + ["unknown", None], id=range(100)
    )
    lookup_df = make_df(spark, key=["hot", "mild", "unused"], value=[1, 2, 3])
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", task_rows=10)
    assert find_hot_keys(skewed_df, ["key"], task_rows=10).collect() == [("hot", 10)]
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 50
    )


def test_find_hot_keys_does_not_limit_key_count(spark):
    df = spark.range(60_000).withColumn("key", col("id") % 20_000)
    assert find_hot_keys(df, ["key"], task_rows=2).groupBy(
        "parts"
    ).count().collect() == [(2, 20_000)]
