from pyspark.sql import functions as F

from parcelkit.operators.joins import join_counted, join_small


def plan_text(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_small_side_is_broadcast_only_under_its_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        under = join_small(big, small, "k", max_rows=100)
        over = join_small(big, small, "k", max_rows=5)
        assert "BroadcastHashJoin" in plan_text(under)
        assert "BroadcastHashJoin" not in plan_text(over)
        assert under.count() == over.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_keys_are_joined_like_others(spark):
    big = spark.range(1000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS key")
    counted = big.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("label", F.col("key") * 2)
    for hot_rows in (5000, 100):
        got = join_counted(big, counted, "key", hot_rows=hot_rows)
        assert sorted((r.id, r.key, r.label) for r in got.collect()) == [(i, k, 2 * k) for i in range(1000) for k in [i if i % 3 else 7]]
    assert "BroadcastHashJoin" in got._sc._jvm.PythonSQLUtils.explainString(got._jdf.queryExecution(), "simple")
