import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelkit.operators.ordinal import dense_index
from parcelkit.operators.sequence import with_neighbour


def test_dense_index_equals_row_number_for_any_partitioning(spark):
    keys = random.Random(3).sample(range(10**9), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    want = {k: i for i, k in enumerate(sorted(keys))}
    for parts in (1, 4, 11):
        got = dict(dense_index(df.repartition(parts), ["k"], num_partitions=parts).select("k", "row_idx").collect())
        assert got == want


def test_dense_index_is_right_when_bounds_are_sampled_and_all_columns_written(spark, tmp_path):
    df = spark.range(300_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    for parts in (2, 8, 32):
        path = str(tmp_path / str(parts))
        dense_index(df, ["k"], num_partitions=parts).write.parquet(path)
        got = spark.read.parquet(path).orderBy("k").select("row_idx").toPandas().row_idx
        assert (got == range(300_000)).all()


def test_previous_row_within_key_matches_window(spark):
    rnd = random.Random(5)
    # One hot key holds most rows, as a much-fetched url would.
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 30)}", i, rnd.randint(0, 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, t long, v int")
    got = with_neighbour(df, "key", ["t"], ["v"]).select("key", "t", "prev_exists", "prev_v")
    w = Window.partitionBy("key").orderBy("t")
    want = df.select("key", "t", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).isNotNull().alias("prev_exists"))
    assert sorted(got.collect()) == sorted(want.select("key", "t", "prev_exists", "prev_v").collect())
    nxt = with_neighbour(df, "key", ["t"], ["v"], prefix="next_", offset=1)
    want_n = df.select("key", "t", F.lead("v").over(w).alias("next_v"))
    assert sorted(nxt.select("key", "t", "next_v").collect()) == sorted(want_n.collect())
