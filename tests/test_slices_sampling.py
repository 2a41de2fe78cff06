from parcelkit.operators.sampling import head, random_sample, stride_sample
from parcelkit.operators.slices import assign_batches, batch_progress, cut_points


def test_cut_points_use_double_precision():
    assert cut_points(90) == [9, 18, 27, 36, 45, 54, 62, 72, 81, 90]


def test_assign_batches_matches_cuts(spark):
    df = spark.range(90).withColumnRenamed("id", "row_idx").repartition(7)
    got = dict(assign_batches(df).select("row_idx", "slice").collect())
    cuts = [0] + cut_points(90)
    for r in range(90):
        s = got[r]
        assert cuts[s - 1] <= r < cuts[s]


def test_batch_progress_has_all_slices(spark):
    df = spark.range(3).withColumnRenamed("id", "row_idx")
    out = batch_progress(assign_batches(df).selectExpr("row_idx", "slice", "IF(row_idx = 1, 'x', NULL) AS error"))
    rows = out.collect()
    assert [r["slice"] for r in rows] == list(range(1, 11))
    assert sum(r["processed"] for r in rows) == 3 and rows[-1]["cum_rejected"] == 1
    assert all(r["processed"] == r["accepted"] + r["rejected"] for r in rows)


def test_head_stride_and_sample(spark):
    df = spark.range(2500).withColumnRenamed("id", "row_idx").repartition(5)
    assert [r[0] for r in head(df, 3, "row_idx").collect()] == [0, 1, 2]
    assert sorted(r[0] for r in stride_sample(df, 1000).collect()) == [0, 1000, 2000]
    a = sorted(r[0] for r in random_sample(df, "row_idx", 7, 0).collect())
    b = sorted(r[0] for r in random_sample(df.repartition(3), "row_idx", 7, 0).collect())
    assert a == b and len(set(a)) == 7
    assert random_sample(df.limit(4), "row_idx", 7, 0).count() == 4
