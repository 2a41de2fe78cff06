import random

import pandas as pd
import pytest

from parcelkit.operators.profile import infer_column_types, profile
from parcelkit.operators.value_counts import count_values, merge_counts, profile_counts
from parcelkit.session import stage


def test_numeric_profile_matches_pandas(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,), (None,)], "x int")
    r = profile(df).collect()[0]
    s = pd.Series([1, 2, 4, 10])
    assert r["count"] == 4 and r["n_unique"] is None
    assert r["mean"] == pytest.approx(4.25) and r["std"] == pytest.approx(s.std())
    assert (r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == pytest.approx((1, 1.75, 3, 5.5, 10))


def test_text_profile_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "x string")
    r = profile(df).collect()[0]
    assert (r["count"], r["n_unique"], r["top"], r["freq"]) == (4, 2, "a", 2)
    assert r["mean"] is None


def test_empty_and_single_value_columns(spark):
    df = spark.createDataFrame([(None, 5.0)], "t string, x double")
    rows = {r["column_name"]: r for r in profile(df).collect()}
    assert rows["t"]["count"] == 0 and rows["t"]["n_unique"] is None and rows["t"]["top"] is None
    assert rows["x"]["count"] == 1 and rows["x"]["std"] is None and rows["x"]["p50"] == 5.0
    empty = spark.createDataFrame([], "t string, x double")
    assert [r["count"] for r in profile(empty).collect()] == [0, 0]


def test_profile_order_follows_columns_and_quartiles_match_pandas_on_many_partitions(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([rnd.randint(0, 50), 7, 7, 7]) for _ in range(5000)]
    df = spark.createDataFrame([(str(v % 13), v, v / 3) for v in vals], "t string, i long, d double").repartition(13)
    rows = profile(df).collect()
    assert [r["column_name"] for r in rows] == ["t", "i", "d"]
    s = pd.Series(vals)
    for r, ser in ((rows[1], s), (rows[2], s / 3)):
        assert (r["p25"], r["p50"], r["p75"]) == pytest.approx(tuple(ser.quantile([0.25, 0.5, 0.75])))
        assert r["mean"] == pytest.approx(ser.mean()) and r["std"] == pytest.approx(ser.std())
    top = pd.Series([str(v % 13) for v in vals]).value_counts()
    assert rows[0]["freq"] == top.max()
    assert rows[0]["top"] == min(k for k, n in top.items() if n == top.max())


def test_approx_profile_quartile_ranks_close(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    r = profile(df, approx=True).collect()[0]
    for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
        assert abs(got - (len(vals) - 1) * q) <= 0.01 * len(vals)


def test_infer_column_types(spark):
    df = spark.createDataFrame(
        [("01", "1.5", "1,234", None, "N/A"), ("-2", "", "x", None, "3")], "a string, b string, c string, d string, e string"
    )
    got = {r["column_name"]: (r["inferred_type"], r["n_missing"]) for r in infer_column_types(df).collect()}
    assert got == {
        "a": ("integer", 0),
        "b": ("floating", 1),
        "c": ("text", 0),
        "d": ("floating", 2),
        "e": ("floating", 1),
    }


def test_merged_counts_profile_like_all_rows(spark):
    rnd = random.Random(9)
    values = [rnd.choice([0.0, -0.0, rnd.gauss(0, 1e-9), rnd.gauss(1e9, 1), -rnd.expovariate(1e-3), 7.0]) for _ in range(3000)]
    rows = [(rnd.choice("abc"), v, None if i % 3 else i) for i, v in enumerate(values)]
    parts = [spark.createDataFrame(rows[i::3], "t string, x double, i int") for i in range(3)]
    merged = stage(merge_counts(*(count_values(p, ["t", "x", "i"]) for p in parts)), "counts")
    found = {r.pos: r for r in profile_counts(merged).collect()}
    for pos, series in ((1, pd.Series(values)), (2, pd.Series([r[2] for r in rows if r[2] is not None]))):
        want = series.describe()
        got = [found[pos][c] for c in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")]
        assert got == pytest.approx(want.tolist(), rel=1e-12)
    letters = pd.Series([r[0] for r in rows]).value_counts()
    assert (found[0].n_unique, found[0].freq, found[0].top) == (3, letters.max(), letters.idxmax())
