from helpers import data
from helpers import rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelkit.functions import text as T
from parcelkit.plans.tax_run import tax_outcomes
from parcelkit.sources.tables import read_listing, read_pages

TEXT = st.text(alphabet=st.sampled_from(list("0123456789Xx-. \t ０６٣abc$,")), max_size=20)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_clean_id_examples(spark):
    examples = {
        "06-00.4-417-023": "06004417023",
        " 01-12.0-003-004X\t": "01120003004X",
        "０６ 00.4 417 023": "０６004417023",
        "06-00.4-417-023x": "06004417023",
        "N/A": "",
        "": "",
    }
    df = spark.createDataFrame([(v,) for v in examples], "x string")
    assert dict(df.select("x", T.clean_parcel_id("x")).collect()) == examples


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_cleaning_an_id_again_changes_nothing(spark, values):
    once = spark.createDataFrame([(v,) for v in values], "x string").select(T.clean_parcel_id("x").alias("c"))
    assert all(r.again == r.c for r in once.select("c", T.clean_parcel_id("c").alias("again")).collect())


@SETTINGS
@given(st.lists(st.tuples(TEXT, st.sampled_from(["Acres", "$", "Tax Rate", "-"])), min_size=1, max_size=40))
def test_value_after_label_matches_python_split(spark, pairs):
    df = spark.createDataFrame(pairs, "x string, label string")
    got = []
    for label in sorted({p[1] for p in pairs}):
        sub = df.where(F.col("label") == label)
        got += [(r["x"], label, r["v"]) for r in sub.select("x", T.value_after_label("x", label).alias("v")).collect()]
    for x, label, v in got:
        want = x.split(label)[1].strip() if label in x else None
        assert v == want, (x, label)


def test_outcomes_do_not_depend_on_partitioning(spark):
    folder = data("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = tax_outcomes(read_listing(spark, folder), read_pages(spark, folder).repartition(int(n)))
            cols = ["row_idx", "line_no", "page_id", "error", "parcel_address", "total_unpaid", "owner"]
            results.append(rows_of([r.asDict() for r in df.select(*cols).collect()], cols))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
