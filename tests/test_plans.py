"""Plan shapes: one Python stage per pipeline, pushdown to the scans, no full-data single partition."""

from helpers import data

from parcelkit.operators.worklist import select_townships
from parcelkit.plans.tax_run import tax_outcomes
from parcelkit.sources.tables import read_listing, read_pages

FOLDER = data("sf0.01")


def plan_text(df, mode="simple"):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_job_parses_pages_once_and_pushes_filters(spark):
    df = tax_outcomes(read_listing(spark, FOLDER), read_pages(spark, FOLDER))
    text = plan_text(df, "formatted")
    assert text.count("MapInArrow") >= 1
    simple = plan_text(df)
    assert simple.count("MapInArrow ") == 1 or simple.count("MapInArrow") == 1
    assert "PushedFilters: [IsNotNull(http_status), IsNotNull(html), EqualTo(http_status,200)]" in text or (
        "EqualTo(http_status,200)" in text and "IsNotNull(html)" in text
    )


def test_township_filter_reaches_the_listing_scan(spark):
    # The worklist's rows are written to be numbered, so the filter shows in the plan of what is written.
    text = plan_text(select_townships(read_listing(spark, FOLDER)), "formatted")
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "IsNotNull(township_code)" in pushed


def test_single_partition_exchanges_only_over_small_aggregates(spark):
    df = tax_outcomes(read_listing(spark, FOLDER), read_pages(spark, FOLDER))
    lines = [line.strip(" :+-") for line in plan_text(df).splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange SinglePartition"):
            assert lines[i + 1].startswith("HashAggregate"), lines[i : i + 3]


def test_html_is_not_shuffled_for_large_inputs(spark):
    pages = read_pages(spark, FOLDER).repartition(spark.sparkContext.defaultParallelism * 2)
    from parcelkit.operators.html_tables import spread_for_parse

    assert spread_for_parse(pages) is pages


def test_long_pages_in_one_split_are_dealt_to_all_cores(spark):
    from pyspark.sql import functions as F

    from parcelkit.operators.html_tables import spread_for_parse

    splits = spark.sparkContext.defaultParallelism * 2
    length = F.when(F.col("id") < 100, 10_000).otherwise(10)  # the first split holds all long pages
    pages = spark.range(0, 100 * splits, 1, splits).select(F.col("id").alias("page_id"), F.repeat(F.lit("x"), length).alias("html"))
    sizes = spread_for_parse(pages).groupBy(F.spark_partition_id()).agg(F.sum(F.length("html")).alias("size"))
    largest, total = sizes.agg(F.max("size"), F.sum("size")).first()
    assert largest < total / 2
