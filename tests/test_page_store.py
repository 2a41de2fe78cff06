"""Stored pages are parsed once; what is read from them equals a parse of the pages themselves."""

import re
import tempfile

from helpers import data, norm
from pyspark.sql import functions as F

from parcelkit.operators.html_tables import extract_panels, parse_pages
from parcelkit.operators.pages import fetch_metadata, is_usable, page_fields
from parcelkit.plans import queries as q
from parcelkit.plans.page_store import add_pages, read_store
from parcelkit.sources.tables import read_pages

FOLDER = data("odd")  # holds pages that landed twice


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def test_each_page_is_parsed_once_however_it_lands(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    pages = read_pages(spark, FOLDER)
    half = pages.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    pages.where(F.col("page_id") <= half).write.parquet(f"{root}/landed")

    def landed():
        return spark.read.schema(pages.schema).parquet(f"{root}/landed")

    first = add_pages(spark, f"{root}/store", landed())
    assert first == landed().select("page_id").distinct().count() < landed().count()
    assert add_pages(spark, f"{root}/store", landed()) == 0
    pages.where(F.col("page_id") >= half).write.mode("append").parquet(f"{root}/landed")  # one page lands again
    distinct = pages.dropDuplicates(["page_id"])
    assert first + add_pages(spark, f"{root}/store", landed()) == distinct.count()

    store = read_store(spark, f"{root}/store")
    assert rows(store.select("page_id")) == rows(distinct.select("page_id"))
    assert rows(extract_panels(store)) == rows(extract_panels(parse_pages(distinct)))
    assert rows(page_fields(store)) == rows(page_fields(distinct))
    assert rows(fetch_metadata(store)) == rows(fetch_metadata(pages))


def test_an_empty_store_has_no_rows(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    read_pages(spark, FOLDER).limit(0).write.parquet(f"{root}/landed")
    assert add_pages(spark, f"{root}/store", spark.read.parquet(f"{root}/landed")) == 0
    assert read_store(spark, f"{root}/store").count() == 0


def test_a_second_run_parses_nothing(spark, monkeypatch):
    q.stored_pages(spark, FOLDER)

    def parse_again(*args):
        raise AssertionError("pages were parsed again")

    monkeypatch.setattr(q, "add_pages", parse_again)
    assert q.tax_run(spark, FOLDER, fresh=True).records.count()
    for query in (q.page_panels, q.tax_history, q.spec_driven_extraction, q.latest_usable_pages):
        assert query(spark, FOLDER).count()


def test_fetch_reports_parse_no_page(spark, monkeypatch):
    def parse(*args):
        raise AssertionError("pages were parsed")

    monkeypatch.setattr(q, "stored_pages", parse)
    for query in (q.latest_usable_pages, q.attach_pages, q.fetch_status_summary, q.orphan_pages):
        assert query(spark, FOLDER).count()


def test_fields_of_another_layout_are_the_texts_on_the_page(spark):
    found = {r.page_id: r for r in q.spec_driven_extraction(spark, FOLDER).where("error IS NULL").collect()}
    pages = read_pages(spark, FOLDER).where(is_usable()).dropDuplicates(["page_id"]).collect()
    assert found.keys() <= {p.page_id for p in pages} and len(found) > len(pages) / 2
    for page in pages:
        if page.page_id in found:
            zoning = re.search(r"<b>\s*Zoning\s*</b>\s*([^<]*)", page.html)
            assert (found[page.page_id].zoning or "").strip() == zoning[1].strip()


def test_pages_are_parsed_in_several_tasks_per_core(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    cores = spark.sparkContext.defaultParallelism
    made = spark.range(0, 400 * cores, numPartitions=4 * cores).selectExpr(
        "id AS page_id",
        "string(id) AS url",
        "timestamp'2024-01-01' AS fetched_at",
        "200 AS http_status",
        "'<p>Made up for the test.</p>' AS html",
    )
    made.write.parquet(f"{root}/landed")
    assert add_pages(spark, f"{root}/store", spark.read.parquet(f"{root}/landed")) == 400 * cores
    assert len(read_store(spark, f"{root}/store").inputFiles()) > 2 * cores
