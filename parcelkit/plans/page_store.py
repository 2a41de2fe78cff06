"""A table of parsed pages that takes in new pages only, so that none is parsed twice.

Each addition parses the pages whose ``page_id`` the table lacks and commits them as one
more part. An addition cut short leaves no commit and is made again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from parcelkit import schemas
from parcelkit.operators.html_tables import PANELS_FIELD, parse_pages
from parcelkit.operators.joins import join_small
from parcelkit.plans import commits
from parcelkit.session import small_splits, stage

KEPT = ["page_id", "url", "fetched_at", "http_status"]
SCHEMA = StructType([schemas.PAGES[name] for name in KEPT]).add("parse_ok", BooleanType()).add(PANELS_FIELD)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored page: ``page_id, url, fetched_at, http_status, parse_ok, panels``.

    ``parse_ok`` is NULL for a page without a body.
    """
    parts = [f"{root}/part={attempt}" for attempt in commits.committed(spark, root, prefix="part").values()]
    return spark.read.schema(SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], SCHEMA)


def add_pages(spark: SparkSession, root: str, pages: DataFrame) -> int:
    """Parse the pages that the store under ``root`` lacks, and return how many there were.

    ``pages`` is read from files. A page that landed several times is taken from the first
    place where it lies; which ones did is found from the ids alone, so no body is shuffled
    for it. One addition runs at a time.
    """
    placed = pages.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
    landed = placed.groupBy("page_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n_rows"))
    known = read_store(spark, root).select("page_id")
    new = stage(landed.join(known, "page_id", "left_anti"), "new-pages")
    n_new = new.count()
    if not n_new:
        return 0
    unread = placed if known.isEmpty() else join_small(placed, new.select("page_id"), "page_id", "left_semi")
    copies = placed.select("page_id", "place").join(new.where("n_rows > 1"), "page_id").where("place != first")
    unread = join_small(unread, stage(copies.select("place"), "page-copies"), "place", "left_anti")
    attempt = commits.new_attempt()
    with small_splits(spark):
        parse_pages(unread, keep=KEPT).write.parquet(f"{root}/part={attempt}")
    commits.commit(spark, root, f"part-{attempt}", attempt)
    return n_new
