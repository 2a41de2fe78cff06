"""The fetch archive: choosing a page per url and summarising fetches.

A fetch is usable when its HTTP status is 200 and it has a body. Rows that
landed twice are identical copies of one ``page_id``; the latest usable fetch
of a url is the one with the largest ``(fetched_at, page_id)``, whatever order
the rows landed in.

All choices are aggregations keyed by url with map-side partial aggregation,
so a url fetched very many times (a utility parcel) is combined inside each
map task before the shuffle. Page bodies are read only as a null flag (when a
fetch index is built) or for parsing; metadata reports accept a staged fetch
index so that bodies are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.html_tables import parse_pages
from parcelkit.operators.records import PARCEL_SPEC, FieldRule, assemble_fields, spec_titles


def is_usable(status: str = "http_status", html: str = "html") -> Column:
    return (F.col(status) == 200) & F.col(html).isNotNull()


def fetch_metadata(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch: ``url, page_id, fetched_at, http_status, has_html, usable``.

    Copies of a page_id are collapsed with a partial aggregation; the body is
    reduced to a null flag before the shuffle. Of parsed pages, no content is read.
    """
    has_html = F.col("parse_ok" if "parse_ok" in pages.columns else "html").isNotNull()
    slim = pages.select(
        "url",
        "page_id",
        "fetched_at",
        "http_status",
        has_html.alias("has_html"),
    )
    return (
        slim.groupBy("url", "page_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max("http_status").alias("http_status"),
            F.bool_or("has_html").alias("has_html"),
        )
        .withColumn("usable", (F.col("http_status") == 200) & F.col("has_html"))
    )


def as_metadata(pages_or_index: DataFrame) -> DataFrame:
    """The fetch index of a page table (see :func:`fetch_metadata`); an index is passed through.

    Reports that only need fetch metadata can run on a staged index instead of
    reading the page bodies again.
    """
    if "usable" in pages_or_index.columns:
        return pages_or_index
    return fetch_metadata(pages_or_index)


def url_summary(pages: DataFrame) -> DataFrame:
    """Per url: latest usable ``page_id``/``fetched_at`` (NULL if none), ``n_fetches``, ``n_usable``,
    and the status of the latest fetch of any kind (``last_status``)."""
    meta = as_metadata(pages)
    order = F.struct("fetched_at", "page_id")
    return meta.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at"), F.when(F.col("usable"), order)).alias("_latest"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if("usable").alias("n_usable"),
        F.max_by("http_status", order).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select(
        "url",
        F.col("_latest.page_id").alias("page_id"),
        F.col("_latest.fetched_at").alias("fetched_at"),
        "n_fetches",
        "n_usable",
        "last_status",
        "last_fetched_at",
    )


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """One row per url with a usable fetch: its latest usable fetch and fetch counts."""
    return url_summary(pages).where(F.col("n_usable") > 0).select(
        "url", "page_id", "fetched_at", "n_fetches", "n_usable"
    )


def attach_pages(worklist: DataFrame, pages: DataFrame) -> DataFrame:
    """Give each worklist row its page: ``row_idx, page_id, fetched_at, n_fetches``.

    The per-url summary is one row per url, so the left join keeps one row per
    worklist row; a url repeated by many worklist rows is split across tasks by
    adaptive skew handling.
    """
    summary = url_summary(pages).select("url", "page_id", "fetched_at", "n_fetches")
    return worklist.join(summary, "url", "left").select(
        "row_idx",
        "page_id",
        "fetched_at",
        F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
    )


def usable_panels_of(pages: DataFrame, titles: list[str]) -> DataFrame:
    """``page_id, url, fetched_at, parse_ok, panels`` of every usable fetch.

    Pages that are parsed already (they have ``panels``) are taken as they are.
    """
    keep = ["page_id", "url", "fetched_at"]
    if "panels" in pages.columns:
        return pages.where(is_usable(html="parse_ok")).select(*keep, "parse_ok", "panels")
    return parse_pages(pages.where(is_usable()), keep=keep, titles=titles)


def page_fields(pages: DataFrame, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Read the spec's fields from every usable fetch, stored as HTML or parsed already.

    One row per usable fetch (copies included; they are identical):
    ``page_id, url, fetched_at, parse_ok``, one text column per rule and
    ``field_error``. The parse runs in the scan's stage; only this small result
    is shuffled afterwards.
    """
    return assemble_fields(usable_panels_of(pages, spec_titles(spec)), spec)


def latest_page_fields(fields: DataFrame, order: tuple[str, ...] = ("fetched_at", "page_id")) -> DataFrame:
    """The fields of each url's latest usable fetch (one row per url), the last one in ``order``."""
    cols = [c for c in fields.columns if c != "url"]
    return (
        fields.groupBy("url")
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_p"))
        .select("url", "_p.*")
    )


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Per HTTP status (NULL its own row): fetches, urls, fetches without body, first/last fetch."""
    meta = as_metadata(pages)
    return meta.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("url").alias("n_urls"),
        F.count_if(~F.col("has_html")).alias("n_null_html"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def orphan_pages(pages: DataFrame, worklist: DataFrame) -> DataFrame:
    """Stored urls that no worklist row asks for, with fetch count and last fetch time."""
    wanted = worklist.where(F.col("url").isNotNull()).select("url").distinct()
    summary = url_summary(pages).select("url", "n_fetches", "last_fetched_at")
    return summary.join(wanted, "url", "left_anti")
