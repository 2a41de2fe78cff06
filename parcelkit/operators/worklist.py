"""From the listing export to the ordered worklist of (parcel, year, url).

The job keeps the export's lines of four townships, cleans the account numbers
to digits and ``X`` and asks for one detail page per line, keeping repeated
lines. That is one lazy plan: a filter, a projection and a dense ordinal on
``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.text import clean_parcel_id, page_url, parse_year, strip_ws
from parcelkit.operators.ordinal import dense_index

# Township codes the tax job covers.
JOB_TOWNSHIPS = ("01", "02", "06", "11")

# Site whose detail pages the job reads: <base>parcel/view/<parcel>/<year>.
DEFAULT_BASE_URL = "https://tax-inquiry.example.org/"


def select_townships(
    listing: DataFrame,
    codes: tuple[str, ...] | list[str] = JOB_TOWNSHIPS,
    column: str = "township_code",
) -> DataFrame:
    """Keep lines whose township code, stripped of outer white space, is one of ``codes``.

    ``'1'`` and NULL do not match ``'01'``; all tax years are kept.
    """
    return listing.where(F.col(column).isNotNull() & strip_ws(column).isin(list(codes)))


def skip_leading_lines(listing: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """Drop the first ``n`` lines of the export in ``order_col`` order.

    Older exports carried one extra leading data line that was skipped.
    """
    if n <= 0:
        return listing
    if n == 1:
        first = listing.agg(F.min(order_col)).scalar()
        return listing.where(F.col(order_col) > first)
    ranked = dense_index(listing, [order_col], name="_skip_idx")
    return ranked.where(F.col("_skip_idx") >= n).drop("_skip_idx")


def build_worklist(listing: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Ordered worklist: ``row_idx, line_no, parcel, year, url``.

    ``row_idx`` is the 0-based position of ``line_no`` among the given lines;
    ``year`` is the raw tax-year text; repeated lines are all kept.
    """
    projected = listing.select(
        "line_no",
        clean_parcel_id("account_number").alias("parcel"),
        F.col("tax_year").alias("year"),
        "township_code",
    ).withColumn("url", page_url(base_url, F.col("parcel"), F.col("year")))
    indexed = dense_index(projected, ["line_no"])
    return indexed.select("row_idx", "line_no", "parcel", "year", "url", "township_code")


def worklist(
    listing: DataFrame,
    codes: tuple[str, ...] | list[str] = JOB_TOWNSHIPS,
    base_url: str = DEFAULT_BASE_URL,
    skip_lines: int = 0,
) -> DataFrame:
    """Township filter and worklist in one step (``township_code`` kept for reports)."""
    return build_worklist(select_townships(skip_leading_lines(listing, skip_lines), codes), base_url)


def listing_keys(listing: DataFrame) -> DataFrame:
    """Every listing line's cleaned id and parsed year, with whether the key is usable."""
    parcel = clean_parcel_id("account_number")
    year_int = parse_year("tax_year")
    return listing.select(
        "line_no",
        parcel.alias("parcel"),
        year_int.alias("year_int"),
        (parcel.isNotNull() & (parcel != "") & year_int.isNotNull()).alias("key_ok"),
    )


def key_is_bad(parcel: str = "parcel", year: str = "year") -> object:
    """Column: the worklist key cannot name a page (empty id or unusable year)."""
    p = F.col(parcel)
    return p.isNull() | (p == "") | parse_year(year).isNull()
