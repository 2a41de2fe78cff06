"""Reports over a run's records, rejects and outcomes.

Record reports count each ``(parcel_number, year)`` once: repeated worklist
lines give identical records, and :func:`distinct_records` keeps one per key
(the largest ``row_idx``) with a map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.text import owner_key, strip_ws
from parcelkit.operators.archive import one_record_per_key
from parcelkit.operators.joins import join_small


def distinct_records(records: DataFrame) -> DataFrame:
    return one_record_per_key(records)


def _sum_or_null(c: str, alias: str) -> F.Column:
    return F.sum(c).cast("decimal(28,2)").alias(alias)


def tax_totals_by_township_year(records: DataFrame) -> DataFrame:
    """Per (township, year): parcels, and sums of net taxable value, tax, billed and unpaid."""
    return distinct_records(records).groupBy("township", "year").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        _sum_or_null("net_taxable", "sum_net_taxable"),
        _sum_or_null("total_tax", "sum_total_tax"),
        _sum_or_null("total_billed", "sum_total_billed"),
        _sum_or_null("total_unpaid", "sum_total_unpaid"),
    )


def unpaid_parcels(records: DataFrame) -> DataFrame:
    """Parcel-years with tax still unpaid and the unpaid share of the bill."""
    r = distinct_records(records).where(F.col("total_unpaid") > 0)
    billed = F.col("total_billed")
    share = F.when(billed.isNotNull() & (billed != 0), F.col("total_unpaid").cast("double") / billed.cast("double"))
    return r.select(
        "parcel_number", "year", "owner", "township", "total_billed", "total_unpaid", share.alias("unpaid_share")
    )


def _with_previous_year(records: DataFrame, cols: list[str]) -> DataFrame:
    cur = distinct_records(records)
    prev = cur.select(
        "parcel_number",
        (F.col("year") + 1).alias("year"),
        *[F.col(c).alias(f"prev_{c}") for c in cols],
    )
    return cur.join(prev, ["parcel_number", "year"])


def year_over_year_tax(records: DataFrame) -> DataFrame:
    """Each record whose parcel also has a record for the previous year, with the tax change."""
    j = _with_previous_year(records, ["total_tax"])
    return j.select(
        "parcel_number",
        "year",
        "prev_total_tax",
        "total_tax",
        (F.col("total_tax") - F.col("prev_total_tax")).cast("decimal(19,2)").alias("change"),
    )


def owner_changes(records: DataFrame) -> DataFrame:
    """Records whose normalised owner differs from the previous year's (NULL counts as a value)."""
    j = _with_previous_year(records, ["owner"])
    differs = ~owner_key("owner").eqNullSafe(owner_key("prev_owner"))
    return j.where(differs).select("parcel_number", "year", "prev_owner", "owner")


def owner_portfolios(records: DataFrame) -> DataFrame:
    """Per (year, normalised owner): parcels held and their summed value and tax."""
    r = distinct_records(records).withColumn("owner_key", owner_key("owner"))
    r = r.where(F.col("owner_key").isNotNull() & (F.col("owner_key") != ""))
    return r.groupBy("year", "owner_key").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        _sum_or_null("net_taxable", "sum_net_taxable"),
        _sum_or_null("total_tax", "sum_total_tax"),
    )


def class_mix_by_township(records: DataFrame) -> DataFrame:
    """Parcels per property class within each township and year."""
    return distinct_records(records).groupBy("township", "year", "property_class").agg(
        F.count(F.lit(1)).alias("n_parcels")
    )


def record_township_codes(records: DataFrame, townships: DataFrame) -> DataFrame:
    """Each record's township code, matched on the printed township name (trimmed, any case)."""
    names = townships.select(
        F.lower(strip_ws("township_name")).alias("_name"), F.col("township_code")
    ).dropDuplicates(["_name"])
    keyed = records.select("row_idx", "township", F.lower(strip_ws("township")).alias("_name"))
    return join_small(keyed, names, "_name", "left").select("row_idx", "township", "township_code")


def tax_quartiles_by_township_approx(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate total-tax quartiles per (township, year) from mergeable sketches."""
    r = distinct_records(records).where(F.col("total_tax").isNotNull())
    q = F.percentile_approx("total_tax", [0.25, 0.5, 0.75], accuracy)
    return r.groupBy("township", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "township",
        "year",
        "n",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


def split_error(error: str = "error") -> tuple[F.Column, F.Column]:
    e = F.col(error)
    code = F.substring_index(e, ":", 1)
    field = F.when(F.instr(e, ":") > 0, F.expr(f"substr({error}, instr({error}, ':') + 1)"))
    return code, field


def reject_reasons(rejects: DataFrame, n: Column | None = None) -> DataFrame:
    """Rejects per (code, field): rows, and distinct non-empty parcels.

    A row counts as ``n`` rejects if given, else as one.
    """
    code, field = split_error()
    p = F.col("parcel")
    return (
        rejects.select(code.alias("code"), field.alias("field"), "parcel", (F.lit(1) if n is None else n).alias("n"))
        .groupBy("code", "field")
        .agg(
            F.sum("n").cast("bigint").alias("n_rejects"),
            F.count_distinct(F.when(p.isNotNull() & (p != ""), p)).alias("n_parcels"),
        )
    )


def duplicate_worklist_keys(work: DataFrame) -> DataFrame:
    """(parcel, year) keys the worklist holds more than once, compared exactly as text."""
    return (
        work.groupBy("parcel", "year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("row_idx").alias("first_row_idx"),
            F.max("row_idx").alias("last_row_idx"),
        )
        .where(F.col("n_rows") > 1)
    )


def coverage_by_township(outcomes: DataFrame) -> DataFrame:
    """Per trimmed township code: worklist rows, rows with a usable page, accepted and rejected."""
    return outcomes.groupBy(strip_ws("township_code").alias("township_code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("page_id").isNotNull()).alias("n_with_page"),
        F.count_if(F.col("error").isNull()).alias("n_accepted"),
        F.count_if(F.col("error").isNotNull()).alias("n_rejected"),
    )


def refetch_list(outcomes: DataFrame, summary: DataFrame) -> DataFrame:
    """Urls of page_missing rows, with worklist rows, fetches and the last fetch's status."""
    missing = outcomes.where(F.col("error") == "page_missing").groupBy("url").agg(
        F.min("parcel").alias("parcel"),
        F.min("year").alias("year"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return missing.join(summary.select("url", "n_fetches", "last_status"), "url", "left").select(
        "url",
        "parcel",
        "year",
        "n_rows",
        F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def worklist_size(work: DataFrame) -> DataFrame:
    return work.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("url").alias("n_distinct_urls")
    )


def distinct_parcels_approx(listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trimmed township code (NULL its own row): lines, and an HLL estimate of distinct cleaned ids."""
    from parcelkit.functions.text import clean_parcel_id

    p = clean_parcel_id("account_number")
    return listing.groupBy(strip_ws("township_code").alias("township_code")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(F.when(p.isNotNull() & (p != ""), p), rsd).alias("n_parcels_approx"),
    )


def tax_computation_check(records: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Records whose printed total tax differs from net taxable value times the rate (per 100).

    ``expected_tax`` is ``round(net_taxable * tax_rate / 100, 2)``; rows differ
    when ``|total_tax - expected_tax|`` exceeds ``tolerance``. Rows with any of
    the three amounts missing are listed with a NULL difference, since they
    cannot be checked.
    """
    r = distinct_records(records)
    expected = F.round(F.col("net_taxable") * F.col("tax_rate") / F.lit(100), 2).cast("decimal(18,2)")
    diff = (F.col("total_tax") - expected).cast("decimal(19,2)")
    out = r.select(
        "parcel_number", "year", "township", "net_taxable", "tax_rate", "total_tax",
        expected.alias("expected_tax"), diff.alias("difference"),
    )
    return out.where(F.col("difference").isNull() | (F.abs("difference") > F.lit(tolerance).cast("decimal(19,2)")))


def billed_vs_tax_check(records: DataFrame) -> DataFrame:
    """Records whose total billed differs from their total tax; a missing amount differs from any other."""
    return records.where(~F.col("total_billed").eqNullSafe(F.col("total_tax"))).select(
        "parcel_number",
        "year",
        "total_tax",
        "total_billed",
        (F.col("total_billed") - F.col("total_tax")).cast("decimal(19,2)").alias("difference"),
    )


def township_name_mismatches(records: DataFrame, townships: DataFrame) -> DataFrame:
    """Township names of records that equal no known name, in any case and without outer white space."""
    names = records.where("township IS NOT NULL").select(F.upper(strip_ws("township")).alias("township"), "parcel_number")
    counts = names.groupBy("township").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("parcel_number").alias("n_parcels")
    )
    known = townships.select(F.upper(strip_ws("township_name")).alias("township"))
    return join_small(counts, known, "township", "left_anti")
