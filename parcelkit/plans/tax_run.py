"""The whole batch job: listing + stored pages -> typed records and rejects.

Plan:

1. worklist: township filter, id cleaning, dense ``row_idx`` on ``line_no``;
2. pages: usable fetches are parsed in the scan stage and reduced to the
   spec's field texts, then the latest usable fetch per url is kept
   (partial aggregation, so a hot url is combined map-side);
3. one left join of the worklist to that per-url table (adaptive execution
   splits a url that many worklist rows share);
4. all-or-nothing validation gives one outcome per worklist row;
5. the parsed field texts of every usable fetch and the outcomes are written
   once to the shared work folder (cutting lineage, so a lost executor never
   re-parses pages); both sinks and later reports read those tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.joins import join_small
from parcelkit.operators.pages import is_usable, latest_page_fields, page_fields
from parcelkit.operators.records import PARCEL_SPEC, FieldRule, route_outcomes, type_records, validate_records
from parcelkit.operators.worklist import DEFAULT_BASE_URL, JOB_TOWNSHIPS, worklist
from parcelkit.plans import commits
from parcelkit.session import new_work_dir, small_splits, stage
from parcelkit.sources.tables import read_by_year, write_by_year


def tax_outcomes(
    listing: DataFrame,
    pages: DataFrame,
    spec: list[FieldRule] = PARCEL_SPEC,
    codes: tuple[str, ...] = JOB_TOWNSHIPS,
    base_url: str = DEFAULT_BASE_URL,
    skip_lines: int = 0,
    work: DataFrame | None = None,
    fields: DataFrame | None = None,
) -> DataFrame:
    """One outcome per worklist row: worklist columns, the chosen page, field texts, ``error``.

    ``fields`` may carry already parsed fetch fields (see ``page_fields``).
    """
    wl = work if work is not None else worklist(listing, codes, base_url, skip_lines)
    latest = latest_page_fields(fields if fields is not None else page_fields(pages, spec))
    return validate_records(wl.join(latest, "url", "left"))


@dataclass
class TaxRun:
    """Paths and tables written by one run of the job."""

    out_dir: str
    outcomes: DataFrame
    records: DataFrame
    rejects: DataFrame
    fetch_fields: DataFrame


def write_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    outcomes.write.parquet(path)
    return outcomes.sparkSession.read.parquet(path)


def run_tax_job(
    spark: SparkSession,
    listing: DataFrame,
    pages: DataFrame,
    out_dir: str | None = None,
    spec: list[FieldRule] = PARCEL_SPEC,
) -> TaxRun:
    """Run the job and write ``fetch_fields``, ``outcomes``, ``records`` and ``rejects`` under ``out_dir``.

    Each run writes into a new attempt folder and then commits it; readers use
    the latest committed run, so rerunning into the same folder gives the same
    tables without deleting the earlier run's files.
    """
    out = (out_dir or new_work_dir(spark, "tax-run")).rstrip("/")
    attempt = commits.new_attempt()

    def path(table: str) -> str:
        return f"{out}/{table}/attempt={attempt}"

    with small_splits(spark):
        page_fields(pages, spec).write.parquet(path("fetch_fields"))
    fields = spark.read.parquet(path("fetch_fields"))
    staged = write_outcomes(tax_outcomes(listing, pages, spec, fields=fields), path("outcomes"))
    records, rejects = route_outcomes(staged, spec)
    write_by_year(records, path("records"))
    rejects.write.parquet(path("rejects"))
    commits.commit(spark, out, "run", attempt)
    return open_run(spark, out, spec)


def open_run(spark: SparkSession, out: str, spec: list[FieldRule] = PARCEL_SPEC) -> TaxRun:
    """The tables of the latest committed run under ``out``; a filter on the records' year reads only that year."""
    attempt = commits.committed(spark, out, prefix="run", latest=True)["run"]
    read = spark.read.parquet
    outcomes = read(f"{out}/outcomes/attempt={attempt}")
    keep = tuple(c for c in ("page_round",) if c in outcomes.columns)
    return TaxRun(
        out,
        outcomes,
        read_by_year(spark, f"{out}/records/attempt={attempt}", type_records(outcomes, spec, keep).schema),
        read(f"{out}/rejects/attempt={attempt}"),
        read(f"{out}/fetch_fields/attempt={attempt}"),
    )


def refresh_tax_job(
    spark: SparkSession, out: str, listing: DataFrame, pages: DataFrame, spec: list[FieldRule] = PARCEL_SPEC
) -> TaxRun:
    """Bring the run under ``out`` up to date with newly fetched ``pages``; its records gain ``page_round``.

    Only usable pages whose ``page_id`` the run has not read are parsed; without any, the run
    stays as it is. A url's latest fetch decides, on a tie the one of the later round. The run's
    ``page_round`` is 1 for its first pages and grows by one with each refresh.
    """
    out = out.rstrip("/")
    known = open_run(spark, out).fetch_fields
    if "page_round" not in known.columns:
        known = known.withColumn("page_round", F.lit(1))
    arrived = pages.where(is_usable()).select("page_id").distinct()
    new = stage(arrived.join(known.select("page_id"), "page_id", "left_anti"), "new-pages")
    unread = not new.isEmpty()
    if not unread and "page_round" in open_run(spark, out).records.columns:
        return open_run(spark, out)
    fields = known
    if unread:
        this_round = known.agg(F.coalesce(F.max("page_round"), F.lit(1))).first()[0] + 1
        read = page_fields(join_small(pages, new, "page_id", "left_semi"), spec)
        fields = known.unionByName(read.withColumn("page_round", F.lit(this_round)))

    attempt = commits.new_attempt()

    def written(df: DataFrame, table: str) -> DataFrame:
        return write_outcomes(df, f"{out}/{table}/attempt={attempt}")

    fields = written(fields, "fetch_fields")
    latest = latest_page_fields(fields, ("fetched_at", "page_round", "page_id"))
    outcomes = written(validate_records(worklist(listing).join(latest, "url", "left")), "outcomes")
    records, rejects = route_outcomes(outcomes, spec, keep=("page_round",))
    write_by_year(records, f"{out}/records/attempt={attempt}")
    written(rejects, "rejects")
    commits.commit(spark, out, "run", attempt)
    return open_run(spark, out, spec)
