"""One function per report, each ``(spark, folder) -> DataFrame`` over the tables in ``folder``.

Reports downstream of the batch job share one run per session and input
folder: the job's outcomes are written once to the shared work folder and the
reports read that table, the way a scheduled job and its reports would.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit import schemas
from parcelkit.operators import archive as arch
from parcelkit.operators import history, pages as pg, reports, study
from parcelkit.operators.html_tables import extract_panels, extract_table_cells, resolve_panels
from parcelkit.operators.owners import owner_groups as grouped_owners
from parcelkit.operators.profile import infer_column_types, profile
from parcelkit.operators.records import PARCEL_SPEC, typed_fields
from parcelkit.operators.sampling import head, random_sample, stride_sample
from parcelkit.operators.slices import assign_batches, batch_progress as slice_progress
from parcelkit.operators.table_rows import TAX_HISTORY, TAX_HISTORY_TITLE, latest_table_rows
from parcelkit.operators.worklist import listing_keys as keys_of_listing
from parcelkit.operators.worklist import worklist as build_work
from parcelkit.plans.page_store import add_pages, read_store
from parcelkit.plans.sliced_run import run_with_profiles
from parcelkit.plans.tax_run import TaxRun, open_run, refresh_tax_job, run_tax_job
from parcelkit.session import new_work_dir, stage, tune
from parcelkit.sources import csv_io
from parcelkit.sources.tables import files_of, read_archive, read_by_year, read_listing, read_pages, read_townships, write_by_year

WORK_COLUMNS = ["row_idx", "line_no", "parcel", "year", "url"]
RAW_FIELDS = [r.name for r in PARCEL_SPEC]

_made: dict[tuple, str] = {}
_made_lock = threading.Lock()
_stores: dict[tuple, tuple[str, set]] = {}
_store_lock = threading.Lock()


def _made_once(
    spark: SparkSession, folder: str, name: str, tables: list[str], make: Callable[[], str], fresh: bool = False
) -> str:
    """The folder that ``make`` wrote for the present files of ``tables``; made again when they change."""
    tune(spark)
    files = tuple(files_of(spark, f"{folder.rstrip('/')}/{table}.parquet") for table in tables)
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), name, files)
    with _made_lock:
        out = None if fresh else _made.get(key)
    if out is None:
        out = make()
        with _made_lock:
            _made[key] = out
    return out


def stored_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's pages, parsed once per session; later calls parse only pages in added files.

    Where an earlier file is gone or changed, all are parsed anew.
    """
    tune(spark)
    folder = folder.rstrip("/")
    files = set(files_of(spark, f"{folder}/parcel_pages.parquet"))
    key = (spark.sparkContext.applicationId, folder)
    with _store_lock:
        root, taken_in = _stores.get(key, (None, set()))
        if root is None or not taken_in <= files:
            root, taken_in = new_work_dir(spark, "page-store"), None
        if taken_in != files:
            add_pages(spark, root, read_pages(spark, folder))
            _stores[key] = (root, files)
    return read_store(spark, root)


def tax_run(spark: SparkSession, folder: str, fresh: bool = False) -> TaxRun:
    """The session's run of the batch job over the folder's present files (run once, then reused)."""

    def make() -> str:
        return run_tax_job(spark, read_listing(spark, folder), stored_pages(spark, folder)).out_dir

    return open_run(spark, _made_once(spark, folder, "run", ["parcel_listing", "parcel_pages"], make, fresh))


def refreshed_run(spark: SparkSession, folder: str, fresh: bool = False) -> TaxRun:
    """A run over the stored pages, then brought up to date with the follow-up pages."""

    def make() -> str:
        listing = read_listing(spark, folder)
        first = run_tax_job(spark, listing, stored_pages(spark, folder))
        return refresh_tax_job(spark, first.out_dir, listing, read_pages(spark, folder, "followup_pages")).out_dir

    tables = ["parcel_listing", "parcel_pages", "followup_pages"]
    return open_run(spark, _made_once(spark, folder, "refreshed-run", tables, make, fresh))


def _work(spark: SparkSession, folder: str, skip_lines: int = 0) -> DataFrame:
    tune(spark)
    return build_work(read_listing(spark, folder), skip_lines=skip_lines)


# --- listing and worklist ---------------------------------------------------


def worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered worklist of the four townships: row_idx, line_no, parcel, year, url."""
    return _work(spark, folder).select(*WORK_COLUMNS)


def worklist_skip_first(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist built without the export's first data line (a legacy export quirk)."""
    return _work(spark, folder, skip_lines=1).select(*WORK_COLUMNS)


def listing_keys(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return keys_of_listing(read_listing(spark, folder))


def listing_head(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return head(read_listing(spark, folder), 5, "line_no")


def worklist_stride_sample(spark: SparkSession, folder: str) -> DataFrame:
    return stride_sample(_work(spark, folder), 1000).select("row_idx", "parcel", "year")


def worklist_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worklist_size(_work(spark, folder))


def worklist_slices(spark: SparkSession, folder: str) -> DataFrame:
    return assign_batches(_work(spark, folder)).select("row_idx", "slice")


def duplicate_worklist_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_worklist_keys(_work(spark, folder))


def distinct_parcels_approx(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return reports.distinct_parcels_approx(read_listing(spark, folder))


def profile_listing(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return profile(read_listing(spark, folder))


def listing_column_types(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    cols = ["tax_year", "account_number", "township_code", "owner_name", "site_address"]
    return infer_column_types(read_listing(spark, folder), cols)


# --- fetch archive ----------------------------------------------------------


def fetch_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct fetch with its metadata and whether it has a body; written once, without any parse."""

    def make() -> str:
        out = new_work_dir(spark, "fetch-index")
        pg.fetch_metadata(read_pages(spark, folder)).write.parquet(out)
        return out

    return spark.read.parquet(_made_once(spark, folder, "fetch-index", ["parcel_pages"], make))


def latest_usable_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.latest_usable_pages(fetch_index(spark, folder))


def attach_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.attach_pages(_work(spark, folder), fetch_index(spark, folder))


def fetch_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pg.fetch_status_summary(fetch_index(spark, folder))


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.orphan_pages(fetch_index(spark, folder), _work(spark, folder))


def _pages_with_body(spark: SparkSession, folder: str) -> DataFrame:
    return stored_pages(spark, folder).where("parse_ok IS NOT NULL")


def page_panels(spark: SparkSession, folder: str) -> DataFrame:
    return extract_panels(_pages_with_body(spark, folder))


def page_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    return extract_table_cells(_pages_with_body(spark, folder))


def page_tables(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_panels(_pages_with_body(spark, folder))


def panel_title_inventory(spark: SparkSession, folder: str) -> DataFrame:
    panels = page_panels(spark, folder)
    return panels.groupBy("title").agg(
        F.count_distinct("page_id").alias("n_pages"),
        F.count(F.lit(1)).alias("n_panels"),
        F.count_if(~F.col("has_table")).alias("n_without_table"),
    )


def parse_failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages with a body that the HTML reader cannot read at all."""
    parsed = _pages_with_body(spark, folder)
    return parsed.where(~F.col("parse_ok")).select("page_id", "url", "http_status")


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    run = tax_run(spark, folder)
    return reports.refetch_list(run.outcomes, pg.url_summary(fetch_index(spark, folder)))


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned field history per url, written as a maintained table under the work folder."""
    fields = tax_run(spark, folder).fetch_fields
    return history.maintain_history(spark, fields, new_work_dir(spark, "record-history"))


def billing_changes_between_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return history.billing_changes_from_fields(tax_run(spark, folder).fetch_fields)


def spec_driven_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of another layout read by rules given as data: header facts and the latest tax history line."""
    from parcelkit.operators.pages import page_fields
    from parcelkit.operators.records import FieldRule

    pi = "Property Information"
    spec = [
        FieldRule("parcel_label", pi, ("cell", 0, 0), ("after", "Parcel Number")),
        FieldRule("mailing_address", pi, ("cell", 0, 2), ("after", "Mailing Address")),
        FieldRule("lot_size", pi, ("cell", 1, 0), ("after", "Lot Size")),
        FieldRule("zoning", pi, ("cell", 5, 2), ("after", "Zoning")),
        FieldRule("last_history_year", "Tax History", ("column", "Year", 0), ("raw",), "int"),
        FieldRule("last_history_billed", "Tax History", ("column", "Billed", 0), ("strip", "$"), "decimal(18,2)"),
    ]
    fields = page_fields(stored_pages(spark, folder), spec)
    return fields.select("page_id", "url", *typed_fields(spec), F.col("field_error").alias("error"))


def tax_history(spark: SparkSession, folder: str) -> DataFrame:
    """Prior-year tax rows printed on each url's latest usable page, typed."""
    return latest_table_rows(stored_pages(spark, folder), TAX_HISTORY_TITLE, TAX_HISTORY)


# --- the batch job and its outcomes -----------------------------------------


def parcel_tax_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job; returns the written records table (row_idx + 18 columns)."""
    return tax_run(spark, folder, fresh=True).records


def parcel_tax_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return tax_run(spark, folder).rejects


def record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return tax_run(spark, folder).outcomes.select("row_idx", "error")


def raw_tax_records(spark: SparkSession, folder: str) -> DataFrame:
    o = tax_run(spark, folder).outcomes.where(F.col("page_id").isNotNull())
    return o.select("row_idx", *RAW_FIELDS)


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reject_reasons(tax_run(spark, folder).rejects)


def coverage_by_township(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_by_township(tax_run(spark, folder).outcomes)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tax_run(spark, folder).records


def tax_totals_by_township_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tax_totals_by_township_year(_records(spark, folder))


def unpaid_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpaid_parcels(_records(spark, folder))


def year_over_year_tax(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_over_year_tax(_records(spark, folder))


def owner_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    return reports.owner_portfolios(_records(spark, folder))


def owner_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.owner_changes(_records(spark, folder))


def class_mix_by_township(spark: SparkSession, folder: str) -> DataFrame:
    return reports.class_mix_by_township(_records(spark, folder))


def record_township_codes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_township_codes(_records(spark, folder), read_townships(spark, folder))


def tax_quartiles_by_township_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tax_quartiles_by_township_approx(_records(spark, folder))


def sample_records(spark: SparkSession, folder: str) -> DataFrame:
    return random_sample(_records(spark, folder), "row_idx", 7, 0)


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    outcomes = tax_run(spark, folder).outcomes
    return slice_progress(assign_batches(outcomes))


def profile_records(spark: SparkSession, folder: str) -> DataFrame:
    return profile(_records(spark, folder).drop("row_idx"))


def profile_records_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile(_records(spark, folder).drop("row_idx"), approx=True)


def profile_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return profile(tax_run(spark, folder).rejects.select("parcel", "year", "error"))


def export_records_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run's records as spreadsheet CSV and read the folder back as text."""
    out = new_work_dir(spark, "records-csv")
    csv_io.write_records(_records(spark, folder), out, mode="errorifexists")
    return csv_io.read_results(spark, out, csv_io.text_schema(schemas.RECORD_COLUMNS))


def export_rejects_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "rejects-csv")
    csv_io.write_rejects(tax_run(spark, folder).rejects, out, mode="errorifexists")
    return csv_io.read_results(spark, out, csv_io.text_schema(schemas.REJECT_COLUMNS))


def read_back_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export the run's records as CSV, then read the folder back with the typed record schema."""
    out = new_work_dir(spark, "records-csv")
    csv_io.write_records(_records(spark, folder), out, mode="errorifexists")
    return csv_io.read_results(spark, out, schemas.RECORD)


# --- record archive ---------------------------------------------------------


def typed_record_archive(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return arch.type_archive(read_archive(spark, folder))


def dedupe_record_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archive rows with their copy counts, written as a table under the work folder."""
    tune(spark)
    out = new_work_dir(spark, "archive-dedupe")
    arch.dedupe_archive(read_archive(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def profile_record_archive(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return profile(read_archive(spark, folder))


def archive_column_types(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return infer_column_types(read_archive(spark, folder))


def upsert_record_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the run's records into the typed archive and write the merged table."""
    merged = arch.upsert_archive(arch.type_archive(read_archive(spark, folder)), _records(spark, folder))
    out = new_work_dir(spark, "archive-merged")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def archive_run_differences(spark: SparkSession, folder: str) -> DataFrame:
    return arch.run_differences(_records(spark, folder), arch.type_archive(read_archive(spark, folder)))


def restore_archive_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with the leading zeros of its parcel ids restored from the listing, written as a table."""
    tune(spark)
    return stage(arch.restore_ids(read_archive(spark, folder), listing_keys(spark, folder)), "archive-ids")


def parcel_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years missing inside each parcel's records of the run and the archive, with the rejects among them."""
    run = tax_run(spark, folder)
    archived = arch.type_archive(restore_archive_ids(spark, folder))
    known = run.records.select(*arch.KEY).unionByName(archived.select(*arch.KEY))
    return arch.year_gaps(known, run.rejects)


# --- follow-up pages --------------------------------------------------------


def refresh_tax_run(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a finished run brought up to date with the follow-up pages."""
    return refreshed_run(spark, folder, fresh=True).records


def billed_vs_tax_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose bill differs from the tax printed on the same page."""
    return reports.billed_vs_tax_check(arch.one_record_per_key(refreshed_run(spark, folder).records))


def township_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Township names on records that match no known township."""
    records = arch.one_record_per_key(refreshed_run(spark, folder).records)
    return reports.township_name_mismatches(records, read_townships(spark, folder))


# --- several years ----------------------------------------------------------


def owner_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Owners linked by shared mailing addresses, with what each group holds."""
    return grouped_owners(arch.one_record_per_key(refreshed_run(spark, folder).records))


def multi_year_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per parcel and tax year, from the refreshed run and the archive; written once, by year."""

    def make() -> str:
        out = new_work_dir(spark, "multi-year-records")
        archived = arch.type_archive(restore_archive_ids(spark, folder))
        write_by_year(study.multi_year_records(refreshed_run(spark, folder).records, archived), out)
        return out

    tables = ["parcel_listing", "parcel_pages", "followup_pages", "record_archive"]
    return read_by_year(spark, _made_once(spark, folder, "multi-year-records", tables, make), schemas.STUDY)


def land_use_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many parcels and acres kept or changed their property class, per township and year."""
    return study.land_use_changes(multi_year_records(spark, folder), read_townships(spark, folder))


def unpaid_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels whose tax stays unpaid year after year."""
    return study.unpaid_streaks(multi_year_records(spark, folder))


# --- slice-wise run ---------------------------------------------------------


def slice_cumulative_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job in ten slices; after each slice, profile the records and rejects accumulated so far."""
    out = new_work_dir(spark, "sliced-run")
    return run_with_profiles(spark, read_listing(spark, folder), stored_pages(spark, folder), out)


def tax_computation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose total tax does not equal net taxable value times the tax rate per 100."""
    return reports.tax_computation_check(_records(spark, folder))
