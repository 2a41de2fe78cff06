"""Refreshed runs, tables of varying length, restored ids, gaps and the exported listing, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from helpers import data
from pages import panel, table

from parcelkit import schemas
from parcelkit.operators.archive import restore_ids, year_gaps
from parcelkit.operators.reports import billed_vs_tax_check, township_name_mismatches
from parcelkit.operators.table_rows import TAX_HISTORY, TAX_HISTORY_TITLE, latest_table_rows
from parcelkit.plans.tax_run import refresh_tax_job, run_tax_job
from parcelkit.session import new_work_dir
from parcelkit.sources.csv_io import read_export
from parcelkit.sources.tables import read_listing, read_pages

FOLDER = data("sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_equals_one_run_over_all_pages(spark):
    listing = read_listing(spark, FOLDER)
    first, later = read_pages(spark, FOLDER), read_pages(spark, FOLDER, "followup_pages")
    out = run_tax_job(spark, listing, first).out_dir
    refreshed = refresh_tax_job(spark, out, listing, later)
    whole = run_tax_job(spark, listing, first.unionByName(later))
    assert _rows(refreshed.records.drop("page_round")) == _rows(whole.records)
    assert _rows(refreshed.rejects) == _rows(whole.rejects)
    assert {r[0] for r in refreshed.records.select("page_round").distinct().collect()} == {1, 2}
    again = refresh_tax_job(spark, out, listing, later)
    assert again.records.inputFiles() == refreshed.records.inputFiles()  # nothing new, nothing written


def test_tax_history_types_each_cell(spark):
    header = ["Year", "Paid Date", "Billed"]  # no Paid column
    body = [["2021", "03/17/2022", "$1,200.505"], ["FY20", "02/30/2022", "N/A"]]
    old, new = (panel("Tax History", table(rows, header=header)) for rows in (body[:1], body))
    day = dt.datetime(2024, 3, 1)
    pages = spark.createDataFrame(
        [(1, "u", day, 200, old), (2, "u", day, 200, new), (3, "v", day, 200, "<p>busy</p>"), (4, "w", day, 500, None)],
        schemas.PAGES,
    )
    assert _rows(latest_table_rows(pages, TAX_HISTORY_TITLE, TAX_HISTORY)) == [
        ("u", 0, 2021, Decimal("1200.51"), None, dt.date(2022, 3, 17)),
        ("u", 1, None, None, None, None),
    ]


def test_restored_ids(spark):
    known = spark.createDataFrame([(i,) for i in ["0012", "34", "034", "05", "005", "000", "", None]], "parcel string")
    numbers = ["12", "34", "5", "99", "", None, "12"]
    archive = spark.createDataFrame([(n, *[None] * 17) for n in numbers], schemas.ARCHIVE)
    got = restore_ids(archive, known).select("stored_number", "parcel_number", "status")
    assert _rows(got) == sorted(
        [
            ("12", "0012", "restored"),
            ("12", "0012", "restored"),
            ("34", "34", "known"),
            ("5", "5", "ambiguous"),
            ("99", "99", "unknown"),
            ("", "", "unknown"),
            (None, None, "unknown"),
        ],
        key=repr,
    )


def test_year_gaps_count_rejects_between(spark):
    known = spark.createDataFrame(
        [("a", 2018), ("a", 2021), ("a", 2021), ("a", 2022), ("b", 2020), ("b", None)], "parcel_number string, year int"
    )
    rejects = spark.createDataFrame(
        [("a", " 2019"), ("a", "2019"), ("a", "2021"), ("a", "20x0"), ("b", "2019")], "parcel string, year string"
    )
    assert _rows(year_gaps(known, rejects)) == [("a", 2018, 2021, 2, 2)]


def test_record_checks(spark):
    records = spark.createDataFrame(
        [
            ("a", 2021, Decimal("1.00"), Decimal("1.00"), " Alder "),
            ("b", 2021, Decimal("1.00"), Decimal("1.25"), "ALDER TWP"),
            ("b", 2022, None, Decimal("2.00"), "alder twp"),
            ("c", 2022, None, None, None),
        ],
        "parcel_number string, year int, total_tax decimal(18,2), total_billed decimal(18,2), township string",
    )
    assert _rows(billed_vs_tax_check(records)) == [
        ("b", 2021, Decimal("1.00"), Decimal("1.25"), Decimal("0.25")),
        ("b", 2022, None, Decimal("2.00"), None),
    ]
    townships = spark.createDataFrame([("01", "ALDER")], schemas.TOWNSHIPS)
    assert _rows(township_name_mismatches(records, townships)) == [("ALDER TWP", 2, 1)]


def test_export_keeps_order_zeros_spaces_and_line_breaks(spark):
    folder = new_work_dir(spark, "export")
    head = "Year,Property Account Number,Township Code,Owner Name,Site Address\r\n"
    for number, lines in enumerate(['2021, 01-0 ,01,"ROE, ANN","1 ELM\nRD"\r\n2022,02,02,,\r\n', "2023,03,06,X,Y\r\n"]):
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-{number}.csv")
        stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file)
        stream.write(bytearray((head + lines).encode()))
        stream.close()
    assert _rows(read_export(spark, folder)) == [
        (0, "2021", " 01-0 ", "01", "ROE, ANN", "1 ELM\nRD"),
        (1, "2022", "02", "02", None, None),
        (2, "2023", "03", "06", "X", "Y"),
    ]
