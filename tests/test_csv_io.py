import os
import tempfile
from decimal import Decimal

from parcelkit import schemas
from parcelkit.sources import csv_io


def test_round_trip_keeps_quotes_commas_newlines_and_spaces(spark):
    # Made-up record values chosen to need quoting.
    rows = [
        ("0100", 2022, ' 12 "MAIN", ST ', "DOE,\nJANE", "", None, "x", "y", Decimal("9904.98"), Decimal("7.085300"),
         None, "T", Decimal("0.0200"), None, None, None, Decimal("0.00"), Decimal("-5.00")),
    ]
    df = spark.createDataFrame(rows, schemas.RECORD)
    out = tempfile.mkdtemp(prefix="csv-") + "/records"
    csv_io.write_records(df, out, mode="overwrite")
    back = csv_io.read_results(spark, out, schemas.RECORD).collect()[0]
    assert back["parcel_address"] == ' 12 "MAIN", ST ' and back["owner"] == "DOE,\nJANE"
    assert back["owner_address"] is None and back["sale_status"] is None
    assert back["parcel_number"] == "0100" and back["net_taxable"] == Decimal("9904.98")
    text = csv_io.read_results(spark, out, csv_io.text_schema(schemas.RECORD_COLUMNS)).collect()[0]
    assert text["tax_rate"] == "7.085300" and text["acreage"] == "0.0200"
    raw = "".join(open(os.path.join(out, f), newline="").read() for f in os.listdir(out) if f.endswith(".csv"))
    assert raw.startswith("parcel_number,year,") and raw.endswith("\r\n")
    assert '"DOE,\r\nJANE"' in raw or '"DOE,\nJANE"' in raw


def test_header_written_without_rows_and_append_adds_files(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/rejects"
    empty = spark.createDataFrame([], "row_idx long, parcel string, year string, error string")
    csv_io.write_rejects(empty, out, mode="overwrite")
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files and open(os.path.join(out, files[0])).read().strip() == "parcel,year,error"
    some = spark.createDataFrame([(1, "01", " 2022", "bad_key")], "row_idx long, parcel string, year string, error string")
    csv_io.write_rejects(some, out, mode="append")
    back = csv_io.read_results(spark, out, csv_io.text_schema(schemas.REJECT_COLUMNS)).collect()
    assert [tuple(r) for r in back] == [("01", " 2022", "bad_key")]


def test_read_listing_csv_skips_leading_rows(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "export.csv"), "w", newline="") as fh:
        fh.write("Year,Property Account Number\r\n2021,A\r\n2022,B\r\n2023,C\r\n")
    got = csv_io.read_listing_csv(spark, d, skip_rows=1).orderBy("row_idx").collect()
    assert [r["Property Account Number"] for r in got] == ["B", "C"]


def test_read_listing_csv_orders_by_file_then_line(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    for name, rows in (("part-b.csv", ["3", "4"]), ("part-a.csv", ["1", "2"])):
        with open(os.path.join(d, name), "w", newline="") as fh:
            fh.write("n\r\n" + "".join(r + "\r\n" for r in rows))
    got = csv_io.read_listing_csv(spark, d).orderBy("row_idx").collect()
    assert [(r["row_idx"], r["n"]) for r in got] == [(0, "1"), (1, "2"), (2, "3"), (3, "4")]
