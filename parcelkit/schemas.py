"""Declared schemas of the input tables and of the job's outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TOWNSHIPS = StructType(
    [
        StructField("township_code", StringType()),
        StructField("township_name", StringType()),
    ]
)

LISTING = StructType(
    [
        StructField("line_no", LongType()),
        StructField("tax_year", StringType()),
        StructField("account_number", StringType()),
        StructField("township_code", StringType()),
        StructField("owner_name", StringType()),
        StructField("site_address", StringType()),
    ]
)

PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

# Record columns in output order (the layout of the record archive).
RECORD_COLUMNS = [
    "parcel_number",
    "year",
    "parcel_address",
    "owner",
    "owner_address",
    "sale_status",
    "property_class",
    "tax_status",
    "net_taxable",
    "tax_rate",
    "total_tax",
    "township",
    "acreage",
    "homesite_val",
    "dwelling_val",
    "dept_rev_val",
    "total_billed",
    "total_unpaid",
]

# Typed form of each record column.
RECORD_TYPES = {
    "parcel_number": StringType(),
    "year": IntegerType(),
    "parcel_address": StringType(),
    "owner": StringType(),
    "owner_address": StringType(),
    "sale_status": StringType(),
    "property_class": StringType(),
    "tax_status": StringType(),
    "net_taxable": DecimalType(18, 2),
    "tax_rate": DecimalType(12, 6),
    "total_tax": DecimalType(18, 2),
    "township": StringType(),
    "acreage": DecimalType(12, 4),
    "homesite_val": DecimalType(18, 2),
    "dwelling_val": DecimalType(18, 2),
    "dept_rev_val": DecimalType(18, 2),
    "total_billed": DecimalType(18, 2),
    "total_unpaid": DecimalType(18, 2),
}

RECORD = StructType([StructField(c, RECORD_TYPES[c]) for c in RECORD_COLUMNS])

# One record per parcel and tax year, where it comes from, and the fields on which archived rows differ.
STUDY = StructType(
    [*RECORD.fields, StructField("source", StringType()), StructField("conflicts", ArrayType(StringType()))]
)

# The record archive stores every column as text.
ARCHIVE = StructType([StructField(c, StringType()) for c in RECORD_COLUMNS])

REJECT_COLUMNS = ["parcel", "year", "error"]
REJECT = StructType([StructField(c, StringType()) for c in REJECT_COLUMNS])

# One parsed panel of a detail page.
PANEL = StructType(
    [
        StructField("panel_idx", IntegerType()),
        StructField("title", StringType()),
        StructField("has_table", BooleanType()),
        StructField("header", ArrayType(StringType())),
        StructField("rows", ArrayType(ArrayType(StringType()))),
    ]
)

PROFILE = StructType(
    [
        StructField("column_name", StringType()),
        StructField("count", LongType()),
        StructField("n_unique", LongType()),
        StructField("top", StringType()),
        StructField("freq", LongType()),
    ]
    + [
        StructField(n, DoubleType())
        for n in ("mean", "std", "min", "p25", "p50", "p75", "max")
    ]
)
