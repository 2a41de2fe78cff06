"""CSV sources and sinks in the spreadsheet (Excel) dialect.

Written folders hold headed part files: comma separator, double-quote quoting
with doubled quotes, CRLF line ends, fields quoted when they hold a comma,
quote, CR or LF, outer spaces kept, NULL and '' both as an empty field, and a
header even when there are no rows. ``append`` adds part files; ``overwrite``
replaces the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelkit import schemas
from parcelkit.operators.ordinal import dense_index

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; decimals keep plain notation at their scale."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    as_text(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def write_records(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write the 18 record columns as headed CSV part files."""
    write_csv(df.select(*schemas.RECORD_COLUMNS), path, mode)


def write_rejects(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``parcel, year, error`` as headed CSV part files (a header even when empty)."""
    write_csv(df.select(*schemas.REJECT_COLUMNS), path, mode)


def read_results(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of headed CSV files with a declared schema (never inferred)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


# Listing columns by their headers in the export.
EXPORT_HEADERS = {
    "Year": "tax_year",
    "Property Account Number": "account_number",
    "Township Code": "township_code",
    "Owner Name": "owner_name",
    "Site Address": "site_address",
}


def read_listing_csv(spark: SparkSession, path: str, skip_rows: int = 0, multi_line: bool = True) -> DataFrame:
    """A headed listing export as strings in file order, with ``row_idx`` from 0.

    Rows are ordered by file, then by position in the file; the first
    ``skip_rows`` data rows are dropped. With ``multi_line`` a field may hold line breaks, and
    each file is read by one task; without it Spark splits large files.
    """
    options = READ_OPTIONS | {"multiLine": str(multi_line).lower(), "inferSchema": "false"}
    located = spark.read.options(**options).csv(path).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    indexed = dense_index(located, ["_file", "_block", "_pos"])
    return indexed.where(F.col("row_idx") >= skip_rows).drop("_file", "_block", "_pos")


def read_export(
    spark: SparkSession, path: str, headers: dict[str, str] = EXPORT_HEADERS, multi_line: bool = True
) -> DataFrame:
    """The exported CSV as a listing: ``line_no`` in file order and the columns that ``headers`` names."""
    rows = read_listing_csv(spark, path, multi_line=multi_line)
    return rows.select(F.col("row_idx").alias("line_no"), *(F.col(f"`{h}`").alias(c) for h, c in headers.items()))
