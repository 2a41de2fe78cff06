"""Typed rows out of a titled page table whose number of body rows varies.

The layout is data: the panel's title and a :class:`ColumnRule` per output column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.text import typed_text
from parcelkit.operators.html_tables import column_position, table_titled
from parcelkit.operators.pages import usable_panels_of


@dataclass(frozen=True)
class ColumnRule:
    """An output column: the table header it is read under and its Spark type."""

    name: str
    header: str
    dtype: str = "string"


TAX_HISTORY_TITLE = "Tax History"
TAX_HISTORY = [
    ColumnRule("tax_year", "Year", "int"),
    ColumnRule("billed", "Billed", "decimal(18,2)"),
    ColumnRule("paid", "Paid", "decimal(18,2)"),
    ColumnRule("paid_date", "Paid Date", "date"),
]


def _cell(rule: ColumnRule) -> Column:
    position = column_position(F.col("table"), rule.header)
    text = F.when(position > 0, F.get("cells", (position - 1).cast("int")))
    return typed_text(text, rule.dtype).alias(rule.name)


def latest_table_rows(pages: DataFrame, title: str, columns: list[ColumnRule]) -> DataFrame:
    """``url, row`` and ``columns`` for each body row of the table on each url's latest usable fetch.

    A cell that does not fit its type is NULL, and so is a column without its header. Pages
    without the table give no rows.
    """
    tables = usable_panels_of(pages, [title]).select("url", "fetched_at", "page_id", F.struct(table_titled(title).alias("table")).alias("page"))
    latest = tables.groupBy("url").agg(F.max_by("page", F.struct("fetched_at", "page_id")).alias("page"))
    rows = latest.select("url", F.col("page.table").alias("table"), F.posexplode("page.table.rows").alias("row", "cells"))
    return rows.select("url", F.col("row").cast("int").alias("row"), *(_cell(rule) for rule in columns))
