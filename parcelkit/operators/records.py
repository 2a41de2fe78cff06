"""Records out of a page's titled tables, validated all-or-nothing.

The fields of a record are data: a list of :class:`FieldRule` (name, title,
locator, rule, type). Each rule becomes two native Column expressions, the
field text and the field's failure code, so a new page layout needs only a new
list. A page is accepted only if every field can be read; otherwise the first
failing field in rule order is reported as ``<code>:<field>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit import schemas
from parcelkit.functions.text import (
    has_label,
    parse_year,
    typed_text,
    value_after_label,
)
from parcelkit.operators.html_tables import (
    cell_at,
    col_exists,
    column_position,
    row_exists,
    table_titled,
)
from parcelkit.operators.worklist import key_is_bad

# Failure codes, in the order the checks apply.
BAD_KEY = "bad_key"
PAGE_MISSING = "page_missing"
PARSE_FAILED = "parse_failed"
PANEL_MISSING = "panel_missing"
COLUMN_MISSING = "column_missing"
CELL_MISSING = "cell_missing"
LABEL_MISSING = "label_missing"


@dataclass(frozen=True)
class FieldRule:
    """How to read one record field from a page's titled tables.

    locator: ``("cell", row, col)`` for a table without a header, or
        ``("column", header, row)`` for a cell under a named column.
    rule: ``("raw",)`` keeps the cell (NULL allowed); ``("after", label)`` takes
        the text after ``label``; ``("before_dash_after", label)`` cuts the cell
        at its first ``-`` first; ``("strip", chars)`` strips ``chars`` from
        both ends.
    dtype: Spark type name of the typed record column.
    """

    name: str
    title: str
    locator: tuple
    rule: tuple = ("raw",)
    dtype: str = "string"


PI = "Property Information"

# The parcel detail page layout, in the order fields are checked.
PARCEL_SPEC: list[FieldRule] = [
    FieldRule("parcel_address", PI, ("cell", 0, 1), ("after", "Site Address")),
    FieldRule("sale_status", PI, ("cell", 2, 0), ("after", "Sale Status")),
    FieldRule("property_class", PI, ("cell", 3, 0), ("before_dash_after", "Property Class")),
    FieldRule("tax_status", PI, ("cell", 3, 2), ("after", "Tax Status")),
    FieldRule("net_taxable", PI, ("cell", 4, 0), ("after", "Net Taxable Value"), "decimal(18,2)"),
    FieldRule("tax_rate", PI, ("cell", 4, 1), ("after", "Tax Rate"), "decimal(12,6)"),
    FieldRule("total_tax", PI, ("cell", 4, 2), ("after", "$"), "decimal(18,2)"),
    FieldRule("township", PI, ("cell", 5, 0), ("after", "Township")),
    FieldRule("acreage", PI, ("cell", 5, 1), ("after", "Acres"), "decimal(12,4)"),
    FieldRule("homesite_val", "Assessments", ("column", "Homesite", 0), ("raw",), "decimal(18,2)"),
    FieldRule("dwelling_val", "Assessments", ("column", "Dwelling", 0), ("raw",), "decimal(18,2)"),
    FieldRule("dept_rev_val", "Assessments", ("column", "Total", 0), ("raw",), "decimal(18,2)"),
    FieldRule("total_billed", "Billing", ("column", "Totals", 4), ("strip", "$"), "decimal(18,2)"),
    FieldRule("total_unpaid", "Billing", ("column", "Totals", 6), ("strip", "$"), "decimal(18,2)"),
    FieldRule("owner", "Parcel Owner Information", ("column", "Name", 0)),
    FieldRule("owner_address", "Parcel Owner Information", ("column", "Address", 0)),
]


def spec_titles(spec: list[FieldRule]) -> list[str]:
    seen: list[str] = []
    for r in spec:
        if r.title not in seen:
            seen.append(r.title)
    return seen


def _table_col(title: str, spec: list[FieldRule]) -> str:
    return f"_tbl{spec_titles(spec).index(title)}"


def _strip_chars(c: Column, chars: str) -> Column:
    cls = "".join("\\" + ch for ch in chars)
    return F.regexp_replace(c, f"^[{cls}]+|[{cls}]+$", "")


def _field_exprs(rule: FieldRule, table: Column) -> tuple[Column, Column]:
    """(text, failure code or NULL) of one field."""
    kind = rule.locator[0]
    text_rule = rule.rule[0] != "raw"
    if kind == "cell":
        _, r, c = rule.locator
        cell = cell_at(table, r, c)
        locate_err = F.when(~(row_exists(table, r) & col_exists(table, c)), F.lit(CELL_MISSING))
    elif kind == "column":
        _, header, r = rule.locator
        pos = column_position(table, header)
        cell = F.when(pos > 0, F.get(F.get(table["rows"], F.lit(r)), (pos - 1).cast("int")))
        locate_err = F.when(pos == 0, F.lit(COLUMN_MISSING)).when(
            ~row_exists(table, r), F.lit(CELL_MISSING)
        )
    else:
        raise ValueError(f"unknown locator {rule.locator!r}")

    null_err = F.when(cell.isNull(), F.lit(CELL_MISSING)) if text_rule else F.lit(None)
    op = rule.rule[0]
    if op == "raw":
        value, rule_err = cell, F.lit(None)
    elif op == "after":
        label = rule.rule[1]
        value = value_after_label(cell, label)
        rule_err = F.when(~has_label(cell, label), F.lit(LABEL_MISSING))
    elif op == "before_dash_after":
        label = rule.rule[1]
        cut = F.substring_index(cell, "-", 1)
        value = value_after_label(cut, label)
        rule_err = F.when(~has_label(cut, label), F.lit(LABEL_MISSING))
    elif op == "strip":
        value, rule_err = _strip_chars(cell, rule.rule[1]), F.lit(None)
    else:
        raise ValueError(f"unknown rule {rule.rule!r}")

    code = F.when(table.isNull(), F.lit(PANEL_MISSING)).otherwise(
        F.coalesce(locate_err, null_err, rule_err)
    )
    err = F.when(code.isNotNull(), F.concat(code, F.lit(":" + rule.name)))
    return F.when(code.isNull(), value), err


def assemble_fields(parsed: DataFrame, spec: list[FieldRule] = PARCEL_SPEC) -> DataFrame:
    """Replace ``panels`` by one text column per rule plus ``field_error``.

    ``field_error`` is the first failing rule as ``<code>:<field>``, NULL when
    every field reads. Field texts of failing fields are NULL.
    """
    others = [c for c in parsed.columns if c != "panels"]
    tables = parsed.select(
        *others,
        *[table_titled(t).alias(_table_col(t, spec)) for t in spec_titles(spec)],
    )
    texts, errors = [], []
    for rule in spec:
        value, err = _field_exprs(rule, F.col(_table_col(rule.title, spec)))
        texts.append(value.alias(rule.name))
        errors.append(err)
    return tables.select(*others, *texts, F.coalesce(*errors).alias("field_error"))


def outcome_error(
    key_bad: Column, page_id: Column, parse_ok: Column, field_error: Column
) -> Column:
    """The first failing check of a worklist row, NULL when accepted."""
    return (
        F.when(key_bad, F.lit(BAD_KEY))
        .when(page_id.isNull(), F.lit(PAGE_MISSING))
        .when(~parse_ok, F.lit(PARSE_FAILED))
        .otherwise(field_error)
    )


def validate_records(joined: DataFrame) -> DataFrame:
    """Add ``error`` to worklist rows joined with their page's fields."""
    return joined.withColumn(
        "error",
        outcome_error(
            key_is_bad("parcel", "year"), F.col("page_id"), F.col("parse_ok"), F.col("field_error")
        ),
    )


def typed_fields(spec: list[FieldRule]) -> list[Column]:
    """The field texts of ``spec`` as values of their declared types (NULL where a text does not fit)."""
    return [typed_text(rule.name, rule.dtype).alias(rule.name) for rule in spec]


def type_records(outcomes: DataFrame, spec: list[FieldRule] = PARCEL_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed record columns: ``row_idx``, ``parcel_number``, ``year``, the rule fields and those to ``keep``.

    Amounts lose outer white space, ``$`` and ``,`` and become decimals (NULL if
    not a number); texts stay as read.
    """
    place = {name: i for i, name in enumerate(schemas.RECORD_COLUMNS)}
    ordered = sorted(spec, key=lambda rule: place.get(rule.name, len(place)))
    key = [F.col("row_idx"), F.col("parcel").alias("parcel_number"), parse_year("year").alias("year")]
    return outcomes.select(*key, *typed_fields(ordered), *keep)


def route_outcomes(
    outcomes: DataFrame, spec: list[FieldRule] = PARCEL_SPEC, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split outcomes into typed records (accepted) and rejects (``row_idx, parcel, year, error``)."""
    records = type_records(outcomes.where(F.col("error").isNull()), spec, keep)
    rejects = outcomes.where(F.col("error").isNotNull()).select("row_idx", "parcel", "year", "error")
    return records, rejects
