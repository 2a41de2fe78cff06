"""Titled tables out of stored HTML pages, as one Spark job over a table of pages.

The parse runs through ``mapInArrow`` in the same stage as the Parquet scan, so
raw HTML is shuffled only where its files would leave cores idle: every later step (dedupe of copies,
choosing the latest fetch, joining to the worklist) works on the much smaller parsed result.
Filters and column pruning do not cross ``mapInArrow``, so callers filter and
select before parsing and pass the titles they need.

Parsed panels are an ``ARRAY<STRUCT<panel_idx, title, has_table, header, rows>>``
per page; resolving titles and reading cells are ordinary array expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from parcelkit import schemas
from parcelkit.session import TASKS_PER_CORE

PANELS_FIELD = StructField("panels", ArrayType(schemas.PANEL))


def _panels_arrow_type():
    import pyarrow as pa

    return pa.list_(
        pa.struct(
            [
                pa.field("panel_idx", pa.int32()),
                pa.field("title", pa.string()),
                pa.field("has_table", pa.bool_()),
                pa.field("header", pa.list_(pa.string())),
                pa.field("rows", pa.list_(pa.list_(pa.string()))),
            ]
        )
    )


def _parser(html_col: str, keep: list[str], titles: frozenset[str] | None):
    def parse_batches(batches):
        import gc

        import pyarrow as pa

        from parcelkit.operators.html_reader import read_panels

        panels_type = _panels_arrow_type()
        for batch in batches:
            html_values = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            ok: list[bool | None] = []
            panels: list[list | None] = []
            gc.disable()  # trees have no cycles, and looking for some takes half of the time
            try:
                for html in html_values:
                    if html is None:
                        ok.append(None)
                        panels.append(None)
                        continue
                    try:
                        panels.append(read_panels(html, titles))
                        ok.append(True)
                    except Exception:
                        panels.append(None)
                        ok.append(False)
            finally:
                gc.enable()
            columns = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            columns += [pa.array(ok, pa.bool_()), pa.array(panels, type=panels_type)]
            yield pa.RecordBatch.from_arrays(columns, names=keep + ["parse_ok", "panels"])

    return parse_batches


def parse_pages(
    pages: DataFrame,
    keep: Iterable[str] = ("page_id",),
    titles: Iterable[str] | None = None,
    html_col: str = "html",
    spread: bool = True,
) -> DataFrame:
    """Parse each page's panels: ``keep`` columns, ``parse_ok`` and ``panels``.

    ``parse_ok`` is NULL for a NULL page, false when the page cannot be read at
    all. With ``titles`` only panels of those titles are kept (the others cost
    no table reading).
    """
    keep = list(keep)
    title_set = frozenset(titles) if titles is not None else None
    fields = [pages.schema[k] for k in keep]
    out_schema = StructType(
        fields + [StructField("parse_ok", BooleanType()), PANELS_FIELD]
    )
    source = pages.select(*keep, html_col)
    if spread and not source.isStreaming:
        source = spread_for_parse(source, html_col)
    return source.mapInArrow(_parser(html_col, keep, title_set), out_schema)


def spread_for_parse(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Deal the pages evenly to a few tasks per core if one split holds more HTML than a core's share.

    A file with one row group is one task, and long pages lie together. Parsed where it is read,
    such a file keeps one core busy long after the others. Adding up lengths takes little time beside the parse.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    splits = pages.groupBy(F.spark_partition_id().alias("split")).agg(F.sum(F.octet_length(html_col)).alias("size"))
    largest, total = splits.agg(F.max("size"), F.sum("size")).first()
    if (largest or 0) * cores <= (total or 0):
        return pages
    return pages.repartition(TASKS_PER_CORE * cores, "page_id" if "page_id" in pages.columns else pages.columns[0])


def extract_panels(parsed: DataFrame, id_cols: Iterable[str] = ("page_id",)) -> DataFrame:
    """One row per panel: ids, ``panel_idx, title, has_table, n_rows``."""
    ids = list(id_cols)
    return parsed.select(*ids, F.explode("panels").alias("p")).select(
        *ids,
        F.col("p.panel_idx").alias("panel_idx"),
        F.col("p.title").alias("title"),
        F.col("p.has_table").alias("has_table"),
        F.when(F.col("p.has_table"), F.size("p.rows")).alias("n_rows"),
    )


def extract_table_cells(parsed: DataFrame, id_cols: Iterable[str] = ("page_id",)) -> DataFrame:
    """Long form of every panel table: ``row`` -1 for header cells, body rows from 0."""
    ids = list(id_cols)
    panels = parsed.select(*ids, F.explode("panels").alias("p")).where(F.col("p.has_table"))
    header_cells = panels.select(
        *ids,
        F.col("p.panel_idx").alias("panel_idx"),
        F.col("p.title").alias("title"),
        F.lit(-1).alias("row"),
        F.posexplode("p.header").alias("col", "text"),
    ).withColumn("header", F.col("text"))
    body_rows = panels.select(
        *ids,
        F.col("p.panel_idx").alias("panel_idx"),
        F.col("p.title").alias("title"),
        F.col("p.header").alias("_header"),
        F.posexplode("p.rows").alias("row", "_cells"),
    )
    body_cells = body_rows.select(
        *ids,
        "panel_idx",
        "title",
        "row",
        "_header",
        F.posexplode("_cells").alias("col", "text"),
    ).select(
        *ids,
        "panel_idx",
        "title",
        "row",
        "col",
        F.get("_header", F.col("col")).alias("header"),
        "text",
    )
    cols = ids + ["panel_idx", "title", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"), "header", "text"]
    return header_cells.select(*cols).unionByName(body_cells.select(*cols))


def usable_panels(panels: Column | str = "panels") -> Column:
    """Panels that can serve a table: they have a title and a table."""
    p = F.col(panels) if isinstance(panels, str) else panels
    return F.filter(p, lambda x: x["has_table"] & x["title"].isNotNull())


def table_titled(title: str, panels: Column | str = "panels") -> Column:
    """The usable table with ``title``; the last one wins when the title repeats."""
    same = F.filter(usable_panels(panels), lambda x: x["title"] == F.lit(title))
    return F.try_element_at(same, F.lit(-1))


def resolve_panels(parsed: DataFrame, id_cols: Iterable[str] = ("page_id",)) -> DataFrame:
    """One row per (page, title) over usable panels; the largest ``panel_idx`` wins.

    Done with array functions inside each page's row, so no shuffle is needed.
    """
    ids = list(id_cols)
    usable = usable_panels("panels")
    winners = F.filter(
        usable,
        lambda p: ~F.exists(
            usable, lambda q: (q["title"] == p["title"]) & (q["panel_idx"] > p["panel_idx"])
        ),
    )
    return parsed.select(*ids, F.explode(winners).alias("p")).select(
        *ids,
        F.col("p.title").alias("title"),
        F.col("p.panel_idx").alias("panel_idx"),
        F.col("p.header").alias("header"),
        F.col("p.rows").alias("rows"),
    )


def cell_at(table: Column, row: int, col: int) -> Column:
    """Cell by position in a table read without a header; NULL when out of range."""
    return F.get(F.get(table["rows"], F.lit(row)), F.lit(col))


def column_position(table: Column, header: str) -> Column:
    """1-based position of ``header`` among the column names; 0 when absent."""
    return F.array_position(table["header"], F.lit(header))


def cell_by_header(table: Column, header: str, row: int) -> Column:
    """Cell by column name and 0-based body row; NULL when absent."""
    pos = column_position(table, header)
    return F.when(
        pos > 0, F.get(F.get(table["rows"], F.lit(row)), (pos - 1).cast("int"))
    )


def row_exists(table: Column, row: int) -> Column:
    return F.size(table["rows"]) > F.lit(row)


def col_exists(table: Column, col: int) -> Column:
    """Whether position ``col`` exists (rows are padded to the table width)."""
    return F.coalesce(F.size(F.get(table["rows"], F.lit(0))), F.lit(0)) > F.lit(col)
