"""Removal of long passages that occur more than once anywhere in the corpus.

Every string of 400 bytes is a candidate, so positions are not compared one by one.
The least hashed q-gram in a string is its anchor; equal strings have equal anchors at
equal distances. Neighbouring strings mostly share their anchor, and such a range of
strings is handled as one:

* ranges start in the bucket of their anchor's q-gram;
* a range whose whole text occurs twice is repeated, one whose common core occurs
  once is not;
* other ranges are cut into shorter ones, whose buckets are found from the text at
  later offsets, down to single strings.

Only the buckets' identifiers are compared between documents, never lists of positions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.word_hashing import hash_prefixes, mix
from parcelkit.session import new_work_dir, ship_package, stage

LENGTH = 400
GRAM = 32
WIDTHS = (512, 32, 4, 1)  # strings in a range, from the first buckets to single strings
_ITEM = "row long, anchor int, low int, high int, whole long, core long"
_TEXTS = 64  # texts taken out of an Arrow batch at a time
_HELD = 100_000  # ranges held before they are passed on


class Hasher:
    """Hashes of any stretches of one text."""

    def __init__(self, text: np.ndarray):
        self.total, self.inverse = hash_prefixes(text)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])


def anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` values, the place of the least, the first of equals."""
    value, place, width = grams, np.arange(len(grams), dtype=np.int32), 1

    def join(step: int) -> tuple[np.ndarray, np.ndarray]:
        right = value[step:] < value[:-step]
        return np.where(right, value[step:], value[:-step]), np.where(right, place[step:], place[:-step])

    while 2 * width <= span:
        value, place = join(width)
        width *= 2
    return join(span - width)[1] if span > width else place


def _buckets(text_hash: Hasher, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> list[np.ndarray]:
    """Per range of strings that begin ``low`` to ``high`` before their anchor: the bucket of
    its whole text, and that of the core which all strings of its block share."""
    block = low // width
    first, last = block * width, np.minimum(block * width + width - 1, LENGTH - GRAM)
    whole = text_hash(anchor - high, anchor - low + LENGTH)
    core = text_hash(anchor - first, anchor - last + LENGTH)
    bounds = (low * (LENGTH + 1) + high).astype(np.uint64)
    return [
        mix(whole + mix(bounds + np.uint64(1))).view(np.int64),
        mix(core + mix(block.astype(np.uint64) + np.uint64(1 << 32))).view(np.int64),
    ]


def _first_ranges(text: np.ndarray) -> list[np.ndarray]:
    """All strings of ``text`` as ranges with one anchor: ``anchor, low, high, whole, core``."""
    text_hash = Hasher(text)
    starts = np.arange(len(text) - GRAM + 1)
    anchor = anchors(text_hash(starts, starts + GRAM), LENGTH - GRAM + 1)
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(begin[1:], len(anchor)) - 1
    anchor = anchor[begin].astype(np.int64)
    return [anchor, anchor - end, anchor - begin, *_buckets(text_hash, anchor, anchor - end, anchor - begin, WIDTHS[0])]


def _cut(text: np.ndarray, ranges: np.ndarray, width: int) -> list[np.ndarray]:
    """``ranges`` (``anchor, low, high``) cut at multiples of ``width``."""
    anchor, low, high = ranges.T
    pieces = high // width - low // width + 1
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    anchor, low, high = (np.repeat(x, pieces) for x in (anchor, low, high))
    block = (low // width + step) * width
    low, high = np.maximum(low, block), np.minimum(high, block + width - 1)
    return [anchor, low, high, *_buckets(Hasher(text), anchor, low, high, width)]


def _batch(rows: list[int], found: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    row = np.repeat(np.array(rows, np.int64), [len(f[0]) for f in found])
    types = [pa.int32()] * 3 + [pa.int64()] * 2
    arrays = [pa.array(row), *(pa.array(c).cast(t) for c, t in zip(columns, types, strict=True))]
    return pa.record_batch(arrays, ["row", "anchor", "low", "high", "whole", "core"])


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(start, _TEXTS)


def _in_batches(found: Iterator[tuple[int, list[np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """The ranges of each row, passed on as soon as there are many: one text can have as many as it has bytes."""
    rows, held, n = [], [], 0
    for row, ranges in found:
        for start in range(0, len(ranges[0]), _HELD):
            part = [column[start : start + _HELD] for column in ranges]
            rows.append(row)
            held.append(part)
            n += len(part[0])
            if n >= _HELD:
                yield _batch(rows, held)
                rows, held, n = [], [], 0
    if rows:
        yield _batch(rows, held)


def _texts_by_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, id, text`` bucketed by row, so that joins on it leave the texts where they are."""
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    rows.repartition(n, "row").write.bucketBy(n, "row").option("path", new_work_dir(spark, "texts")).saveAsTable(name)
    texts = spark.table(name)
    # What is read from now on is known; the files stay, as the table does not own them.
    spark.sql(f"DROP TABLE {name}")
    return texts


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of any ``LENGTH``-byte string that starts more than once.

    Returns per row of ``docs``: ``id_col, n_bytes, n_removed, n_spans`` (removed runs) and
    ``kept``, the remaining bytes. Texts are UTF-8; a cut may fall inside a character.
    Overlapping occurrences and those in one text count; strings never cross texts.
    Null is an empty text. A repeated row repeats all its strings. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = _texts_by_row(docs, id_col, text_col)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[int, list[np.ndarray]]]:
            for batch in _few_at_a_time(batches):
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    data = np.frombuffer(text.encode(), np.uint8)
                    if len(data) >= LENGTH:
                        yield row, _first_ranges(data)

        return _in_batches(found())

    def finer(width: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def found() -> Iterator[tuple[int, list[np.ndarray]]]:
                for batch in _few_at_a_time(batches):
                    for row, text, ranges in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                        bounds = np.frombuffer(b"".join(ranges), ">i4").reshape(-1, 3).astype(np.int64)
                        yield row, _cut(np.frombuffer(text.encode(), np.uint8), bounds, width)

            return _in_batches(found())

        return cut

    spans = None
    ranges = texts.select("row", "text").mapInArrow(first, _ITEM)
    for width, next_width in zip(WIDTHS, (*WIDTHS[1:], None), strict=True):
        ranges = stage(ranges, f"ranges-{width}")
        own = F.struct("row", "anchor", "low")
        cores = ranges.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
        wholes = ranges.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(own).alias("first")).where("n > 1")
        judged = stage(
            ranges.join(cores, "core")
            .join(wholes.drop("n"), "whole", "left")
            .select("row", "anchor", "low", "high", "core", F.col("first").isNotNull().alias("again"), (own == F.col("first")).alias("first")),
            f"judged-{width}",
        )
        repeated = judged.where("again").select(
            "row", (F.col("anchor") - F.col("high")).alias("start"), (F.col("anchor") - F.col("low") + LENGTH).alias("end")
        )
        spans = repeated if spans is None else spans.unionByName(repeated)
        if next_width:
            # One of equal ranges goes on, for undecided ranges that repeat a part of it.
            going = judged.where("NOT again OR first")
            live = going.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("again")).alias("open"))
            going = going.join(live.where("n > 1 AND open > 0").select("core"), "core")
            packed = F.concat(*(F.expr(f"unhex(lpad(hex({c}), 8, '0'))") for c in ("anchor", "low", "high")))
            by_row = going.groupBy("row").agg(F.collect_list(packed).alias("ranges"))
            ranges = texts.join(by_row, "row").select("row", "text", "ranges").mapInArrow(finer(next_width), _ITEM)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            sizes, removed, runs, kept = [], [], [], []
            for text, spans_ in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = text.encode()
                edges = np.zeros(len(data) + 1, np.int64)
                for span in spans_ or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0)
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            counts = [pa.array(x, pa.int64()) for x in (sizes, removed, runs)]
            yield pa.record_batch([batch.column(0), *counts, pa.array(kept, pa.binary())], schema.names)

    schema = docs.select(id_col).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(by_row, "row", "left").select("id", "text", "spans").mapInArrow(remove, schema)
