"""Packing of tokenized documents into training sequences of a fixed length.

Tasks tokenize the texts. Only the number of pieces of each length goes to the
bin packing, so its work is bounded by the sequence length, whatever the size of
the corpus. Each piece then finds its place by its rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.bin_completion import Filling, pack
from parcelkit.llm.running_total import running_total
from parcelkit.session import ship_package, stage

CAPACITY = 1024
END_ID = 2  # follows each document
RANKS_FILE = "byte_bpe_50k.tiktoken"


def token_pieces(
    docs: DataFrame, ranks: bytes, id_col: str, text_col: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32`` for each piece of each document.

    A document is its text's token ids and ``end_id``. Documents over ``capacity`` are cut
    so that only their first piece may be shorter. ``ids_crc32`` is taken over the
    piece's ids as little-endian 32-bit numbers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(ranks)  # one vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from parcelkit.llm.tokens import TokenIds

        encoder = TokenIds(sent.value)
        end = np.array([end_id], "<u4")
        for batch in batches:
            ids, bounds = encoder.encode(batch.column(1))
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                document = np.concatenate((ids[a:b], end)).astype("<u4")
                at = 0
                stop = len(document) % capacity or capacity
                while at < len(document):
                    rows.append(row)
                    pieces.append(0 if not at else pieces[-1] + 1)
                    starts.append(at)
                    lengths.append(stop - at)
                    sums.append(zlib.crc32(document[at:stop].tobytes()))
                    at, stop = stop, stop + capacity
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (starts, lengths, sums)),
                ],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    schema = docs.select(id_col).schema
    schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(cut, schema)


class Places:
    """Where the n-th piece of each length goes, given the bins' fillings."""

    def __init__(self, fillings: list[Filling]):
        rows = []  # length, first rank, first bin, copies in each bin, offset of the first copy
        used: dict[int, int] = {}
        first_bin = 0
        for sizes, times in fillings:
            offset = 0
            for size in dict.fromkeys(sizes):
                copies = sizes.count(size)
                rows.append((size, used.get(size, 0), first_bin, copies, offset))
                used[size] = used.get(size, 0) + copies * times
                offset += copies * size
            first_bin += times
        rows.sort()
        self.n_bins = first_bin
        self._size, self._rank, self._bin, self._copies, self._offset = np.array(rows, np.int64).reshape(-1, 5).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bin of each piece and its offset there."""
        key = (self._size << 44) + self._rank
        row = np.searchsorted(key, (length << 44) + rank, "right") - 1
        bins, copy = np.divmod(rank - self._rank[row], self._copies[row])
        return self._bin[row] + bins, self._offset[row] + copy * length


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Every document of ``docs`` packed into as few sequences of ``capacity`` tokens as can be found.

    Returns per piece ``id_col, piece, start, length, ids_crc32`` (see ``token_pieces``),
    ``sequence_id``, and ``offset``, its place there; a sequence has no gaps.
    ``tokenizer_dir`` holds the vocabulary and defaults to the environment's
    ``TOKENIZER_DIR``. A null or empty text is a document of its end id alone. Repeated
    rows are packed each; an empty table gives an empty result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = file.read()
    pieces = stage(
        token_pieces(docs, ranks, id_col, text_col, capacity).withColumn("_row", F.monotonically_increasing_id()),
        "token-pieces",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.where(F.col("length") < capacity).groupBy("length").count().collect():
        counts[row["length"]] = row["count"]  # one row per length
    places = Places(pack(counts, capacity))

    part = F.shiftright("_row", 33)  # the task that wrote the row
    short = pieces.where(F.col("length") < capacity).withColumn("_part", part)
    ranked = running_total(short, ["length"], "_part", ["_row"], F.lit(1), "_rank").drop("_part", "_row")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            found = places.find(length, rank)
            kept = [batch.column(c) for c in (id_col, "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch([*kept, *map(pa.array, found)], schema.names)

    full = pieces.where(F.col("length") == capacity).select(
        *[c for c in pieces.columns if c != "_row"],
        (F.col("_row") + places.n_bins).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    schema = full.schema
    return ranked.mapInArrow(place, schema).unionByName(full)
