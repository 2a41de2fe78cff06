"""Groups of documents with close SimHash fingerprints.

Equal fingerprints count once. Vantage-point trees, grown from a bounded sample, deal the
fingerprints to shards; those near a border go to every shard that a partner may be in. Each shard
grows its tree further down and reports links that connect its close pairs, at most one per
fingerprint and leaf, so that large groups do not give all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelkit.operators.components import connected_components
from parcelkit.llm.vantage_tree import THIRDS, links, plant, shards_of
from parcelkit.operators.joins import join_counted
from parcelkit.session import ship_package, stage

N = 4
SEED = 42
SAMPLE = 50_000  # fingerprints that place the borders; any sample gives the same links
PER_SHARD = 20_000
_AT_ONCE = 1 << 16  # shingles counted at a time

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """Each bit is the majority's among the XXH64 hashes of the runs of ``N`` words, repeats included.

    Only A-Z are folded. A text with fewer words is one run; without words the fingerprint is 0.
    """
    words = text.encode().translate(_FOLD).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    n = max(1, len(words) - N + 1)
    ends = (starts[min(N, len(words)) :] - 1).tolist()
    starts = starts[:n].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``id, fingerprint`` of ``docs`` (``id, text``); the fingerprint's bits are read as a signed number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.mapInArrow(compute, docs.select("id").schema.add("fingerprint", "long"))


def close_pairs(distinct: DataFrame, per_shard: int = PER_SHARD) -> DataFrame:
    """``a, b``: links that connect whatever close pairs of ``distinct`` (``fingerprint``) connect."""
    n = distinct.count()
    sample = distinct.select("fingerprint").sample(min(1.0, SAMPLE / max(1, n)), seed=1).limit(2 * SAMPLE)
    sample = np.sort(sample.toArrow().column(0).to_numpy().view(np.uint64))
    trees, thirds = [], []  # the trees, and the third of each shard
    for bits in THIRDS:
        tree, end = plant(sample, bits, -(-n // per_shard), len(thirds))
        trees.append((tree, bits))
        thirds += [bits] * (end - len(thirds))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here = batch.column(0).to_numpy().view(np.uint64)
            for tree, bits in trees:
                for shard, part in shards_of(here, tree, bits):
                    yield pa.record_batch([pa.array(np.full(len(part), shard)), pa.array(part.view(np.int64))], ["shard", "fingerprint"])

    def search(key: tuple, shard: pa.Table) -> pa.Table:
        here = shard.column("fingerprint").to_numpy().view(np.uint64)
        found = np.concatenate([np.zeros((2, 0), np.uint64), *links(here, thirds[key[0].as_py()])], axis=1)
        a, b = np.unique(found, axis=1).view(np.int64)
        return pa.table({"a": a, "b": b})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest id reachable over
    fingerprints that differ in at most 4 bits, the row's own included. Texts without words, null
    and empty ones too, have fingerprint 0 and are linked like others. Repeated rows are reported
    each. Rows without an id link like others; where no row that they reach has one,
    ``component_id`` is null. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = stage(fingerprints(texts), "fingerprints")
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n_rows")), "distinct-fingerprints")
    labels = connected_components(close_pairs(distinct)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    labelled = stage(labelled, "labelled-fingerprints")
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stage(labelled.join(least, "component").select("fingerprint", "component_id", "n_rows"), "fingerprint-groups")
    return join_counted(marked, groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
