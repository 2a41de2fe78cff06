"""Similarity join of documents on word n-grams, by vertical partitioning.

Two documents are linked when their sets of distinct n-grams have a Jaccard
similarity of at least 0.75. Documents with equal sets count as one. A global order of
all n-grams puts frequent ones last; similar sets must then share an n-gram among
the first quarter of each, which yields the pairs to compare. To compare them,
the range of n-gram hashes is cut into fragments. Overlaps are counted fragment by
fragment and summed per pair.

Only components are needed, so documents that are already connected are not compared
again. Each round links the documents that share an n-gram to two of them; a last
round compares every remaining pair that lies in different components. No link
between components can be missed, and large groups of near copies take a number
of comparisons in proportion to their size. The last round drops a pair unmet if too few
n-grams follow the first shared one, in either set, for the two to be similar, or if small
maps of the two sets show that they differ in too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.operators.components import connected_components
from parcelkit.llm.word_hashing import hash_words, mix
from parcelkit.operators.joins import join_small
from parcelkit.session import ship_package, stage

N = 5
PERCENT = 75
FRAGMENTS = 8
HUB_ROUNDS = 2
FREQUENT = 8  # documents from which on an n-gram may be put last
MOST_FREQUENT = 1 << 20  # n-grams put last at most, so that every task can hold them
_HELD = 1 << 17  # n-grams a task gathers before it sends them off
_PER_BUCKET = 1 << 18
BEFORE = 24  # shared n-grams looked back for, to meet a pair once
MAP_BITS = 1024
MAP = [f"map_{i}" for i in range(MAP_BITS // 64)]
_SENT_IDS = 2_000_000  # ids of documents to compare that may be sent to every task


def shingle_sets(texts: pa.Array, n: int = N) -> list[np.ndarray]:
    """Per text: the sorted hashes of its distinct runs of ``n`` words; A-Z counts as a-z.

    A text with fewer words has one run, the whole text; one without words has none.
    """
    hashes, _, bounds = hash_words(texts)
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(n):
        runs[: len(runs) - i] += hashes[i:] * np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if 0 < b - a < n:
            steps = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
            sets.append(mix((mix(hashes[a:b] + steps)).sum(keepdims=True, dtype=np.uint64)))
        else:
            sets.append(np.unique(runs[a : max(a, b - n + 1)]))
    return sets


def _signature(grams: np.ndarray) -> int:
    """A hash of a whole set, as a signed number."""
    return int(mix(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _map(grams: np.ndarray) -> np.ndarray:
    """``MAP_BITS`` bits as numbers, of which each n-gram flips one.

    Two maps differ in no more bits than their sets differ in n-grams.
    """
    flips = np.bincount((grams & np.uint64(MAP_BITS - 1)).astype(np.int64), minlength=MAP_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _prefix_length(n: int) -> int:
    return n - -(-n * PERCENT // 100) + 1


def _by_bucket(grams: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The stretches of sorted ``grams`` that share their first ``bits``."""
    edges = np.searchsorted(grams, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(grams))
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        yield bucket, slice(edges[bucket], edges[bucket + 1])


def _short(grams: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits that follow the first ``bits``; with the bucket they tell n-grams apart."""
    return ((grams << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def frequent_ngrams(docs: DataFrame, bits: int) -> np.ndarray:
    """The most frequent n-grams of the corpus, rarest first, as bucket and short hash in one number."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            rows = []
            for bucket, part in _by_bucket(grams, bits):
                short, n = _short(grams[part], bits), counts[part].astype(np.uint32)
                more = n > 1
                rows.append((bucket, short[~more].tobytes(), short[more].tobytes(), n[more].tobytes()))
            held.clear()
            return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "once", "more", "n"])

        for batch in batches:
            held += [s for s in shingle_sets(batch.column("text")) if len(s)]
            if sum(map(len, held)) > _HELD:
                yield send()
        if held:
            yield send()

    def count(key: tuple, table: pa.Table) -> pa.Table:
        once, more, n = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("once", "more", "n")
        )
        grams, place = np.unique(np.concatenate((once, more)), return_inverse=True)
        total = np.bincount(place, np.concatenate((np.ones(len(once)), n)), len(grams)).astype(np.int64)
        often = total >= FREQUENT
        ids = (np.int64(key[0].as_py()) << 32) + grams[often].astype(np.int64)
        return pa.table({"gram": ids, "n": total[often]})

    counted = docs.mapInArrow(tally, "bucket long, once binary, more binary, n binary")
    found = stage(counted.groupBy("bucket").applyInArrow(count, "gram long, n long"), "frequent-ngrams")
    least, room = FREQUENT, MOST_FREQUENT
    levels = found.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    for level, number in levels:  # whole powers of two, the most frequent first
        room -= number
        if room < 0:
            least = 2 ** (level + 1)
            break
    kept = found.where(F.col("n") >= least).toArrow()
    order = np.lexsort((kept.column("gram").to_numpy(), kept.column("n").to_numpy()))
    return kept.column("gram").to_numpy()[order]


def shared_ngrams(docs: DataFrame, bits: int) -> DataFrame:
    """``gram, sig, place``: the n-grams at the start of each set that also start another one, and their places."""
    last = frequent_ngrams(docs, bits)
    order = np.argsort(last)
    sent = docs.sparkSession.sparkContext.broadcast((last[order], order))  # MOST_FREQUENT at most

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranks = sent.value
        grams, sigs, places, hot = [], [], [], []
        names = ["bucket", "grams", "sigs", "places"]

        def send() -> pa.RecordBatch:
            by_gram = np.argsort(np.concatenate(grams))
            all_grams, all_sigs, all_places = (np.concatenate(x)[by_gram] for x in (grams, sigs, places))
            rows = [
                (bucket, _short(all_grams[part], bits).tobytes(), all_sigs[part].tobytes(), all_places[part].tobytes())
                for bucket, part in _by_bucket(all_grams, bits)
            ]
            grams.clear()
            sigs.clear()
            places.clear()
            return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)

        for batch in batches:
            for found in shingle_sets(batch.column("text")):
                if not len(found):
                    continue
                ids = ((found >> np.uint64(64 - bits)).astype(np.int64) << 32) + _short(found, bits)
                place = np.minimum(np.searchsorted(frequent, ids), max(0, len(frequent) - 1))
                often = frequent[place] == ids if len(frequent) else np.zeros(len(ids), bool)
                need = _prefix_length(len(found))
                rare = found[~often][:need]
                sig = _signature(found)
                grams.append(rare)
                sigs.append(np.full(len(rare), sig, np.int64))
                places.append(np.arange(len(rare), dtype=np.int32))
                if len(rare) < need:
                    frequent_ids = ids[often][np.argsort(ranks[place[often]])][: need - len(rare)]
                    follow = np.arange(len(rare), len(rare) + len(frequent_ids), dtype=np.int32)
                    hot.append((-1, frequent_ids.tobytes(), np.int64(sig).tobytes(), follow.tobytes()))
            if hot:
                yield pa.record_batch([pa.array(c) for c in zip(*hot, strict=True)], names)
                hot.clear()
            if sum(map(len, grams)) > _HELD:
                yield send()
        if grams:
            yield send()

    def shared(key: tuple, table: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(table.column("grams").to_pylist()), np.uint32)
        sigs = np.frombuffer(b"".join(table.column("sigs").to_pylist()), np.int64)
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), np.int32)
        order = np.lexsort((sigs, grams))
        grams, sigs, places = grams[order], sigs[order], places[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (sigs[1:] != sigs[:-1])  # copies of a set count once
        grams, sigs, places = grams[new], sigs[new], places[new]
        same = np.zeros(len(grams) + 1, bool)
        same[1:-1] = grams[1:] == grams[:-1]
        both = same[1:] | same[:-1]
        ids = (np.int64(key[0].as_py()) << 32) + grams[both].astype(np.int64)
        return pa.table({"gram": ids, "sig": sigs[both], "place": places[both]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.frombuffer(x, np.int64) for x in batch.column("grams").to_pylist()]
            sigs = np.frombuffer(b"".join(batch.column("sigs").to_pylist()), np.int64)
            if grams:
                repeated = np.repeat(sigs, [len(g) for g in grams])
                places = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.int32)
                columns = [pa.array(np.concatenate(grams)), pa.array(repeated), pa.array(places)]
                yield pa.record_batch(columns, ["gram", "sig", "place"])

    posted = docs.mapInArrow(post, "bucket long, grams binary, sigs binary, places binary")
    # Rare n-grams meet in bounded buckets. Frequent ones may be in any number of documents, so
    # they stay rows that Spark aggregates; they are shared by definition.
    rare = posted.where("bucket >= 0").groupBy("bucket").applyInArrow(shared, "gram long, sig long, place int")
    hot = posted.where("bucket < 0").mapInArrow(unpack, "gram long, sig long, place int").distinct()
    return rare.unionByName(hot)


def _segments(docs: DataFrame) -> DataFrame:
    """``sig, n, fragment, grams`` of each set, cut into ``FRAGMENTS`` by the order of hashes."""
    bits = FRAGMENTS.bit_length() - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (_signature(found), len(found), fragment, _short(found[part], bits).view(np.int32))
                for found in shingle_sets(batch.column("text"))
                if len(found)
                for fragment, part in _by_bucket(found, bits)
            ]
            if rows:
                sig, n, fragment, grams = zip(*rows, strict=True)
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, grams)]).astype(np.int32), np.concatenate(grams))
                yield pa.record_batch(
                    [pa.array(sig), pa.array(n), pa.array(fragment), lists], ["sig", "n", "fragment", "grams"]
                )

    return docs.mapInArrow(cut, "sig long, n long, fragment long, grams array<int>")


def linked(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are similar enough."""
    one = segments.select(F.col("sig").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("grams_a"))
    two = segments.select(F.col("sig").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("grams_b"))
    partial = (
        pairs.join(one, "a")
        .join(two, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.struct("fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("n")).alias("common"))
    )
    # A document that is repeated repeats its fragments, which count once.
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.collect_set("common").alias("common"))
    common = F.aggregate("common", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["n"])
    return total.where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _to_hubs(lists: DataFrame, turn: int) -> DataFrame:
    """Pairs of two sets per n-gram, the hubs, with its sets of other components.

    One hub is the set that shares most of its first n-grams: what near copies were made from is similar to
    all of them, while two copies may not be. The other one is any set, a new one each turn. Only
    pairs that meet often enough to be similar, as a rule; the last round makes up for it.
    """
    random = F.xxhash64("sig", F.lit(turn))
    central, any_set = (
        F.struct(*order, "sig", "component", "n") for order in ([(-F.col("held") / F.col("n")).alias("order"), random.alias("then")], [F.lit(0.0).alias("order"), random.alias("then")])
    )
    hubs = _mixed(lists, F.min(central).alias("one"), F.min(any_set).alias("two"))
    hubs = hubs.select("gram", F.explode(F.array("one", "two")).alias("hub"))
    met = lists.join(hubs, "gram").where("component != hub.component")
    return _counted(met, "sig", "n", "hub.sig", "hub.n").where(10 * F.col("met") >= F.least("n_a", "n_b"))


def _all_apart(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of different components that can be similar.

    All that two sets share follows their first shared n-gram in both, so enough n-grams must follow
    it. And similar sets differ in few n-grams, so their maps differ in few bits. A
    similar pair passes at its first shared n-gram; where both sets hold another one shortly
    before, the pair is known already.
    """
    shortly_before = Window.partitionBy("sig").orderBy("place").rowsBetween(-BEFORE, -1)
    mixed = lists.join(_mixed(lists).select("gram"), "gram", "left_semi")
    mixed = stage(mixed.withColumn("before", F.collect_list("gram").over(shortly_before)), "mixed-ngrams")
    maps = sets.join(mixed.select("sig").distinct(), "sig", "left_semi").select("sig", *MAP).dropDuplicates(["sig"])
    mixed = mixed.join(maps, "sig")
    left, right = (
        mixed.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("sig", "component", "n", "place", "before", *MAP))) for side in "xy"
    )
    both = F.col("n_x") + F.col("n_y")
    rest = F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y"))
    enough = (100 + PERCENT) * rest >= PERCENT * both
    differing = reduce(Column.__add__, (F.bit_count(F.col(f"{m}_x").bitwiseXOR(F.col(f"{m}_y"))) for m in MAP))
    alike = (100 + PERCENT) * differing <= (100 - PERCENT) * both
    apart = F.expr("sig_x < sig_y AND component_x != component_y")
    met = left.join(right, (left["gram"] == right["gram"]) & apart & enough & alike & ~F.arrays_overlap("before_x", "before_y"))
    return _counted(met, "sig_x", "n_x", "sig_y", "n_y")


def _counted(met: DataFrame, sig: str, n: str, other: str, other_n: str) -> DataFrame:
    """``a, b, n_a, n_b`` and ``met``, the n-grams where they meet, of pairs close enough in size."""
    one, two = F.struct(F.col(sig).alias("sig"), F.col(n).alias("n")), F.struct(F.col(other).alias("sig"), F.col(other_n).alias("n"))
    return (
        met.where(100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n))
        .select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
        .groupBy(F.col("a.sig").alias("a"), F.col("b.sig").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
        .agg(F.count(F.lit(1)).alias("met"))
    )


def _mixed(lists: DataFrame, *more: Column) -> DataFrame:
    """The n-grams whose sets lie in several components."""
    ends = F.min("component").alias("low"), F.max("component").alias("high")
    return lists.groupBy("gram").agg(*ends, *more).where("low != high")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` per row of ``docs``.

    ``n_shingles`` is the number of distinct n-grams and ``component_id`` the smallest id
    that links reach from the row, itself included. Null, empty and blank texts have no
    n-grams and are linked with nothing. Repeated rows are reported each. An empty table gives an
    empty result. Rows without an id link like others; ``component_id`` is null only where
    no row that they reach has an id.
    """
    return _grouped(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, since ids may be missing or shared."""
    return F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, key, n`` per row of ``docs``, and ``first``, the ``id`` and ``key`` of the first row of its component."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text")
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"))
            sigs = [_signature(s) if len(s) else None for s in sets]
            sizes = [len(s) for s in sets]
            maps = np.array([_map(s) for s in sets]).reshape(-1, len(MAP)).T
            yield pa.record_batch(
                [batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(sigs, pa.int64()), *map(pa.array, maps)],
                ["id", "key", "n", "sig", *MAP],
            )

    schema = texts.select("id", "key").schema
    for name in ("n", "sig", *MAP):
        schema.add(name, "long")
    sets = stage(texts.mapInArrow(summarize, schema), "shingle-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    bits = min(16, max(8, (total // _PER_BUCKET).bit_length()))
    only_text = texts.select("text")
    shared = shared_ngrams(only_text, bits)

    by_id = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")  # rows without an id come last
    one_each = sets.where("sig IS NOT NULL").groupBy("sig").agg(F.min(by_id).alias("first"), F.first("n").alias("n"))
    one_each = stage(one_each, "distinct-sets")
    held = F.count(F.lit(1)).over(Window.partitionBy("sig"))
    shared = stage(shared.join(one_each.select("sig", "n"), "sig").withColumn("held", held), "shared-ngrams")

    def similar(pairs: DataFrame) -> DataFrame:
        compared = pairs.select(F.col("a").alias("sig")).union(pairs.select("b")).distinct()
        keys = stage(one_each.join(compared, "sig").select("first.key").distinct(), "compared-documents")
        chosen = join_small(texts, keys, "key", "left_semi", _SENT_IDS).select("text")
        fragments = _segments(chosen).dropDuplicates(["sig", "fragment"])  # equal rows share a key
        return stage(linked(pairs, stage(fragments, "fragments")), "similar-pairs")

    links = labels = None
    lists = shared.withColumn("component", F.col("sig"))
    for turn in range(HUB_ROUNDS + 1):
        last = turn == HUB_ROUNDS
        pairs = _all_apart(lists, sets) if last else _to_hubs(lists, turn)
        pairs = stage(pairs.select("a", "b"), "pairs")
        if pairs.isEmpty():
            continue
        found = similar(pairs)
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        labels = stage(connected_components(links), "components").withColumnRenamed("node", "sig")
        lists = shared.join(labels, "sig", "left").withColumn("component", F.coalesce("component", "sig"))
        if not last:
            lists = stage(lists, "labelled-ngrams")

    if labels is None:
        labels = one_each.select("sig", F.col("sig").alias("component"))
    members = one_each.join(labels, "sig", "left").select(
        "sig", "first", F.coalesce("component", "sig").alias("component")
    )
    least = members.groupBy("component").agg(F.min("first").alias("first"))
    by_set = members.select("sig", "component").join(least, "component").select("sig", "first")
    return sets.join(by_set, "sig", "left").select("id", "key", "n", "first")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    A document is its id and text: others with the same id are judged by their own text, and rows
    that repeat both stay together.
    """
    groups = _grouped(docs, id_col, text_col)
    dropped = stage(groups.where("key != first.key").select(F.col("key").alias("_dropped")), "near-duplicates")
    return join_small(docs, dropped, _row_key(id_col, text_col) == F.col("_dropped"), "left_anti", _SENT_IDS)
