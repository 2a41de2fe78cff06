"""The texts that match each item of a list best, by a dual-tree search.

Each item is a vector of term weights and each text a vector of term values; a score is their
product. Items and texts are put into trees whose nodes hold, per term, the greatest weight or
value below them. The product of two such nodes bounds every score between an item under one
and a text under the other. Both trees are descended together; a pair of nodes whose bound
is below the weakest last place among its items is left with everything under it. Nothing
that belongs to a result is lost.

Every task grows trees over the texts it reads, some thousand at a time, and keeps the places of
its best texts per item throughout. The items' tree goes to all tasks; there is a limit
to the items, and their terms, that are searched for at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from parcelkit.llm.term_vectors import document_frequencies, term_vectors, terms
from parcelkit.session import ship_package, stage

ITEMS = 1024  # items searched for at a time
TERMS = 50_000  # and their distinct terms, unless one item has more
TEXTS = 4096  # texts in a tree
ITEM_LEAF, TEXT_LEAF, FAN = 8, 64, 4
PLACES = 10
_NO_ID = (1 << 63) - 1

# A text's value of a term that occurs tf times: SCALE * tf / (1000 * tf + 8 * m), where m grows with the text's
# length from 25 on, and is 100 at the average length.
SCALE = 10**9
SATURATION, SHORTEST, BY_LENGTH = 8, 25, 75


class ItemNode(NamedTuple):
    """Items ``first`` to ``last``: their terms, the greatest weight of each, and in a leaf all weights."""

    first: int
    last: int
    terms: np.ndarray
    most: np.ndarray
    weights: np.ndarray | None
    children: list[ItemNode]


def weigh(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Rare terms weigh more."""
    return np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)


def item_tree(items: list[dict[int, int]], first: int, last: int) -> ItemNode:
    """The tree of ``items[first:last]``, each a weight by term; neighbours should be alike."""
    if last - first <= ITEM_LEAF:
        held = np.array(sorted(set().union(*items[first:last])), np.int64)
        weights = np.array([[item.get(t, 0) for t in held.tolist()] for item in items[first:last]], np.int64)
        return ItemNode(first, last, held, weights.reshape(last - first, -1).max(axis=0), weights, [])
    step = max(ITEM_LEAF, -(-(last - first) // FAN))
    children = [item_tree(items, at, min(at + step, last)) for at in range(first, last, step)]
    held = np.unique(np.concatenate([c.terms for c in children]))
    most = np.zeros(len(held), np.int64)
    for child in children:
        at = np.searchsorted(held, child.terms)
        most[at] = np.maximum(most[at], child.most)
    return ItemNode(first, last, held, most, None, children)


def exact_in_doubles(root: ItemNode) -> ItemNode:
    """The tree with weights as doubles, which multiply faster, if no score can exceed their whole numbers."""
    if int(root.most.sum()) * (SCALE // 1000) >= 1 << 53:
        return root
    weights = None if root.weights is None else root.weights.astype(float)
    return root._replace(most=root.most.astype(float), weights=weights, children=[exact_in_doubles(c) for c in root.children])


class BestTexts:
    """The best ``PLACES`` texts of each item so far: highest score first, then least id."""

    def __init__(self, n_items: int):
        self.scores = [np.zeros(0, np.int64)] * n_items
        self.ids = [np.zeros(0, np.int64)] * n_items
        self.weakest = np.zeros(n_items)  # the last place's score, once all are taken

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row per item from ``first`` on and a column per text."""
        good = (scores > 0) & (scores >= self.weakest[first : first + len(scores), None])
        for i in np.flatnonzero(good.any(axis=1)).tolist():
            item = first + i
            all_scores = np.concatenate((self.scores[item], scores[i, good[i]].astype(np.int64)))
            all_ids = np.concatenate((self.ids[item], ids[good[i]]))
            best = np.lexsort((all_ids, -all_scores))[:PLACES]
            self.scores[item], self.ids[item] = all_scores[best], all_ids[best]
            if len(best) == PLACES:
                self.weakest[item] = self.scores[item][-1]


class TextTree:
    """Texts by leaves, and the greatest values of each leaf, of ``FAN`` leaves, and so on."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, held: np.ndarray, values: np.ndarray, n_terms: int, dtype: np.dtype):
        """Text ``i`` has ``values`` of the terms ``held`` from ``bounds[i]`` to ``bounds[i + 1]``.

        Terms are numbered from rare to frequent. Texts that share their most frequent one are
        mostly of one language; among them, those that share their rarest may share a passage.
        """
        filled = np.diff(bounds) > 0
        starts, ends = bounds[:-1][filled], bounds[1:][filled]
        order = np.lexsort((held[starts], held[ends - 1]))
        self.ids, self.starts, self.ends = ids[filled][order], starts[order], ends[order]
        self.held, self.values, self.n_terms, self.dtype = held, values, n_terms, dtype
        n_leaves = -(-len(self.ids) // TEXT_LEAF)
        leaves = np.zeros((n_leaves, n_terms), dtype)
        for i in range(n_leaves):
            self.leaf(i).max(axis=0, out=leaves[i])
        self.levels = [leaves]
        while len(self.levels[-1]) > FAN:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN)))

    def leaf(self, i: int) -> np.ndarray:
        """A row per text and a column per term."""
        texts = slice(i * TEXT_LEAF, (i + 1) * TEXT_LEAF)
        table = np.zeros((len(self.ids[texts]), self.n_terms), self.dtype)
        for row, start, end in zip(table, self.starts[texts].tolist(), self.ends[texts].tolist(), strict=True):
            row[self.held[start:end]] = self.values[start:end]
        return table

    def search(self, items: ItemNode, best: BestTexts) -> None:
        top = len(self.levels) - 1
        for node in range(len(self.levels[top])):
            self._visit(top, node, [items], best)

    def _visit(self, level: int, node: int, items: list[ItemNode], best: BestTexts) -> None:
        most = self.levels[level][node]

        def may_place(item: ItemNode) -> bool:
            bound = item.most @ most[item.terms]
            return bound > 0 and bound >= best.weakest[item.first : item.last].min()

        left = [item for item in items if may_place(item)]
        if not left:
            return
        below = [child for item in left for child in item.children or [item]]
        if level:
            for child in range(node * FAN, min((node + 1) * FAN, len(self.levels[level - 1]))):
                self._visit(level - 1, child, below, best)
            return
        values = self.leaf(node)
        ids = self.ids[node * TEXT_LEAF : (node + 1) * TEXT_LEAF]
        while below:
            item = below.pop()
            if not may_place(item):
                continue
            if item.children:
                below += item.children
            else:
                best.offer(item.first, item.weights @ values[:, item.terms].T, ids)


def _of_size(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items and the count of their terms, as many at a time as the limits allow, one at least."""
    block, room = [], TERMS
    for item_id, text in items.toLocalIterator():
        held = Counter(terms(text))
        if block and (len(block) == ITEMS or room < len(held)):
            yield block
            block, room = [], TERMS
        block.append((item_id, held))
        room -= len(held)
    if block:
        yield block


def _search_block(texts: DataFrame, items: list[tuple], id_type: pa.DataType) -> DataFrame:
    """``item, item_id, id, score``: the best texts of each item within each task."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(held for _, held in items))))}
    vectors = stage(term_vectors(texts, vocabulary), "term-vectors")
    n_texts, n_terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = document_frequencies(vectors, len(vocabulary))
    weights = weigh(frequencies, n_texts)
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(frequencies, kind="stable")] = np.arange(len(vocabulary))

    numbered = [(item_id, {vocabulary[term]: n for term, n in held.items()}) for item_id, held in items]
    weighted = [(item_id, {int(rank[t]): n * int(weights[t]) for t, n in held.items()}) for item_id, held in numbered]
    weighted.sort(key=lambda item: sorted(item[1], reverse=True))  # alike ones share frequent terms
    item_ids = pa.array([item_id for item_id, _ in weighted], id_type)
    tree = exact_in_doubles(item_tree([held for _, held in weighted], 0, len(weighted)))
    sent = texts.sparkSession.sparkContext.broadcast((tree, rank))  # TERMS and ITEMS bound it

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_, ranks = sent.value
        best = BestTexts(len(item_ids))
        for table in _of_size(batches, TEXTS):
            found = table.column("terms").to_pylist()
            bounds = np.cumsum([0, *(len(f) // 4 for f in found)])
            row = np.repeat(np.arange(len(found)), np.diff(bounds))
            held = ranks[np.frombuffer(b"".join(found), np.int32)]
            counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32).astype(np.int64)
            length = SHORTEST + BY_LENGTH * table.column("n").to_numpy() * n_texts // n_terms
            values = SCALE * counts // (1000 * counts + SATURATION * length[row])
            by_rank = np.lexsort((held, row))
            ids = table.column("id").to_numpy()
            TextTree(ids, bounds, held[by_rank], values[by_rank], len(ranks), items_.most.dtype).search(items_, best)
        item = pa.array(np.repeat(np.arange(len(item_ids)), [len(s) for s in best.scores]))
        ids, scores = (pa.array(np.concatenate(x)) for x in (best.ids, best.scores))
        yield pa.record_batch([item, item_ids.take(item), ids, scores], ["item", "item_id", "id", "score"])

    schema = StructType([StructField("item", LongType()), StructField("item_id", from_arrow_type(id_type))])
    return vectors.mapInArrow(search, schema.add("id", "long").add("score", "long"))


def best_texts(
    items: DataFrame, docs: DataFrame, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``item_col, rank, id_col, score``: for each row of ``items`` the ``PLACES`` texts of ``docs`` that score highest.

    Equal scores rank by ascending id. Only scores above 0 count, so an item may have fewer
    places, or none: without text or terms, or if no text holds any of them. Texts without terms don't
    count anywhere. Ids of ``docs`` are whole numbers; rows without one come last. Repeated
    rows take a place each, and repeated items are answered each. Empty tables give an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    id_type = to_arrow_type(asked.schema["item_id"].dataType)
    schema = asked.select("item_id").schema.add("rank", "integer").add("id", "long").add("score", "long")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(asked):
        if any(held for _, held in block):
            places = Window.partitionBy("item").orderBy(F.desc("score"), "id")
            ranked = _search_block(texts, block, id_type).withColumn("rank", F.row_number().over(places))
            found = found.unionByName(ranked.where(F.col("rank") <= PLACES).drop("item"))
    return found.select(
        F.col("item_id").alias(item_col), "rank", F.nullif("id", F.lit(_NO_ID)).alias(id_col), "score"
    )
