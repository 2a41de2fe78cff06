"""Ranked search against scores of all pairs."""

import math
import random
import re
from collections import Counter, defaultdict

from llm_rows import prose

from parcelkit.llm import ranked_search
from parcelkit.llm.ranked_search import best_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [bytes(t.encode()).lower() for t in TERM.findall(text or "")]


def all_scores(items, docs):
    held = [Counter(terms(text)) for _, text, *_ in docs]
    n_docs, total = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    df = Counter(t for h in held for t in h)
    for item_id, text in items:
        scores = []
        for (doc_id, *_), here in zip(docs, held, strict=True):
            m = 100 - 75 + (75 * sum(here.values()) * n_docs // total if total else 0)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * here[t] // (1000 * here[t] + 8 * m))
                for t in terms(text)
            )
            if score > 0:
                scores.append((-score, doc_id))
        yield item_id, [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]


def found(items, docs):
    got = defaultdict(list)
    for row in best_texts(items, docs).collect():
        got[row.item_id].append((row.rank, row.doc_id, row.score))
    return {item: sorted(places) for item, places in got.items()}


def test_best_texts_are_those_of_all_scores(spark, docs, rows, empty):
    more = [(1000 + i, prose(i % 400, 5 + i % 90, 300), None, None, 1, True, i) for i in range(900)]
    texts = [*rows, *more]
    rnd = random.Random(1)
    items = [(i, prose(i, rnd.randrange(3, 40), 300)) for i in range(60)]
    items += [(100, None), (101, ""), (102, "..."), (103, "nowhere_"), (104, "É é 日本 ONE one"), (105, rows[3][1]), (None, rows[5][1])]
    asked = spark.createDataFrame(items, "item_id long, text string")
    table = docs.unionByName(spark.createDataFrame(more, docs.schema)).repartition(3)
    want = {item: places for item, places in all_scores(items, texts) if places}
    assert found(asked, table) == want
    assert found(asked, empty) == {}
    assert found(asked.limit(0), table) == {}


def test_trees_of_many_levels_and_items_in_blocks(spark, monkeypatch):
    for name, small in {"ITEMS": 30, "TEXTS": 300, "ITEM_LEAF": 2}.items():
        monkeypatch.setattr(ranked_search, name, small)
    docs = [(i, prose(i, 30, 200 + 40 * (i % 7))) for i in range(700)]
    items = [(i, prose(2000 + i % 40, 12, 200)) for i in range(70)]
    got = found(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"))
    assert got == dict(all_scores(items, docs))


def test_scores_too_large_for_doubles():
    tree = ranked_search.item_tree([{0: 1 << 40, 1: 3}], 0, 1)
    assert ranked_search.exact_in_doubles(tree).most.dtype == "int64"
