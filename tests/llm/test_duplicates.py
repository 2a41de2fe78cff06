"""Duplicate operators against brute-force versions."""

from collections import Counter, defaultdict

import numpy as np
from llm_rows import prose
from pyspark.sql import functions as F

from parcelkit.llm.exact_dedup import drop_duplicates, duplicate_groups
from parcelkit.llm.ngram_join import drop_near_duplicates, near_duplicates
from parcelkit.llm.repeated_text import _HELD, LENGTH, _in_batches, remove_repeats


def folded(text):
    return (text or "").encode().lower()


def equal_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[folded(text)].append(doc_id)
    return sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)


def test_exact_duplicates(docs, rows):
    got = duplicate_groups(docs).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, got.collect())) == equal_groups(rows)


def test_texts_that_share_a_digest_stay_apart(docs, rows):
    got = duplicate_groups(docs, digest=lambda text: F.length(text).cast("string") % 2)
    assert sorted(map(tuple, got.drop("digest").collect())) == equal_groups(rows)


def test_one_row_of_each_group_is_left(docs, rows, empty):
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len({folded(r[1]) for r in rows})
    assert drop_duplicates(empty).count() == 0


def components(rows):
    sets = []
    for _, text, *_ in rows:
        words = folded(text).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = {i: doc_id for i, (doc_id, *_) in enumerate(rows)}
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sorted((r[0], len(sets[i]), label[i]) for i, r in enumerate(rows))


def test_near_duplicates(docs, rows, empty):
    assert sorted(map(tuple, near_duplicates(docs).collect())) == components(rows)
    assert near_duplicates(empty).count() == 0


def test_one_document_of_each_near_group_is_left(docs, rows):
    left = {r.doc_id for r in drop_near_duplicates(docs).select("doc_id").collect()}
    assert left == {label for _, _, label in components(rows)}


def test_near_duplicates_without_ids_or_with_shared_ids(spark):
    def changed(seed, places):
        return " ".join("changed" if i in places else w for i, w in enumerate(prose(seed, 100).split()))

    # The first and third text are similar only to the second.
    chain = [(1, changed(500, ())), (None, changed(500, (20, 40))), (3, changed(500, (20, 40, 60, 80)))]
    no_ids = [(None, changed(501, ())), (None, changed(501, (50,)))]
    shared_id = [(2, changed(502, ())), (7, changed(502, (50,))), (7, changed(503, ()))]
    docs = spark.createDataFrame([*chain, *no_ids, *shared_id], "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == Counter([(1, 1), (None, 1), (3, 1), (None, None), (None, None), (2, 2), (7, 2), (7, 7)])
    left = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert sorted(left, key=repr) == sorted([chain[0], next(r for r in left if r[0] is None), shared_id[0], shared_id[2]], key=repr)


def test_repeated_passages(docs, rows, empty):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    want = []
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        runs = len([run for run in bytes(gone).split(b"\0") if run])
        want.append((doc_id, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeats(empty).count() == 0


def test_ranges_of_long_texts_are_passed_on_in_parts():
    sizes = [_HELD // 2, 0, 3 * _HELD + 7, 1, _HELD]
    batches = list(_in_batches((row, [np.arange(n)] * 5) for row, n in enumerate(sizes)))
    assert max(b.num_rows for b in batches) < 2 * _HELD
    got = [pair for b in batches for pair in zip(b["row"].to_pylist(), b["anchor"].to_pylist(), strict=True)]
    assert got == [(row, i) for row, n in enumerate(sizes) for i in range(n)]
