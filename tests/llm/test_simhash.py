"""SimHash fingerprints and their groups against comparisons of all pairs."""

import random

import numpy as np
from llm_rows import edited, prose
from xxhash import xxh64

from parcelkit.llm import simhash_groups as simhash
from parcelkit.operators.components import connected_components
from parcelkit.llm.vantage_tree import THIRDS, links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64(run, seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, ids):
    """By comparing all pairs."""
    label = dict(zip(range(len(ids)), ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
            changed |= least < label[i]
            label[i] = min(label[i], least)
    return label


def test_documents_are_grouped_by_close_fingerprints(spark, docs, rows, empty):
    more = [(2000 + i, edited(prose(700 + i // 6, 500), 90 + 7 * i), None, None, 1, True, i) for i in range(60)]
    texts = [*rows, *more]
    prints = [plain_fingerprint(r[1]) for r in texts]
    label = smallest_reachable(prints, [r[0] for r in texts])
    assert len(set(label.values())) < len({r[0] for r in texts}) - 10
    got = simhash.simhash_groups(docs.unionByName(spark.createDataFrame(more, docs.schema))).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], f"{p:016x}", label[i]) for i, (r, p) in enumerate(zip(texts, prints, strict=True)))
    assert simhash.simhash_groups(empty).count() == 0


def test_rows_without_ids(spark):
    rows = [(None, "a b c d e"), (3, "A b c  d e"), (None, "quite another text than those"), (None, None)]
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in got if r.component_id) == [(False, 3), (True, 3)]
    assert len(got) == 4


def near_copies(seed, n):
    """Random fingerprints, chains of close ones, and a crowd around one of them."""
    rnd = random.Random(seed)
    found = {rnd.getrandbits(64) for _ in range(n)}
    for start in list(found)[:200]:
        for _ in range(6):
            for bit in rnd.sample(range(64), rnd.randrange(1, 6)):
                start ^= 1 << bit
            found.add(start)
    center = rnd.getrandbits(64)
    found |= {center ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) for _ in range(900)}
    return np.array(sorted(found), np.uint64)


def components(links_):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links_:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {x: top(x) for x in parent}


def all_close(prints):
    for i, one in enumerate(prints):
        for other in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ one) <= 4].tolist():
            yield int(one), other


def test_trees_lose_no_link(spark):
    prints = near_copies(5, 6000)
    want = components(all_close(prints))
    assert components(pair for bits in THIRDS for found in links(prints, bits) for pair in found.T.tolist()) == want
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    got = connected_components(simhash.close_pairs(table, per_shard=500)).collect()
    signed = {int(np.uint64(a).view(np.int64)): int(np.uint64(b).view(np.int64)) for a, b in want.items()}
    least = {}
    for node, group in signed.items():
        least[group] = min(node, least.get(group, node))
    assert {r.node: r.component for r in got} == {node: least[group] for node, group in signed.items()}
