"""Quality rules, secrets, source mix and packing against plain versions."""

import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
from llm_rows import prose

from parcelkit.llm import secret_scan
from parcelkit.llm.bin_completion import least_bins, pack
from parcelkit.llm.mixing import MAX_EPOCHS, mix_sources, resample
from parcelkit.llm.packing import pack_documents
from parcelkit.llm.quality_rules import drop_low_quality, judge
from parcelkit.llm.secret_scan import CHARACTERS, PRIOR, followers, scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_measures(text):
    text = text or ""
    words = WORD.findall(text)
    starts = defaultdict(list)
    for i in range(len(words) - 7):
        starts[tuple(words[i : i + 8])].append(i)
    repeated = {k for s in starts.values() if len(s) > 1 for i in s for k in range(i, i + 8)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed


def test_quality_measures_and_verdicts(spark, docs, rows, empty):
    junk = [(1000 + i, " ".join(f"w{i}{k}###" for k in range(90)), "en", "s1", 1, True, 5) for i in range(3)]
    found = judge(docs.unionByName(spark.createDataFrame(junk, docs.schema))).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = sorted((r.doc_id, *(r._rules[n] for n in names)) for r in found)
    assert got == sorted((r[0], *base_measures(r[1])) for r in [*rows, *junk])
    assert not any(r._kept for r in found if r.doc_id >= 1000)
    assert all(r._kept for r in found if r.doc_id in {i * 7 for i in range(12)})
    assert drop_low_quality(empty).count() == 0


def test_a_source_full_of_junk_is_no_style(spark):
    # Texts made up for the test: 40% of the largest source is junk.
    rows = [(i, prose(i, 80), "en", f"s{i % 3}") for i in range(90)]
    rows += [(1000 + i, prose(i, 80), "en", "spam") for i in range(180)]
    rows += [(2000 + i, " ".join(f"w{i}{k}###" for k in range(80)), "en", "spam") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for min_group in (20, 200):
        kept = {r.doc_id for r in judge(docs, min_group=min_group).where("_kept").collect()}
        assert kept == {r[0] for r in rows if r[0] < 2000}


def test_secrets(spark):
    # Credentials made up for the test.
    key = "qX7pL2vN9sK4wB8zR3tY6mJ1hD5gF0cU+aE/ViOo"
    texts = [
        None, "", 'é😀 PassWord = "hunter22" api_key: x', "secret=token: abcdefgh", "AKIA" + "B2C3" * 4 + " AKIASHORT",
        "0123456789abcdef" * 2, f"see {key} there", "the-very-long-word-2-with-many-parts-in-it",
    ]
    rows = {r.doc_id: r for r in scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].known for i in range(len(texts))] == ["", "", "assign:3:23", "", "access:0:20", "hex:0:32", "", ""]
    assert rows[6].spans == f"random:4:{4 + len(key)}"
    assert rows[7].spans == ""


def test_random_keys_of_any_alphabet_and_padding(spark):
    # Keys made up for the test, among sentences of common words.
    rnd = random.Random(4)
    common = """the of and to in is that for it was on with as are this be at from or have an they which one were
        internationalization responsibilities had not but what all when there can said use each she how their will other about
        misunderstandings many then them these some would like into time has look two more write see number no way could people""".split()
    texts = [f"{' '.join(rnd.choices(common, k=60))} {rnd.randrange(10**15, 10**16)}" for _ in range(400)]
    letters, upper_hex = string.ascii_letters, "0123456789ABCDEF"
    kinds = [(letters, 24, ""), (letters + string.digits, 16, ""), (string.ascii_lowercase, 32, ""), (upper_hex, 40, ""), (letters + string.digits, 22, "==")]
    keys = ["".join(rnd.choices(chars, k=n)) + end for chars, n, end in kinds for _ in range(20)]
    texts += [f"the SIGNING_KEY={key} of it" for key in keys]
    rows = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert not any(spans[i] for i in range(400))
    found = [spans[400 + i] == f"random:16:{16 + len(key)}" for i, key in enumerate(keys)]
    assert all(sum(found[i : i + 20]) >= 18 for i in range(0, 100, 20)), found


def test_every_text_shows_which_characters_follow_each_other(spark):
    texts = ["ab, é-ab.\n", "", "a😀 b_c"] + ["xy z"] * 5000 + ["qj"]
    size = len(CHARACTERS) + 1
    counts = np.full((size, size), PRIOR / size)
    for text in texts:
        places = [0, *(CHARACTERS.find(c) + 1 for c in text)]
        for a, b in zip(places, places[1:], strict=False):
            counts[a, b] += 1
    want = np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()
    assert np.allclose(followers(spark.createDataFrame([(t,) for t in texts], "text string")), want)


def test_a_rare_text_counts_among_many(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(secret_scan, "followers", lambda texts: seen.append(texts.count()) or followers(texts))
    scan(spark.range(9000).selectExpr("id AS doc_id", "concat('text ', id) AS text")).count()
    assert seen == [9000]


def test_mix_meets_its_targets(docs, rows, empty):
    documents = mix_sources(docs, block_tokens=64)[0].toPandas()
    again = mix_sources(docs.repartition(5), block_tokens=64)[0].toPandas()
    order = ["doc_id", "size", "taken"]
    assert documents[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    assert len(documents) == len(rows)
    assert (documents.taken <= MAX_EPOCHS * documents["size"]).all()
    by_source = documents.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert (abs(by_source.target - by_source.taken) <= 1).all()
    assert abs(by_source.target.sum() - documents["size"].sum()) < 1
    assert resample(docs).columns == docs.columns
    assert mix_sources(empty)[0].count() == 0


def test_packing_round_trip(docs, rows, empty, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    packed = pack_documents(docs, tokenizer_dir=tokenizer_dir).toPandas()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at, stop = 0, len(ids) % 1024 or 1024
        piece = 0
        while at < len(ids):
            want[doc_id, piece, at, stop - at, zlib.crc32(ids[at:stop].tobytes())] += 1
            at, stop, piece = stop, stop + 1024, piece + 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(map(tuple, packed[columns].values.tolist())) == want
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all()
    assert ends.max() <= 1024
    assert pack_documents(empty, tokenizer_dir=tokenizer_dir).count() == 0


def test_bins_hold_every_item_and_are_nearly_least():
    rng = np.random.default_rng(0)
    for n in (0, 1, 30, 5000):
        counts = np.bincount(rng.integers(1, 101, n), minlength=101)
        fillings = pack(counts, 100)
        used = Counter()
        for sizes, times in fillings:
            assert sum(sizes) <= 100
            used.update({s: sizes.count(s) * times for s in set(sizes)})
        assert used == Counter({s: int(c) for s, c in enumerate(counts) if c})
        assert sum(f.times for f in fillings) <= 1.02 * least_bins(counts, 100) + 1
