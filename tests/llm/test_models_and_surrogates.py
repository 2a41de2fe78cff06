"""Classifiers by held-out accuracy, surrogates by their promises."""

import re

import pytest

from llm_rows import edited, prose
from parcelkit.llm import quality_classifier, toxicity
from parcelkit.llm.pii import GIVEN, pseudonymize, replace_entities, surrogate


@pytest.mark.parametrize(
    ("model", "score"),
    [(quality_classifier, quality_classifier.score_quality), (toxicity, toxicity.score_toxicity)],
)
def test_held_out_texts_are_told_apart(spark, model, score):
    marked = [(i, edited(prose(i, 80), 9) if i % 2 else prose(i, 80), i % 2) for i in range(240)]
    known, held_out = (spark.createDataFrame(part, "doc_id long, text string, label int") for part in (marked[:180], marked[180:]))
    trained = model.train(known.select("text", "label"))
    scores = {r.doc_id: r.score for r in score(held_out, trained).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in marked[180:])
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, trained).collect())


def test_surrogates_keep_format_and_stay_distinct():
    # People and numbers made up for the test.
    key = b"test"
    phones = [f"+1 (555) 555-{n:04d}" for n in range(3000)]
    new = [surrogate("phone", p, key) for p in phones]
    assert len(set(new)) == len(phones)
    assert all(n[:4] == "+1 (" and len(n) == len(p) for n, p in zip(new, phones, strict=True))
    assert len({surrogate("ip", f"10.0.{a}.{b}", key) for a in range(40) for b in range(40)}) == 1600
    text, found = replace_entities("Mrs. Anna Petrova wrote to a.b@mail.example.com. Petrova left. 4111 1111 1111 1111", key)
    assert "Petrova" not in text and "a.b@" not in text and "4111 1111" not in text
    surnames = {new for kind, old, new in found if old == "Petrova"}
    assert len(surnames) == 1 and surnames.pop().endswith("a")


def test_no_entity_is_its_own_surrogate():
    # Names and numbers made up for the test.
    names = ["Li", "Kim", "Wu", "Ng", "Öz", "İz", "Արամ", "Ⴀⴁ", *(f"{a}{b}o" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou")]
    for key in (b"%d" % i for i in range(40)):
        new = [surrogate("name", name, key) for name in names]
        assert all(a != b and a[-1] == b[-1] for a, b in zip(names, new, strict=True))
        assert len(set(new)) == len(names)
        assert surrogate("phone", "(٠١٢) ٣٤٥-٦٧٨٩", key) != "(٠١٢) ٣٤٥-٦٧٨٩"


def test_odd_entities_end(spark):
    # Made up for the test.
    texts = ["Dr. Արամյան came. Mr Li left.", "10.0.0.01 is 10.0.0.1", "(٠١٢) ٣٤٥-٦٧٨٩", "_@-.com"]
    rows = pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").collect()
    new = {r.doc_id: r.text for r in rows}
    assert "Արամյան" not in new[0] and "Li" not in new[0]
    first, second = new[1].split(" is ")
    assert first == second != "10.0.0.1"
    assert new[2] != texts[2] and new[3] == texts[3]


def test_texts_without_entities_stay(docs, rows, empty):
    got = sorted(((r.doc_id, r.text) for r in pseudonymize(docs, b"k").collect()), key=repr)
    assert got == sorted(((r[0], r[1]) for r in rows), key=repr)
    assert pseudonymize(empty, b"k").count() == 0


def test_every_kind_is_replaced_by_its_like(spark):
    # People, numbers and places made up for the test.
    entities = {
        "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
        "DE89370400440532013000": r"DE\d{20}",
        "123-45-6789": r"\d{3}-\d{2}-\d{4}",
        "2001:db8:0:1::8a2e": r"[0-9a-f:]+",
        "12 Long Meadow Road": r"\d\d [A-Z][a-z]{3} [A-Z][a-z]{5} Road",
        "Lindenstraße 7b": r"[A-Z][a-z]{5}straße \d[a-z]",
        "Laura Brandt": r"[A-Z][a-z]+ [A-Z][a-z]{4}t",
        "Иван Кузнецов": r"[А-ЯЁ][а-яё]+ [А-Я][а-я]{6}в",
        "a.b@mail.example.com": r"[a-z]\.[a-z]@[a-z]{4}\.[a-z]{7}\.com",
        "10.1.2.3": r"[\d.]+",
        "4111 1111 1111 1111": r"[\d ]{19}",
        "+1 (555) 555-0100": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    }
    texts = [f"We met {entity}, and then {entity} again." for entity in entities]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second = ({r.doc_id: r.text for r in pseudonymize(docs, b"k").collect()} for _ in range(2))
    assert first == second
    for i, (entity, form) in enumerate(entities.items()):
        new = re.fullmatch("We met (.*), and then (.*) again.", first[i])
        assert new and new[1] == new[2] != entity and re.fullmatch(form, new[1]), first[i]


def test_given_names_keep_their_gender_and_account_numbers_stay_valid():
    for key in (b"%d" % i for i in range(30)):
        for names in map(str.split, GIVEN):
            new = [surrogate("name", name, key) for name in names]
            assert sorted(new) == sorted(names) and all(a != b for a, b in zip(names, new, strict=True))
        new = surrogate("iban", "DE89370400440532013000", key)
        assert int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1


def test_what_only_looks_like_an_entity_stays():
    for text in ("at 12:30:45:10 std::a::b", "AB12 CDEF 3456 7890", "John went to Main Street.", "In 1999 the Road was long"):
        assert replace_entities(text, b"k") == (text, [])
