"""Conversation repair against a plain search in order of cost."""

import heapq
import itertools
import random
from collections import defaultdict

from parcelkit.llm.conversation_repair import repair
from parcelkit.llm.queries import conversation_digests
from parcelkit.llm.turn_edits import search

SCHEMA = "conv_id long, turn long, role string, text string, place string, report int"
BLANKS = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """``turns`` are ``(initial, fault)``; all edit strings are tried, the cheapest and alphabetically first ones first."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        fitting = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, fitting))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, fitting))
                if initial and last + initial in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, initial))


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, turns in conversations.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            end = text.strip(BLANKS)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit = cheapest([(t[2][:1], f) for t, f in zip(turns, faults, strict=True)])
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        lines, left, last = [], iter(turns), ""
        for edit in audit:
            _, _, role, text = (0, 0, "", "") if edit == "I" else next(left)
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                lines.append((role, text))
                last = role[0]
        yield conv_id, (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


def made_up_turns(seed):
    """Conversations made up for the test, most of them damaged."""
    rnd = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "é 日本。", "Yes. \t", *(f"Line {i}." for i in range(60))]
    for conv_id in [*range(70), None]:
        for turn in range(rnd.randrange(1, 9)):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]) if conv_id != 5 else "system"
            row = (conv_id, rnd.choice([turn, turn, turn + 2, None]), role, rnd.choice(texts), "x", 1)
            yield from [row] * rnd.choice([1, 1, 1, 2])


def test_repaired_conversations(spark):
    rows = list(made_up_turns(1))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = defaultdict(list)
    reports = {}
    for row in repair(turns).collect():
        if row.place:
            got[row.conv_id].append((row.place, row.role, row.text))
        else:
            reports[row.conv_id] = tuple(row.report)
    want = list(expected(rows))
    assert reports == {conv_id: report for conv_id, report, _ in want}
    for conv_id, _, lines in want:
        assert sorted(got[conv_id]) == [(i + 1, *line) for i, line in enumerate(lines)]


def test_digests_are_of_the_repaired_text(spark):
    import hashlib

    rows = list(made_up_turns(2))
    got = {r.conv_id: r.repaired_sha256 for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    joined = {conv_id: "\n".join(f"{role}:{text}" for role, text in lines) for conv_id, _, lines in expected(rows)}
    assert got == {conv_id: hashlib.sha256(text.encode()).hexdigest() for conv_id, text in joined.items()}
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_on_all_short_and_some_long_conversations():
    faults = ["", "blank", "duplicate", "truncated"]
    for n in range(4):
        for kinds in itertools.product(range(16), repeat=n):
            assert search(bytes(kinds)) == cheapest([("sua?"[k % 4], faults[k // 4]) for k in kinds])
    rnd = random.Random(3)
    for roles in ("s", "u", "sua", "sua?"):
        kinds = bytes("sua?".index(rnd.choice(roles)) + 4 * rnd.choice([0, 0, 0, 1, 3]) for _ in range(40_000))
        cost, audit = search(kinds)
        assert len(audit.replace("I", "")) == len(kinds)
        assert cost == 3 * (audit.count("I") + audit.count("R")) + 4 * audit.count("D") + 3 * sum(
            k // 4 == 3 and e != "D" for k, e in zip(kinds, audit.replace("I", ""), strict=True)
        )
