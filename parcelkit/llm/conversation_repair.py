"""Repair of conversations whose turns are damaged or out of order.

Turns are dealt by conversation and sorted. Each comes twice: first its kind alone (role and
fault), then, after all kinds of the conversation, its text. The edits are known before the
first text arrives, so a task holds a few bytes per turn and never a conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.turn_edits import ASSISTANT, BLANK, DUPLICATE, FINE, OTHER, SYSTEM, TRUNCATED, USER, cheapest_edits
from parcelkit.session import ship_package

_BLANKS = " \t\n\x0b\x0c\r"
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORT = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string())])


class _Conversation:
    """What is known of a conversation after the first pass over its turns."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.kinds = bytearray()
        self.turns: list[int] = []  # first and last number
        self.distinct = 0
        self.edits = ""
        self.at = self.last_turn = self.place = 0
        self.before = ""  # initial of the role before

    def add(self, turn: int | None, kind: int) -> None:
        self.kinds.append(kind)
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn]
                self.distinct = 1
            elif turn != self.turns[1]:
                self.turns[1] = turn
                self.distinct += 1

    def report(self) -> dict:
        """Count the faults and settle on the edits."""
        cost, self.edits = cheapest_edits(bytes(self.kinds))
        self.last_turn = len(self.edits.rstrip("I"))
        faults = [sum(self.kinds.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        roles = [kind % 4 for kind in self.kinds]
        illegal = sum(pair not in _LEGAL for pair in zip(roles, roles[1:], strict=False))
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return dict(zip(_COUNTS, (gaps, *faults, illegal, cost), strict=True), audit=self.edits)

    def _turn(self, role: str, text: str) -> tuple:
        self.before = role[0]
        self.place += 1
        return (self.conv_id, self.place, role, text, None)

    def _fitting(self) -> str:
        return "assistant" if self.before == "u" else "user"

    def _inserted(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._turn(self._fitting(), "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        """The turns that take the place of the next one."""
        yield from self._inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self._turn(role if edit == "K" else self._fitting(), text)
        if self.at == self.last_turn:
            yield from self._inserted()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, reading = None, False
    for batch in batches:
        rows = []
        for conv_id, texts, turn, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not texts:
                if current is None or reading:
                    current, reading = _Conversation(conv_id), False
                current.add(turn, kind)
                continue
            if not reading:
                reading = True
                rows.append((conv_id, 0, None, None, current.report()))
            rows += current.edited(role, text)
        if rows:
            conv_ids, places, roles, texts_, reports = zip(*rows, strict=True)
            columns = [pa.array(conv_ids, batch.column(0).type), pa.array(places, pa.int64())]
            columns += [pa.array(roles, pa.string()), pa.array(texts_, pa.string()), pa.array(reports, _REPORT)]
            yield pa.record_batch(columns, ["conv_id", "place", "role", "text", "report"])


def repair(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (``conv_id, turn, role, text``) with the cheapest edits applied.

    Returns ``conv_id, place, role, text, report``. A conversation begins with a row of place 0
    that holds only its report; its repaired turns follow from place 1, in the same partition
    and in order. The report counts missing turn numbers, blank, repeated and truncated turns
    and neighbours of illegal roles, and gives the cost and the edits (see ``turn_edits``).

    Turns go by number, those without one first, equal ones by role and text. Roles count by their
    initial. A missing role or text is a single space: such a role fits nowhere, such a text
    is blank. Other columns are ignored. An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    fault = (
        F.when(end == "", BLANK).when(F.row_number().over(alike) > 1, DUPLICATE).when(end.isin(*".!?"), FINE).otherwise(TRUNCATED)
    )
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    marked = filled.withColumn("place", F.row_number().over(by_turn)).withColumn("kind", 4 * fault + role)
    nothing = F.lit(None).cast("string")
    passes = F.array(
        F.struct(F.lit(False).alias("texts"), "turn", "kind", nothing.alias("role"), nothing.alias("text")),
        F.struct(F.lit(True).alias("texts"), "turn", "kind", "role", "text"),
    )
    twice = marked.select("conv_id", "place", F.explode(passes).alias("row")).select("conv_id", "place", "row.*")
    in_order = twice.sortWithinPartitions("conv_id", "texts", "place").drop("place")
    counts = ", ".join(f"{name}: bigint" for name in _COUNTS)
    schema = f"place bigint, role string, text string, report struct<{counts}, audit: string>"
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return in_order.mapInArrow(_repair, f"conv_id {id_type}, {schema}")
