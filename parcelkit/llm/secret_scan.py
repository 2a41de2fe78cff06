"""Secrets in texts: known formats, and strings that are too random to be language.

Known formats are found by pattern. Other long strings are tested: their
encoding is inferred from the characters in use, and a battery of tests compares
them with that alphabet. A string that passes as random may still be an unusual
word, so the chance that ordinary text looks like it is computed, from how rarely
characters repeat and from which characters follow each other in the corpus. The
false discovery rate over the whole corpus is controlled within bands of equal length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.columns import let, text_or_empty
from parcelkit.session import stage

#: kind: pattern, the group whose length counts, the least length. Order settles equal starts.
KNOWN = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # shorter runs can't count, so they need not be listed
}
RANDOM = "random"
#: ``=`` only pads the end. Up to 19 digits alone are a card or account number or a time.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?![0-9]{16,19}(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{16,}={0,6}"

#: Alphabets from the narrowest: name, characters, size. The first that holds all characters counts.
ALPHABETS = (
    ("hex", "[0-9a-f]+|[0-9A-F]+", 16),
    ("letters", "[a-z]+|[A-Z]+", 26),
    ("base32", "[A-Z2-7]+", 32),
    ("base36", "[0-9a-z]+|[0-9A-Z]+", 36),
    ("mixed letters", "[A-Za-z]+", 52),
    ("base64", "[A-Za-z0-9+/_-]+", 64),
)
CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"
#: A run of those characters and the one after it, or any other character: what comes before is never one of them.
PIECE = "[0-9A-Za-z+/_-]+[^0-9A-Za-z+/_-]?|[^0-9A-Za-z+/_-]"
PRIOR = 2.0  # pairs that each character is taken to have had before, spread evenly
TEXT_COLLISION = 0.065  # chance that two characters of ordinary text are equal
TEXT_HEX = 0.3  # chance that a letter of ordinary text is one of a-f
RANDOM_ENOUGH = 3.3  # standard deviations that a random string stays within, one time in a thousand
FALSE_DISCOVERIES = 0.01
BAND = 16  # characters by which lengths are banded
_STEPS = 400  # chances are counted in steps of a tenth of a power of ten


def match_spans(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches that don't overlap, as ``(start, end)`` in code points, end exclusive.

    Matches whose ``group`` is shorter than ``least`` are found and then dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    empty = F.expr("array()").cast("array<struct<start:bigint,end:bigint,judged:int>>")

    def located(found: Column) -> Column:
        parts = F.arrays_zip(
            found[0].alias("match"), found[1].alias("judged"), F.slice(found[2], F.lit(1), F.size(found[0])).alias("gap")
        )

        def add(acc: Column, part: Column) -> Column:
            start = acc["at"] + F.length(part["gap"])
            end = start + F.length(part["match"])
            span = F.struct(start.alias("start"), end.alias("end"), F.length(part["judged"]).alias("judged"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        begin = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
        return F.aggregate(parts, begin, add, lambda acc: acc["spans"])

    # What lies between the matches gives their places.
    spans = F.when(
        text.rlike(pattern), let(F.array(whole, judged, F.split(text, pattern, -1)), located)
    ).otherwise(empty)
    return F.transform(
        F.filter(spans, lambda s: s["judged"] >= least),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")),
    )


def _tagged(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def _joined(spans: Column) -> Column:
    """``kind:start:end`` by start, then by the order of kinds, joined by commas."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _below(z: Column) -> Column:
    """The normal distribution function, by its logistic approximation (off by 0.0002 at most)."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070565997 * z * z * z)))


def _place(char: Column) -> Column:
    """From 1 in ``CHARACTERS``; 0 for all others."""
    return F.instr(F.lit(CHARACTERS), char)


def followers(texts: DataFrame) -> list[float]:
    """For each two characters, the natural logarithm of the chance that the second follows the first in ``texts``."""
    size = len(CHARACTERS) + 1

    def of_piece(chars: Column) -> Column:
        return F.transform(chars, lambda c, i: F.coalesce(F.get(chars, i - 1), F.lit(0)) * size + c)

    # Texts repeat their words, so each different piece is taken apart once.
    pieces = texts.select(F.explode(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))).alias("piece"))
    pieces = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    pairs = pieces.select(F.explode(let(F.transform(F.split("piece", ""), _place), of_piece)).alias("pair"), "n")
    counts = np.zeros(size * size)
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # size * size at most
        counts[row["pair"]] = row["n"]
    counts = counts.reshape(size, size) + PRIOR / size
    return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel().tolist()


def unlike_text(string: Column, follow: Column) -> Column:
    """An upper bound of the chance that ordinary text looks as random as ``string``.

    Text gives a string that is x times as likely at random as in text at most one time in x.
    """
    size = F.lit(ALPHABETS[-1][2])
    for _, pattern, n in reversed(ALPHABETS[:-1]):
        size = F.when(string.rlike(f"^({pattern})$"), n).otherwise(size)

    def bound(places: Column) -> Column:
        steps = F.transform(
            places, lambda c, i: F.get(follow, F.coalesce(F.get(places, i - 1), F.lit(0)) * (len(CHARACTERS) + 1) + c)
        )
        in_text = F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)
        # The alphabet is chosen by the string, so each one counts as a try.
        return F.least(F.lit(1.0), len(ALPHABETS) * F.exp(in_text + F.length(string) * F.log(size.cast("double"))))

    return let(F.transform(F.split(string, ""), _place), bound)


def randomness(string: Column) -> Column:
    """Of one string: ``alphabet``, the three tests' deviations, and ``p_text``.

    ``uniform``: chi-squared statistic of the character counts; ``runs``: runs above
    and below the middle of the alphabet; ``serial``: correlation of neighbours. Each is
    in standard deviations from what a random string of this alphabet gives.
    ``p_text`` is the chance that ordinary text looks as random.
    """
    def code(char: Column, size: Column) -> Column:
        return _place(F.when(size <= 36, F.upper(char)).otherwise(char)) - 1

    size = F.lit(ALPHABETS[-1][2])
    name = F.lit(ALPHABETS[-1][0])
    for label, pattern, n in reversed(ALPHABETS[:-1]):
        fits = string.rlike(f"^({pattern})$")
        size, name = F.when(fits, n).otherwise(size), F.when(fits, label).otherwise(name)

    def tests(x: Column) -> Column:
        codes, k, chars = x["codes"], x["size"].cast("double"), x["chars"]
        n = F.size(codes).cast("double")
        counts = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        chi = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
        centred = F.transform(codes, lambda c: c - mean)
        power = F.aggregate(centred, F.lit(0.0), lambda total, c: total + c * c)
        lagged = F.aggregate(
            F.transform(centred, lambda c, i: c * F.coalesce(F.get(centred, i + 1), F.lit(0.0))),
            F.lit(0.0),
            lambda total, c: total + c,
        )
        serial = (F.try_divide(lagged, power) + 1 / n) * F.sqrt(n)
        high = F.aggregate(centred, F.lit(0.0), lambda total, c: total + F.when(c >= 0, 1.0).otherwise(0.0))
        changes = F.size(F.filter(centred, lambda c, i: (c >= 0) != (F.get(centred, i + 1) >= 0)))
        mixed = 2 * high * (n - high)
        spread = F.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))
        runs = F.try_divide(changes - mixed / n, spread)
        pairs, same = n * (n - 1) / 2, (squares - n) / 2
        repeats = (same - pairs * TEXT_COLLISION) / F.sqrt(pairs * TEXT_COLLISION * (1 - TEXT_COLLISION))
        p_text = F.when(k == 16, F.pow(F.lit(TEXT_HEX), n)).otherwise(_below(repeats))
        return F.struct(
            x["alphabet"].alias("alphabet"),
            chi.alias("uniform"),
            F.coalesce(runs, F.lit(99.0)).alias("runs"),
            F.coalesce(serial, F.lit(99.0)).alias("serial"),
            p_text.alias("p_text"),
        )

    def coded(chars: Column) -> Column:
        found = F.struct(size.alias("size"), name.alias("alphabet"))
        return let(
            found,
            lambda a: F.struct(
                a["size"].alias("size"),
                a["alphabet"].alias("alphabet"),
                chars.alias("chars"),
                F.transform(chars, lambda c: code(c, a["size"]).cast("double")).alias("codes"),
            ),
        )

    return let(let(F.split(string, ""), coded), tests)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_<kind>`` for each known kind, ``known`` and ``spans``.

    ``known`` lists the matches of known formats and ``spans`` those and the random
    strings, as ``kind:start:end`` by start, joined by commas. Null is an empty text
    and has none. Repeated rows are reported each; other columns are ignored.
    """
    text = text_or_empty(F.col(text_col))
    known = {
        kind: _tagged(match_spans(text, pattern, group, least), rank, kind)
        for rank, (kind, (pattern, group, least)) in enumerate(KNOWN.items())
    }
    # Random strings must not teach what text looks like; long words may.
    learned = F.regexp_replace(text, r"(?![A-Za-z][a-z]+(?![A-Za-z0-9+/_-]))" + CANDIDATE, " ")
    follow = followers(docs.select(learned.alias("text")))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        *(spans.alias(kind) for kind, spans in known.items()),
        F.transform(
            match_spans(text, CANDIDATE),
            lambda s: F.struct(
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).alias("string"),
            ),
        ).alias("strings"),
    )
    found = stage(found.withColumn("all_known", F.concat(*KNOWN)), "secret-spans")
    random = _random_strings(found, follow)
    spans = F.concat("all_known", F.coalesce("random", F.expr("array()").cast(found.schema["all_known"].dataType)))
    return found.join(random, "row", "left").select(
        F.col("id").alias(id_col),
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KNOWN),
        _joined(F.col("all_known")).alias("known"),
        _joined(spans).alias("spans"),
    )


def _random_strings(found: DataFrame, chances: list[float]) -> DataFrame:
    """Per row: the candidate strings outside known secrets that are discovered to be random."""
    apart = F.filter(
        "strings",
        lambda s: ~F.exists("all_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    follow = found.sparkSession.createDataFrame([(chances,)], "follow array<double>")
    string = F.regexp_replace("s.string", "=+$", "")
    tested = stage(
        found.select("row", F.explode(apart).alias("s"))
        .join(F.broadcast(follow))  # one row
        .select("row", "s.start", "s.end", randomness(string).alias("r"), unlike_text(string, F.col("follow")).alias("p"))
        .select(
            "row",
            "start",
            "end",
            F.greatest(F.col("r.uniform"), F.abs("r.runs"), F.abs("r.serial")).alias("deviation"),
            F.floor((F.col("end") - F.col("start")) / BAND).alias("band"),
            F.least(F.floor(-10 * F.log10(F.greatest(F.least("r.p_text", "p"), F.lit(1e-300)))), F.lit(_STEPS)).alias("step"),
        ),
        "secret-strings",
    )
    # Within a band, the largest chance p at which p * candidates <= rate * discoveries.
    counts = tested.groupBy("band", "step").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("deviation") <= RANDOM_ENOUGH).alias("hits")
    )
    band = Window.partitionBy("band")
    best_first = band.orderBy(F.desc("step"))
    limits = (
        counts.withColumn("found", F.sum("hits").over(best_first))
        .withColumn("of", F.sum("n").over(band))
        .where(F.pow(F.lit(10.0), -F.col("step") / 10) * F.col("of") <= FALSE_DISCOVERIES * F.col("found"))
        .groupBy("band")
        .agg(F.min("step").alias("least_step"))
    )
    span = F.struct("start", F.lit(len(KNOWN)).alias("rank"), "end", F.lit(RANDOM).alias("kind"))
    return (
        tested.where(F.col("deviation") <= RANDOM_ENOUGH)
        .join(limits, "band")
        .where(F.col("step") >= F.col("least_step"))
        .groupBy("row")
        .agg(F.collect_list(span).alias("random"))
    )
