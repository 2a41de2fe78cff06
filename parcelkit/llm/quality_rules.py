"""Quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Each document is measured (symbols per word, letters per word, repeated lines,
words said twice in a row). A mergeable quantile sketch of every measure is built per language and source.
A document is rejected when a measure lies far outside the middle half of its
own group, so a source with a style of its own is judged by that style. Groups
with few documents borrow the merged sketch of their language, then of the
whole corpus. A source full of junk would take junk for its style, so each document
must also lie within a multiple of the range that is common among the sources of its
language, where every source has the same say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.columns import SPACE, let, text_or_empty, words
from parcelkit.operators.joins import join_small
from parcelkit.session import stage

WINDOW = 8  # words of a passage that counts as repeated within a text
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Each measure: its value from the base columns, and the least distance from the middle half
#: that can reject, so that groups of nearly equal documents tolerate small differences.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "chars_per_word": ("word_chars / n_words", 1.5),
    "repeated_lines_per_word": ("n_dup_lines / n_words", 0.05),
    "echoes_per_word": ("n_echo_words / n_words", 0.1),
}
SPREADS = 6.0  # distance from the middle half that rejects, in widths of that half
WIDEN = 3.0  # how many times the common distance a source's own style may reach
MIN_GROUP = 200  # documents that a group needs for thresholds of its own
SKETCH_K = 400  # sketch size: ranks are off by about 0.7% at most


def count_repeated_words(tokens: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found at least twice in ``tokens``."""
    n = F.size(tokens)

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda rows: let(_starts_of_repeats(rows), _covered_by))

    def count(hashes: Column) -> Column:
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0)).otherwise(covered(hashes))

    starts = F.sequence(F.lit(1), n - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))
    return F.when(n <= WINDOW, F.lit(0)).otherwise(let(hashes, count)).cast("long")


def _starts_of_repeats(rows: Column) -> Column:
    """Sorted positions of the windows in ``rows`` (ordered by hash) whose neighbour is equal."""
    repeated = F.filter(
        rows,
        lambda x, i: F.coalesce(F.get(rows, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(rows, i + 1)["h"] == x["h"], F.lit(False)),
    )
    return F.sort_array(F.transform(repeated, lambda x: x["i"]))


def _covered_by(starts: Column) -> Column:
    """Words covered by windows that begin at ``starts``."""
    steps = F.transform(
        starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_rules`` of the base measures of each text.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words`` (``count_repeated_words``); ``n_echo_words``, words equal to the
    one before; ``base_failed``, too few words or too many repeated ones. Null counts as an empty text.
    """
    text = text_or_empty(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = let(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            count_repeated_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))).alias("echoes"),
        ),
    )
    repeated_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))

    def rules(w: Column) -> Column:
        n, repeated = w["n_words"], w["n_repeat_words"]
        return F.struct(
            n.alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            w["echoes"].cast("long").alias("n_echo_words"),
            ((n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)).alias("base_failed"),
        )

    return docs.withColumn("_rules", let(by_words, rules))


def _measures() -> list[Column]:
    return [
        F.expr(rule.replace("n_", "_rules.n_").replace("word_chars", "_rules.word_chars")).alias(name)
        for name, (rule, _) in MEASURES.items()
    ]


def thresholds(measured: DataFrame, lang_col: str, source_col: str, min_group: int) -> DataFrame:
    """Per language and source: the middle half of each measure and the distance that rejects.

    Once for the group itself, and once (``_common``) for the typical source of the language.
    Sketches are built where the rows are read and merged; only documents that pass
    the base rules take part.
    """
    passed = measured.where("NOT _rules.base_failed").select(
        F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), *_measures()
    )
    sketches = stage(
        passed.groupBy("_lang", "_source").agg(
            F.count(F.lit(1)).alias("n"),
            *(F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES),
        ),
        "quality-sketches",
    )

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return sketches.groupBy(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).agg(
            F.sum("n").alias(f"{prefix}n"),
            *(F.kll_merge_agg_double(m, F.lit(SKETCH_K)).alias(f"{prefix}{m}") for m in MEASURES),
        )

    def typical(keys: list[str], prefix: str) -> DataFrame:
        """The middle source's quartiles; sources with few documents count for less."""
        weight = F.least("n", F.lit(max(1, min_group // 10)))
        middle = F.lit(0.49)  # of two sources the lower one, not a mean that junk would raise
        return sketches.groupBy(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).agg(
            *(
                F.percentile(F.kll_sketch_get_quantile_double(m, F.lit(q)), middle, weight).alias(f"{prefix}{end}_{m}")
                for m in MEASURES
                for end, q in (("low", 0.25), ("high", 0.75))
            ),
        )

    by_lang, overall = merged(["_lang"], "lang_"), merged([], "all_")
    by_lang = by_lang.join(typical(["_lang"], "mid_"), F.col("lang__lang").eqNullSafe(F.col("mid__lang")))
    overall = overall.join(F.broadcast(typical([], "any_")))
    joined = sketches.join(by_lang, F.col("_lang").eqNullSafe(F.col("lang__lang"))).join(
        F.broadcast(overall)  # one row
    )

    def fence(name: str, least: float) -> list[Column]:
        sketch = (
            F.when(F.col("n") >= min_group, F.col(name))
            .when(F.col("lang_n") >= min_group, F.col(f"lang_{name}"))
            .otherwise(F.col(f"all_{name}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        common = [
            F.when(F.col("lang_n") >= min_group, F.col(f"mid_{end}_{name}")).otherwise(F.col(f"any_{end}_{name}"))
            for end in ("low", "high")
        ]
        return [
            column.alias(f"{prefix}_{part}_{name}")
            for prefix, times, (a, b) in (("", 1.0, (low, high)), ("_common", WIDEN, common))
            for part, column in (("low", a), ("high", b), ("reach", times * F.greatest(SPREADS * (b - a), F.lit(least))))
        ]

    fences = [c for name, (_, least) in MEASURES.items() for c in fence(name, least)]
    return joined.select("_lang", "_source", *fences)


def judge(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    keep_text: bool = True,
    min_group: int = MIN_GROUP,
) -> DataFrame:
    """``docs`` with ``_rules`` (see ``measure``) and ``_kept``, the verdict of all rules.

    A document that fails the base rules is rejected. Of the others, those are
    rejected whose measures leave the range accepted for their language and source;
    null languages and sources form groups of their own. Rows repeated in ``docs``
    get the same verdict each. ``keep_text=False`` leaves out the text column.
    """
    measured = measure(docs, text_col)
    measured = stage(measured if keep_text else measured.drop(text_col), "quality-measures")
    fences = thresholds(measured, lang_col, source_col, min_group)
    same_group = F.col(lang_col).eqNullSafe(F.col("_lang")) & F.col(source_col).eqNullSafe(
        F.col("_source")
    )
    joined = join_small(measured, stage(fences, "quality-fences"), same_group, "left")
    short_text = 1 + MIN_WORDS / F.col("_rules.n_words")  # means of few words vary more
    inside = F.lit(True)
    for name, value in zip(MEASURES, _measures(), strict=True):
        for prefix in ("", "_common"):
            reach = F.col(f"{prefix}_reach_{name}") * short_text
            near = value.between(F.col(f"{prefix}_low_{name}") - reach, F.col(f"{prefix}_high_{name}") + reach)
            inside &= F.coalesce(near, F.lit(True))
    kept = F.when(F.col("_rules.base_failed"), False).otherwise(inside)
    return joined.withColumn("_kept", kept).select(*measured.columns, "_kept")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their columns as they are."""
    return judge(docs).where("_kept").select(*docs.columns)
