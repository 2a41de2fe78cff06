"""Toxic text by a linear classifier on character n-grams scaled by naive Bayes ratios.

Each n-gram that a text contains counts once, multiplied by the logarithm of how
much more often toxic texts contain it than others. A logistic regression on
these scaled features then corrects what naive Bayes gets wrong by treating
n-grams as independent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.linear_model import LinearModel, collect_features, logistic, score, sums
from parcelkit.llm.word_hashing import mix
from parcelkit.session import ship_package, stage

BUCKETS = 1 << 20
SAMPLE = 12000  # labelled documents to train on, at most
LENGTHS = (4, 6)  # characters of the n-grams
SMOOTHING = 1.0
SIGNIFICANT = 5.0  # standard deviations
PENALTY = 1.0  # on the squared weights
RATE = 0.05
STEPS = 200


def character_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct character n-grams of each text, in lower case."""
    seen = np.zeros(BUCKETS, np.int32)
    found, bounds = [np.zeros(0, np.int64)], [0]
    for text in pc.fill_null(texts, "").to_pylist():
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        grams = []
        for n in LENGTHS:
            key = np.zeros(max(0, len(chars) - n + 1), np.uint64)
            for i in range(n):
                key = key * np.uint64(0x100000001B3) + chars[i : i + len(key)]
            grams.append(mix(key + np.uint64(n)))
        buckets = (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64)
        place = np.arange(len(buckets), dtype=np.int32)
        seen[buckets] = place
        own = buckets[seen[buckets] == place]  # the last place of each bucket
        found.append(own)
        bounds.append(bounds[-1] + len(own))
    return np.concatenate(found), np.array(bounds)


def sum_scale(counts: np.ndarray) -> np.ndarray:
    return np.ones(len(counts))


def ratios(sample: DataFrame) -> dict[int, float]:
    """The logarithm of each bucket's share among toxic texts over that among others.

    Only buckets are returned whose counts a likelihood-ratio test finds to differ, by
    ``SIGNIFICANT`` standard deviations at least.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            found, bounds = character_features(batch.column("text"))
            toxic = np.repeat(batch.column("label").to_numpy() > 0, np.diff(bounds))
            counts[1] += np.bincount(found[toxic], minlength=BUCKETS)
            counts[0] += np.bincount(found[~toxic], minlength=BUCKETS)
        used = np.flatnonzero(counts.any(0))
        yield pa.record_batch([pa.array(used), *map(pa.array, counts[:, used])], ["bucket", "clean", "toxic"])

    sizes = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    n_toxic, n_clean = sizes[0], sizes[1] - sizes[0]

    def surprise(seen: Column, of: int, within: Column) -> Column:
        expected = within * of / (n_toxic + n_clean)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    toxic, clean = F.col("toxic"), F.col("clean")
    having, lacking = toxic + clean, n_toxic + n_clean - toxic - clean
    deviance = 2 * (
        surprise(toxic, n_toxic, having)
        + surprise(clean, n_clean, having)
        + surprise(n_toxic - toxic, n_toxic, lacking)
        + surprise(n_clean - clean, n_clean, lacking)
    )
    ratio = F.log((toxic + SMOOTHING) / (n_toxic + 2 * SMOOTHING)) - F.log(
        (clean + SMOOTHING) / (n_clean + 2 * SMOOTHING)
    )
    found = (
        sample.mapInArrow(tally, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(deviance > SIGNIFICANT**2)
        .select("bucket", ratio.alias("ratio"))
    )
    return {row.bucket: row.ratio for row in found.collect()}


def train(sample: DataFrame) -> LinearModel:
    """Fit the classifier to ``sample`` (``text, label``), which must be bounded; label 1 is toxic.

    Null texts are empty. With one label only, every text gets that label's share.
    """
    ship_package(sample.sparkSession)
    sample = stage(sample, "toxicity-sample")
    found = ratios(sample)
    ratio = np.zeros(BUCKETS)
    ratio[list(found)] = list(found.values())

    def telling(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features, bounds = character_features(texts)
        keep = ratio[features] != 0
        return features[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]

    texts, labels = collect_features(sample, telling)
    features = np.concatenate([np.zeros(0, np.int32), *texts])
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(int)
    scaled = ratio[features]
    w, pace = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    bias_pace = 1e-8
    for _ in range(STEPS if len(features) else 0):
        error = logistic(bias + sums(w[features] * scaled, bounds)) - labels
        slope = np.bincount(features, np.repeat(error, np.diff(bounds)) * scaled, BUCKETS) + PENALTY * w
        pace += slope**2
        w -= RATE * slope / np.sqrt(pace)
        bias_pace += error.sum() ** 2
        bias -= RATE * error.sum() / np.sqrt(bias_pace)
    return LinearModel((w * ratio).astype(np.float32), bias)


def score_toxicity(docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` per row of ``docs``: from 0 to 1, higher for toxic text.

    Null and empty texts get a score near the share of toxic texts. Repeated rows are
    scored each; an empty table gives an empty result.
    """
    return score(docs, model, character_features, sum_scale, id_col, text_col)
