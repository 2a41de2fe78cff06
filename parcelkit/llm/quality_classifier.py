"""Text quality by logistic regression on hashed word n-grams.

Features are single words, pairs of words, and runs of three word shapes (which
kinds of characters a word has, and whether it repeats the word before). They
are hashed into a fixed number of weights. The weights are trained one document
at a time with follow-the-regularised-leader updates, which keep most of them
at zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelkit.llm.linear_model import LinearModel, collect_features, logistic, score
from parcelkit.llm.word_hashing import hash_words, mix

BUCKETS = 1 << 18
SAMPLE = 6000  # labelled documents to train on, at most
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1  # learning rate and its delay; penalties on the weights


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each text. Runs don't cross texts."""
    hashes, shapes, bounds = hash_words(texts, fold_case=False, with_shapes=True)
    n = len(hashes)
    text_start = np.zeros(n + 2, bool)
    text_start[bounds] = True
    text_start = text_start[:n]
    before = np.roll(hashes, 1)
    before[text_start] = 0
    kind = shapes.astype(np.uint64) | (np.uint64(256) * (hashes == before))
    kind_before = np.where(text_start, 0, np.roll(kind, 1)).astype(np.uint64)
    kind_earlier = np.where(text_start, 0, np.roll(kind_before, 1)).astype(np.uint64)
    grams = np.empty((n, 3), np.uint64)
    grams[:, 0] = hashes
    grams[:, 1] = mix(before * np.uint64(3) + hashes)
    grams[:, 2] = mix(kind + np.uint64(512) * kind_before + np.uint64(1 << 18) * kind_earlier + np.uint64(1 << 40))
    return (grams.ravel() % np.uint64(BUCKETS)).astype(np.int64), bounds * 3


def mean_scale(counts: np.ndarray) -> np.ndarray:
    """The sum of weights counts per square root of the features, so long texts don't saturate."""
    return 1 / np.sqrt(np.maximum(counts, 1))


def train(sample: DataFrame) -> LinearModel:
    """Fit the weights to ``sample`` (``text, label``), which must be bounded.

    Label 1 is good text. Null texts are empty. Without rows, every score is one half.
    """
    texts, labels = collect_features(sample, word_features)
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last weight is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        held = z[at]
        w = -(held - np.sign(held) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(held) <= L1, 0.0, w)

    rows = []
    for features in texts:
        at, counts = np.unique(features, return_counts=True)
        x = np.append(counts * mean_scale(np.array(len(features))), 1.0)
        rows.append((np.append(at, BUCKETS), x))
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            slope = (logistic(w @ x) - labels[i]) * x
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - step * w
            n[at] += slope**2
    final = weights(np.arange(BUCKETS + 1))
    return LinearModel(final[:-1].astype(np.float32), float(final[-1]))


def score_quality(docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` per row of ``docs``: from 0 to 1, higher for better text.

    Null and empty texts get the score of a text without features. Repeated rows are
    scored each; an empty table gives an empty result.
    """
    return score(docs, model, word_features, mean_scale, id_col, text_col)
