"""What the linear text classifiers share: sampling labelled rows, and scoring with hashed weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.session import ship_package

#: Texts of a batch -> bucket numbers of their features, and where each text's begin and end.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class LinearModel(NamedTuple):
    """The score of a text is the logistic function of ``bias`` plus its features' weights."""

    weights: np.ndarray
    bias: float


def fold_of(id_col: Column, folds: int) -> Column:
    """The fold of a document, fixed by its id; null without one."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, most: int
) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, chosen by a hash of their ids.

    The choice is bounded, so it can be sent to every task instead of moving texts.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    return docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"]).select(
        text_or_null(docs[text_col]).alias("text"), "label"
    )


def text_or_null(text: Column) -> Column:
    return text.cast("string")


def collect_features(sample: DataFrame, features: Features) -> tuple[list[np.ndarray], np.ndarray]:
    """Each distinct feature set of the bounded ``sample`` and the labels, in a fixed order."""
    ship_package(sample.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bounds = features(batch.column("text"))
            sets = [found[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([pa.array(sets, pa.binary()), batch.column("label")], ["features", "label"])

    rows = sample.mapInArrow(extract, "features binary, label int").toArrow()
    sets = rows.column("features").to_pylist()
    order = sorted(range(len(sets)), key=sets.__getitem__)
    labels = rows.column("label").to_numpy()
    return [np.frombuffer(sets[i], np.int32) for i in order], labels[order].astype(float)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each pair of neighbouring ``bounds``; 0 where there are none."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score(
    docs: DataFrame, model: LinearModel, features: Features, scale: Callable[[np.ndarray], np.ndarray], id_col: str, text_col: str
) -> DataFrame:
    """``id_col, score`` for every row of ``docs``: one sparse dot product per text.

    ``scale`` turns a text's number of features into the factor of their sum.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)  # its size is fixed by the number of buckets

    def dot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value
        for batch in batches:
            found, bounds = features(batch.column(1))
            total = sums(weights[found], bounds) * scale(np.diff(bounds))
            yield pa.record_batch([batch.column(0), pa.array(logistic(bias + total))], [id_col, "score"])

    schema = docs.select(id_col).schema.add("score", "double")
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(dot, schema)
