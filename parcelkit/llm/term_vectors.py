"""Which terms of a stated list each text holds, and how often."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
# In UTF-8 those are the bytes from 0x80 on.
_FOLD = bytes(
    b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, counts`` of each text of ``docs`` (``id, text``) that holds any term.

    ``n`` counts all its terms; ``terms`` and ``counts`` are int32 arrays in bytes, for those of ``vocabulary``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            places, sizes, found, counts = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = terms(text)
                if not words:
                    continue
                here = Counter(words)
                shared = [(known[w], here[w]) for w in here.keys() & known.keys()]
                numbers = np.array(sorted(shared), np.int32).reshape(-1, 2)
                places.append(i)
                sizes.append(len(words))
                found.append(numbers[:, 0].tobytes())
                counts.append(numbers[:, 1].tobytes())
            columns = [batch.column("id").take(pa.array(places, pa.int32())), pa.array(sizes, pa.int64())]
            columns += [pa.array(x, pa.binary()) for x in (found, counts)]
            yield pa.record_batch(columns, ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, docs.select("id").schema.add("n", "long").add("terms", "binary").add("counts", "binary"))


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many texts each of ``size`` terms occurs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
            total += np.bincount(found, minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "n"])

    counted = vectors.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").sum("n").toArrow()
    frequencies = np.zeros(size, np.int64)
    frequencies[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    return frequencies
