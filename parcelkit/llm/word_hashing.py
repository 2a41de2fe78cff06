"""Hashes of the words of many texts at once, computed on Arrow buffers with numpy."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 18  # bytes hashed at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse

SOLID = np.ones(256, bool)  # bytes of words: all but white space
SOLID[[0x20, *range(0x09, 0x0E)]] = False


class Words(NamedTuple):
    """``hashes`` of all words in order; ``shapes``, the character classes in each; text ``i``
    has the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    shapes: np.ndarray
    bounds: np.ndarray


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte (A-Z as a-z), and per byte the class of its character."""
    random = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2)
    random += np.uint64(1)
    lower = np.arange(256)
    lower[65:91] += 32
    classes = np.full(256, 1 << 7, np.uint8)
    for bit, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#*$%&@^~+=", b"|<>/\\[]{}_")):
        classes[list(chars)] = 1 << bit
    return random[lower], random, classes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    steps = np.full((2, n + 1), _BASE)
    steps[1] = inverse
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, fold_case: bool = True, with_shapes: bool = False) -> Words:
    """Hash the words of ``texts``; with ``fold_case`` A-Z counts as a-z. Shapes are left out unless asked for."""
    data, bounds = text_bytes(texts)
    folded, exact, classes = _tables()
    table = folded if fold_case else exact
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    hashes, shapes, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(data):
        end = min(len(data), begin + _PIECE)
        while end < len(data) and SOLID[data[end]] and not edge[end]:  # don't cut a word
            end += 1
        piece, cut = data[begin:end], edge[begin : end + 1]
        solid = SOLID[piece]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1] | cut[1:-1]
        last[:-1] &= ~solid[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(starts):
            power, inverse = _powers(max(_PIECE, 1 << (len(piece) - 1).bit_length()))
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(table[piece] * power[: len(piece)], out=total[1:])
            hashes.append(mix((total[ends] - total[starts]) * inverse[starts]))
            if with_shapes:
                shapes.append(np.bitwise_or.reduceat(np.where(solid, classes[piece], 0).astype(np.uint8), starts))
            starts_at.append(starts + begin)
        begin = end
    return Words(
        np.concatenate(hashes), np.concatenate(shapes), np.searchsorted(np.concatenate(starts_at), bounds)
    )


def hash_prefixes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch follows: ``(sums[end] - sums[start]) * factors[start]``."""
    power, inverse = _powers(max(_PIECE, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables()[1][data] * power[: len(data)], out=total[1:])
    return total, inverse


def hash_segments(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each pair of neighbouring ``edges``; equal bytes hash equal."""
    table = _tables()[1]
    hashes = []
    i = 0
    while i < len(edges) - 1:
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + _PIECE, "right")) - 1)
        cuts = edges[i : j + 1] - edges[i]
        piece = data[edges[i] : edges[j]]
        power, inverse = _powers(max(_PIECE, 1 << (len(piece) - 1).bit_length()))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * power[: len(piece)], out=total[1:])
        hashes.append(mix((total[cuts[1:]] - total[cuts[:-1]]) * inverse[cuts[:-1]]))
        i = j
    return np.concatenate(hashes)
