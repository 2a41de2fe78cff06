"""Close pairs among fingerprints, found with vantage-point trees.

A node of a tree holds a vantage point and parts fingerprints by their Hamming distance to it.
Two that differ in at most ``r`` bits have distances that differ by at most ``r``, so whatever
lies up to ``r`` beyond the border goes to both sides, and each close pair stays together on one.

Distances between 64-bit fingerprints of unlike texts are all near 32, so a tree over all bits has
nearly everything near each border. There is one tree per third of the bits instead: a pair
that differs in at most 4 bits differs in at most 1 bit of one third. A border of width 1
leaves few fingerprints on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CLOSE = 4  # bits in which linked fingerprints may differ
THIRDS = tuple(np.uint64(((1 << width) - 1) << low) for low, width in ((0, 21), (21, 21), (42, 22)))
BORDER = CLOSE // len(THIRDS)
LEAF = 128  # fingerprints that are compared directly


class Node(NamedTuple):
    vantage: np.uint64
    border: int
    near: Node | int
    far: Node | int


def distances(fingerprints: np.ndarray, vantage: np.uint64, bits: np.uint64) -> np.ndarray:
    return np.bitwise_count((fingerprints ^ vantage) & bits)


def best_border(distance: np.ndarray) -> tuple[int, int]:
    """The border that leaves the fewest pairs together, and the larger side's size."""
    up_to = np.cumsum(np.bincount(distance, minlength=64 + BORDER))
    near, far = up_to[BORDER:].astype(float), (up_to[-1] - up_to[: len(up_to) - BORDER]).astype(float)
    border = int(np.argmin(near**2 + far**2))
    return border, int(max(near[border], far[border]))


def sides(fingerprints: np.ndarray, distance: np.ndarray, border: int) -> tuple[np.ndarray, np.ndarray]:
    return fingerprints[distance <= border + BORDER], fingerprints[distance > border]


def plant(sample: np.ndarray, bits: np.uint64, shards: int, first: int) -> tuple[Node | int, int]:
    """A tree with about ``shards`` leaves, numbered from ``first`` on, and the next number."""
    if shards > 1 and len(sample) > LEAF:
        trials = []
        for vantage in sample[:: len(sample) // 8][:8]:
            border, larger = best_border(distances(sample, vantage, bits))
            trials.append((larger, int(vantage), border))
        larger, vantage, border = min(trials)
        if larger < len(sample):
            at = np.uint64(vantage)
            near, far = sides(sample, distances(sample, at, bits), border)
            here = min(shards - 1, max(1, round(shards * len(near) / (len(near) + len(far)))))
            near_node, number = plant(near, bits, here, first)
            far_node, number = plant(far, bits, shards - here, number)
            return Node(at, border, near_node, far_node), number
    return first, first + 1


def shards_of(fingerprints: np.ndarray, node: Node | int, bits: np.uint64) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of a tree with the fingerprints that belong there."""
    if not len(fingerprints):
        return
    if isinstance(node, int):
        yield node, fingerprints
        return
    near, far = sides(fingerprints, distances(fingerprints, node.vantage, bits), node.border)
    yield from shards_of(near, node.near, bits)
    yield from shards_of(far, node.far, bits)


def _connect(left: np.ndarray) -> Iterator[np.ndarray]:
    """Links of different fingerprints to one of each component; what is linked is not compared again."""
    while len(left) > 1:
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            close = np.bitwise_count(left ^ waiting.pop()) <= CLOSE
            if close.any():
                found, left = left[close], left[~close]
                yield np.stack((np.full(len(found), root), found))
                waiting += list(found)


def links(fingerprints: np.ndarray, bits: np.uint64) -> Iterator[np.ndarray]:
    """Links that connect whatever close pairs connect, as ``2 x n`` arrays, where pairs are
    close in all bits and within ``BORDER`` in ``bits``. ``fingerprints`` are all different."""
    waiting = [fingerprints]
    while waiting:
        here = waiting.pop()
        if len(here) > LEAF:
            distance = distances(here, here[len(here) // 2], bits)
            border, larger = best_border(distance)
            if larger < 0.9 * len(here):
                waiting += sides(here, distance, border)
                continue
        else:
            pairs = np.bitwise_count(here[:, None] ^ here) <= CLOSE
            here = here[pairs.sum(axis=1) > 1]
        yield from _connect(here)
