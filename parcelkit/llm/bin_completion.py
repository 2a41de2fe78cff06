"""Bin packing of whole numbers by bin completion with branch and bound.

Items are known by their size alone, so any number of them is a table of counts
per size. Each step takes the largest size left and completes its bin. Fillings
that another filling dominates are not tried: one item that fills the room
exactly replaces any set of smaller ones. A step is repeated for as many bins as
the counts allow. The first descent always takes the fullest completion (best
fit) and gives the incumbent; further branches are cut when the room they have
wasted already costs as many bins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Filling(NamedTuple):
    """``times`` bins that hold items of ``sizes``, largest first."""

    sizes: tuple[int, ...]
    times: int


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A bound that no packing can beat: items over half a bin never share one with each other."""
    sizes = np.arange(len(counts))
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    best, half = -(-int(total[-1]) // capacity), capacity // 2
    for small in range(1, half + 1):  # items under `small` are left out
        alone = number[-1] - number[capacity - small]
        large = number[capacity - small] - number[half]
        free = large * capacity - (total[capacity - small] - total[half])
        rest = total[half] - total[small - 1] - free
        best = max(best, int(alone + large + max(0, -(-int(rest) // capacity))))
    return best


def completions(counts: np.ndarray, room: int, most: int = 3) -> list[tuple[int, ...]]:
    """The fullest undominated ways to fill ``room`` from ``counts``, by waste."""
    if room <= 0:
        return [()]
    stock = counts[: room + 1]
    below = np.maximum.accumulate(np.where(stock > 0, np.arange(len(stock)), 0))
    if not below[-1]:
        return [()]
    if below[-1] == room:
        return [(room,)]
    first = np.flatnonzero(stock)[::-1]
    second = below[np.minimum(room - first, first)]
    short = (second == first) & (stock[first] < 2)
    second[short] = below[first[short] - 1]
    found: dict[tuple[int, ...], int] = {}
    for i in np.argsort(room - first - second, kind="stable")[:most]:
        items = [int(first[i])] + [int(second[i])] * bool(second[i])
        left = room - sum(items)
        if left and not found.get(tuple(items)) and second[i]:
            spare = stock.copy()
            np.subtract.at(spare, items, 1)
            while left > 0 and (fits := np.flatnonzero(spare[: left + 1])).size:
                items.append(int(fits[-1]))
                spare[fits[-1]] -= 1
                left -= int(fits[-1])
        found[tuple(sorted(items, reverse=True))] = left
        if not left:
            break
    return sorted(found, key=lambda f: (found[f], [-s for s in f]))


def pack(counts: np.ndarray, capacity: int, most_nodes: int = 20_000) -> list[Filling]:
    """Fill as few bins of ``capacity`` as can be found with ``counts[s]`` items of each size ``s``.

    All items are packed. ``most_nodes`` bounds the search after the first full
    packing; the best one found is returned, which is proven least when it meets
    ``least_bins``. Items of size 0 take no room and are not listed.
    """
    counts = np.array(counts, np.int64)
    counts[0] = 0
    if not counts.any():
        return []
    target, total = least_bins(counts, capacity), int((counts * np.arange(len(counts))).sum())
    best: tuple | None = None
    best_bins = np.inf
    nodes = 0
    open_nodes = [(counts, 0, 0, None)]  # counts left, bins, waste, path of fillings
    while open_nodes and best_bins > target and (best is None or nodes < most_nodes):
        left, bins, waste, path = open_nodes.pop()
        nodes += 1
        if -(-(total + waste) // capacity) >= best_bins:
            continue
        present = np.flatnonzero(left)
        if not present.size:
            if bins < best_bins:
                best, best_bins = path, bins
            continue
        largest = int(present[-1])
        others = left.copy()
        others[largest] -= 1
        for items in reversed(completions(others, capacity - largest)):
            sizes, each = np.unique((largest, *items), return_counts=True)
            times = int((left[sizes] // each).min())
            after = left.copy()
            after[sizes] -= times * each
            wasted = waste + times * (capacity - largest - sum(items))
            open_nodes.append((after, bins + times, wasted, (Filling((largest, *items), times), path)))
    fillings = []
    while best:
        filling, best = best
        fillings.append(filling)
    return fillings[::-1]
