"""Components of links against a plain search."""

from __future__ import annotations

import random

from parcelkit.operators.components import connected_components


def _by_search(links: list[tuple[int, int]]) -> dict[int, int]:
    least = {node: node for link in links if link[0] != link[1] for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(3)
    path = [(i, i + 1) for i in range(100, 112)]
    star = [(50, n) for n in range(60, 75)]
    loose = [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    links = [*path, *star, *star, *loose, (7, 7), (9, 8)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == _by_search(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_nodes_may_be_text(spark):
    links = [("d", "c"), ("c", "Z"), ("é", "e")]
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {row.node: row.component for row in found} == {"d": "Z", "c": "Z", "Z": "Z", "é": "e", "e": "e"}
