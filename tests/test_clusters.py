"""Connected clusters of touching cells against a breadth-first search."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from hotcube.operators.clusters import cluster_cells, cluster_summary


def components(cells: set) -> dict:
    """Lowest member of each cell's component, by breadth-first search."""
    label = {}
    for start in sorted(cells):
        if start in label:
            continue
        seen, frontier = {start}, [start]
        while frontier:
            x, y, t = frontier.pop()
            for dx, dy, dt in itertools.product((-1, 0, 1), repeat=3):
                nb = (x + dx, y + dy, t + dt)
                if nb in cells and nb not in seen:
                    seen.add(nb)
                    frontier.append(nb)
        low = min(seen)
        for c in seen:
            label[c] = low
    return label


@pytest.mark.parametrize("seed, fill", [(1, 0.08), (2, 0.2), (3, 0.35)])
def test_clusters_match_search(spark, seed, fill):
    rng = np.random.default_rng(seed)
    mask = rng.random((14, 10, 8)) < fill
    cells = {(int(x) - 7, int(y) + 40, int(t)) for x, y, t in zip(*np.nonzero(mask))}
    df = spark.createDataFrame(sorted(cells), "x bigint, y bigint, t bigint")
    got = {(r["x"], r["y"], r["t"]): (r["cluster_x"], r["cluster_y"], r["cluster_t"]) for r in cluster_cells(df).collect()}
    assert got == components(cells)


def test_long_chain_is_one_cluster(spark):
    """A zigzag chain through 200 layers: one cluster named by its first cell."""
    cells = {(i % 2, 0, i) for i in range(200)}
    df = spark.createDataFrame(sorted(cells), "x bigint, y bigint, t bigint")
    names = {(r["cluster_x"], r["cluster_y"], r["cluster_t"]) for r in cluster_cells(df).collect()}
    assert names == {(0, 0, 0)}


def test_summary_of_two_clusters(spark):
    cells = [(0, 0, 0, 2, 3.0), (1, 1, 1, 5, 4.5), (9, 9, 9, 1, 2.5)]
    scores = spark.createDataFrame(cells, "x bigint, y bigint, t bigint, value bigint, z_score double")
    labelled = cluster_cells(scores.select("x", "y", "t"))
    got = {(r["cluster_x"], r["cluster_y"], r["cluster_t"]): (r["cells"], r["value"], r["max_z"]) for r in cluster_summary(labelled, scores).collect()}
    assert got == {(0, 0, 0): (2, 7, 4.5), (9, 9, 9): (1, 1, 2.5)}
