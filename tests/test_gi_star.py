"""Gi* scores against exact values, a dense NumPy calculation and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotcube.functions.normal import upper_tail, upper_tail_py
from hotcube.operators.cube import global_moments
from hotcube.operators.neighbours import neighbour_values, neighbourhood_peaks, neighbourhood_sum
from hotcube.operators.stats import add_p_values, gi_star


def dense_gi_star(cells: dict, shape: tuple, n: int, legacy: bool = False) -> dict:
    """Box sums and z-scores on a dense array; empty cells are zeros."""
    grid = np.zeros(shape, dtype=np.float64)
    for (x, y, t), v in cells.items():
        grid[x, y, t] = v
    padded = np.pad(grid, 1)
    local = np.zeros(shape)
    for dx in range(3):
        for dy in range(3):
            for dt in range(3):
                local += padded[dx : dx + shape[0], dy : dy + shape[1], dt : dt + shape[2]]
    mean = grid.sum() / n
    sd = math.sqrt(max(0.0, (grid**2).sum() / n - mean * mean))
    factor = (n * 27 - 27 * 27) // (n - 1) if legacy else (n * 27 - 27 * 27) / (n - 1)
    out = {}
    for (x, y, t) in cells:
        z = (local[x, y, t] - 27 * mean) / (sd * math.sqrt(factor)) if sd > 0 else None
        out[(x, y, t)] = (int(local[x, y, t]), z)
    return out


def scored(df) -> dict:
    return {(r["x"], r["y"], r["t"]): (r["local_sum"], r["z_score"]) for r in df.collect()}


def cube_frame(spark, cells: dict, offset=(0, 0, 0)):
    rows = [(x + offset[0], y + offset[1], t + offset[2], int(v)) for (x, y, t), v in cells.items()]
    return spark.createDataFrame(rows, "x bigint, y bigint, t bigint, value bigint")


def random_cells(seed: int, shape=(12, 9, 7), fill=0.35, low=-3, high=40) -> dict:
    rng = np.random.default_rng(seed)
    mask = rng.random(shape) < fill
    values = rng.integers(low, high, size=shape)
    return {tuple(int(i) for i in idx): int(values[idx]) for idx in zip(*np.nonzero(mask))}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("method, tile_size", [("tiled", 4), ("tiled", 25), ("scatter", 25)])
def test_random_cube_matches_dense_calculation(spark, seed, method, tile_size):
    cells = random_cells(seed)
    shape = (12, 9, 7)
    n = int(np.prod(shape))
    want = dense_gi_star(cells, shape, n)
    got = scored(gi_star(cube_frame(spark, cells), n, method=method, tile_size=tile_size))
    assert got.keys() == want.keys()
    for key, (local, z) in want.items():
        assert got[key][0] == local
        assert got[key][1] == pytest.approx(z, rel=1e-9, abs=1e-12)


def test_legacy_factor_matches_dense_calculation(spark):
    cells = random_cells(7)
    shape = (12, 9, 7)
    n = int(np.prod(shape))
    want = dense_gi_star(cells, shape, n, legacy=True)
    got = scored(gi_star(cube_frame(spark, cells), n, legacy=True))
    for key, (local, z) in want.items():
        assert got[key] == (local, pytest.approx(z, rel=1e-9, abs=1e-12))


def test_scores_do_not_move_with_translation_scale_or_partitioning(spark):
    cells = random_cells(11, low=0)
    n = 12 * 9 * 7
    base = scored(gi_star(cube_frame(spark, cells), n))
    moved = scored(gi_star(cube_frame(spark, cells, offset=(-7400, 4070, 300)), n))
    doubled = scored(gi_star(cube_frame(spark, {k: 3 * v for k, v in cells.items()}), n))
    spread = scored(gi_star(cube_frame(spark, cells).repartition(13), n, tile_size=3))
    for (x, y, t), (local, z) in base.items():
        assert moved[(x - 7400, y + 4070, t + 300)][1] == pytest.approx(z, rel=1e-9, abs=1e-12)
        assert doubled[(x, y, t)] == (3 * local, pytest.approx(z, rel=1e-9, abs=1e-12))
        assert spread[(x, y, t)] == (local, pytest.approx(z, rel=1e-9, abs=1e-12))


def test_sums_count_occupied_neighbours_only(spark):
    """26 occupied cells around an empty centre: every one scored, the centre absent."""
    cells = {(x, y, t): 1 for x in range(3) for y in range(3) for t in range(3) if (x, y, t) != (1, 1, 1)}
    sums = {(r["x"], r["y"], r["t"]): (r["local_sum"], r["neighbours"]) for r in neighbourhood_sum(cube_frame(spark, cells)).collect()}
    assert len(sums) == 26 and (1, 1, 1) not in sums
    assert sums[(0, 0, 0)] == (7, 7)
    assert sums[(1, 1, 0)] == (17, 17)


def test_tile_edges_and_negative_values(spark):
    """Neighbours across a tile boundary and a negative cell are both counted."""
    cells = {(0, 511, 0): 1, (0, 512, 0): 1, (5, 5, 5): -1, (5, 6, 5): 5}
    got = {(r["x"], r["y"], r["t"]): r["local_sum"] for r in neighbourhood_sum(cube_frame(spark, cells), tile_size=512).collect()}
    assert got == {(0, 511, 0): 2, (0, 512, 0): 2, (5, 5, 5): 4, (5, 6, 5): 4}


def test_large_values_do_not_wrap(spark):
    moments = global_moments(cube_frame(spark, {(0, 0, 0): 50_000}), 1000).first()
    assert moments["sum_v2"] == 2_500_000_000


def test_constant_cube_has_null_scores(spark):
    cells = {(x, y, t): 4 for x in range(4) for y in range(4) for t in range(4)}
    rows = add_p_values(gi_star(cube_frame(spark, cells), 64)).collect()
    assert len(rows) == 64
    assert all(r["z_score"] is None and r["p_value"] is None for r in rows)


def test_too_small_population_gives_no_rows(spark):
    assert gi_star(cube_frame(spark, {(0, 0, 0): 1}), 27).count() == 0


def test_p_values_match_erfc(spark):
    zs = [0.0, 0.5, -1.2, 2.999, 3.0, 3.5, -5.0, 8.5, 12.0, 20.0, -37.5]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select("z", upper_tail(F.col("z")).alias("p")).collect()
    for r in got:
        want = upper_tail_py(r["z"])
        assert r["p"] == pytest.approx(want, rel=3e-13, abs=0.0)


def at(*cells) -> F.Column:
    """Rows at any of the given (x, y, t) positions."""
    cond = F.lit(False)
    for x, y, t in cells:
        cond = cond | ((F.col("x") == x) & (F.col("y") == y) & (F.col("t") == t))
    return cond


def dense_cube(spark, x_from: int, side: int, value_sql: str):
    """A full side-cubed cube with x starting at x_from and value from an SQL expression."""
    cells = side**3
    return spark.range(cells).selectExpr(
        f"{x_from} + id div {side * side} AS x", f"(id div {side}) % {side} AS y", f"id % {side} AS t"
    ).selectExpr("x", "y", "t", f"CAST({value_sql} AS BIGINT) AS value")


def test_two_planted_hot_spots(spark):
    """1,000,000 cells: background 20, a spike of 40 and a cone peaking at 35."""
    cone = "35 - CAST(FLOOR(SQRT(POW(x - 165, 2) + POW(y - 35, 2) + POW(t - 50, 2))) AS INT)"
    in_block = "x BETWEEN 160 AND 170 AND y BETWEEN 30 AND 40 AND t BETWEEN 45 AND 55"
    value = f"CASE WHEN x = 110 AND y = 10 AND t = 10 THEN 40 WHEN {in_block} THEN {cone} ELSE 20 END"
    scores = add_p_values(gi_star(dense_cube(spark, 100, 100, value), 1_000_000)).cache()
    totals = scores.agg(F.count(F.lit(1)), F.sum("value"), F.sum("local_sum"), F.avg("z_score")).first()
    assert tuple(totals)[:3] == (1_000_000, 20_013_531, 529_637_177)
    assert totals[3] == pytest.approx(-5.510217, abs=1e-6)
    got = {(r["x"], r["y"], r["t"]): r for r in scores.filter(at((165, 35, 50), (110, 10, 10), (130, 70, 70), (100, 0, 0))).collect()}
    expected = {
        (165, 35, 50): (35, 919, 194.475013, 0.0),
        (110, 10, 10): (40, 560, 10.084791, 3.225124e-24),
        (130, 70, 70): (20, 540, -0.187645, 0.4255775),
        (100, 0, 0): (20, 160, -195.363925, 0.0),
    }
    for key, (value_, local, z, p) in expected.items():
        r = got[key]
        assert (r["value"], r["local_sum"]) == (value_, local)
        assert r["z_score"] == pytest.approx(z, abs=1e-6)
        assert r["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-300)
    top = scores.orderBy(F.desc("z_score"), "x", "y", "t").first()
    assert (top["x"], top["y"], top["t"]) == (165, 35, 50)
    scores.unpersist()


def test_no_hot_spot_keeps_every_cell(spark):
    """1,000,000 cells valued t % 2: every cell scored once, zeros included."""
    scores = gi_star(dense_cube(spark, 0, 100, "t % 2"), 1_000_000).cache()
    assert scores.count() == 1_000_000
    assert scores.select("x", "y", "t").distinct().count() == 1_000_000
    got = {(r["x"], r["y"], r["t"]): r for r in scores.filter(at((50, 50, 50), (50, 50, 51), (0, 0, 0))).collect()}
    assert (got[(50, 50, 50)]["local_sum"], got[(50, 50, 50)]["z_score"]) == (18, pytest.approx(1.732073, abs=1e-6))
    assert (got[(50, 50, 51)]["local_sum"], got[(50, 50, 51)]["z_score"]) == (9, pytest.approx(-1.732073, abs=1e-6))
    assert (got[(0, 0, 0)]["local_sum"], got[(0, 0, 0)]["z_score"]) == (4, pytest.approx(-3.656599, abs=1e-6))
    scores.unpersist()


@pytest.mark.parametrize("find", [neighbourhood_sum, neighbour_values, neighbourhood_peaks])
@pytest.mark.parametrize("radius, time_radius", [(1, 1), (2, 0)])
def test_tiles_and_scattered_values_agree(spark, find, radius, time_radius):
    # Made-up cells: one comes twice, some have no value.
    rows = [(*c, v if v % 7 else None) for c, v in random_cells(5).items()]
    cells = spark.createDataFrame([*rows, rows[0]], "x bigint, y bigint, t bigint, value bigint")
    run = lambda **how: sorted(find(cells, radius=radius, time_radius=time_radius, **how).collect(), key=str)
    assert run(tile_size=4) == run(method="scatter") == run()


def test_later_neighbours_pair_each_two_cells_once(spark):
    cells = cube_frame(spark, random_cells(6))
    every = {tuple(r) for r in neighbour_values(cells, tile_size=3).collect()}
    later = [tuple(r) for r in neighbour_values(cells, tile_size=3, later=True).collect()]
    assert len(later) == len(set(later)) and set(later) == {r for r in every if r[3:6] >= r[:3]}
