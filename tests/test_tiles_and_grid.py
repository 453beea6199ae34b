"""Tile assignment, one tile's contents, and grid parameters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hotcube.operators.grid import GridSpec, day_layer
from hotcube.operators.tiles import assign_tiles, relative_indices


def tiles_of(spark, cell, size=10):
    x, y, t = cell
    cube = spark.createDataFrame([(x, y, t, 1, x, y, t)], "x bigint, y bigint, t bigint, value bigint, rx bigint, ry bigint, rt bigint")
    return sorted((r["tile_x"], r["tile_y"], r["tile_t"]) for r in assign_tiles(cube, size).collect())


@pytest.mark.parametrize(
    "cell, xs, ys, ts",
    [
        ((5, 5, 5), [0], [0], [0]),
        ((5, 15, 15), [0], [10], [10]),
        ((20, 15, 15), [10, 20], [10], [10]),
        ((10, 15, 15), [0, 10], [10], [10]),
        ((19, 15, 15), [10, 20], [10], [10]),
        ((15, 10, 15), [10], [0, 10], [10]),
        ((15, 59, 15), [10], [50, 60], [10]),
        ((20, 20, 5), [10, 20], [10, 20], [0]),
        ((20, 20, 20), [10, 20], [10, 20], [10, 20]),
        ((0, 0, 0), [0], [0], [0]),
    ],
)
def test_cell_reaches_every_tile_it_borders(spark, cell, xs, ys, ts):
    assert tiles_of(spark, cell) == sorted((a, b, c) for a in xs for b in ys for c in ts)


def test_relative_indices_start_at_zero(spark):
    cube = spark.createDataFrame([(-7400, 4070, 3, 1), (-7398, 4075, 9, 2)], "x bigint, y bigint, t bigint, value bigint")
    got = sorted((r["rx"], r["ry"], r["rt"]) for r in relative_indices(cube).collect())
    assert got == [(0, 0, 0), (2, 5, 6)]


def test_weekly_layers(spark):
    days = [dt.date(2015, 1, 1), dt.date(2015, 1, 6), dt.date(2015, 1, 7), dt.date(2015, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    got = [r[0] for r in df.select(day_layer(F.col("day"), dt.date(2015, 1, 1), 7)).collect()]
    assert got == [0, 0, 1, 52]


def test_population_of_the_default_grid():
    assert GridSpec().n_cells == 1051 * 401 * 365
    assert GridSpec(step_days=7).n_cells == 1051 * 401 * 53
    assert GridSpec(step_days=7).n_cells_legacy == 1051 * 401 * 52
    assert GridSpec(step_days=7, legacy=True).population == 1051 * 401 * 52


@pytest.mark.parametrize(
    "changes",
    [
        {"step_days": 0},
        {"cell_size": 0.0},
        {"cell_size": -0.01},
        {"min_lon": 0.0, "max_lon": 0.001, "min_lat": 0.0, "max_lat": 0.001, "days": 1},
    ],
)
def test_invalid_grids_are_refused(changes):
    with pytest.raises(ValueError):
        GridSpec(**changes).validate()
