"""Estimates against exact values and their allowed error, and jobs over run settings against plain sums."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from frames import duckdb_over
from hotcube.plans import analysis_jobs, cube_jobs
from hotcube.plans.report_jobs import hotspots_per_spec


@pytest.fixture(scope="module")
def duck(tables):
    return duckdb_over(tables)


def assert_quantile(values: np.ndarray, q: float, found: float, accuracy: int = 10_000) -> None:
    """``found`` is one of the values, and its rank is within 1/accuracy (and one row) of ``q``."""
    slack = 1 / accuracy + 1 / len(values)
    assert np.isclose(values, found, rtol=1e-9).any()
    assert (values < found - 1e-9 * abs(found)).mean() <= q + slack
    assert (values <= found + 1e-9 * abs(found)).mean() >= q - slack


def test_cell_value_quantiles(spark, tables, duck):
    values = duck.execute(f"SELECT value FROM ({cube_jobs.CUBE_FROM_TRIPS_SQL})").fetchnumpy()["value"].astype(float)
    rows = analysis_jobs.approx_cell_value_quantiles(spark, tables).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert_quantile(values, r.q, r.value_q)


def test_heavy_cells(spark, tables, duck):
    cube = duck.execute(f"SELECT x, y, sum(value) AS v FROM ({cube_jobs.CUBE_FROM_TRIPS_SQL}) GROUP BY x, y").fetchall()
    total = sum(v for _, _, v in cube)
    want = {(x, y, int(v)) for x, y, v in cube if v >= 0.001 * total}
    assert {tuple(r) for r in analysis_jobs.approx_heavy_cells(spark, tables).collect()} == want


def test_occupied_cells(spark, tables, duck):
    x, y = (
        f"CASE rounding WHEN 'floor' THEN floor({c} / cell_size) ELSE trunc({c} / cell_size) END"
        for c in ("dropoff_lon", "dropoff_lat")
    )
    day = "datediff('day', first_day, CAST(dropoff_ts AS DATE))"
    cells = duck.execute(
        f"""
        SELECT spec_id, count(DISTINCT ({x}, {y}, ({day} + 1) // step_days)) FILTER (
          WHERE passenger_count IS NOT NULL AND dropoff_lon BETWEEN min_lon AND max_lon
            AND dropoff_lat BETWEEN min_lat AND max_lat AND {day} BETWEEN 0 AND days - 1)
        FROM grid_specs CROSS JOIN trips WHERE cell_size > 0 AND step_days >= 1 GROUP BY spec_id
        """
    ).fetchall()
    found = {r.spec_id: r.cells_estimate for r in analysis_jobs.approx_occupied_cells(spark, tables).collect()}
    assert found == {i: pytest.approx(n, rel=0.05, abs=1) for i, n in cells}


def test_every_setting_gets_the_ranking_of_its_own_grid(spark):
    rng, first = random.Random(11), dt.date(2015, 3, 1)
    # Made-up points, a third of them on one spot.
    place = lambda i: (-74.004, 40.554) if i % 3 == 0 else (rng.uniform(-74.2, -73.8), rng.uniform(40.4, 40.7))
    points = [(first + dt.timedelta(rng.randrange(-3, 17)), *place(i), rng.randint(0, 5)) for i in range(3000)]
    area = (-74.095, -73.905, 40.505, 40.595)
    settings = {1: (0.01, 1, "trunc", 20 * 10 * 14), 2: (0.02, 7, "floor", 10 * 5 * 3), 3: (0.0, 1, "trunc", None)}
    specs = spark.createDataFrame(
        [(i, size, step, *area, first, 14, rounding, False) for i, (size, step, rounding, _) in settings.items()],
        "spec_id int, cell_size double, step_days int, min_lon double, max_lon double, min_lat double, max_lat double, "
        "first_day date, days int, rounding string, legacy boolean",
    )
    found = hotspots_per_spec(spark.createDataFrame(points, "day date, lon double, lat double, weight long"), specs, k=20).collect()
    assert {r.spec_id for r in found} == {1, 2}
    for i in (1, 2):
        size, step, rounding, n = settings[i]
        index = math.floor if rounding == "floor" else math.trunc
        cube = Counter()
        for day, lon, lat, weight in points:
            ago = (day - first).days
            if area[0] <= lon <= area[1] and area[2] <= lat <= area[3] and 0 <= ago < 14:
                cube[index(lon / size), index(lat / size), (ago + 1) // step] += weight
        mean = sum(cube.values()) / n
        sd = math.sqrt(sum(v * v for v in cube.values()) / n - mean**2)
        near = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
        scores = {}
        for x, y, t in list(cube):
            box = sum(cube.get((x + a, y + b, t + c), 0) for a, b, c in near)
            scores[x, y, t] = (box - 27 * mean) / (sd * math.sqrt((27 * n - 27**2) / (n - 1)))
        want = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:20]
        mine = sorted((r for r in found if r.spec_id == i), key=lambda r: r["rank"])
        assert [(r.x, r.y, r.t) for r in mine] == [cell for cell, _ in want]
        assert [r.z_score for r in mine] == pytest.approx([z for _, z in want])
