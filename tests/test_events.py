"""Surges, clustering, origins, false discoveries, zones and gatherings against SQL or plain calculations."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import difference, duckdb_over
from hotcube.operators.confidence import rank_confidence
from hotcube.operators.density import gatherings
from hotcube.operators.distance_bands import distance_bands
from hotcube.operators.false_discovery import discoveries
from hotcube.operators.grid import DEFAULT_SPEC
from hotcube.operators.zones import adaptive_zones
from hotcube.plans import event_jobs

JOBS = {
    "surge_events": event_jobs.SURGE_EVENTS_SQL,
    "hotspot_origins": event_jobs.HOTSPOT_ORIGINS_SQL,
    "hotspots_false_discovery": event_jobs.HOTSPOTS_FALSE_DISCOVERY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = getattr(event_jobs, name)(spark, path).toPandas()
    assert len(got) and difference(got, duckdb_over(path).execute(JOBS[name]).fetchdf()) is None


def test_q_values_are_those_of_a_plain_calculation(spark):
    rng = random.Random(4)
    sums = [int(rng.paretovariate(1)) for _ in range(3000)]
    cells = spark.createDataFrame([(i, 0, 0, s, s / 10) for i, s in enumerate(sums)], "x long, y long, t long, local_sum long, z_score double")
    p = np.array([math.erfc(s / 10 / math.sqrt(2)) / 2 for s in sums])
    order = np.argsort(p)
    ratio = len(p) * p[order] / np.searchsorted(p[order], p[order], "right")
    q = np.empty(len(p))
    q[order] = np.minimum.accumulate(ratio[::-1])[::-1]
    found = {r.x: r.q_value for r in discoveries(cells, 0.05).collect()}
    assert found == {i: pytest.approx(v) for i, v in enumerate(q) if v <= 0.05} and found
    assert discoveries(cells.limit(0)).count() == 0


def test_clustering_is_that_of_the_whole_grid(spark):
    rng, first = random.Random(9), dt.date(2015, 3, 1)
    # Made-up points: some at random, some on the corner cell, and settings with one layer, no points and equal cells.
    points = [(first + dt.timedelta(rng.randrange(14)), rng.uniform(-74.09, -73.91), rng.uniform(40.51, 40.59), rng.randint(0, 5)) for _ in range(300)]
    points += [(first, -74.0951, 40.5051, 9)] * 20
    area = (-74.0952, -73.905, 40.505, 40.595)
    schema = (
        "spec_id int, cell_size double, step_days int, min_lon double, max_lon double, min_lat double, max_lat double, "
        "first_day date, days int, rounding string, legacy boolean"
    )
    later = dt.date(2016, 1, 1)
    specs = [(1, 0.01, 1, *area, first, 14, "trunc", False), (2, 0.02, 20, *area, first, 14, "floor", False)]
    specs += [(3, 0.01, 1, *area, later, 3, "trunc", False), (4, 0.0, 1, *area, first, 14, "trunc", False)]
    frame = spark.createDataFrame(points, "day date, lon double, lat double, weight long")
    found = {r.spec_id: r for r in event_jobs.clustering_of_settings(frame, spark.createDataFrame(specs, schema)).collect()}
    assert set(found) == {1, 2, 3} and found[3].morans_i is None
    for spec_id, size, step, *_, rounding, _ in specs[:2]:
        index = math.floor if rounding == "floor" else math.trunc
        ends = [(index(area[0] / size), index(area[1] / size)), (index(area[2] / size), index(area[3] / size)), (1 // step, 14 // step)]
        v = np.zeros([b - a + 1 for a, b in ends])
        for day, lon, lat, weight in points:
            if area[0] <= lon <= area[1] and area[2] <= lat <= area[3]:
                v[index(lon / size) - ends[0][0], index(lat / size) - ends[1][0], ((day - first).days + 1) // step - ends[2][0]] += weight
        d, padded, there = v - v.mean(), np.pad(v - v.mean(), 1), np.pad(np.ones(v.shape), 1)
        shift = lambda a, i, j, k: a[1 + i : 1 + i + v.shape[0], 1 + j : 1 + j + v.shape[1], 1 + k : 1 + k + v.shape[2]]
        near = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) != (0, 0, 0)]
        pairs = sum(shift(there, *s).sum() for s in near)
        value = v.size / pairs * sum((d * shift(padded, *s)).sum() for s in near) / (d * d).sum()
        assert (found[spec_id].n_cells, found[spec_id].pairs) == (v.size, pairs)
        assert found[spec_id].morans_i == pytest.approx(value)


def test_zones_hold_few_points_and_cover_the_area(spark):
    rng = random.Random(6)
    place = lambda: (-74.3 + 1.05 * rng.random() ** 3, 40.5 + 0.4 * rng.random() ** 2)
    points = [place() for _ in range(3000)] + [(-73.9, 40.7)] * 300 + [(-73.25, 40.9), (-74.3, 40.5), (-73.775, 40.7)]
    frame = spark.createDataFrame(points, "lon double, lat double")
    found = sorted(map(tuple, adaptive_zones(frame, DEFAULT_SPEC, most=50, deepest=12).collect()))

    def split(level, col, row, inside):
        if len(inside) <= 50 or level == 12:
            return [(level, col, row, len(inside))]
        parts = {(c, r): [] for c in (2 * col, 2 * col + 1) for r in (2 * row, 2 * row + 1)}
        k = 2 ** (level + 1)
        for u, v in inside:
            parts[min(math.floor(u * k), 2 * k - 1), min(math.floor(v * k), k - 1)].append((u, v))
        return [z for (c, r), p in parts.items() for z in split(level + 1, c, r, p)]

    scaled = [((lon + 74.3) / 0.525, (lat - 40.5) / 0.4) for lon, lat in points]
    want = [z for half in (0, 1) for z in split(0, half, 0, [p for p in scaled if min(math.floor(p[0]), 1) == half])]
    assert found == sorted(want)
    assert sum(2.0 ** (-2 * level) for level, *_ in found) == 2 and sum(z[3] for z in found) == len(points)
    assert [tuple(r) for r in adaptive_zones(frame.limit(0), DEFAULT_SPEC).orderBy("col").collect()] == [(0, 0, 0, 0), (0, 1, 0, 0)]


def test_gatherings_are_those_of_all_pairs(spark):
    rng, start = random.Random(8), dt.datetime(2015, 3, 8, 1)
    # Made-up crowds: dense ones, thin chains that cross cells and hours, and points repeated exactly.
    spots = []
    for _ in range(60):
        lon, lat, at = -73.9 + rng.random() / 60, 40.7 + rng.random() / 60, rng.random() * 9000
        for _ in range(rng.randint(1, 14)):
            spots.append((lon, lat, round(at)))
            if rng.random() > 0.2:
                lon, lat, at = lon + rng.gauss(0, 0.0009), lat + rng.gauss(0, 0.0007), at + rng.gauss(0, 1500)
    points = [(i * 7 % 1009, lon, lat, start + dt.timedelta(seconds=at)) for i, (lon, lat, at) in enumerate(spots)]
    near = lambda a, b: math.sqrt((84300 * (a[1] - b[1])) ** 2 + (111200 * (a[2] - b[2])) ** 2) <= 150 and abs(a[3] - b[3]) <= dt.timedelta(hours=1)
    core = [a for a in points if sum(near(a, b) for b in points) >= 5]
    group = {a[0]: a[0] for a in core}
    for a in core:
        for b in core:
            if near(a, b) and group[a[0]] != group[b[0]]:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {i: low if g == high else g for i, g in group.items()}
    want = {}
    for g in set(group.values()):
        mine = [p for p in core if group[p[0]] == g]
        mean = [pytest.approx(sum(p[i] for p in mine) / len(mine)) for i in (1, 2)]
        want[g] = (len(mine), min(p[3] for p in mine), max(p[3] for p in mine), *mean)
    frame = spark.createDataFrame(points, "trip_id long, lon double, lat double, ts timestamp_ntz")
    found = {r.gathering_id: tuple(r)[1:] for r in gatherings(frame).collect()}
    assert found == want and 3 < len(want) < len(core)
    assert {r.gathering_id: tuple(r)[1:] for r in gatherings(frame, carried=1).collect()} == want
    assert gatherings(frame.limit(0)).count() == 0


def test_confidence_is_that_of_drawing_every_point_anew(spark):
    rng = np.random.default_rng(3)
    # Made-up cells along a line, far enough apart to have boxes of their own, some of them busy.
    sizes = np.r_[rng.integers(20, 60, 40), rng.integers(1, 4, 100)]
    cell = np.repeat(np.arange(len(sizes)), sizes)
    weight = rng.integers(1, 4, len(cell))
    frame = spark.createDataFrame([(int(3 * c), 0, 0, int(w)) for c, w in zip(cell, weight)], "x long, y long, t long, weight long")
    found = {r.x // 3: r for r in rank_confidence(frame, k=10).collect()}
    stays = np.zeros(len(sizes))
    for _ in range(2000):
        drawn = rng.integers(0, len(cell), len(cell))
        sums = np.bincount(cell[drawn], weight[drawn], len(sizes))
        stays[np.lexsort((np.arange(len(sizes)), -sums))[:10]] += 1 / 2000
    real = np.lexsort((np.arange(len(sizes)), -np.bincount(cell, weight)))[:10]
    assert [c for c, r in sorted(found.items(), key=lambda f: f[1]["rank"])] == real.tolist()
    assert all(abs(found[c].stay - stays[c]) < 0.1 for c in found) and min(stays[real]) < 0.8
    assert rank_confidence(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distance_bands_are_those_of_all_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = event_jobs.distance_band_clustering(spark, path).toPandas()
    want = duckdb_over(path).execute(event_jobs.DISTANCE_BAND_CLUSTERING_SQL).fetchdf()
    assert len(got) == 5 and difference(got, want, rtol=0.01) is None


def test_distance_bands_of_few_points(spark):
    frame = lambda rows: spark.createDataFrame(rows, "lon double, lat double")
    bands = lambda rows: [(r.k, r.ratio) for r in distance_bands(frame(rows), DEFAULT_SPEC).orderBy("radius_m").collect()]
    assert bands([]) == bands([(-74.0, 40.7)]) == [(None, None)] * 5
    # Two points at one position are a pair at every radius, two far apart at none.
    area = 88515 * 44480
    assert [k for k, _ in bands([(-74.0, 40.7)] * 2)] == [pytest.approx(area)] * 5
    assert bands([(-74.0, 40.7), (-73.5, 40.7)]) == [(0, 0)] * 5
