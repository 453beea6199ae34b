"""End-to-end hot-spot detection: points to a ranked, scored top-k.

``detect_hotspots`` is two Catalyst plans with the cube between them: filter and bin the points,
sum them per cell, score every occupied cell with Gi*, keep the top k and
only then compute p-values. The cube is stored once built, because both the
moments and the box sums need it; so the input is read and parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.operators.cube import build_cube
from hotcube.operators.grid import DEFAULT_SPEC, GridSpec, bin_points, keep_in_grid
from hotcube.operators.ranking import top_cells
from hotcube.operators.stats import add_p_values, gi_star
from hotcube.session import stored

RANKED_COLUMNS = ("rank", "x", "y", "t", "value", "local_sum", "z_score", "p_value")


def cube_of_points(points: DataFrame, spec: GridSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Sparse cube ``by, x, y, t, value`` of points ``day, lon, lat, weight`` (and ``ts`` for hours)."""
    usable = points.dropna(subset=["day", "lon", "lat", "weight"])
    inside = keep_in_grid(usable, spec)
    cells = bin_points(inside, spec, ts="ts" if spec.time_unit == "hour" else None)
    return build_cube(cells, by=by, count_as=None)


def score_points(points: DataFrame, spec: GridSpec = DEFAULT_SPEC, method: str = "tiled") -> DataFrame:
    """Gi* z-score of every occupied cell of the points' cube under ``spec``."""
    spec.validate()
    return gi_star(stored(cube_of_points(points, spec)), spec.population, legacy=spec.legacy, method=method)


def score_cube_table(cube: DataFrame, spec: GridSpec = DEFAULT_SPEC, method: str = "tiled") -> DataFrame:
    """Gi* z-scores of a stored cube ``x, y, t, value`` on the grid of ``spec``."""
    spec.validate()
    return gi_star(cube.select("x", "y", "t", "value"), spec.population, legacy=spec.legacy, method=method)


def rank_scores(scores: DataFrame, k: int = 50, descending: bool = True) -> DataFrame:
    """Top (or bottom) k scored cells with rank and p-value, in rank order."""
    ranked = add_p_values(top_cells(scores, k, descending=descending))
    return ranked.select(*RANKED_COLUMNS).orderBy("rank")


def detect_hotspots(
    points: DataFrame, spec: GridSpec = DEFAULT_SPEC, k: int = 50, method: str = "tiled"
) -> DataFrame:
    """The k most significant hot-spot cells of a points table.

    ``points`` has ``day DATE, lon DOUBLE, lat DOUBLE, weight`` (and ``ts`` for
    hourly layers); rows with a NULL field are ignored. Raises ValueError for
    a cell size <= 0, a step < 1 or a grid of 27 cells or fewer. An input
    with no usable point gives an empty result with the full schema.
    """
    return rank_scores(score_points(points, spec, method), k)


def coldspots(points: DataFrame, spec: GridSpec = DEFAULT_SPEC, k: int = 50, method: str = "tiled") -> DataFrame:
    """The k occupied cells with the lowest z-scores."""
    return rank_scores(score_points(points, spec, method), k, descending=False)
