"""Moran's I of sparse cubes: how strongly equal values keep together, over all cells of the grid.

Empty cells count as zeros but are never built. With neighbours at most one step apart on every
axis, ``d`` neighbours for a cell, and ``S`` the sum of products over ordered neighbour pairs::

    sum((v_i - m) * (v_j - m)) = S - 2 * m * sum(d_i * v_i) + m^2 * pairs

so only occupied cells are read: ``S`` comes from their box sums, and ``d`` and ``pairs`` from
the size of the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.operators.neighbours import neighbourhood_sum

AXES = ("x", "y", "t")


def grid_pairs(sizes: list[Column]) -> Column:
    """Ordered pairs of different cells at most one step apart on every axis of a grid."""
    near, all_cells = F.lit(1).cast("long"), F.lit(1).cast("long")
    for n in sizes:
        near, all_cells = near * (3 * n - 2), all_cells * n
    return near - all_cells


def morans_i(cubes: DataFrame, grids: DataFrame, by: str) -> DataFrame:
    """``(by, n_cells, pairs, morans_i)`` for each row of ``grids``.

    ``cubes(by, x, y, t, value)`` holds the occupied cells; ``grids`` holds ``by`` and the first
    and last index of each axis (``x0, x1, y0, y1, t0, t1``). ``morans_i`` is NULL where all cells
    are equal, as in a grid without any occupied one. ``cubes`` is read twice: store it if it is costly to build.
    """
    sizes = [F.col(f"{a}1") - F.col(f"{a}0") + 1 for a in AXES]
    n = sizes[0] * sizes[1] * sizes[2]
    inside = [F.when(F.col(a) > F.col(f"{a}0"), 1).otherwise(0) + F.when(F.col(a) < F.col(f"{a}1"), 1).otherwise(0) + 1 for a in AXES]
    degree = inside[0] * inside[1] * inside[2] - 1
    v, others = F.col("value").cast("double"), (F.col("local_sum") - F.col("value")).cast("double")
    sums = (
        neighbourhood_sum(cubes, by=(by,))
        # A row per grid.
        .join(F.broadcast(grids), by)
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("occupied"),
            F.sum(v).alias("s1"),
            F.sum(v * v).alias("s2"),
            F.sum(v * others).alias("products"),
            F.sum(degree * v).alias("weighted"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    cells, pairs, mean = F.col("n_cells").cast("double"), F.col("pairs").cast("double"), F.col("s1") / F.col("n_cells")
    equal = (F.col("low") == F.col("high")) & ((F.col("occupied") == F.col("n_cells")) | (F.col("low") == 0))
    near = F.col("products") - 2 * mean * F.col("weighted") + mean * mean * pairs
    found = grids.select(by, n.cast("long").alias("n_cells"), grid_pairs(sizes).alias("pairs")).join(sums, by, "left")
    value = F.when(~equal & (F.col("pairs") > 0), cells / pairs * near / (F.col("s2") - cells * mean * mean))
    return found.select(by, "n_cells", "pairs", value.alias("morans_i"))
