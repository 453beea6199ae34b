"""Overlapping tiles: self-contained blocks of a cube with a one-cell halo.

A tile of size ``s`` is named by its lowest core corner, a multiple of ``s``
on each axis of indices counted from the cube's own minimum. Its core holds
cells with ``k*s <= r < (k+1)*s`` per axis and its halo the cells one step
outside, so any neighbourhood computation on the core needs nothing from
outside the tile. Per axis a cell belongs to the tiles whose start is the
multiple of ``s`` at or below ``r - 1``, ``r`` or ``r + 1`` (none below 0):
1, 2, 4 or 8 tiles in all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.operators.grid import floor_div

AXES = ("x", "y", "t")


def relative_indices(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rx, ry, rt``: indices counted from each cube's minimum per axis.

    The minima are one small row per cube, joined back on the cube key.
    """
    if not by:
        mins = cube.agg(*[F.min(a).alias(f"_min_{a}") for a in AXES])
        joined = cube.crossJoin(F.broadcast(mins))
    else:
        mins = cube.groupBy(*by).agg(*[F.min(a).alias(f"_min_{a}") for a in AXES])
        joined = cube.join(mins, list(by))
    return joined.withColumns({f"r{a}": F.col(a) - F.col(f"_min_{a}") for a in AXES}).drop(
        *[f"_min_{a}" for a in AXES]
    )


def assign_tiles(cube: DataFrame, size: int = 25, by: Sequence[str] = ()) -> DataFrame:
    """One row per (cell, tile holding it in core or halo), with ``is_core``.

    Input needs ``rx, ry, rt`` (see ``relative_indices``), which must not be
    negative. Adds ``tile_x, tile_y, tile_t`` (relative, multiples of size).
    """
    out = cube
    for a in AXES:
        r = F.col(f"r{a}")
        negative = F.raise_error(F.lit(f"r{a} must not be negative")).cast("long")
        r = F.when(r < 0, negative).otherwise(r)
        first = F.greatest(floor_div(r - F.lit(1), size), F.lit(0).cast("long"))
        last = floor_div(r + F.lit(1), size)
        out = out.withColumn(f"tile_{a}", F.explode(F.sequence(first, last))).withColumn(
            f"tile_{a}", F.col(f"tile_{a}") * F.lit(size)
        )
    core = F.lit(True)
    for a in AXES:
        core = core & (F.col(f"r{a}") >= F.col(f"tile_{a}")) & (F.col(f"r{a}") < F.col(f"tile_{a}") + F.lit(size))
    return out.withColumn("is_core", core)


def core_cells(tiled: DataFrame, size: int = 25) -> DataFrame:
    """Keep each cell once: the copy lying in its tile's core."""
    keep = F.lit(True)
    for a in AXES:
        keep = keep & (F.col(f"r{a}") >= F.col(f"tile_{a}")) & (F.col(f"r{a}") < F.col(f"tile_{a}") + F.lit(size))
    return tiled.filter(keep)


def group_tiles(tiled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per tile: its member cells (at most (size + 2)^3) and counts."""
    member = F.struct("x", "y", "t", "value", "is_core")
    return tiled.groupBy(*by, "tile_x", "tile_y", "tile_t").agg(
        F.count(F.when(F.col("is_core"), F.lit(1))).alias("core_cells"),
        F.count(F.when(~F.col("is_core"), F.lit(1))).alias("halo_cells"),
        F.coalesce(F.sum(F.when(F.col("is_core"), F.col("value"))), F.lit(0)).cast("long").alias("core_value"),
        F.sort_array(F.collect_list(member)).alias("cells"),
    )


def tile_load(tiled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Members, core cells and core weight per tile, to size a cluster run."""
    return tiled.groupBy(*by, "tile_x", "tile_y", "tile_t").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("is_core"), F.lit(1))).alias("core_cells"),
        F.coalesce(F.sum(F.when(F.col("is_core"), F.col("value"))), F.lit(0)).cast("long").alias("core_value"),
    )
