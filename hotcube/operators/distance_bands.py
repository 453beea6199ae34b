"""Ripley's K: at which distances points keep together, to choose a cell size from the data.

``K(r)`` is the area in which an even spread would hold as many points as there are, on
average, within ``r`` of a point. Pairs are weighted by how likely the study area holds a
pair so far apart, which corrects for neighbours beyond its edges.

Points are not compared one by one. For each radius they are summed in squares of a 32nd of
it, each placed at the mean position of its points, so a crowded place costs as much as a
quiet one and the number of pairs is bounded by the area, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.operators.density import SCALE
from hotcube.operators.grid import GridSpec
from hotcube.session import stored

#: Distances in metres.
RADII = (100, 200, 400, 800, 1600)
#: Squares along a radius.
PARTS = 32
# Each pair of blocks once: a block with itself and with four of its eight neighbours.
_FORWARD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def distance_bands(
    points: DataFrame, area: GridSpec, radii: Sequence[int] = RADII, parts: int = PARTS, scale: Sequence[float] = SCALE
) -> DataFrame:
    """``(radius_m, k, ratio)`` of ``points(lon, lat)`` inside ``area``, one row per radius.

    ``ratio`` is ``k`` over the area of the circle: 1 without clustering. Points at one position are
    pairs too. Fewer than two points give NULLs. Both values are within 1 % of those of all pairs.
    """
    width, height = (area.max_lon - area.min_lon) * scale[0], (area.max_lat - area.min_lat) * scale[1]

    def squares(rows: DataFrame, side, *by: str) -> DataFrame:
        """Number and mean position of the points in each square."""
        place = [F.floor(F.col(c) / side).alias(f"s{c}") for c in "xy"]
        means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in "xy"]
        return rows.groupBy(*by, *place).agg(F.sum("n").alias("n"), *means)

    metres = ((F.col(c) - F.lit(low)) * F.lit(s) for c, low, s in (("lon", area.min_lon, scale[0]), ("lat", area.min_lat, scale[1])))
    spots = points.select(*(m.alias(c) for m, c in zip(metres, "xy")), F.lit(1).cast("long").alias("n"))
    spots = squares(spots, F.lit(min(radii) / parts)).select("x", "y", "n")
    radius = F.explode(F.array(*(F.lit(int(r)) for r in radii))).alias("radius_m")
    spots = stored(squares(spots.select(radius, "*"), F.col("radius_m") / parts, "radius_m"))

    # Blocks as wide as the radius hold at most ``parts`` squared squares, so no block is hot.
    block = [F.floor(F.col(c) / F.col("radius_m")) for c in "xy"]
    square = F.struct("sx", "sy", "x", "y", "n")
    ahead = F.inline(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _FORWARD)))
    one = spots.select("radius_m", block[0].alias("bx"), block[1].alias("by"), square.alias("a"))
    other = spots.select("radius_m", *(b.alias(f"b{c}") for b, c in zip(block, "xy")), square.alias("b"), ahead)
    other = other.select("radius_m", (F.col("bx") - F.col("i")).alias("bx"), (F.col("by") - F.col("j")).alias("by"), "b", ((F.col("i") == 0) & (F.col("j") == 0)).alias("own"))
    dx, dy = (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in "xy")
    order = F.struct("a.sx", "a.sy") <= F.struct("b.sx", "b.sy")
    same = F.col("own") & (F.col("a.sx") == F.col("b.sx")) & (F.col("a.sy") == F.col("b.sy"))
    n, m = F.col("a.n").cast("double"), F.col("b.n").cast("double")
    sums = (
        one.join(other, ["radius_m", "bx", "by"])
        .where((~F.col("own") | order) & (dx * dx + dy * dy <= F.col("radius_m") * F.col("radius_m")))
        .groupBy("radius_m")
        .agg(
            F.sum(F.when(same, n)).alias("points"),
            F.sum(F.when(same, n * (n - 1)).otherwise(2 * n * m) / ((width - dx) * (height - dy))).alias("pairs"),
        )
    )
    k = F.when(F.col("points") > 1, F.lit((width * height) ** 2) * F.col("pairs") / (F.col("points") * (F.col("points") - 1)))
    bands = points.sparkSession.createDataFrame([(int(r),) for r in radii], "radius_m int").join(sums, "radius_m", "left")
    # Each radius has squares of its own; what is within one radius is also within the next. One row per radius.
    k = F.max(k).over(Window.orderBy("radius_m").rowsBetween(Window.unboundedPreceding, 0))
    return bands.select("radius_m", k.alias("k")).withColumn("ratio", F.col("k") / (math.pi * F.col("radius_m") * F.col("radius_m")))
