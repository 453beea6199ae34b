"""Zones of similar point numbers: an area split into quarters until no part holds too many points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.operators.grid import GridSpec, int_div
from hotcube.session import discard, stored

#: Levels counted in one pass over the points that are still to be split.
AT_ONCE = 7


def adaptive_zones(points: DataFrame, area: GridSpec, most: int = 1000, deepest: int = 20) -> DataFrame:
    """``(level, col, row, points)`` of the zones that cover ``area``, empty ones included.

    Level 0 halves the area into a west and an east zone. A zone with more than ``most`` of the
    ``points(lon, lat)`` is split into four of the next level, down to level ``deepest``. Column and row
    count from the south-west corner; a point on the east or north edge belongs to the last zone there.

    Points are first summed per zone of the deepest level, so repeated positions are one row. Each pass then
    counts several levels at once and hands on only points of zones that must be split further.
    """
    spark = points.sparkSession
    last = 1 << deepest
    # Edges are decimal fractions: rounding rids their differences of noise in the last bits.
    width, height = round(area.max_lon - area.min_lon, 12), round(area.max_lat - area.min_lat, 12)
    u = (F.col("lon") - F.lit(area.min_lon)) / F.lit(width / 2)
    v = (F.col("lat") - F.lit(area.min_lat)) / F.lit(height)
    cell = (
        F.least(F.floor(u * last), F.lit(2 * last - 1)).cast("long").alias("c"),
        F.least(F.floor(v * last), F.lit(last - 1)).cast("long").alias("r"),
    )
    open_cells = stored(points.select(*cell).groupBy("c", "r").agg(F.count(F.lit(1)).alias("points")))
    counted = []
    for top in range(0, deepest + 1, AT_ONCE):
        bottom = min(top + AT_ONCE - 1, deepest)
        levels = F.explode(F.sequence(F.lit(top), F.lit(bottom))).alias("level")
        width = F.expr(f"shiftleft(1L, {deepest} - level)")
        zones = open_cells.select("c", "r", "points", levels)
        zones = zones.select("level", int_div(F.col("c"), width).alias("col"), int_div(F.col("r"), width).alias("row"), "points")
        counted.append(stored(zones.groupBy("level", "col", "row").agg(F.sum("points").alias("points"))))
        if bottom == deepest:
            break
        full = counted[-1].filter((F.col("level") == bottom) & (F.col("points") > most))
        if full.isEmpty():
            break
        width = F.lit(1 << (deepest - bottom)).cast("long")
        before = open_cells
        open_cells = stored(
            open_cells.withColumns({"col": int_div(F.col("c"), width), "row": int_div(F.col("r"), width)})
            .join(full.select("col", "row"), ["col", "row"], "left_semi")
            .select("c", "r", "points")
        )
        discard(before)
    discard(open_cells)
    zones = reduce(DataFrame.unionByName, counted)
    split = zones.filter((F.col("points") > most) & (F.col("level") < deepest))
    quarters = F.array(*(F.struct((2 * F.col("col") + a).alias("col"), (2 * F.col("row") + b).alias("row")) for a in (0, 1) for b in (0, 1)))
    parts = split.select((F.col("level") + 1).alias("level"), F.inline(quarters))
    halves = spark.createDataFrame([(0, 0, 0), (0, 1, 0)], "level int, col long, row long")
    sized = halves.unionByName(parts).join(zones, ["level", "col", "row"], "left")
    points = F.coalesce("points", F.lit(0)).cast("long")
    return sized.select("level", "col", "row", points.alias("points")).filter((F.col("points") <= most) | (F.col("level") == deepest))

