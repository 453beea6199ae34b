"""Gatherings of points that are crowded in place and time, free of a grid's borders.

Two points are near each other within a distance and a time span. A core point has at least
``least`` points near it, itself included, and core points near each other belong together,
chains included. A grid only saves comparisons: its cells are so small that all points of
one are near each other, so a cell with ``least`` points needs none, and whole cells
are linked instead of points.

Each cell carries its first points along when it is copied to its tiles, where it meets its neighbours,
so no point is copied once per neighbouring cell. The further points of a crowded cell are joined only
where the first ones leave a question open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.operators.components import connected_components
from hotcube.operators.grid import wall_micros
from hotcube.operators.neighbours import neighbour_lists
from hotcube.session import discard, stored

#: Metres per degree of longitude and latitude in the default study area.
SCALE = (84300.0, 111200.0)
_CELL = ["x", "y", "t"]
_AXES = ("lon", "lat", "at")
#: Points that a cell carries along, if ``least`` is not higher.
CARRIED = 32
#: How far near points' cells lie apart, and tiles so small that windows keep one with its halo in memory as plain rows.
REACH = {"radius": 2, "time_radius": 1, "tile_size": 12}


def _gap(a: Column, b: Column) -> Column:
    return F.abs(a - b)


def gatherings(
    points: DataFrame,
    metres: float = 150,
    minutes: float = 60,
    least: int = 5,
    scale: Sequence[float] = SCALE,
    carried: int = CARRIED,
) -> DataFrame:
    """``(gathering_id, trips, start_ts, end_ts, lon, lat)`` of every gathering among ``points(trip_id, lon, lat, ts)``.

    A gathering consists of its core points: their number, first and last time and mean
    position; its id is their lowest ``trip_id``, which must be unique. Other points belong to none.
    Points at the same place and time count each.

    ``carried`` changes the work, not the result: how many points of a cell meet those of its neighbours at once.
    """
    span = int(minutes * 60_000_000)
    side = metres / 1.5  # the diagonal stays below the distance
    carried = max(carried, least)  # all points of a thin cell
    spots = points.select("trip_id", "lon", "lat", "ts", wall_micros(F.col("ts")).alias("at"))
    cell = (
        F.floor(F.col("lon") * scale[0] / side).cast("long").alias("x"),
        F.floor(F.col("lat") * scale[1] / side).cast("long").alias("y"),
        F.floor(F.col("at") / span).cast("long").alias("t"),
    )
    # Points at one place and time are one row from here on, numbered within their cell.
    spots = spots.groupBy("lon", "lat", "ts", "at").agg(F.min("trip_id").alias("id"), F.count(F.lit(1)).alias("points"))
    in_cell = Window.partitionBy(*_CELL)
    spots = spots.select(*cell, "*").withColumns(
        {"nr": F.row_number().over(in_cell.orderBy("id")), "in_cell": F.sum("points").over(in_cell)}
    )
    spots = stored(spots)

    def near(a: Column, b: Column) -> Column:
        x, y = (F.lit(k) * (a[c] - b[c]) for c, k in zip(("lon", "lat"), scale))
        return (_gap(a["at"], b["at"]) <= span) & (F.sqrt(x * x + y * y) <= metres)

    def at_neighbour(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(f"n{c}") for c in _CELL), F.struct(*columns).alias("b"))

    # Core points: all of a full cell, and those of a thin one with enough points around them.
    point = ["id", "lon", "lat", "ts", "at", "points", "nr"]
    first = lambda *columns: F.collect_list(F.when(F.col("nr") <= carried, F.struct(*columns)))
    seen = F.struct(F.max("nr").alias("last"), first("lon", "lat", "at", "points").alias("first"))
    value = F.struct(F.max("in_cell").alias("in_cell"), first("id", "ts").alias("own"))
    cells = spots.groupBy(*_CELL).agg(value.alias("value"), seen.alias("seen"))
    thin = neighbour_lists(cells, **REACH, seen="seen").filter(F.col("value.in_cell") < least)
    itself = lambda n: (n["nx"] == F.col("x")) & (n["ny"] == F.col("y")) & (n["nt"] == F.col("t"))

    def around(p: Column) -> Column:
        """Carried points near ``p``; the count stops once it reaches ``least``."""
        count = lambda n, q: F.when((n < least) & near(p, q), n + q["points"]).otherwise(n)
        return F.aggregate("neighbours", F.lit(0).cast("long"), lambda n, other: F.aggregate(other["n_value"]["first"], n, count))

    crowded = F.transform(F.filter("neighbours", lambda n: n["n_value"]["last"] > carried), lambda n: F.struct(n["nx"], n["ny"], n["nt"]))

    def counted(p: Column, i: Column) -> Column:
        own = F.col("value.own")[i]
        fields = {"id": own["id"], "ts": own["ts"], "nr": i + 1} | {c: p[c] for c in ("lon", "lat", "at", "points")}
        return F.struct(F.struct(*(fields[c].alias(c) for c in point)).alias("a"), around(p).alias("near"))

    thin = thin.select(*_CELL, F.transform(F.filter("neighbours", itself)[0]["n_value"]["first"], counted).alias("found"), crowded.alias("crowded"))
    thin = thin.select(*_CELL, "crowded", F.inline("found")).filter((F.col("near") >= least) | (F.size("crowded") > 0))
    thin = stored(thin)
    further = at_neighbour(spots.filter(F.col("nr") > carried), "lon", "lat", "at", "points")
    unsure = thin.filter(F.col("near") < least).select(*_CELL, "a", "near", F.inline("crowded"))
    some = (
        unsure.join(further, ["nx", "ny", "nt"])
        .filter(near(F.col("a"), F.col("b")))
        .groupBy(*_CELL, "a", "near")
        .agg(F.sum("b.points").alias("further"))
        .filter(F.col("near") + F.col("further") >= least)
    )
    core = spots.filter(F.col("in_cell") >= least).select(*_CELL, *point)
    for rows in (thin.filter(F.col("near") >= least), some):
        core = core.unionByName(rows.select(*_CELL, "a.*"))
    core = stored(core)

    # Cells are linked if any two of their core points are near.
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in _AXES for f in (F.min, F.max)]
    sums = [F.sum(F.col(c) * F.col("points")).alias(f"sum_{c}") for c in ("lon", "lat")]
    nodes = stored(
        core.groupBy(*_CELL).agg(
            F.min("id").alias("node"), F.sum("points").alias("points"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
            *sums, *ends, F.max("nr").alias("last"), first(*_AXES).alias("first"),
        )
    )
    value = F.struct("node", "last", "first", *(f"{f}_{c}" for c in _AXES for f in ("min", "max")))
    met = neighbour_lists(nodes.select(*_CELL, value.alias("value")), **REACH, later=True)
    met = met.select(*_CELL, F.col("value").alias("a"), F.inline("neighbours")).withColumnRenamed("n_value", "b").filter("a.node <> b.node")
    widest = {c: F.greatest(_gap(F.col(f"a.max_{c}"), F.col(f"b.min_{c}")), _gap(F.col(f"b.max_{c}"), F.col(f"a.min_{c}"))) for c in _AXES}
    closest = {c: F.greatest(F.col(f"a.min_{c}") - F.col(f"b.max_{c}"), F.col(f"b.min_{c}") - F.col(f"a.max_{c}"), F.lit(0)) for c in _AXES}
    within = lambda d, slack: (F.hypot(d["lon"] * scale[0], d["lat"] * scale[1]) <= metres + slack) & (d["at"] <= span)
    # A millimetre either way leaves doubtful pairs to the comparison of points.
    touch = F.exists("a.first", lambda p: F.exists("b.first", lambda q: near(p, q)))
    sure = within(widest, -1e-3) | (within(closest, 1e-3) & touch)
    doubtful = within(closest, 1e-3) & (F.greatest("a.last", "b.last") > carried)
    met = met.select(*_CELL, "nx", "ny", "nt", F.col("a.node").alias("a_node"), F.col("b.node").alias("b_node"), F.when(sure, True).when(doubtful, False).alias("sure"))
    met = stored(met.filter(F.col("sure").isNotNull()))
    one = met.filter(~F.col("sure")).join(core.select(*_CELL, F.struct(*_AXES).alias("a")), _CELL)
    compared = one.join(at_neighbour(core, *_AXES), ["nx", "ny", "nt"]).filter(near(F.col("a"), F.col("b")))
    links = met.filter("sure").select("a_node", "b_node").unionByName(compared.select("a_node", "b_node").distinct())
    component = connected_components(links, "a_node", "b_node").withColumnRenamed("id", "node")
    discard(spots, thin, core, met)
    return (
        nodes.join(component, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("gathering_id"))
        .agg(
            F.sum("points").alias("trips"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            (F.sum("sum_lon") / F.sum("points")).alias("lon"),
            (F.sum("sum_lat") / F.sum("points")).alias("lat"),
        )
    )
