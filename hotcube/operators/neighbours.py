"""Neighbourhoods of occupied cells: the 3-D band self-join and sliding sum.

Two physical plans compute the same result:

``tiled`` (default)
    Every cell is copied to the tile (a block of ``tile_size`` cells per axis)
    that holds it and to each tile whose one-cell halo it lies in: about 1.5
    copies per cell at size 14. One hash exchange on the tile key co-locates a
    tile's core and halo. There the cells are sorted by their position, so that a box is
    a few short runs of neighbouring rows, which window frames read: no row is made per
    neighbour, and a task holds one tile at a time. A tile has at most (size + 2)^3 rows
    whatever the data, so no task can be overloaded by a hot cell: the cube has one row
    per cell. At size 14 that is what Spark's windows keep in memory as plain rows.

``scatter``
    Each cell sends its value to its 27 neighbour positions and a keyed sum
    keeps the positions that are themselves occupied. Simple, but the
    exchange carries up to 27 rows per cell.

Empty positions never produce a row; occupancy is row presence, never
``value > 0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hotcube.operators.grid import floor_div

_AXES = ("x", "y", "t")
_TILES = ("_tile_x", "_tile_y", "_tile_t")
#: Cells along each edge of a tile.
TILE_SIZE = 14


def offsets(radius: int = 1, time_radius: int = 1, backward: bool = False):
    """Literal array of (dx, dy, dt) covering the box, the zero offset included.

    With ``backward``, only those that lead to no later position in order of x, y, t.
    """
    box = [
        (dx, dy, dt)
        for dx in range(-radius, radius + 1)
        for dy in range(-radius, radius + 1)
        for dt in range(-time_radius, time_radius + 1)
        if not backward or (dx, dy, dt) <= (0, 0, 0)
    ]
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt")) for dx, dy, dt in box])


def box_weight(radius: int = 1, time_radius: int = 1) -> int:
    return (2 * radius + 1) ** 2 * (2 * time_radius + 1)


def tile_members(
    cube: DataFrame, tile_size: int, by: Sequence[str] = (), radius: int = 1, time_radius: int = 1
) -> DataFrame:
    """Copy each cell to every tile whose core or halo holds it.

    Tiles are numbered by floor division of absolute indices, so negative
    indices need no rebasing. Adds ``_tile_x, _tile_y, _tile_t`` (tile numbers).
    """
    out = cube
    for axis, r in (("x", radius), ("y", radius), ("t", time_radius)):
        c = F.col(axis)
        out = out.withColumn(
            f"_tile_{axis}", F.explode(F.sequence(floor_div(c - F.lit(r), tile_size), floor_div(c + F.lit(r), tile_size)))
        )
    return out


def _scattered(cube: DataFrame, by: Sequence[str], box: Column) -> tuple[DataFrame, list[str]]:
    """Rows (target position, source cell and value, is_self) for every offset of ``box``.

    Returns the rows and the key columns to group them by.
    """
    exploded = cube.select(*by, *_AXES, F.col("value").alias("_v"), F.inline(box))
    targets = exploded.select(
        *by,
        *((F.col(c) + F.col(f"d{c}")).alias(f"t{c}") for c in _AXES),
        *(F.col(c).alias(f"n{c}") for c in _AXES),
        "_v",
        ((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dt") == 0)).alias("_self"),
    )
    return targets, [*by, "tx", "ty", "tt"]


def _tiled(
    cube: DataFrame, by: Sequence[str], radius: int, time_radius: int, tile_size: int, later: bool = False, keep: Sequence[str] = ()
) -> tuple[DataFrame, list[WindowSpec], WindowSpec]:
    """Cells copied to their tiles, the frames that make up a cell's box, and the order of a tile.

    ``_at`` numbers a tile's positions, halo included, by x, y and t, so each frame is the run of
    ``t`` at one step in x and y. Frames hold the right cells for rows of the tile's core alone.
    """
    at, core = F.lit(0).cast("long"), F.lit(True)
    reach = (radius, radius, time_radius)
    for axis, tile, r in zip(_AXES, _TILES, reach):
        inside = F.col(axis) - F.col(tile) * tile_size
        at, core = at * (tile_size + 2 * r) + inside + r, core & inside.between(0, tile_size - 1)
    members = tile_members(cube.select(*by, *_AXES, "value", *keep), tile_size, by, radius, time_radius)
    order = Window.partitionBy(*by, *_TILES).orderBy("_at")
    frames = []
    for dx in range(-radius, radius + 1):
        for dy in range(-radius, radius + 1):
            if later and (dx, dy) < (0, 0):
                continue
            step = (dx * (tile_size + 2 * radius) + dy) * (tile_size + 2 * time_radius)
            first = 0 if later and (dx, dy) == (0, 0) else -time_radius
            frames.append(order.rangeBetween(step + first, step + time_radius))
    return members.withColumns({"_at": at, "_core": core}), frames, order


def _framed(members: DataFrame, order: WindowSpec, found: dict[str, Column]) -> DataFrame:
    """One row per cell, from its tile's core, with the windows ``found`` and its highest ``value``."""
    repeated = F.lag("_at").over(order).eqNullSafe(F.col("_at"))
    value = F.max("value").over(order.rangeBetween(0, 0))
    framed = members.withColumns({**found, "_repeated": repeated, "_value": value})
    return framed.filter(F.col("_core") & ~F.col("_repeated")).withColumn("value", F.col("_value"))


def _is_tiled(method: str) -> bool:
    if method not in ("tiled", "scatter"):
        raise ValueError(f"method must be 'tiled' or 'scatter', not {method!r}")
    return method == "tiled"


def neighbourhood_sum(
    cube: DataFrame,
    by: Sequence[str] = (),
    radius: int = 1,
    time_radius: int = 1,
    method: str = "tiled",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Sum of value over each occupied cell's box of occupied cells.

    Returns ``by, x, y, t, value, local_sum, neighbours`` with one row per
    input cell; ``neighbours`` counts the occupied cells of the box (1..27 for
    the default radius), the cell itself included. Input keys must be unique.
    """
    if _is_tiled(method):
        members, frames, order = _tiled(cube, by, radius, time_radius, tile_size)
        found = {f"_sum_{i}": F.sum("value").over(f) for i, f in enumerate(frames)}
        found |= {f"_count_{i}": F.count(F.lit(1)).over(f) for i, f in enumerate(frames)}
        sums, counts = ([F.col(f"_{name}_{i}") for i in range(len(frames))] for name in ("sum", "count"))
        # Like any sum, that of a box without values is NULL.
        local_sum = F.when(reduce(Column.__or__, [s.isNotNull() for s in sums]), reduce(add, [F.coalesce(s, F.lit(0)) for s in sums]))
        return _framed(members, order, found).select(
            *by, *_AXES, "value", local_sum.alias("local_sum"), reduce(add, counts).cast("int").alias("neighbours")
        )
    targets, keys = _scattered(cube, by, offsets(radius, time_radius))
    summed = targets.groupBy(*keys).agg(
        F.sum("_v").alias("local_sum"),
        F.count(F.lit(1)).cast("int").alias("neighbours"),
        F.max(F.when(F.col("_self"), F.col("_v"))).alias("value"),
        F.max("_self").alias("_occupied"),
    )
    return summed.filter(F.col("_occupied")).select(
        *by,
        F.col("tx").alias("x"),
        F.col("ty").alias("y"),
        F.col("tt").alias("t"),
        "value",
        "local_sum",
        "neighbours",
    )


def neighbourhood_peaks(
    cells: DataFrame, radius: int, time_radius: int, method: str = "tiled", tile_size: int = TILE_SIZE
) -> DataFrame:
    """The rows of ``cells(x, y, t, value)`` with the highest ``value`` in their box.

    ``value`` may be a struct; equal ones are all peaks. A cell counts against its neighbours whether
    it is a peak or not. Input keys must be unique.
    """
    if _is_tiled(method):
        members, frames, order = _tiled(cells, (), radius, time_radius, tile_size)
        found = {f"_max_{i}": F.max("value").over(f) for i, f in enumerate(frames)}
        best = _framed(members, order, found).withColumn("highest", F.array_max(F.array(*found)))
    else:
        targets, keys = _scattered(cells, (), offsets(radius, time_radius))
        best = targets.groupBy(*keys).agg(F.max("_v").alias("highest"), F.max(F.when(F.col("_self"), F.col("_v"))).alias("value"))
        best = best.withColumnsRenamed({"tx": "x", "ty": "y", "tt": "t"})
    return best.filter(F.col("value") == F.col("highest")).select(*_AXES, "value")


def neighbour_lists(
    cube: DataFrame,
    by: Sequence[str] = (),
    radius: int = 1,
    time_radius: int = 1,
    tile_size: int = TILE_SIZE,
    later: bool = False,
    seen: str | None = None,
) -> DataFrame:
    """Every cell with the occupied neighbours within its box, itself included.

    Returns ``by, x, y, t, value, neighbours``, a list of ``nx, ny, nt, n_value``. ``value`` may be a
    struct. ``seen`` names another column that neighbours get as ``n_value`` instead; only the list has it, so
    that no cell carries it twice. ``later`` is that of ``neighbour_values``.
    """
    members, frames, order = _tiled(cube, by, radius, time_radius, tile_size, later, [seen] if seen else [])
    entry = F.struct(*(F.col(c).alias(f"n{c}") for c in _AXES), F.col(seen or "value").alias("n_value"))
    found = {f"_list_{i}": F.collect_list(entry).over(f) for i, f in enumerate(frames)}
    return _framed(members, order, found).select(*by, *_AXES, "value", F.concat(*found).alias("neighbours"))


def neighbour_values(
    cube: DataFrame,
    by: Sequence[str] = (),
    radius: int = 1,
    time_radius: int = 1,
    method: str = "tiled",
    tile_size: int = TILE_SIZE,
    later: bool = False,
) -> DataFrame:
    """Every ordered pair (cell, occupied neighbour within the box), itself included.

    With ``later``, only neighbours that do not come before the cell in order of x, y, t,
    so that each two neighbours are paired once.

    Returns ``by, x, y, t, nx, ny, nt, n_value``. Each cell gathers at most one entry
    per offset (27 by default), so its list is bounded by the box size, never by the data.
    """
    if _is_tiled(method):
        lists = neighbour_lists(cube, by, radius, time_radius, tile_size, later)
        return lists.select(*by, *_AXES, F.inline("neighbours"))
    targets, keys = _scattered(cube, by, offsets(radius, time_radius, backward=later))
    grouped = targets.groupBy(*keys).agg(
        F.collect_list(F.struct("nx", "ny", "nt", F.col("_v").alias("n_value"))).alias("_nbrs"),
        F.max("_self").alias("_occupied"),
    )
    return grouped.filter(F.col("_occupied")).select(
        *by,
        F.col("tx").alias("x"),
        F.col("ty").alias("y"),
        F.col("tt").alias("t"),
        F.inline("_nbrs"),
    )


def changed_sums(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Cells and box sums (of 27 positions) after their values changed.

    ``old`` holds ``x, y, t, value, local_sum`` and ``delta`` what is added to each changed
    or new cell, ``x, y, t, dv``, both with unique cells. Only the boxes around those cells are
    summed, so the work besides reading ``old`` follows the size of the change. Returns the
    columns of ``old`` and ``old_value`` (0 for a new cell).
    """
    cell = ["x", "y", "t"]
    moved = [(F.col(c) + F.col(f"d{c}")).alias(c) for c in cell]
    sums = delta.select(*cell, "dv", F.inline(offsets())).select(*moved, "dv").groupBy(*cell).agg(F.sum("dv").alias("dl"))
    merged = old.select(*cell, "value", "local_sum").join(delta, cell, "full_outer")
    # A new cell's old box sum: old values of the cells around it.
    around = (
        merged.filter(F.col("value").isNull())
        .select(*cell, F.inline(offsets()))
        .select(*(F.col(c).alias(f"c{c}") for c in cell), *moved)
        .join(old.select(*cell, F.col("value").alias("ov")), cell)
        .groupBy(*(F.col(f"c{c}").alias(c) for c in cell))
        .agg(F.sum("ov").alias("old_box"))
    )
    zero = F.lit(0)
    return merged.join(sums, cell, "left").join(around, cell, "left").select(
        *cell,
        (F.coalesce("value", zero) + F.coalesce("dv", zero)).cast("long").alias("value"),
        (F.coalesce("local_sum", "old_box", zero) + F.coalesce("dl", zero)).cast("long").alias("local_sum"),
        F.coalesce("value", zero).cast("long").alias("old_value"),
    )
