"""Connected clusters of cells that touch within one step on every axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotcube.operators.components import connected_components
from hotcube.operators.neighbours import neighbour_values
from hotcube.session import stored

AXES = ("x", "y", "t")


def cluster_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label every cell with the lowest (x, y, t) of its connected cluster.

    ``cells`` holds unique ``by, x, y, t``; two cells are linked when x, y
    and t each differ by at most 1. Returns ``by, x, y, t, cluster_x,
    cluster_y, cluster_t``; a lone cell is its own cluster.

    A cell's node is one BIGINT, its position in the box around all cells, in
    order of x, y, t. The smallest node of a component is then its lowest cell.
    """
    by = list(by)
    cells = stored(cells.select(*by, *AXES))
    # A row per group, such as a run setting, numbered to tell their nodes apart.
    groups = cells.select(*by).distinct()
    number = F.row_number().over(Window.orderBy(*by)) - 1 if by else F.lit(0)
    groups = groups.withColumn("_group", number.cast("long"))
    box = cells.agg(*(f(a).alias(f"{f.__name__}_{a}") for a in AXES for f in (F.min, F.max))).first()
    low = {a: box[f"min_{a}"] or 0 for a in AXES}
    size = {a: (box[f"max_{a}"] or 0) - low[a] + 1 for a in AXES}
    if size["x"] * size["y"] * size["t"] >= 2**62:
        raise ValueError("the cells span more positions than a BIGINT can number")

    def node(x: str, y: str, t: str) -> Column:
        place = F.col("_group")
        for a, c in zip(AXES, (x, y, t)):
            place = place * F.lit(size[a]) + F.col(c) - F.lit(low[a])
        return place

    def grouped(df: DataFrame) -> DataFrame:
        return df.join(groups, by) if by else df.withColumn("_group", F.lit(0).cast("long"))

    pairs = grouped(neighbour_values(cells.withColumn("value", F.lit(0).cast("long")), by, later=True))
    links = pairs.select(node("x", "y", "t").alias("a"), node("nx", "ny", "nt").alias("b")).where("a < b")
    nodes = grouped(cells).withColumn("id", node("x", "y", "t"))
    labelled = nodes.join(connected_components(links), "id", "left")
    root = F.coalesce("component", "id")
    return labelled.select(
        *by,
        *AXES,
        _digit(root, size["y"] * size["t"], size["x"], low["x"]).alias("cluster_x"),
        _digit(root, size["t"], size["y"], low["y"]).alias("cluster_y"),
        _digit(root, 1, size["t"], low["t"]).alias("cluster_t"),
    )


def _digit(place: Column, unit: int, size: int, low: int) -> Column:
    """The index that a node's number holds for one axis."""
    whole = F.call_function("mod", place, F.lit(unit * size).cast("long"))
    return ((whole - F.call_function("mod", whole, F.lit(unit).cast("long"))) / F.lit(unit)).cast("long") + F.lit(low)


def cluster_summary(labelled: DataFrame, scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Size, weight, peak z and extent of every cluster."""
    joined = labelled.join(scores.select(*by, "x", "y", "t", "value", "z_score"), [*by, "x", "y", "t"])
    return joined.groupBy(*by, "cluster_x", "cluster_y", "cluster_t").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("value").cast("long").alias("value"),
        F.max("z_score").alias("max_z"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
        F.min("t").alias("t_min"),
        F.max("t").alias("t_max"),
    )
