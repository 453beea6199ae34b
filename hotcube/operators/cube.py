"""The sparse space-time cube: one row per occupied cell.

``build_cube`` is a keyed sum: Spark plans it as a partial hash aggregate
before the shuffle and a final one after it, so a cell that receives a third
of all points still leaves each map task as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ("x", "y", "t")


def build_cube(
    points: DataFrame,
    by: Sequence[str] = (),
    weight: str | Column = "weight",
    count_as: str | None = "points",
) -> DataFrame:
    """Sum point weights per cell (exact 64-bit); a cell summing to 0 stays."""
    w = F.col(weight) if isinstance(weight, str) else weight
    aggs = [F.sum(w.cast("long")).alias("value")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return points.groupBy(*by, *CELL).agg(*aggs)


def layer_totals(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per time layer: distinct occupied squares, point count and weight sum.

    Aggregates cells first (partial-aggregated), then layers, so the distinct
    count never holds a whole layer's points in one task.
    """
    cells = points.groupBy(*by, *CELL).agg(
        F.count(F.lit(1)).alias("points"), F.sum(F.col("weight").cast("long")).alias("value")
    )
    return cells.groupBy(*by, "t").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("points").alias("points"),
        F.sum("value").alias("value"),
    )


def global_moments(cube: DataFrame, n: int | DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum, sum of squares, mean and population sd over all n cells of each cube.

    Empty cells are implicit zeros: they add nothing to the sums but count in
    ``n``, which comes from the grid (an int) or from a table of ``by`` keys
    with an ``n_cells`` column, never from the number of stored rows. Squares
    are summed in double so large cell values cannot wrap.
    """
    v = F.col("value")
    agg = cube.groupBy(*by).agg(
        F.count(F.lit(1)).alias("occupied"),
        F.sum(v.cast("long")).alias("sum_v"),
        F.sum(v.cast("double") * v.cast("double")).alias("sum_v2"),
    )
    if isinstance(n, int):
        agg = agg.withColumn("n_cells", F.lit(n).cast("long"))
    else:
        agg = agg.join(n.select(*by, F.col("n_cells").cast("long").alias("n_cells")), list(by), "inner")
    return with_mean_sd(agg)


def with_mean_sd(moments: DataFrame) -> DataFrame:
    """Add mean and sd (variance clamped at 0) from sum_v, sum_v2 and n_cells."""
    n = F.col("n_cells").cast("double")
    with_mean = moments.withColumn("mean", F.col("sum_v").cast("double") / n)
    variance = F.col("sum_v2") / n - F.col("mean") * F.col("mean")
    return with_mean.withColumn("sd", F.sqrt(F.greatest(variance, F.lit(0.0))))
