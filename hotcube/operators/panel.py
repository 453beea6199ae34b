"""Square-by-day panels: recent history of each busy grid square as features.

A panel has one row per (busy square, day) over the whole period, empty days
included as zeros, so that lagged values are plain window offsets. Squares
are independent: the window is partitioned by square and each partition
holds one row per day of the period, however much traffic a square has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = 7


def busy_squares(cube: DataFrame, min_days: int) -> DataFrame:
    """Squares ``x, y`` occupied on at least ``min_days`` layers of the cube."""
    return cube.groupBy("x", "y").agg(F.count(F.lit(1)).alias("active_days")).filter(
        F.col("active_days") >= F.lit(min_days)
    )


def area_sums(cube: DataFrame) -> DataFrame:
    """Per position and layer, the weight of the 3x3 squares around it (same layer).

    Each occupied cell sends its value to the nine positions it borders, and a
    keyed sum (partially aggregated before the shuffle) adds them up.
    """
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    spread = cube.select("x", "y", "t", "value", F.inline(shifts))
    return spread.groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"), "t").agg(
        F.sum("value").alias("area")
    )


def square_day_panel(cube: DataFrame, squares: DataFrame, first_t: int, last_t: int) -> DataFrame:
    """Dense ``x, y, t, value, area`` for every square of ``squares`` and layer in range."""
    days = squares.select("x", "y", F.explode(F.sequence(F.lit(first_t).cast("long"), F.lit(last_t).cast("long"))).alias("t"))
    values = cube.join(squares.select("x", "y"), ["x", "y"], "left_semi").select("x", "y", "t", "value")
    areas = area_sums(cube).join(squares.select("x", "y"), ["x", "y"], "left_semi")
    return (
        days.join(values, ["x", "y", "t"], "left")
        .join(areas, ["x", "y", "t"], "left")
        .select(
            "x",
            "y",
            "t",
            F.coalesce("value", F.lit(0)).cast("double").alias("value"),
            F.coalesce("area", F.lit(0)).cast("double").alias("area"),
        )
    )


def with_history(panel: DataFrame, columns: tuple[str, ...] = ("value",), lags: int = LAGS) -> DataFrame:
    """Add ``<col>_lag0 .. <col>_lag{lags-1}`` (0 before the first day), the
    trailing mean of ``value`` and ``next_value`` (the following day's value)."""
    by_square = Window.partitionBy("x", "y").orderBy("t")
    added = {}
    for c in columns:
        for k in range(lags):
            added[f"{c}_lag{k}"] = F.coalesce(F.lag(c, k).over(by_square), F.lit(0.0))
    added["value_mean"] = F.avg("value").over(by_square.rowsBetween(-(lags - 1), 0))
    added["next_value"] = F.lead("value", 1).over(by_square)
    return panel.withColumns(added)
