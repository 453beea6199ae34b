"""Short-lived gatherings: boxes of cells with far more points than their place and days lead to expect.

For a box of cells with ``O`` points, ``A`` points in its squares on all days and ``B`` points
on its days in all squares, out of ``V`` in total, chance would bring ``E = A * B / V``. The
log-likelihood ratio of the two rates ranks the boxes::

    llr = O * ln(O / E) + (V - O) * ln((V - O) / (V - E))

A place that is always busy has a high ``A``, so it ranks only on the days it is busier still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.operators.neighbours import neighbourhood_peaks, neighbourhood_sum
from hotcube.operators.ranking import rank_all


def surge_scores(cube: DataFrame, radius: int = 1, time_radius: int = 1) -> DataFrame:
    """``(x, y, t, observed, expected, llr)`` of each cell of ``cube(x, y, t, value)`` with more points than expected.

    ``value`` counts the points of a cell. The cube is read several times: store one that is costly to build.
    """
    boxes = neighbourhood_sum(cube, radius=radius, time_radius=time_radius).select("x", "y", "t", F.col("local_sum").alias("observed"))
    flat = cube.groupBy("x", "y").agg(F.sum("value").alias("value")).withColumn("t", F.lit(0).cast("long"))
    squares = neighbourhood_sum(flat, radius=radius, time_radius=0).select("x", "y", F.col("local_sum").alias("a"))
    days = cube.groupBy("t").agg(F.sum("value").alias("n"))
    near = F.explode(F.sequence(F.col("t") - time_radius, F.col("t") + time_radius)).alias("t")
    days = days.select(near, "n").groupBy("t").agg(F.sum("n").alias("b"))
    total = cube.agg(F.sum("value").cast("double").alias("v"))
    o, e, v = F.col("observed").cast("double"), F.col("expected"), F.col("v")
    rest = F.when(v > o, (v - o) * F.ln((v - o) / (v - e))).otherwise(0.0)
    return (
        boxes.join(squares, ["x", "y"])
        # A row per layer of the period, and a single row.
        .join(F.broadcast(days), "t")
        .crossJoin(F.broadcast(total))
        .withColumn("expected", F.col("a").cast("double") * F.col("b").cast("double") / v)
        .filter(o > e)
        .select("x", "y", "t", "observed", "expected", (o * F.ln(o / e) + rest).alias("llr"))
    )


def surge_events(cube: DataFrame, k: int = 50, apart: int = 2) -> DataFrame:
    """The ``k`` strongest surges of ``cube(x, y, t, value)``, each once.

    A cell goes if one within ``apart`` steps on every axis ranks better, whether that one stays or not,
    so a gathering that fills many boxes is reported at its peak. Ties go to the lower x, y, t.
    """
    ranked = rank_all(surge_scores(cube), "llr", rank="place")
    # A single number stands for the whole order, which keeps the search for peaks cheap.
    peaks = neighbourhood_peaks(ranked.select("x", "y", "t", (-F.col("place")).alias("value")), apart, apart)
    best = peaks.orderBy(F.desc("value")).limit(k).select((-F.col("value")).alias("place"))
    found = ranked.join(F.broadcast(best), "place")
    # At most k rows remain.
    rank = F.row_number().over(Window.orderBy("place")).alias("rank")
    return found.select(rank, "x", "y", "t", "observed", "expected", "llr")
