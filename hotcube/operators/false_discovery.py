"""Benjamini-Hochberg q-values of scored cells: what share of finds down to a cell is expected to be false."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.functions.normal import critical_z
from hotcube.operators.ranking import running
from hotcube.operators.stats import add_p_values
from hotcube.session import stored

#: Parts that the cells of one box sum are dealt to when they meet its q-value.
PARTS = 32


def discoveries(scores: DataFrame, rate: float = 0.01) -> DataFrame:
    """``(x, y, t, local_sum, z_score, p_value, q_value)`` of the cells with a q-value of ``rate`` or less.

    ``scores(x, y, t, local_sum, z_score)`` holds all tested cells of one cube, where equal box sums
    have equal scores. With ``m`` tests, of which ``k(a)`` have a p-value of ``a`` or less, a cell's q-value
    is the least ``m * a / k(a)`` over all occurring ``a`` from its own p-value on. As ``k`` never exceeds
    ``m``, only p-values up to ``rate`` can matter, and cells are ranked by their distinct box sums.
    """
    scores = stored(scores.select("x", "y", "t", "local_sum", "z_score"))
    tests = scores.count()
    hot = scores.filter(F.col("z_score") >= critical_z(rate))
    levels = hot.groupBy("local_sum").agg(F.count(F.lit(1)).alias("cells"), F.first("z_score").alias("z_score"))
    levels = add_p_values(running(levels, [F.desc("local_sum")], "found", F.sum, "cells"))
    levels = levels.withColumn("share", F.lit(float(tests)) * F.col("p_value") / F.col("found"))
    levels = running(levels, [F.asc("local_sum")], "q_value", F.min, "share").filter(F.col("q_value") <= rate)
    # A third of the cells may share one box sum, so each level meets its cells in parts.
    part = F.pmod(F.xxhash64("x", "y", "t"), F.lit(PARTS)).alias("part")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")
    levels = levels.select("local_sum", "p_value", "q_value", parts)
    found = hot.select("*", part).join(levels, ["local_sum", "part"])
    return found.select("x", "y", "t", "local_sum", "z_score", "p_value", "q_value")
