"""How firm a ranking of hot spots is: the chance that each stays in it when the points are drawn anew.

Drawing as many points as there are, with replacement, takes each of them about Poisson(1) times,
so all ``n`` points of a cell that weigh the same are drawn Poisson(``n``) times together. One number per
cell, weight and draw therefore stands for any number of points.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.operators.neighbours import neighbourhood_sum, offsets
from hotcube.operators.ranking import top_cells
from hotcube.session import stored

CELL = ["x", "y", "t"]
#: Draws per ranking: the chance has a standard error of 0.03 at most.
DRAWS = 300
#: Standard deviations within which a cell can still reach the ranking.
REACH = 4
#: Up to this mean, Poisson numbers are read from their exact distribution.
_EXACT = 16


def _poisson(n: Column, *seed: Column) -> Column:
    """A Poisson(n) number drawn by a hash of ``seed``, the same in every run."""
    uniform = lambda i: (F.pmod(F.xxhash64(*seed, F.lit(i)), F.lit(2**40)) + 0.5) / 2**40
    steps = lambda m: itertools.accumulate(math.exp(-m) * m**j / math.factorial(j) for j in range(3 * m + 14))
    table = F.array(*(F.array(*map(F.lit, steps(m))) for m in range(1, _EXACT + 1)))
    exact = F.size(F.filter(F.get(table, (n - 1).cast("int")), lambda p: p < uniform(0)))
    normal = F.sqrt(-2 * F.ln(uniform(1))) * F.cos(2 * math.pi * uniform(2))
    near = F.greatest(F.round(n + F.sqrt(n) * normal + (normal * normal - 1) / 6), F.lit(0))
    return F.when(n <= _EXACT, exact).otherwise(near).cast("long")


def rank_confidence(points: DataFrame, k: int = 50, draws: int = DRAWS) -> DataFrame:
    """``(rank, x, y, t, local_sum, stay)`` of the ``k`` cells of ``points(x, y, t, weight)`` with the highest box sums.

    ``stay`` is the share of ``draws`` rankings that the cell is in, where each ranks the cells that its own points
    occupy. Only cells that can reach the ranking are summed again: those whose box sum is within ``REACH``
    standard deviations of the last one ranked.
    """
    alike = stored(points.groupBy(*CELL, "weight").agg(F.count(F.lit(1)).alias("n")))
    total = lambda value: alike.groupBy(*CELL).agg(F.sum(value).cast("long").alias("value"))
    n, w = F.col("n"), F.col("weight")
    sums = neighbourhood_sum(total(n * w)).select(*CELL, "local_sum")
    spread = neighbourhood_sum(total(n * w * w)).select(*CELL, F.sqrt("local_sum").alias("sd"))
    sums = stored(sums.join(spread, CELL))
    top = stored(top_cells(sums, k, score="local_sum"))
    last = top.agg(F.min(F.col("local_sum") - F.col("sd")).alias("least"))
    # A single row.
    open_cells = sums.crossJoin(F.broadcast(last)).filter(F.col("local_sum") + REACH * F.col("sd") >= F.col("least"))
    own = F.col("dx").isin(0) & F.col("dy").isin(0) & F.col("dt").isin(0)
    boxes = open_cells.select(*(F.col(c).alias(f"c{c}") for c in CELL), F.inline(offsets())).select(
        "cx", "cy", "ct", own.alias("own"), *((F.col(f"c{c}") + F.col(f"d{c}")).alias(c) for c in CELL)
    )
    needed = alike.join(boxes.select(*CELL).distinct(), CELL, "left_semi")
    drawn = needed.select("*", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
    drawn = drawn.withColumn("times", _poisson(F.col("n"), *map(F.col, [*CELL, "weight", "draw"]))).filter("times > 0")
    drawn = drawn.groupBy("draw", *CELL).agg(F.sum(F.col("times") * F.col("weight")).alias("value"))
    again = (
        drawn.join(boxes, CELL)
        .groupBy("draw", F.col("cx").alias("x"), F.col("cy").alias("y"), F.col("ct").alias("t"))
        .agg(F.sum("value").alias("local_sum"), F.max("own").alias("occupied"))
        .filter("occupied")
    )
    stays = top_cells(again, k, by=("draw",), score="local_sum").groupBy(*CELL).agg(F.count(F.lit(1)).alias("times"))
    found = top.join(stays, CELL, "left")
    return found.select("rank", *CELL, "local_sum", (F.coalesce("times", F.lit(0)) / draws).alias("stay"))
