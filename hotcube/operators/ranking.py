"""Ranking scored cells: top-k, per-group top-k and a full gap-free ranking.

Ties in z are broken by x, y, t ascending, so every ranking is deterministic.

* A global top-k is ``orderBy(...).limit(k)``: Spark plans it as
  TakeOrderedAndProject, keeping k rows per task before one small merge.
* A per-group top-k filters ``row_number() <= k``; Spark inserts a partial
  window group limit before the shuffle, so a huge group still sends only k
  rows per map task.
* A full ranking sorts by range partitioning, materialises the sorted table
  once, then numbers rows by partition offsets: no task ever holds more than
  its own range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.session import checkpoint


def order_columns(score: str = "z_score", descending: bool = True, ties: Sequence[str] = ("x", "y", "t")) -> list[Column]:
    first = F.col(score).desc() if descending else F.col(score).asc()
    return [first, *[F.col(c).asc() for c in ties]]


def top_cells(
    scores: DataFrame,
    k: int = 50,
    by: Sequence[str] = (),
    score: str = "z_score",
    descending: bool = True,
    ties: Sequence[str] = ("x", "y", "t"),
    rank: str = "rank",
) -> DataFrame:
    """The k cells with the highest (or lowest) score, per group of ``by``.

    Cells with a NULL score are never ranked; a group with fewer than k
    cells gives all of them. Adds an int ``rank`` counting from 1.
    """
    order = order_columns(score, descending, ties)
    ranked = scores.filter(F.col(score).isNotNull())
    if not by:
        ranked = ranked.orderBy(*order).limit(k)
        # At most k rows remain, so numbering them in one partition is bounded.
        return ranked.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return ranked.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def running(rows: DataFrame, order: Sequence[Column], name: str, function: Callable, column: str) -> DataFrame:
    """Add ``name``: ``function`` (F.sum, F.min or F.max) of ``column`` over all rows up to this one in ``order``.

    The rows are range-partitioned and checkpointed, so their order is fixed. Each partition starts from the
    total of those before it (one small row per partition), so no task holds more than its own range.
    """
    tagged = checkpoint(rows.orderBy(*order)).withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    totals = tagged.groupBy("_part").agg(function(column).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_part", function("_total").over(earlier).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = function(column).over(inside)
    combine = {F.sum: lambda a, b: a + F.coalesce(b, F.lit(0)), F.min: F.least, F.max: F.greatest}[function]
    return (
        tagged.join(F.broadcast(before), "_part")
        .withColumn(name, combine(own, F.col("_before")))
        .drop("_part", "_id", "_before")
    )


def rank_all(
    scores: DataFrame,
    score: str = "z_score",
    descending: bool = True,
    ties: Sequence[str] = ("x", "y", "t"),
    rank: str = "rank",
) -> DataFrame:
    """Gap-free rank of every row (``bigint``, from 1).

    The sort is range-partitioned and checkpointed, so partition order and
    row order are fixed; each partition's first rank is the number of rows
    in the partitions before it (one small row per partition).
    """
    sorted_rows = checkpoint(scores.orderBy(*order_columns(score, descending, ties)))
    tagged = sorted_rows.withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    # One row per partition: the running total over partitions is tiny.
    before = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    numbered = tagged.join(F.broadcast(before.select("_part", "_first", "_before")), "_part").withColumn(
        rank, (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_id", "_first", "_before")


def page(ranked: DataFrame, offset: int = 0, limit: int | None = None, rank: str = "rank") -> DataFrame:
    """Ranks ``offset + 1`` to ``offset + limit`` of a ranking.

    On one stored by ``rank_all`` the filter skips the files and row groups of other pages.
    """
    if offset:
        ranked = ranked.filter(F.col(rank) > offset)
    return ranked if limit is None else ranked.filter(F.col(rank) <= offset + limit)
