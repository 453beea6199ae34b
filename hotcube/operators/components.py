"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.session import discard, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every node named by ``links``; the component is its smallest id.

    ``a`` and ``b`` are BIGINT columns; direction, repeats, NULLs and loops do
    not matter, and no links give no rows. Each pass joins every node to the
    neighbour that comes first in an order drawn anew for the pass, follows
    those pointers twice, and contracts the graph, which at least halves long
    chains. The passes end when no link is left. A node with very many links
    meets only keyed minimums, which combine before the shuffle, and plain
    joins, whose crowded partitions adaptive execution splits.
    """
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    links = links.where("a is not null and b is not null")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id")))
    links = stored(links.where("a <> b").distinct())
    turn = 0
    while not links.isEmpty():
        rank = lambda c, turn=turn: F.xxhash64(F.col(c), F.lit(turn))
        first = (
            links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a")
            .agg(F.min_by("b", rank("b")).alias("b"), F.min(rank("b")).alias("r"))
            .select("a", F.when(F.col("r") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("to"))
        )
        first = stored(first)
        jump = first.select(F.col("a").alias("to"), F.col("to").alias("next"))
        step = stored(first.join(jump, "to").select(F.col("a").alias("label"), F.col("next")))
        before = labels, links
        labels = stored(
            labels.join(step, "label", "left").select("id", F.coalesce("next", "label").alias("label"))
        )
        links = stored(
            links.join(step.toDF("a", "a2"), "a")
            .join(step.toDF("b", "b2"), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
        discard(first, step, *before)
        turn += 1
    discard(links)
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")
