"""The most frequent entries of a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Candidates per entry wanted: rows below this share of the total are never taken.
_CANDIDATES = 16


def most_frequent(counts: DataFrame, key: str, k: int) -> DataFrame:
    """At most ``k`` rows of ``counts(key, n)``, those with the highest ``n``.

    Taking the first rows of a sorted table sends ``k`` rows of every partition to the driver. An entry
    with less than a ``16 * k``-th of the total is therefore left out, so no more than ``16 * k`` rows can travel.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") * F.lit(_CANDIDATES * k).cast("long") >= total).orderBy(F.desc("n"), key).limit(k)
