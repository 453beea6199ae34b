"""Getis-Ord Gi* local statistic with binary box weights.

For population ``n``, cell values ``v``, box sum ``L`` and box size ``W``
(27 for the 3x3x3 box)::

    mean = sum(v) / n            sd = sqrt(max(0, sum(v^2) / n - mean^2))
    z    = (L - W * mean) / (sd * sqrt((n * W - W^2) / (n - 1)))
    p    = 1 - Phi(|z|)

``legacy=True`` follows the older convention in which the variance factor
``(nW - W^2) / (n - 1)`` is an integer division (26 for n >= 703).
When ``sd`` is 0 every cell is average: z and p are NULL.

The global moments are one aggregate per cube, taken over the cube itself and
not the box sums, which would repeat the neighbourhood expansion. The cube is
thus read twice: store one that is costly to build. With no cube key the moments are a
single row, attached to every cell by a broadcast of that one row; per cube
they are broadcast too, one short row for thousands of cells, so that the
scored cells are neither shuffled again nor themselves taken for the small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions.normal import critical_z, upper_tail
from hotcube.operators.cube import global_moments
from hotcube.operators.grid import int_div
from hotcube.operators.neighbours import TILE_SIZE, box_weight, neighbourhood_sum


def attach_moments(cells: DataFrame, moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join per-cube moments to every cell of the cube."""
    if by:
        return cells.join(F.broadcast(moments), list(by), "inner")
    # A global aggregate without grouping keys has exactly one row.
    return cells.crossJoin(F.broadcast(moments))


def z_expression(
    local_sum: Column, n: Column, mean: Column, sd: Column, weight: int, legacy: bool | Column
) -> Column:
    """The Gi* z-score of a box sum; NULL when sd is 0.

    ``legacy`` may be a boolean column, to score several settings at once.
    """
    w = F.lit(weight).cast("long")
    numerator_factor = n * w - w * w
    integer_factor = int_div(numerator_factor, n - F.lit(1)).cast("double")
    real_factor = numerator_factor.cast("double") / (n - F.lit(1)).cast("double")
    if isinstance(legacy, Column):
        factor = F.when(legacy, integer_factor).otherwise(real_factor)
    else:
        factor = integer_factor if legacy else real_factor
    denominator = sd * F.sqrt(factor)
    return F.when(denominator > 0, (local_sum.cast("double") - w.cast("double") * mean) / denominator)


def gi_star(
    cube: DataFrame,
    n: int | DataFrame,
    by: Sequence[str] = (),
    legacy: bool | str = False,
    radius: int = 1,
    time_radius: int = 1,
    method: str = "tiled",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """z-score of every occupied cell of one or many cubes.

    ``cube`` holds ``by, x, y, t, value`` with unique cells; ``n`` is the
    population size (an int, or a table of ``by`` keys and ``n_cells``).
    ``legacy`` may name a boolean column of that table, per cube.
    Cubes whose ``n`` does not exceed the box size give no rows.
    Returns ``by, x, y, t, value, local_sum, neighbours, z_score``.
    """
    sums = neighbourhood_sum(cube, by, radius, time_radius, method, tile_size)
    return score_sums(sums, cube, n, by, legacy, box_weight(radius, time_radius))


def score_sums(
    sums: DataFrame, cube: DataFrame, n: int | DataFrame, by: Sequence[str] = (), legacy: bool | str = False, weight: int = 27
) -> DataFrame:
    """``sums`` (cells of ``cube`` with the ``local_sum`` of their ``weight`` positions) with their ``z_score``.

    The other parameters are those of ``gi_star``.
    """
    moments = global_moments(cube, n, by).filter(F.col("n_cells") > weight)
    legacy_col = isinstance(legacy, str)
    if legacy_col:
        moments = moments.join(n.select(*by, F.col(legacy).alias("_legacy")), list(by), "inner")
    kept = [*by, "n_cells", "mean", "sd", *(["_legacy"] if legacy_col else [])]
    scored = attach_moments(sums, moments.select(*kept), by)
    flag = F.col("_legacy") if legacy_col else legacy
    z = z_expression(F.col("local_sum"), F.col("n_cells"), F.col("mean"), F.col("sd"), weight, flag)
    return scored.select(*sums.columns, z.alias("z_score"))


def add_p_values(scores: DataFrame, z: str = "z_score", name: str = "p_value") -> DataFrame:
    """Add the one-tailed normal p-value of |z|, exact far into the tail."""
    return scores.withColumn(name, upper_tail(F.col(z)))


def is_significant(z: Column, alpha: float = 0.01) -> Column:
    """Positive z whose one-tailed p-value is below alpha, tested on z itself."""
    return z > F.lit(critical_z(alpha))


def significant(scores: DataFrame, alpha: float = 0.01, z: str = "z_score") -> DataFrame:
    """Hot cells: positive z with p below alpha.

    Filters on z, so a p-value column, if any, is computed only for the cells
    that pass instead of being inlined into the filter for every cell.
    """
    return scores.filter(is_significant(F.col(z), alpha))


def z_histogram(scores: DataFrame, by: Sequence[str] = (), z: str = "z_score") -> DataFrame:
    """Cells per unit-wide z bin (``bin = floor(z)``) and their mean z."""
    return (
        scores.filter(F.col(z).isNotNull())
        .groupBy(*by, F.floor(F.col(z)).alias("bin"))
        .agg(F.count(F.lit(1)).alias("cells"), F.avg(z).alias("mean_z"))
    )
