"""Analyses built on the scored 2015 drop-off cube and on trip weights.

Every function is a distributed aggregate over the tables: trends come
from per-square sums (no per-square time series is ever gathered), the
approximate jobs use Spark's mergeable sketches, and clusters use iterated
min-label rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators import grid as G
from hotcube.operators import tiles as TL
from hotcube.operators.clusters import cluster_cells, cluster_summary
from hotcube.operators.cube import build_cube as sum_cells
from hotcube.operators.stats import add_p_values, gi_star, is_significant, significant
from hotcube.plans.hotspots import cube_of_points, detect_hotspots, score_points
from hotcube.plans.sql_fragments import N_2015, cube_sql, scores_sql, trip_points_sql
from hotcube.session import stored
from hotcube.sources.tables import read_table
from hotcube.sources.trips import trips_to_points

SPEC = G.DEFAULT_SPEC
HOT_ALPHA = 0.01


def _trip_points(spark: SparkSession, tables: str) -> DataFrame:
    return trips_to_points(read_table(spark, tables, "trips"), SPEC)


def _hot_cells(spark: SparkSession, tables: str, alpha: float = HOT_ALPHA) -> DataFrame:
    return add_p_values(significant(score_points(_trip_points(spark, tables), SPEC), alpha))


_TRIP_SCORES_SQL = scores_sql(cube_sql(trip_points_sql()), N_2015)
_HOT_SQL = f"SELECT * FROM ({_TRIP_SCORES_SQL}) WHERE z_score > 0 AND p_value < 0.01"


def hotspot_persistence(spark: SparkSession, tables: str) -> DataFrame:
    """Per grid square: days it was a significant hot spot, first and last such day, peak z."""
    return _hot_cells(spark, tables).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("hot_days"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.max("z_score").alias("max_z"),
    )


HOTSPOT_PERSISTENCE_SQL = f"""
SELECT x, y, count(*) AS hot_days, min(t) AS first_t, max(t) AS last_t, max(z_score) AS max_z
FROM ({_HOT_SQL}) GROUP BY x, y
"""


def hotspot_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every significant hot cell with the name of its connected space-time cluster."""
    return cluster_cells(_hot_cells(spark, tables)).select(
        "x", "y", "t", "cluster_x", "cluster_y", "cluster_t"
    )


def hotspot_cluster_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Size, weight, peak z and extent of each connected cluster of hot cells."""
    hot = stored(_hot_cells(spark, tables))
    return cluster_summary(cluster_cells(hot), hot)


WEEKS = 53
_WEEK_MEAN = (WEEKS - 1) / 2
_WEEK_SXX = sum((w - _WEEK_MEAN) ** 2 for w in range(WEEKS))


def cell_value_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares slope of weekly weight per square over the 53 weeks of 2015.

    Weeks without points count as 0. Because the deviations of the week
    numbers sum to zero, the slope is ``sum((w - 26) * weight) / sum((w - 26)^2)``
    over the points alone: one partial-aggregated pass, no zero filling.
    """
    points = _trip_points(spark, tables)
    week = G.int_div(G.day_layer(F.col("day"), SPEC.first_day, 1), 7)
    binned = points.select(SPEC.x(F.col("lon")).alias("x"), SPEC.y(F.col("lat")).alias("y"), week.alias("w"), "weight")
    return binned.groupBy("x", "y").agg(
        F.sum("weight").cast("long").alias("total"),
        (F.sum((F.col("w") - F.lit(_WEEK_MEAN)) * F.col("weight")) / F.lit(_WEEK_SXX)).alias("slope"),
    )


CELL_VALUE_TREND_SQL = f"""
WITH p AS ({trip_points_sql()}),
w AS (SELECT CAST(trunc(lon / 1e-3) AS BIGINT) AS x, CAST(trunc(lat / 1e-3) AS BIGINT) AS y,
             dayofyear(day) // 7 AS wk, sum(weight) AS v FROM p GROUP BY ALL),
g AS (SELECT DISTINCT x, y FROM w),
full_series AS (
  SELECT g.x, g.y, r.wk, coalesce(w.v, 0) AS v FROM g CROSS JOIN range(0, 53) AS r(wk)
  LEFT JOIN w ON w.x = g.x AND w.y = g.y AND w.wk = r.wk)
SELECT x, y, CAST(sum(v) AS BIGINT) AS total, regr_slope(v, wk) AS slope FROM full_series GROUP BY x, y
"""


def tile_load(spark: SparkSession, tables: str, size: int = 25) -> DataFrame:
    """Members, core cells and core weight of every tile of the drop-off cube."""
    cube = cube_of_points(_trip_points(spark, tables), SPEC)
    x0, y0 = SPEC.origin
    relative = cube.withColumns(
        {"rx": F.col("x") - F.lit(x0), "ry": F.col("y") - F.lit(y0), "rt": F.col("t") - F.lit(1)}
    )
    return TL.tile_load(TL.assign_tiles(relative, size)).select(
        "tile_x", "tile_y", "tile_t", "members", "core_cells", "core_value"
    )


TILE_LOAD_SQL = f"""
WITH c AS ({cube_sql(trip_points_sql())}),
r AS (SELECT value, x + 74300 AS rx, y - 40500 AS ry, t - 1 AS rt FROM c),
a AS (
  SELECT r.*, tx * 25 AS tile_x, ty * 25 AS tile_y, tt * 25 AS tile_t
  FROM r, range(greatest((rx - 1) // 25, 0), (rx + 1) // 25 + 1) AS gx(tx),
       range(greatest((ry - 1) // 25, 0), (ry + 1) // 25 + 1) AS gy(ty),
       range(greatest((rt - 1) // 25, 0), (rt + 1) // 25 + 1) AS gt(tt))
SELECT tile_x, tile_y, tile_t, count(*) AS members,
  count(*) FILTER (WHERE rx >= tile_x AND rx < tile_x + 25 AND ry >= tile_y AND ry < tile_y + 25 AND rt >= tile_t AND rt < tile_t + 25) AS core_cells,
  CAST(coalesce(sum(value) FILTER (WHERE rx >= tile_x AND rx < tile_x + 25 AND ry >= tile_y AND ry < tile_y + 25 AND rt >= tile_t AND rt < tile_t + 25), 0) AS BIGINT) AS core_value
FROM a GROUP BY ALL
"""


# --- emerging hot spots -----------------------------------------------------

WEEKLY = SPEC.with_(step_days=7)
# The first layer of 2015 holds six days and the last one two; the weeks between are complete.
FIRST_WEEK, LAST_WEEK = WEEKLY.layer_range[0] + 1, WEEKLY.layer_range[1] - 1
# A square is a steady hot spot when hot in at least this share of layers.
STEADY_SHARE = 0.9
# |t| of the z trend above which the trend counts as significant (two-sided 5%).
TREND_T = 1.96


def weekly_scores(points: DataFrame) -> DataFrame:
    """Gi* of every square that ever had a point, in every complete week, those without points included.

    The rows added for weeks without points are bounded by the squares of the grid.
    """
    cube = stored(cube_of_points(points, WEEKLY).filter(F.col("t").between(FIRST_WEEK, LAST_WEEK)))
    weeks = F.explode(F.sequence(F.lit(FIRST_WEEK).cast("long"), F.lit(LAST_WEEK).cast("long")))
    empty = cube.select("x", "y").distinct().select("x", "y", weeks.alias("t"), F.lit(0).cast("long").alias("value"))
    filled = cube.unionByName(empty).groupBy("x", "y", "t").agg(F.sum("value").alias("value"))
    squares = WEEKLY.population // (WEEKLY.layer_range[1] - WEEKLY.layer_range[0] + 1)
    return gi_star(stored(filled), squares * (LAST_WEEK - FIRST_WEEK + 1))


def trend_categories(scores: DataFrame, layers: int, last_layer: int) -> DataFrame:
    """Classify squares by their ``layers`` scores ``x, y, t, z_score`` up to ``last_layer``.

    Per square, one aggregate collects the hot layers and the least-squares trend of z
    against the layer (slope and its t statistic, from running sums). Categories:

    * ``new``: hot in the final layer only;
    * ``intensifying`` / ``diminishing``: hot in at least 90% of the layers,
      the final one included, with a significantly rising / falling trend;
    * ``persistent``: hot in at least 90% of the layers, no significant trend;
    * ``sporadic``: hot now and then, in fewer than 90% of the layers.

    Squares never hot are not reported.
    """
    hot = is_significant(F.col("z_score"), HOT_ALPHA)
    t = F.col("t").cast("double")
    z = F.col("z_score")
    per_square = scores.filter(z.isNotNull()).groupBy("x", "y").agg(
        F.count(F.when(hot, 1)).alias("hot_layers"),
        F.max(F.when(hot & (F.col("t") == last_layer), F.lit(True))).alias("hot_now"),
        F.count(F.lit(1)).alias("k"),
        F.sum(t).alias("st"),
        F.sum(t * t).alias("stt"),
        F.sum(z).alias("sz"),
        F.sum(z * z).alias("szz"),
        F.sum(t * z).alias("stz"),
    )
    k = F.col("k").cast("double")
    sxx = F.col("stt") - F.col("st") * F.col("st") / k
    sxy = F.col("stz") - F.col("st") * F.col("sz") / k
    syy = F.col("szz") - F.col("sz") * F.col("sz") / k
    slope = F.when(sxx > 0, sxy / sxx)
    resid = F.greatest(syy - slope * sxy, F.lit(0.0))
    se = F.sqrt(resid / (k - 2) / sxx)
    trend_t = F.when((F.col("k") > 2) & (sxx > 0), F.when(se > 0, slope / se).otherwise(F.signum(slope) * F.lit(math.inf)))
    steady = F.col("hot_layers") >= F.lit(STEADY_SHARE * layers)
    now = F.coalesce(F.col("hot_now"), F.lit(False))
    category = (
        F.when(now & (F.col("hot_layers") == 1), F.lit("new"))
        .when(steady & now & (F.col("trend_t") > TREND_T), F.lit("intensifying"))
        .when(steady & now & (F.col("trend_t") < -TREND_T), F.lit("diminishing"))
        .when(steady, F.lit("persistent"))
        .otherwise(F.lit("sporadic"))
    )
    classified = per_square.filter(F.col("hot_layers") > 0).withColumns(
        {"trend_slope": slope, "trend_t": trend_t}
    )
    return classified.select(
        "x", "y", category.alias("category"), "hot_layers", F.col("k").alias("scored_layers"), "trend_slope", "trend_t"
    )


def emerging_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Grid squares as new, rising, lasting, fading or occasional hot spots over the complete weeks of 2015."""
    scores = weekly_scores(_trip_points(spark, tables))
    return trend_categories(scores, LAST_WEEK - FIRST_WEEK + 1, LAST_WEEK)


# --- sketches -----------------------------------------------------------------

def approx_occupied_cells(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the occupied cells of every valid run setting.

    Settings are expanded as in the per-setting ranking; the estimate for
    all settings comes from one scan with one small sketch per setting.
    """
    from hotcube.plans.report_jobs import spec_cells, valid_specs

    trips = read_table(spark, tables, "trips")
    points = trips.filter(F.col("passenger_count").isNotNull()).select(
        F.to_date("dropoff_ts").alias("day"),
        F.col("dropoff_lon").alias("lon"),
        F.col("dropoff_lat").alias("lat"),
        F.col("passenger_count").cast("long").alias("weight"),
    )
    specs = read_table(spark, tables, "grid_specs")
    cells = spec_cells(points, specs, require_population=False)
    found = cells.groupBy("spec_id").agg(F.approx_count_distinct(F.struct("x", "y", "t"), rsd).alias("cells_estimate"))
    # A setting that holds no point has no cells, but a row.
    settings = valid_specs(specs, require_population=False).select("spec_id")
    return settings.join(found, "spec_id", "left").select(
        "spec_id", F.coalesce("cells_estimate", F.lit(0)).cast("long").alias("cells_estimate")
    )


def approx_cell_value_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99, 0.999 of occupied-cell weights (rank error <= m/accuracy)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    cube = cube_of_points(_trip_points(spark, tables), SPEC)
    row = cube.agg(F.percentile_approx("value", qs, accuracy).alias("_vq"))
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vq").alias("value_q")))
    ).select("q", F.col("value_q").cast("long").alias("value_q"))


def approx_heavy_cells(spark: SparkSession, tables: str, share: float = 0.001) -> DataFrame:
    """Grid squares holding at least ``share`` of all 2015 drop-off weight.

    Square weights are a keyed sum whose state is bounded by the number of
    squares of the grid (not by the data); the total is a one-row aggregate
    of the same exchange. Reported weights are exact.
    """
    points = _trip_points(spark, tables)
    squares = points.groupBy(SPEC.x(F.col("lon")).alias("x"), SPEC.y(F.col("lat")).alias("y")).agg(
        F.sum("weight").cast("long").alias("weight_estimate")
    )
    total = squares.agg(F.sum("weight_estimate").alias("_total"))
    # A global aggregate without grouping keys has exactly one row.
    return (
        squares.crossJoin(F.broadcast(total))
        .filter(F.col("weight_estimate") >= F.lit(share) * F.col("_total"))
        .select("x", "y", "weight_estimate")
    )


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 2015


def sampled_trips(trips: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of all trips, chosen by a hash of ``trip_id`` at the scan.

    A trip's copies are in or out together, and the sample is the same however the
    table is partitioned.
    """
    place = F.pmod(F.xxhash64("trip_id", F.lit(seed)), F.lit(1_000_003))
    return trips.filter(place < F.lit(round(fraction * 1_000_003)))


def sampled_hotspot_preview(
    spark: SparkSession, tables: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Top-50 preview from a sample of trips.

    The scores are those of the sampled trips. Thinning makes cells with few trips
    noisier, so they show where to look and do not replace the full run's scores.
    """
    sample = sampled_trips(read_table(spark, tables, "trips"), fraction, seed)
    ranked = detect_hotspots(trips_to_points(sample, SPEC), SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score", "p_value").withColumn(
        "sample_fraction", F.lit(fraction)
    )
