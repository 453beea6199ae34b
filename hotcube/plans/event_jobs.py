"""Jobs that explain where drop-offs crowd: surges, gatherings, clustering, zones, origins and firm finds.

Each function takes ``(spark, tables_folder)`` and reads the trip table, each trip once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators import grid as G
from hotcube.operators import surges
from hotcube.operators.autocorrelation import morans_i
from hotcube.operators.confidence import rank_confidence
from hotcube.operators.cube import build_cube
from hotcube.operators.density import gatherings
from hotcube.operators.distance_bands import distance_bands
from hotcube.operators.false_discovery import discoveries
from hotcube.operators.neighbours import neighbourhood_sum, offsets
from hotcube.operators.ranking import top_cells
from hotcube.operators.zones import adaptive_zones
from hotcube.plans.hotspots import score_points
from hotcube.plans.report_jobs import TRIP_SCORES_SQL, spec_cells, valid_specs
from hotcube.plans.sql_fragments import cube_sql, trip_points_sql
from hotcube.session import stored
from hotcube.sources.tables import read_table
from hotcube.sources.trips import trips_to_points

SPEC = G.DEFAULT_SPEC
#: Edge of the squares that hot spots' passengers come from, in degrees.
ORIGIN_SIZE = 0.01


def _counted_trips(spark: SparkSession, tables: str) -> DataFrame:
    return trips_to_points(read_table(spark, tables, "trips"), SPEC, count_trips=True)


def surge_events(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """The k strongest short-lived gatherings of 2015, measured against their place and days."""
    cube = stored(build_cube(G.bin_points(_counted_trips(spark, tables), SPEC), count_as=None))
    return surges.surge_events(cube, k)


_COUNTED_SQL = cube_sql(trip_points_sql(weight="1").replace("AND passenger_count IS NOT NULL", ""))
SURGE_EVENTS_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
v AS (SELECT sum(value) AS v FROM c),
o AS (
  SELECT a.x, a.y, a.t, CAST(sum(b.value) AS BIGINT) AS observed FROM c a JOIN c b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
  GROUP BY ALL),
s AS (SELECT x, y, sum(value) AS n FROM c GROUP BY ALL),
a AS (
  SELECT a.x, a.y, sum(b.n) AS a FROM s a JOIN s b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
  GROUP BY ALL),
d AS (SELECT t, sum(value) AS n FROM c GROUP BY ALL),
b AS (SELECT a.t, sum(b.n) AS b FROM d a JOIN d b ON b.t BETWEEN a.t - 1 AND a.t + 1 GROUP BY ALL),
e AS (SELECT o.*, CAST(a AS DOUBLE) * b / v AS expected, v FROM o JOIN a USING (x, y) JOIN b USING (t), v),
r AS (
  SELECT *, observed * ln(observed / expected)
    + CASE WHEN v > observed THEN (v - observed) * ln((v - observed) / (v - expected)) ELSE 0 END AS llr
  FROM e WHERE observed > expected),
p AS (SELECT *, row_number() OVER (ORDER BY llr DESC, x, y, t) AS place FROM r)
SELECT CAST(row_number() OVER (ORDER BY place) AS INTEGER) AS rank, x, y, t, observed, expected, llr
FROM p WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.place < p.place AND abs(q.x - p.x) <= 2 AND abs(q.y - p.y) <= 2 AND abs(q.t - p.t) <= 2)
ORDER BY place LIMIT 50
"""


def clustering_of_settings(points: DataFrame, specs: DataFrame) -> DataFrame:
    """Moran's I of ``points`` on the grid of every valid run setting, all in one plan."""
    index = lambda c: G.cell_index(F.col(c), F.col("cell_size"), F.col("rounding"))
    grids = valid_specs(specs).select(
        "spec_id",
        *(index(f"{end}_{c}").alias(f"{axis}{i}") for axis, c in (("x", "lon"), ("y", "lat")) for i, end in enumerate(("min", "max"))),
        G.int_div(F.lit(1), F.col("step_days")).cast("long").alias("t0"),
        G.int_div(F.col("days"), F.col("step_days")).cast("long").alias("t1"),
    )
    cubes = stored(build_cube(spec_cells(points, specs), by=("spec_id",), count_as=None))
    return morans_i(cubes, grids, "spec_id")


def clustering_per_spec(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly drop-offs cluster under each stored run setting, to choose one before a full run."""
    points = trips_to_points(read_table(spark, tables, "trips"), spec=None)
    return clustering_of_settings(points, read_table(spark, tables, "grid_specs"))


def origins_of_hotspots(trips: DataFrame, k: int = 50, size: float = ORIGIN_SIZE) -> DataFrame:
    """Where the passengers of the ``k`` busiest boxes were picked up, by squares of ``size`` degrees.

    A trip counts for every hot spot whose box it falls in. Pickups outside the study area
    or without a position share a square without indices.
    """
    points = G.bin_points(trips_to_points(trips, SPEC, keep=("pickup_lon", "pickup_lat")), SPEC)
    cube = stored(build_cube(points, count_as=None))
    # The z-score grows with the box sum, so both give one order.
    hot = top_cells(neighbourhood_sum(cube), k, score="local_sum").select("rank", "x", "y", "t")
    boxes = hot.select("rank", *(F.col(c).alias(f"hot_{c}") for c in "xyt"), F.inline(offsets())).select(
        "rank", "hot_x", "hot_y", "hot_t", *((F.col(f"hot_{c}") + F.col(f"d{c}")).alias(c) for c in "xyt")
    )
    known = SPEC.in_area(F.col("pickup_lon"), F.col("pickup_lat"))
    square = [F.when(known, G.cell_index(F.col(f"pickup_{c}"), size)).alias(o) for c, o in (("lon", "ox"), ("lat", "oy"))]
    # At most 27 cells per hot spot.
    return (
        points.join(F.broadcast(boxes), ["x", "y", "t"])
        .groupBy("rank", F.col("hot_x").alias("x"), F.col("hot_y").alias("y"), F.col("hot_t").alias("t"), *square)
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("weight").alias("weight"))
    )


def hotspot_origins(spark: SparkSession, tables: str) -> DataFrame:
    """From which parts of the city the passengers of each of the top 50 hot spots of 2015 came."""
    return origins_of_hotspots(read_table(spark, tables, "trips"))


HOTSPOT_ORIGINS_SQL = f"""
WITH p AS (
  SELECT CAST(trunc(lon / 1e-3) AS BIGINT) AS x, CAST(trunc(lat / 1e-3) AS BIGINT) AS y, CAST(dayofyear(day) AS BIGINT) AS t,
    weight, pickup_lon BETWEEN -74.3 AND -73.25 AND pickup_lat BETWEEN 40.5 AND 40.9 AS known, pickup_lon, pickup_lat
  FROM ({trip_points_sql()}) JOIN (SELECT DISTINCT trip_id, pickup_lon, pickup_lat FROM trips) USING (trip_id)),
c AS (SELECT x, y, t, sum(weight) AS v FROM p GROUP BY ALL),
h AS (
  SELECT a.x, a.y, a.t, CAST(row_number() OVER (ORDER BY sum(b.v) DESC, a.x, a.y, a.t) AS INTEGER) AS rank FROM c a JOIN c b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
  GROUP BY a.x, a.y, a.t)
SELECT rank, h.x, h.y, h.t, CASE WHEN known THEN CAST(trunc(pickup_lon / 1e-2) AS BIGINT) END AS ox,
  CASE WHEN known THEN CAST(trunc(pickup_lat / 1e-2) AS BIGINT) END AS oy, count(*) AS trips, CAST(sum(weight) AS BIGINT) AS weight
FROM h JOIN p ON abs(p.x - h.x) <= 1 AND abs(p.y - h.y) <= 1 AND abs(p.t - h.t) <= 1 WHERE rank <= 50 GROUP BY ALL
"""


def hotspot_rank_confidence(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each of the top 50 hot spots of 2015 would stay in the report had chance recorded other trips."""
    points = trips_to_points(read_table(spark, tables, "trips"), SPEC)
    return rank_confidence(G.bin_points(points, SPEC))


def hotspots_false_discovery(spark: SparkSession, tables: str, rate: float = 0.01) -> DataFrame:
    """Hot cells of 2015 of which at most a share of ``rate`` is expected to be there by chance."""
    points = trips_to_points(read_table(spark, tables, "trips"), SPEC)
    return discoveries(score_points(points, SPEC), rate)


HOTSPOTS_FALSE_DISCOVERY_SQL = f"""
WITH s AS (SELECT x, y, t, local_sum, z_score, CASE WHEN z_score < 0 THEN 1 - p_value ELSE p_value END AS p_value FROM ({TRIP_SCORES_SQL})),
l AS (SELECT local_sum, any_value(p_value) AS p, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT local_sum, (SELECT count(*) FROM s) * p / sum(n) OVER (ORDER BY local_sum DESC) AS share FROM l),
q AS (SELECT local_sum, min(share) OVER (ORDER BY local_sum) AS q_value FROM k)
SELECT x, y, t, local_sum, z_score, p_value, q_value FROM s JOIN q USING (local_sum) WHERE q_value <= 0.01
"""


def adaptive_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Zones of at most 1,000 drop-offs of 2015 each: fine downtown, coarse outside."""
    return adaptive_zones(_counted_trips(spark, tables), SPEC).withColumnRenamed("points", "trips")


def dropoff_density_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Single gatherings of 2015: at least 5 drop-offs within 150 m and an hour of each other, and what they chain to."""
    return gatherings(_counted_trips(spark, tables))


def distance_band_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """At which distances the drop-offs of 2015 keep together (Ripley's K), to choose cell size and neighbourhood width."""
    return distance_bands(_counted_trips(spark, tables), SPEC)


#: All pairs; the job's values may differ from these by 1 %.
DISTANCE_BAND_CLUSTERING_SQL = f"""
WITH p AS (
  SELECT lon * 84300 AS x, lat * 111200 AS y
  FROM ({trip_points_sql(weight="1").replace("AND passenger_count IS NOT NULL", "")})),
n AS (SELECT count(*) AS n, 88515.0::DOUBLE AS w, 44480.0::DOUBLE AS h FROM p),
d AS (
  SELECT sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS d, 1 / ((w - abs(a.x - b.x)) * (h - abs(a.y - b.y))) AS share
  FROM p a JOIN p b ON abs(a.x - b.x) <= 1600 AND abs(a.y - b.y) <= 1600, n),
k AS (
  SELECT r AS radius_m, (w * h) ** 2 * (sum(share) - n / (w * h)) / (n * (n - 1)) AS k
  FROM d JOIN (SELECT unnest([100, 200, 400, 800, 1600]) AS r) ON d <= r, n GROUP BY r, n, w, h)
SELECT radius_m, k, k / (pi() * radius_m * radius_m) AS ratio FROM k
"""
