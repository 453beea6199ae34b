"""Jobs that bin points and build, size or summarise space-time cubes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators import grid as G
from hotcube.operators.cube import build_cube as sum_cells
from hotcube.operators.cube import global_moments as moments_of
from hotcube.operators.cube import layer_totals
from hotcube.plans.sql_fragments import cube_sql, line_points_sql, trip_points_sql
from hotcube.session import folder_key, work_path
from hotcube.sources.lines import lines_to_points
from hotcube.sources.tables import read_table
from hotcube.sources.trips import trips_to_points

SPEC = G.DEFAULT_SPEC


def _trip_cells(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    points = trips_to_points(read_table(spark, tables, "trips"), SPEC, keep=keep)
    return G.bin_points(points, SPEC)


def bin_time(spark: SparkSession, tables: str, step_days: int = 7) -> DataFrame:
    """Day of year and time layer of every 2015 drop-off (copies kept)."""
    trips = read_table(spark, tables, "trips").filter(F.col("dropoff_ts").isNotNull())
    dated = trips.select("trip_id", F.to_date("dropoff_ts").alias("day")).filter(SPEC.in_period(F.col("day")))
    return G.bin_time(dated, SPEC.first_day, step_days).select("trip_id", "doy", "t")


BIN_TIME_SQL = """
SELECT trip_id, CAST(dayofyear(dropoff_ts) AS INTEGER) AS doy, CAST(dayofyear(dropoff_ts) // 7 AS BIGINT) AS t
FROM trips WHERE dropoff_ts IS NOT NULL AND year(dropoff_ts) = 2015
"""


def bin_space(spark: SparkSession, tables: str, cell_size: float = 0.001) -> DataFrame:
    """Grid column and row of every drop-off with finite coordinates (copies kept)."""
    trips = read_table(spark, tables, "trips").filter(
        F.col("dropoff_lon").isNotNull() & F.col("dropoff_lat").isNotNull()
    )
    return G.bin_space(trips, cell_size, "dropoff_lon", "dropoff_lat").select("trip_id", "x", "y")


BIN_SPACE_SQL = """
SELECT trip_id, CAST(trunc(dropoff_lon / 1e-3) AS BIGINT) AS x, CAST(trunc(dropoff_lat / 1e-3) AS BIGINT) AS y
FROM trips WHERE isfinite(dropoff_lon) AND isfinite(dropoff_lat)
"""


def rebase_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute and corner-relative grid indices of every valid drop-off point."""
    cells = G.bin_points(trips_to_points(read_table(spark, tables, "trips"), SPEC), SPEC)
    return G.rebase_cells(cells, SPEC).select("trip_id", "x", "y", "rx", "ry")


REBASE_CELLS_SQL = f"""
SELECT trip_id, CAST(trunc(lon / 1e-3) AS BIGINT) AS x, CAST(trunc(lat / 1e-3) AS BIGINT) AS y,
  CAST(trunc(lon / 1e-3) AS BIGINT) + 74300 AS rx, CAST(trunc(lat / 1e-3) AS BIGINT) - 40500 AS ry
FROM ({trip_points_sql()})
"""


def build_cube(spark: SparkSession, tables: str) -> DataFrame:
    """The sparse cube of raw trip lines: summed weight and line count per cell."""
    points = lines_to_points(read_table(spark, tables, "trip_lines"), SPEC)
    return sum_cells(G.bin_points(points, SPEC)).select("x", "y", "t", "value", "points")


BUILD_CUBE_SQL = cube_sql(line_points_sql())


def store_trip_cube(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Build the 2015 drop-off cube of ``trips`` and store it partitioned by t.

    The stored table is replaced as a whole; returns the table read back.
    """
    points = trips_to_points(trips, SPEC)
    cube = sum_cells(G.bin_points(points, SPEC), count_as="trips")
    # Range-partitioning on (t, x, y) gives each task a few layers (few files
    # per layer folder) while a crowded layer is still split across tasks.
    cube.repartitionByRange("t", "x", "y").write.mode("overwrite").partitionBy("t").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("x", "y", F.col("t").cast("long").alias("t"), "value", "trips")


def cube_from_trips(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Build and store the drop-off cube of the trip landing table."""
    target = path or work_path(spark, "cubes", "trips", folder_key(tables))
    return store_trip_cube(spark, read_table(spark, tables, "trips"), target)


CUBE_FROM_TRIPS_SQL = f"""
SELECT x, y, t, value, points AS trips FROM ({cube_sql(trip_points_sql())})
"""


def grid_population(spark: SparkSession, tables: str) -> DataFrame:
    """Validity and population size n of every stored run setting."""
    specs = read_table(spark, tables, "grid_specs")
    return G.spec_population(specs).select("spec_id", "valid", "n_cells", "n_cells_legacy")


GRID_POPULATION_SQL = """
WITH s AS (
  SELECT *, cell_size > 0 AND step_days >= 1 AS ok FROM grid_specs),
i AS (
  SELECT spec_id, ok,
    CASE WHEN ok THEN CASE WHEN rounding = 'floor' THEN floor(max_lon / cell_size) ELSE trunc(max_lon / cell_size) END
                    - CASE WHEN rounding = 'floor' THEN floor(min_lon / cell_size) ELSE trunc(min_lon / cell_size) END + 1 END AS nx,
    CASE WHEN ok THEN CASE WHEN rounding = 'floor' THEN floor(max_lat / cell_size) ELSE trunc(max_lat / cell_size) END
                    - CASE WHEN rounding = 'floor' THEN floor(min_lat / cell_size) ELSE trunc(min_lat / cell_size) END + 1 END AS ny,
    CASE WHEN ok THEN days // step_days - 1 // step_days + 1 END AS nt,
    CASE WHEN ok THEN (ceil((max_lon - min_lon) / cell_size) + 1) * (ceil((max_lat - min_lat) / cell_size) + 1) * (days // step_days) END AS legacy_n
  FROM s)
SELECT spec_id, coalesce(ok AND nx * ny * nt > 27, false) AS valid,
  CASE WHEN ok AND nx * ny * nt > 27 THEN CAST(nx * ny * nt AS BIGINT) END AS n_cells,
  CASE WHEN ok AND nx * ny * nt > 27 THEN CAST(legacy_n AS BIGINT) END AS n_cells_legacy
FROM i
"""


def global_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Moments of every catalogued cube over all its cells, empty ones as zeros."""
    cells = read_table(spark, tables, "cube_cells")
    catalog = read_table(spark, tables, "cube_catalog").select("cube_id", "n_cells")
    stats = moments_of(cells, catalog, by=("cube_id",)).select("cube_id", "occupied", "sum_v", "sum_v2")
    full = catalog.join(stats, "cube_id", "left").fillna(0, subset=["occupied", "sum_v", "sum_v2"])
    n = F.col("n_cells").cast("double")
    return full.select(
        "cube_id",
        F.col("n_cells").cast("long").alias("n_cells"),
        F.col("occupied").cast("long").alias("occupied"),
        F.col("sum_v").cast("long").alias("sum_v"),
        F.col("sum_v2").cast("double").alias("sum_v2"),
        (F.col("sum_v") / n).alias("mean"),
        F.sqrt(F.greatest(F.col("sum_v2") / n - (F.col("sum_v") / n) ** 2, F.lit(0.0))).alias("sd"),
    )


GLOBAL_MOMENTS_SQL = """
SELECT k.cube_id, CAST(k.n_cells AS BIGINT) AS n_cells, CAST(count(c.cube_id) AS BIGINT) AS occupied,
  CAST(coalesce(sum(c.value), 0) AS BIGINT) AS sum_v,
  coalesce(sum(CAST(c.value AS DOUBLE) * c.value), 0) AS sum_v2,
  coalesce(sum(c.value), 0) / k.n_cells AS mean,
  sqrt(greatest(coalesce(sum(CAST(c.value AS DOUBLE) * c.value), 0) / k.n_cells - pow(coalesce(sum(c.value), 0) / k.n_cells, 2), 0)) AS sd
FROM cube_catalog k LEFT JOIN cube_cells c USING (cube_id)
GROUP BY k.cube_id, k.n_cells
"""


def cube_layer_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Occupied squares, trips and weight of each daily layer of the 2015 cube."""
    return layer_totals(_trip_cells(spark, tables)).select("t", "cells", "points", "value")


CUBE_LAYER_TOTALS_SQL = f"""
SELECT CAST(dayofyear(day) AS BIGINT) AS t,
  count(DISTINCT (CAST(trunc(lon / 1e-3) AS BIGINT), CAST(trunc(lat / 1e-3) AS BIGINT))) AS cells,
  count(*) AS points, CAST(sum(weight) AS BIGINT) AS value
FROM ({trip_points_sql()}) GROUP BY 1
"""

LATE_CUTOFF = dt.datetime(2016, 1, 1)


def late_rows_impact(spark: SparkSession, tables: str, cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Cells whose value changes when trips received after ``cutoff`` are added."""
    cells = _trip_cells(spark, tables, keep=("received_ts",))
    late = F.col("received_ts") >= F.lit(cutoff)
    per_cell = cells.groupBy("x", "y", "t").agg(
        F.sum(F.when(~late, F.col("weight")).otherwise(F.lit(0))).cast("long").alias("value_on_time"),
        F.sum("weight").cast("long").alias("value_all"),
        F.count(F.when(late, F.lit(1))).alias("late_trips"),
    )
    return per_cell.filter(F.col("late_trips") > 0)


LATE_ROWS_IMPACT_SQL = f"""
SELECT CAST(trunc(lon / 1e-3) AS BIGINT) AS x, CAST(trunc(lat / 1e-3) AS BIGINT) AS y, CAST(dayofyear(day) AS BIGINT) AS t,
  CAST(coalesce(sum(weight) FILTER (WHERE received_ts < TIMESTAMP '2016-01-01 00:00:00'), 0) AS BIGINT) AS value_on_time,
  CAST(sum(weight) AS BIGINT) AS value_all,
  count(*) FILTER (WHERE received_ts >= TIMESTAMP '2016-01-01 00:00:00') AS late_trips
FROM ({trip_points_sql()}) GROUP BY ALL HAVING late_trips > 0
"""

