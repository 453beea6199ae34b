"""Jobs over the typed trip landing table: filters, copies, points, fixes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators.grid import DEFAULT_SPEC
from hotcube.plans.sql_fragments import trip_points_sql
from hotcube.plans.storage import replace_table, restore_table
from hotcube.session import folder_key, work_path
from hotcube.sources import trips as T
from hotcube.sources.tables import read_table


def trips_in_period(spark: SparkSession, tables: str, first_day: dt.date = dt.date(2015, 1, 1), last_day: dt.date = dt.date(2015, 12, 31)) -> DataFrame:
    """Trip rows dropped off on a date of the study period (copies kept)."""
    trips = read_table(spark, tables, "trips")
    return T.trips_in_period(trips, first_day, last_day).select(
        "trip_id", "dropoff_ts", "passenger_count", "dropoff_lon", "dropoff_lat"
    )


TRIPS_IN_PERIOD_SQL = """
SELECT trip_id, dropoff_ts, passenger_count, dropoff_lon, dropoff_lat FROM trips
WHERE CAST(dropoff_ts AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
"""


def trips_in_area(spark: SparkSession, tables: str) -> DataFrame:
    """Trip rows whose drop-off lies in the study rectangle (copies kept)."""
    trips = read_table(spark, tables, "trips")
    return T.trips_in_area(trips, DEFAULT_SPEC).select("trip_id", "dropoff_lon", "dropoff_lat", "passenger_count")


TRIPS_IN_AREA_SQL = """
SELECT trip_id, dropoff_lon, dropoff_lat, passenger_count FROM trips
WHERE dropoff_lon BETWEEN -74.3 AND -73.25 AND dropoff_lat BETWEEN 40.5 AND 40.9
  AND NOT isnan(dropoff_lon) AND NOT isnan(dropoff_lat)
"""


def trips_to_points(spark: SparkSession, tables: str) -> DataFrame:
    """Validated weighted 2015 drop-off points, one per trip."""
    trips = read_table(spark, tables, "trips")
    return T.trips_to_points(trips, DEFAULT_SPEC).select("trip_id", "day", "lon", "lat", "weight")


TRIPS_TO_POINTS_SQL = f"SELECT trip_id, day, lon, lat, weight FROM ({trip_points_sql()})"


def dedupe_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The trip table with re-sent copies removed."""
    return T.dedupe_trips(read_table(spark, tables, "trips")).select(*T.TRIP_COLUMNS)


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"


def merge_trip_fixes(spark: SparkSession, trips_path: str, fixes: DataFrame) -> DataFrame:
    """Merge corrections into the stored trip table at ``trips_path``.

    The merged table is written in full before it takes the stored one's place;
    rerunning with the same fixes, also after a stop, gives the same rows.
    """
    restore_table(spark, trips_path)
    stored = spark.read.parquet(trips_path)
    merged = T.apply_fixes(stored, fixes)
    replace_table(spark, merged, trips_path)
    return spark.read.parquet(trips_path)


def apply_trip_fixes(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the hand-made corrections to a stored copy of the trip table."""
    trips = read_table(spark, tables, "trips")
    fixes = read_table(spark, tables, "trip_fixes")
    stored = work_path(spark, "trips_fixed", folder_key(tables))
    replace_table(spark, T.dedupe_trips(trips), stored)
    return merge_trip_fixes(spark, stored, fixes).select(*T.TRIP_COLUMNS)


APPLY_TRIP_FIXES_SQL = """
WITH f AS (
  SELECT DISTINCT fix_id, trip_id, passenger_count, dropoff_lon, dropoff_lat, dropoff_ts, fixed_ts,
    CASE WHEN lower(trim(action)) IN ('update', 'upsert') THEN 'update'
         WHEN lower(trim(action)) = 'delete' THEN 'delete' END AS kind
  FROM trip_fixes),
d AS (SELECT DISTINCT trip_id FROM f WHERE kind = 'delete'),
u AS (
  SELECT trip_id,
    arg_max(passenger_count, (fixed_ts, fix_id)) FILTER (WHERE passenger_count IS NOT NULL) AS pc,
    arg_max(dropoff_lon, (fixed_ts, fix_id)) FILTER (WHERE dropoff_lon IS NOT NULL) AS lon,
    arg_max(dropoff_lat, (fixed_ts, fix_id)) FILTER (WHERE dropoff_lat IS NOT NULL) AS lat,
    arg_max(dropoff_ts, (fixed_ts, fix_id)) FILTER (WHERE dropoff_ts IS NOT NULL) AS ts
  FROM f WHERE kind = 'update' GROUP BY trip_id)
SELECT t.trip_id, t.vendor_id, t.pickup_ts, coalesce(u.ts, t.dropoff_ts) AS dropoff_ts,
  coalesce(u.pc, t.passenger_count) AS passenger_count, t.trip_distance, t.pickup_lon, t.pickup_lat,
  t.rate_code, t.store_and_fwd_flag, coalesce(u.lon, t.dropoff_lon) AS dropoff_lon,
  coalesce(u.lat, t.dropoff_lat) AS dropoff_lat, t.payment_type, t.fare_amount, t.tip_amount,
  t.tolls_amount, t.total_amount, t.received_ts
FROM (SELECT DISTINCT * FROM trips) t LEFT JOIN u USING (trip_id)
WHERE t.trip_id NOT IN (SELECT trip_id FROM d)
"""

