"""The typed trip landing table: copies, corrections and weighted points.

The landing receives some records twice (identical rows, same ``trip_id``).
Every count in this library takes a trip once: ``dedupe_trips`` is a keyed
aggregate whose map-side partial step collapses copies before the shuffle,
however many copies one trip has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.operators.grid import DEFAULT_SPEC, GridSpec

TRIP_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "pickup_lon",
    "pickup_lat",
    "rate_code",
    "store_and_fwd_flag",
    "dropoff_lon",
    "dropoff_lat",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "received_ts",
)
FIXED_FIELDS = ("passenger_count", "dropoff_lon", "dropoff_lat", "dropoff_ts")


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id; copies are identical, so any one stands for all."""
    return trips.dropDuplicates(["trip_id"])


def trips_in_period(trips: DataFrame, first_day: dt.date, last_day: dt.date, ts: str = "dropoff_ts") -> DataFrame:
    """Rows whose timestamp falls on a date of [first_day, last_day]."""
    return trips.filter(F.to_date(F.col(ts)).between(F.lit(first_day), F.lit(last_day)))


def trips_in_area(trips: DataFrame, spec: GridSpec = DEFAULT_SPEC, lon: str = "dropoff_lon", lat: str = "dropoff_lat") -> DataFrame:
    """Rows whose position lies in the study rectangle, edges included."""
    return trips.filter(spec.in_area(F.col(lon), F.col(lat)))


def trips_to_points(
    trips: DataFrame,
    spec: GridSpec | None = DEFAULT_SPEC,
    weight: Column | None = None,
    dedupe: bool = True,
    keep: tuple[str, ...] = (),
    count_trips: bool = False,
) -> DataFrame:
    """Validated weighted drop-off points, one per trip.

    A point needs a drop-off time, a passenger count and a position; with
    ``count_trips`` each trip weighs 1, and one without a passenger count is a point too. With a
    ``spec`` the time must fall in its period and the position in its area
    (``spec=None`` leaves that to the caller). ``weight`` defaults to the
    passenger count (zero and negative included); pass ``F.lit(1)`` to
    count trips. Returns ``trip_id, day, lon, lat, weight, ts`` plus ``keep``.
    """
    if weight is None:
        weight = F.lit(1) if count_trips else F.col("passenger_count")
    condition = (
        F.col("dropoff_ts").isNotNull()
        & (F.lit(count_trips) | F.col("passenger_count").isNotNull())
        & F.col("dropoff_lon").isNotNull()
        & F.col("dropoff_lat").isNotNull()
    )
    if spec is not None:
        condition = (
            condition
            & spec.in_area(F.col("dropoff_lon"), F.col("dropoff_lat"))
            & spec.in_period(F.to_date(F.col("dropoff_ts")))
        )
    valid = trips.filter(condition)
    if dedupe:
        valid = dedupe_trips(valid)
    return valid.select(
        "trip_id",
        F.to_date("dropoff_ts").alias("day"),
        F.col("dropoff_lon").alias("lon"),
        F.col("dropoff_lat").alias("lat"),
        weight.cast("long").alias("weight"),
        F.col("dropoff_ts").alias("ts"),
        *keep,
    )


def normalised_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes taken once each, with ``kind`` = update, delete or NULL (ignored)."""
    action = F.lower(F.trim(F.col("action")))
    kind = F.when(action.isin("update", "upsert"), F.lit("update")).when(action == "delete", F.lit("delete"))
    return fixes.dropDuplicates(["fix_id"]).withColumn("kind", kind).filter(F.col("kind").isNotNull())


def latest_fix_values(fixes: DataFrame) -> DataFrame:
    """Per trip: whether any delete exists, and per field the latest non-null update.

    Latest means highest ``(fixed_ts, fix_id)``; a struct max carries the value
    along with its ordering, so this is one partial-aggregated pass.
    """
    f = normalised_fixes(fixes)
    is_update = F.col("kind") == "update"
    aggs = [F.max(F.col("kind") == "delete").alias("deleted")]
    for name in FIXED_FIELDS:
        ordered = F.when(
            is_update & F.col(name).isNotNull(), F.struct(F.col("fixed_ts"), F.col("fix_id"), F.col(name).alias("v"))
        )
        aggs.append(F.max(ordered).getField("v").alias(f"new_{name}"))
    return f.groupBy("trip_id").agg(*aggs)


def apply_fixes(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Trips (once each) with updates applied and deleted trips removed.

    Fixes naming absent trips insert nothing; applying the same fixes twice
    gives the same table.
    """
    latest = latest_fix_values(fixes)
    joined = dedupe_trips(trips).join(latest, "trip_id", "left")
    kept = joined.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    return kept.select(
        *[
            F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) if c in FIXED_FIELDS else F.col(c)
            for c in TRIP_COLUMNS
        ]
    )
