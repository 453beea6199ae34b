"""Alerts on squares where an hour's drop-offs far exceed what the square usually sees.

Trips stream in as they are received. An hour closes one hour after its end; trips of that hour
received later no longer count. A square surges in a closed hour with at least ``LEAST`` trips and
``TIMES`` times the hourly mean of the ``BASELINE`` hours before. An alert is an unbroken
run of such hours: it is raised when the first one closes and cleared when an hour closes without surge.

Each square keeps its counts of the baseline hours and its open alert as streaming state, and wakes up when its
next hour closes, with or without new trips. What happened is written by a sink that commits
each micro-batch once, so restarts neither lose nor repeat alerts.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hotcube.operators.grid import DEFAULT_SPEC, cell_index, wall_micros
from hotcube.plans.storage import read_or_empty
from hotcube.streaming.streams import run_to_files, use_rocksdb_state

SPEC = DEFAULT_SPEC
#: Edge of the watched squares in degrees.
SIZE = 0.01
#: Trips an hour needs to surge, hours of its baseline, and how far it must exceed their mean.
LEAST, BASELINE, TIMES = 4, 168, 5
#: Copies of a trip arrive within this time.
LATENESS = "1 minute"

_HOUR = 3_600_000_000
_FIRST = int(dt.datetime.combine(SPEC.first_day, dt.time(), dt.timezone.utc).timestamp()) // 3600
_EVENTS = "x long, y long, event string, start_hour long, hour long, peak long, trips long"


def close_hours(counts: dict[int, int], alert: list[int] | None, after: int, until: int) -> tuple[list[tuple], list[int] | None]:
    """(events, open alert) once the hours ``after`` < h <= ``until`` of a square have closed.

    ``counts`` holds the trips of each hour, from the baseline of the first one on. An alert is
    ``[first hour, last hour, peak, trips]``.
    """
    events = []

    def clear() -> None:
        events.append(("cleared", *alert))

    for hour in sorted(h for h in counts if after < h <= until):
        n = counts[hour]
        usual = sum(c for h, c in counts.items() if hour - BASELINE <= h < hour)
        surges = hour >= _FIRST + BASELINE and n >= LEAST and BASELINE * n >= TIMES * usual
        if alert and (alert[1] < hour - 1 or not surges):
            clear()
            alert = None
        if surges:
            events.append(("raised" if alert is None else "continued", *(alert := _longer(alert, hour, n))))
    if alert and alert[1] < until:
        clear()
        alert = None
    return events, alert


def _longer(alert: list[int] | None, hour: int, n: int) -> list[int]:
    return [hour, hour, n, n] if alert is None else [alert[0], hour, max(alert[2], n), alert[3] + n]


def _watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count a square's new trips and close the hours that have passed."""
    counts, alert, closed = ({}, None, 0) if not state.exists else json.loads(state.get[0])
    counts = {int(h): n for h, n in counts.items()}
    if not state.hasTimedOut:
        for frame in frames:
            for hour, n in frame["hour"].value_counts().items():
                counts[int(hour)] = counts.get(int(hour), 0) + int(n)
    # An hour closes one hour after its end.
    until = max(closed, state.getCurrentWatermarkMs() // 3_600_000 - 2)
    events, alert = close_hours(counts, alert, closed, until)
    waiting = [h for h in counts if h > until]
    counts = {h: n for h, n in counts.items() if h > until - BASELINE}
    if counts:
        state.update((json.dumps([counts, alert, until]),))
        # Next: the hour after an alert's last, the first one with trips, or the day the baseline is forgotten.
        wake = until + 1 if alert else min(waiting) if waiting else max(counts) + BASELINE
        state.setTimeoutTimestamp(max((wake + 2) * 3_600_000, state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()
    if events:
        rows = [(*key, *e) for e in events]
        yield pd.DataFrame(rows, columns=["x", "y", "event", "start_hour", "hour", "peak", "trips"])


def surge_alert_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    out_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write an event to ``out_path`` whenever an alert is raised, continued or cleared.

    ``source`` holds trip files in the order of their ``received_ts``, which is the stream's clock.
    """
    use_rocksdb_state(spark)
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    trips = spark.readStream.schema(schema).options(**options).parquet(source)
    seen, hour = wall_micros(F.col("received_ts")), F.floor(wall_micros(F.col("dropoff_ts")) / _HOUR)
    trips = trips.select(
        "trip_id", "dropoff_ts", "dropoff_lon", "dropoff_lat", F.timestamp_micros(seen).alias("seen"), hour.cast("long").alias("hour")
    )
    now = F.unix_micros("seen")
    counted = (
        SPEC.in_area(F.col("dropoff_lon"), F.col("dropoff_lat"))
        & SPEC.in_period(F.to_date("dropoff_ts"))
        & (wall_micros(F.col("dropoff_ts")) <= now)
        & (now < (F.col("hour") + 2) * _HOUR)
    )
    events = (
        trips.withWatermark("seen", LATENESS)
        # One condition on the clock's column: split up, parts of it would keep other trips from moving the clock.
        .filter(F.when(F.col("seen").isNotNull(), counted).otherwise(False))
        .dropDuplicatesWithinWatermark(["trip_id"])
        .select("seen", "hour", cell_index(F.col("dropoff_lon"), SIZE).alias("x"), cell_index(F.col("dropoff_lat"), SIZE).alias("y"))
        .groupBy("x", "y")
        .applyInPandasWithState(_watch, _EVENTS, "state string", "append", GroupStateTimeout.EventTimeTimeout)
    )
    return run_to_files(events, out_path, checkpoint_path, available_now)


def read_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per alert so far, open ones included: its hours, the highest count and all its trips."""
    time = lambda hour: F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    return (
        read_or_empty(spark, out_path, _EVENTS)
        .groupBy("x", "y", "start_hour")
        .agg(F.max("hour").alias("hour"), F.max("peak").alias("peak"), F.max("trips").alias("trips"))
        .select("x", "y", time(F.col("start_hour")).alias("start_ts"), time(F.col("hour") + 1).alias("end_ts"), "peak", "trips")
    )


SURGE_ALERTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT trip_id, date_trunc('hour', dropoff_ts) AS h, CAST(trunc(dropoff_lon / 1e-2) AS BIGINT) AS x,
    CAST(trunc(dropoff_lat / 1e-2) AS BIGINT) AS y
  FROM trips WHERE year(dropoff_ts) = 2015 AND dropoff_lon BETWEEN -74.3 AND -73.25 AND dropoff_lat BETWEEN 40.5 AND 40.9
    AND dropoff_ts <= received_ts AND received_ts < date_trunc('hour', dropoff_ts) + INTERVAL 2 HOUR),
c AS (SELECT x, y, h, count(*) AS n FROM p GROUP BY ALL),
s AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY x, y ORDER BY h RANGE BETWEEN INTERVAL {BASELINE} HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS usual
  FROM c),
r AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY x, y ORDER BY h) AS run
  FROM s WHERE n >= {LEAST} AND {BASELINE} * n >= {TIMES} * usual AND h >= TIMESTAMP '2015-01-01' + INTERVAL {BASELINE} HOUR)
SELECT x, y, min(h) AS start_ts, max(h) + INTERVAL 1 HOUR AS end_ts, max(n) AS peak, CAST(sum(n) AS BIGINT) AS trips
FROM r GROUP BY x, y, run
"""
