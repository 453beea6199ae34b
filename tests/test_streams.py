"""Streams that are stopped and started again against ones that run through, over trips of the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import difference, duckdb_over
from hotcube.session import fresh_path
from hotcube.sources.tables import read_table
from hotcube.streaming.alerts import SURGE_ALERTS_SQL, read_alerts, surge_alert_stream


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """(folder of sf0.1, its trips in four parts by the time they were received)."""
    folder = f"{data_root}/sf0.1"
    trips = read_table(spark, folder, "trips")
    cuts = [dt.datetime(2015, m, 1) for m in (1, 5, 8, 11)] + [dt.datetime(2099, 1, 1)]
    return folder, [trips.filter((F.col("received_ts") >= a) & (F.col("received_ts") < b)).coalesce(1) for a, b in zip(cuts, cuts[1:])]


def test_surge_alerts_survive_restarts(spark, arrivals):
    folder, parts = arrivals
    base, schema = fresh_path(spark, "alerts"), parts[0].schema
    for part in parts:
        part.write.mode("append").parquet(f"{base}/in")
        surge_alert_stream(spark, f"{base}/in", schema, f"{base}/events", f"{base}/checkpoint")
    found = read_alerts(spark, f"{base}/events").toPandas()
    assert len(found) > 10 and difference(found, duckdb_over(folder).execute(SURGE_ALERTS_SQL).fetchdf()) is None
    events = spark.read.parquet(f"{base}/events").groupBy("x", "y", "start_hour").pivot("event", ["raised", "cleared"]).count()
    assert events.filter("raised <> 1 or cleared <> 1 or raised is null or cleared is null").count() == 0
