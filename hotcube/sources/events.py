"""Stand-in points for the shared ``events`` table, which has no coordinates.

Each event gets a deterministic synthetic position from its ids, denser in
the middle of a small box, and a weight of ``event_id mod 7``. The square
term is computed in DECIMAL(38, 0) so large ids cannot overflow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.operators.grid import GridSpec

# Grid of the events stand-in job: 0.01 degree cells, 30 daily layers.
EVENTS_SPEC = GridSpec(
    cell_size=0.01,
    step_days=1,
    min_lon=-74.1,
    max_lon=-73.9,
    min_lat=40.5,
    max_lat=40.9,
    first_day=dt.date(2024, 1, 1),
    days=30,
)


def events_to_points(events: DataFrame) -> DataFrame:
    """``day, lon, lat, weight`` of every event with the needed fields."""
    eid = F.col("event_id")
    uid = F.col("user_id")
    big = "decimal(38,0)"
    lon = (F.lit(-7410005) + F.lit(10) * ((eid * 7919) % 1009 + (uid * 613) % 997)) / F.lit(1e5)
    lat_mix = (eid.cast(big) * eid.cast(big) + uid.cast(big)) % 2207
    lat = (F.lit(4048005) + F.lit(10) * ((eid * 104729) % 2203 + lat_mix.cast("long"))) / F.lit(1e5)
    points = events.select(
        F.to_date("ts").alias("day"),
        lon.cast("double").alias("lon"),
        lat.cast("double").alias("lat"),
        (eid % 7).alias("weight"),
    )
    return points.dropna(subset=["day", "lon", "lat", "weight"])
