"""Trend categories and samples on small tables made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotcube.plans.analysis_jobs import FIRST_WEEK, LAST_WEEK, sampled_trips, trend_categories, weekly_scores


def test_planted_trends_get_their_category(spark):
    planted = {
        "new": lambda t: 5.0 if t == LAST_WEEK else -0.1,
        "intensifying": lambda t: 5 + 0.1 * t,
        "diminishing": lambda t: 12 - 0.1 * t,
        "persistent": lambda t: 6 + 0.5 * (-1) ** t,
        "sporadic": lambda t: 4.0 if t % 5 == 0 else 0.0,
        "never hot": lambda t: 0.0,
    }
    weeks = range(FIRST_WEEK, LAST_WEEK + 1)
    rows = [(i, 0, t, float(z(t))) for i, z in enumerate(planted.values()) for t in weeks]
    scores = spark.createDataFrame(rows, "x bigint, y bigint, t bigint, z_score double")
    found = {r.x: r.category for r in trend_categories(scores, len(weeks), LAST_WEEK).collect()}
    assert found == dict(enumerate(list(planted)[:5]))


def test_weeks_without_points_are_scored(spark):
    points = spark.sql("select date'2015-03-03' day, -73.9 lon, 40.7 lat, 3L weight")
    scores = {r.t: (r.value, r.local_sum) for r in weekly_scores(points).collect()}
    week = (31 + 28 + 3) // 7
    assert set(scores) == set(range(FIRST_WEEK, LAST_WEEK + 1))
    assert scores[week] == (3, 3) and scores[week + 1] == (0, 3) and scores[week + 2] == (0, 0)


def test_a_sample_does_not_depend_on_partitions(spark):
    trips = spark.range(20_000).select(F.col("id").alias("trip_id"))
    one, other = (sampled_trips(trips.repartition(n), 0.1).orderBy("trip_id").collect() for n in (1, 7))
    assert one == other and 1800 < len(one) < 2200
