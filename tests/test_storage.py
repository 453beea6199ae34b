"""Stored tables after a stop, and inputs that arrive late or hold nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hotcube.operators.components import connected_components
from hotcube.operators.tiles import assign_tiles
from hotcube.plans import report_jobs
from hotcube.plans.line_jobs import land_lines
from hotcube.plans.maintenance import merge_received_days
from hotcube.plans.report_jobs import spec_cells
from hotcube.session import FileSystemPaths, fresh_path, work_path

TRIP = "trip_id bigint, received_ts timestamp_ntz, dropoff_ts timestamp_ntz, dropoff_lon double, dropoff_lat double, passenger_count int"


def test_landing_another_input_keeps_the_first_ones_rejects(spark):
    base = fresh_path(spark, "landing")
    for name in ("first", "second", "second"):
        # Made-up unreadable lines.
        lines = spark.createDataFrame([(f"{name},x",)], "value string")
        assert land_lines(lines, f"{base}/points", f"{base}/rejects", name).count() == 0
    assert sorted(r.value for r in spark.read.parquet(f"{base}/rejects").collect()) == ["first,x", "second,x"]


def test_a_received_day_that_lands_late_counts(spark):
    def trip(i, received, passengers):
        return (i, dt.datetime(2015, 3, received), dt.datetime(2015, 3, 1, 8), -73.9, 40.7, passengers)

    state = fresh_path(spark, "merge")
    later = spark.createDataFrame([trip(1, 5, 1), trip(2, 6, 1)], TRIP)
    assert merge_received_days(spark, later, state).agg(F.sum("value")).first()[0] == 2
    late = later.unionByName(spark.createDataFrame([trip(3, 2, 4), (4, None, None, None, None, None)], TRIP))
    assert merge_received_days(spark, late, state).agg(F.sum("value")).first()[0] == 6
    assert merge_received_days(spark, late, state).agg(F.sum("value")).first()[0] == 6


def test_more_than_a_thousand_run_settings(spark):
    row = (0.01, 1, -74.0, -73.0, 40.0, 41.0, dt.date(2015, 1, 1), 2, "trunc", False, "")
    schema = (
        "spec_id int, cell_size double, step_days int, min_lon double, max_lon double, min_lat double, "
        "max_lat double, first_day date, days int, rounding string, legacy boolean, note string"
    )
    specs = spark.createDataFrame([(i, *row) for i in range(1100)], schema)
    points = spark.createDataFrame([(dt.date(2015, 1, 2), -73.5, 40.5, 1)], "day date, lon double, lat double, weight int")
    assert spec_cells(points, specs).count() == 1100


def test_tiles_refuse_negative_indices(spark):
    cube = spark.createDataFrame([(-60, 0, 0)], "rx bigint, ry bigint, rt bigint")
    with pytest.raises(Exception, match="must not be negative"):
        assign_tiles(cube).collect()


def test_components_leave_only_what_their_result_reads(spark):
    folders = lambda: set(FileSystemPaths(spark).list(work_path(spark, "stored")))
    before = folders()
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    found = connected_components(links)
    assert len(folders() - before) == 1
    assert found.where("component = 0").count() == 41


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1050)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(41)} | {i: 1000 for i in range(1000, 1050)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_day_merged_before_it_ended_is_completed(spark):
    def trip(i, hour):
        return (i, dt.datetime(2015, 3, 5, hour), dt.datetime(2015, 3, 1, 8), -73.9, 40.7, 1)

    state = fresh_path(spark, "merge")
    total = lambda *rows: merge_received_days(spark, spark.createDataFrame(rows, TRIP), state).agg(F.sum("value")).first()[0]
    assert total(trip(1, 9)) == 1
    assert total(trip(1, 9), trip(2, 21)) == 2
    assert total(trip(1, 9), trip(2, 21)) == 2


def test_landings_of_one_day_do_not_replace_each_other(spark):
    base = fresh_path(spark, "landing")
    line = lambda lon: f"1,2015-03-01 08:00:00,2015-03-01 08:10:00,1,0,0,0,0,0,{lon},40.7"
    land = lambda name, *lons: land_lines(
        spark.createDataFrame([(line(lon),) for lon in lons], "value string"), f"{base}/points", f"{base}/rejects", name
    )
    assert land("first", -73.9, -73.8).count() == 2
    assert land("second", -73.7).count() == 3
    assert sorted(r.lon for r in land("first", -73.6).collect()) == [-73.7, -73.6]


def test_the_daily_report_resumes_and_sees_new_files_at_any_depth(spark, monkeypatch):
    base = fresh_path(spark, "daily")
    # Made-up trips on a few squares, so that some stand out.
    line = lambda i: f"1,2015-03-01 08:00:00,2015-03-01 08:10:00,{i % 4},0,0,0,0,0,{-73.9 - i % 7 / 1000},40.7"
    write = lambda name, rows: spark.createDataFrame([(line(i),) for i in rows], "value string").write.text(f"{base}/in/{name}")
    run = lambda name: sorted(map(tuple, report_jobs.daily_report(spark, f"{base}/in", f"{base}/{name}.txt", f"{base}/{name}").collect()))
    write("a", range(40))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(report_jobs, "publish_text", stop)
    with pytest.raises(RuntimeError):
        run("stopped")
    monkeypatch.undo()
    assert not FileSystemPaths(spark).exists(f"{base}/stopped.txt")
    first = run("stopped")
    assert first == run("whole") and len(first) == 7
    write("b/deeper", range(3))
    second = run("stopped")
    assert second == run("fresh") != first


def test_pages_come_from_one_stored_ranking(spark, tables, monkeypatch):
    whole = report_jobs.rank_all_cells(spark, tables).toPandas().sort_values("rank")
    # Scoring again would fail now.
    monkeypatch.setattr(report_jobs, "score_points", None)
    page = report_jobs.rank_all_cells(spark, tables, offset=10, limit=5).toPandas().sort_values("rank")
    assert list(page["rank"]) == [11, 12, 13, 14, 15]
    assert page.reset_index(drop=True).equals(whole[10:15].reset_index(drop=True))
