"""Physical plans: JVM-side evaluation, pruned scans and no unbounded joins."""

from __future__ import annotations

import re

import pytest

from hotcube.plans import hotspots, report_jobs, trip_jobs
from hotcube.session import stored


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cube_plans(monkeypatch):
    """The plans of the cubes that a report stores on its way."""
    plans = []

    def spy(df):
        plans.append(physical_plan(df))
        return stored(df)

    monkeypatch.setattr(hotspots, "stored", spy)
    return plans


@pytest.mark.parametrize("job", ["weekly_hotspots", "events_hotspots", "gi_star_trips"])
def test_a_report_reads_its_input_once(spark, tables, cube_plans, job):
    report = physical_plan(getattr(report_jobs, job)(spark, tables))
    assert [plan.count("FileScan parquet") for plan in cube_plans] == [1]
    assert tables not in report and "FileScan parquet [x" in report


def test_trip_report_stays_in_the_jvm_and_prunes_its_scan(spark, tables, cube_plans):
    report = physical_plan(report_jobs.hotspot_top_cells_trips(spark, tables))
    plan = "\n".join([*cube_plans, report])
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans, plan
    for columns in scans:
        # only the columns the report needs, never the whole trip record
        assert "fare_amount" not in columns and "vendor_id" not in columns


def test_only_one_row_is_ever_joined_without_keys(spark, tables):
    """The moments are a single global row; every other join has keys."""
    plan = physical_plan(report_jobs.gi_star_trips(spark, tables))
    nested = [line for line in plan.split("\n") if "BroadcastNestedLoopJoin" in line]
    assert len(nested) == 1


def test_trip_filters_reach_the_scan(spark, tables):
    plan = physical_plan(trip_jobs.trips_in_period(spark, tables))
    pushed = re.search(r"PushedFilters: \[([^\]]*)", plan).group(1)
    assert "GreaterThanOrEqual(dropoff_ts" in pushed
