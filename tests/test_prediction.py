"""Square-by-day panels against a brute-force calculation, and held-out accuracy of the models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hotcube.operators.grid import GridSpec
from hotcube.operators.panel import LAGS, busy_squares, square_day_panel, with_history
from hotcube.plans.prediction_jobs import classify_from_cube, day_scores, forecast_from_cube

SPEC = GridSpec(cell_size=0.01, days=120)


def cube_frame(spark, rows):
    return spark.createDataFrame(rows, "x bigint, y bigint, t bigint, value bigint")


def test_panel_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    cells = {}
    for x, y in [(0, 0), (0, 1), (1, 1), (5, 5), (6, 5)]:
        for t in rng.choice(np.arange(1, 21), size=9, replace=False):
            cells[(x, y, int(t))] = int(rng.integers(0, 9))
    cube = cube_frame(spark, [(*k, v) for k, v in cells.items()])
    squares = busy_squares(cube, 9)
    panel = with_history(square_day_panel(cube, squares, 1, 20), ("value", "area"))
    got = {(r["x"], r["y"], r["t"]): r for r in panel.collect()}
    assert len(got) == 5 * 20

    def value(x, y, t):
        return cells.get((x, y, t), 0)

    for (x, y, t), r in got.items():
        area = sum(value(x + dx, y + dy, t) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
        assert (r["value"], r["area"]) == (value(x, y, t), area)
        for k in range(LAGS):
            assert r[f"value_lag{k}"] == (value(x, y, t - k) if t - k >= 1 else 0)
        window = [value(x, y, d) for d in range(max(1, t - LAGS + 1), t + 1)]
        assert r["value_mean"] == pytest.approx(sum(window) / len(window))
        assert r["next_value"] == (value(x, y, t + 1) if t < 20 else None)


def weekly_cube(spark):
    """Three squares whose weight repeats every seven days, plus a quiet square."""
    rows = []
    for x, y, base in [(10, 10, 5), (12, 10, 9), (20, 30, 2)]:
        for t in range(1, 121):
            rows.append((x, y, t, base + 6 * (t % 7 == 3) + 2 * (t % 7 == 5)))
    rows += [(50, 50, t, 1) for t in range(1, 121, 15)]
    return cube_frame(spark, rows)


def test_forecast_learns_a_weekly_pattern(spark):
    result = forecast_from_cube(weekly_cube(spark), SPEC, min_days=10, test_days=20).cache()
    assert result.select("x", "y").distinct().count() == 3
    assert result.filter(F.col("split") == "forecast").count() == 3
    test = result.filter(F.col("split") == "test")
    assert test.count() == 3 * 20
    errors = test.agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("naive"),
    ).first()
    assert errors["model"] < 0.05
    assert errors["naive"] > 1.0
    result.unpersist()


def test_classifier_ranks_next_day_hot_spots(spark):
    cube = weekly_cube(spark)
    # Scores made up for the test: a square is a significant hot spot on its peak weekday.
    scores = cube.select(
        "x",
        "y",
        "t",
        F.when(F.col("t") % 7 == 3, F.lit(4.0)).otherwise(F.lit(-0.5)).alias("z_score"),
        F.when(F.col("t") % 7 == 3, F.lit(1e-5)).otherwise(F.lit(0.3)).alias("p_value"),
    )
    result = classify_from_cube(cube, scores, SPEC, min_days=10, test_days=20)
    test = result.filter(F.col("split") == "test").select(
        F.col("score").alias("rawPrediction"), F.col("hot").cast("double").alias("label")
    )
    assert test.filter("label = 1").count() > 0
    assert BinaryClassificationEvaluator().evaluate(test) > 0.99


def test_held_out_days_choose_no_square_and_move_no_score(spark):
    cube = weekly_cube(spark)
    late = cube_frame(spark, [(70, 70, t, 500) for t in range(101, 121)])
    both = cube.unionByName(late)
    squares = forecast_from_cube(both, SPEC, min_days=10, test_days=20).select("x").distinct().collect()
    assert sorted(r.x for r in squares) == [10, 12, 20]
    before, after = ({(r.x, r.y, r.t): r.z_score for r in day_scores(c, SPEC, 20).collect()} for c in (cube, both))
    assert before == {k: z for k, z in after.items() if k[0] != 70}


def test_without_busy_squares_predictions_are_empty(spark):
    cube = weekly_cube(spark)
    assert forecast_from_cube(cube, SPEC, min_days=200).count() == 0
    assert classify_from_cube(cube, day_scores(cube, SPEC), SPEC, min_days=200).count() == 0
