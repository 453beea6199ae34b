"""Next-day predictions per busy grid square: demand forecast and hot-spot ranking.

Both jobs learn from a square-by-day panel of the 2015 drop-off cube at 0.01°
(about a kilometre) with daily layers: each square's last seven days of
weight, of the weight of its 3x3 surroundings and, for the ranking, of its
Gi* z-score. The models are Spark ML estimators, fitted by distributed
aggregation over the panel; the last ``test_days`` days are held out so the
output carries its own test rows, and the day after the period is forecast.
Busy squares and score moments are taken from the training days alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.operators import grid as G
from hotcube.operators.panel import LAGS, busy_squares, square_day_panel, with_history
from hotcube.operators.cube import global_moments
from hotcube.operators.neighbours import box_weight, neighbourhood_sum
from hotcube.operators.stats import attach_moments, is_significant, z_expression
from hotcube.plans.hotspots import cube_of_points
from hotcube.session import checkpoint, stored
from hotcube.sources.tables import read_table
from hotcube.sources.trips import trips_to_points

PANEL_SPEC = G.DEFAULT_SPEC.with_(cell_size=0.01)
MIN_ACTIVE_DAYS = 30
TEST_DAYS = 60
HOT_ALPHA = 0.01
# Weekday indicators of the predicted day, Sunday (1) left out as the baseline.
WEEKDAYS = (2, 3, 4, 5, 6, 7)


def _split(target_t: F.Column, has_label: F.Column, last_t: int, test_days: int) -> F.Column:
    return (
        F.when(~has_label, F.lit("forecast"))
        .when(target_t > F.lit(last_t - test_days), F.lit("test"))
        .otherwise(F.lit("train"))
    )


def _features(panel: DataFrame, history: tuple[str, ...], first_day: dt.date) -> tuple[DataFrame, list[str]]:
    # Daily layers are 1-based, so the day after layer t is first_day + t.
    out = panel.withColumn("day", F.date_add(F.lit(first_day), F.col("t").cast("int")))
    names = [f"{c}_lag{k}" for c in history for k in range(LAGS)] + ["value_mean"]
    for d in WEEKDAYS:
        out = out.withColumn(f"weekday_{d}", (F.dayofweek("day") == F.lit(d)).cast("double"))
        names.append(f"weekday_{d}")
    return VectorAssembler(inputCols=names, outputCol="features").transform(out), names


def forecast_from_cube(
    cube: DataFrame, spec: G.GridSpec, min_days: int = MIN_ACTIVE_DAYS, test_days: int = TEST_DAYS
) -> DataFrame:
    """Next-day weight of every busy square of a daily cube ``x, y, t, value``.

    Returns ``x, y, day, actual, predicted, persistence, split``: ``actual``
    is NULL on the forecast day after the period, ``persistence`` is the
    naive forecast (the same as the day before) to judge the model against.
    Without busy squares the result is empty.
    """
    first_t, last_t = spec.layer_range
    squares = busy_squares(cube.filter(F.col("t") <= last_t - test_days), min_days)
    panel = with_history(square_day_panel(cube, squares, first_t, last_t), ("value", "area"))
    rows, _ = _features(panel, ("value", "area"), spec.first_day)
    rows = rows.withColumn("split", _split(F.col("t") + 1, F.col("next_value").isNotNull(), last_t, test_days))
    rows = checkpoint(rows.select("x", "y", "t", "day", "features", "next_value", "value", "split"))
    train = rows.filter(F.col("split") == "train")
    if train.isEmpty():
        predicted = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        learner = LinearRegression(featuresCol="features", labelCol="next_value", regParam=1e-6, maxIter=200)
        predicted = learner.fit(train).transform(rows)
    return predicted.select(
        "x",
        "y",
        "day",
        F.col("next_value").cast("long").alias("actual"),
        F.when(F.col("prediction") > 0, F.col("prediction")).when(F.col("prediction") <= 0, 0.0).alias("predicted"),
        F.col("value").alias("persistence"),
        "split",
    )


def classify_from_cube(
    cube: DataFrame,
    scores: DataFrame,
    spec: G.GridSpec,
    min_days: int = MIN_ACTIVE_DAYS,
    test_days: int = TEST_DAYS,
    alpha: float = HOT_ALPHA,
) -> DataFrame:
    """Ranking score for each busy square being a significant hot spot the next day.

    ``scores`` holds ``x, y, t, z_score`` of the occupied cells.
    Returns ``x, y, day, score, hot, split``; ``hot`` is NULL on the forecast day.
    Without busy squares the result is empty.
    """
    first_t, last_t = spec.layer_range
    squares = busy_squares(cube.filter(F.col("t") <= last_t - test_days), min_days)
    panel = square_day_panel(cube, squares, first_t, last_t)
    z = scores.select("x", "y", "t", "z_score", is_significant(F.col("z_score"), alpha).alias("_hot"))
    panel = panel.join(z, ["x", "y", "t"], "left").select(
        "x",
        "y",
        "t",
        "value",
        "area",
        F.coalesce("z_score", F.lit(0.0)).alias("z"),
        F.coalesce("_hot", F.lit(False)).cast("double").alias("hot_now"),
    )
    panel = with_history(panel, ("value", "area", "z", "hot_now"))
    panel = panel.withColumn("next_hot", F.lead("hot_now", 1).over(Window.partitionBy("x", "y").orderBy("t")))
    rows, _ = _features(panel, ("value", "area", "z", "hot_now"), spec.first_day)
    rows = rows.withColumn("split", _split(F.col("t") + 1, F.col("next_hot").isNotNull(), last_t, test_days))
    rows = checkpoint(rows.select("x", "y", "t", "day", "features", "next_hot", "split"))
    train = rows.filter(F.col("split") == "train")
    if train.isEmpty():
        scored = rows.withColumn("score", F.lit(None).cast("double"))
    else:
        learner = LogisticRegression(featuresCol="features", labelCol="next_hot", regParam=1e-4, maxIter=200)
        scored = learner.fit(train).transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "x",
        "y",
        "day",
        "score",
        (F.col("next_hot") > 0).alias("hot"),
        "split",
    )


def day_scores(cube: DataFrame, spec: G.GridSpec, test_days: int = TEST_DAYS) -> DataFrame:
    """Gi* of each occupied cell among the 3x3 squares of its own day.

    A box reaching into the next day would give away what is to be predicted. Mean
    and spread are those of the training days.
    """
    first_t, last_t = spec.layer_range
    train_days = last_t - test_days - first_t + 1
    n = spec.population // (last_t - first_t + 1) * train_days
    moments = global_moments(cube.filter(F.col("t") <= last_t - test_days), n).select("n_cells", "mean", "sd")
    cells = attach_moments(neighbourhood_sum(cube, time_radius=0), moments)
    z = z_expression(F.col("local_sum"), F.col("n_cells"), F.col("mean"), F.col("sd"), box_weight(1, 0), False)
    return cells.select("x", "y", "t", z.alias("z_score"))


def _daily_cube(spark: SparkSession, tables: str) -> DataFrame:
    return stored(cube_of_points(trips_to_points(read_table(spark, tables, "trips"), PANEL_SPEC), PANEL_SPEC))


def cell_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day drop-off weight of each busy 0.01° square, learnt from its recent days and surroundings."""
    return forecast_from_cube(_daily_cube(spark, tables), PANEL_SPEC)


def hotspot_day_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Score for each busy 0.01° square being a significant hot spot the next day."""
    cube = _daily_cube(spark, tables)
    return classify_from_cube(cube, day_scores(cube, PANEL_SPEC), PANEL_SPEC)
