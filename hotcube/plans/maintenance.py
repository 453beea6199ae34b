"""Stateful batch jobs: a cube merged day by day, and a scored cube upserted.

Both keep their state under a folder of the shared work area and survive a
stop at any point:

``merge_received_days``
    Trips are batched by the calendar day they were received. The ids of
    counted trips live in a table partitioned by drop-off layer ``t`` (a
    trip's copies share ``t``), so the "already counted" check reads only the
    layers a batch touches. The cube is a table partitioned by ``t``; only
    touched layers are rewritten. Each cell remembers ``last_batch``, the
    latest day that added to it, and a day's contribution is applied only to
    cells whose ``last_batch`` is older, so re-running a day after a stop
    never counts it twice. A day is marked done last, with the number of its rows: one that
    was merged before it had ended is merged again.

``upsert_scored_cube``
    The scored cube (cells, box sums, z) and its moments are written as a new
    numbered version, committed by a marker written last; readers take the
    newest committed version. An upsert changes box sums only within one
    step of the batch's cells and refreshes z from the updated moments.
    Re-applying a batch id already in the version changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators import grid as G
from hotcube.operators.cube import build_cube, with_mean_sd
from hotcube.operators.neighbours import changed_sums
from hotcube.operators.stats import gi_star, z_expression
from hotcube.plans.storage import read_or_empty
from hotcube.plans.sql_fragments import cube_sql, scores_sql, trip_points_sql
from hotcube.session import FileSystemPaths, checkpoint, discard, stored
from hotcube.sources.trips import trips_to_points

SPEC = G.DEFAULT_SPEC
CELL = ["x", "y", "t"]
DONE = "day date, rows bigint"
COUNTED = "x bigint, y bigint, weight bigint, trip_id bigint, batch date, t bigint"


# --- cube merged by received day ---------------------------------------------

_read_or_empty = read_or_empty


def pending_days(spark: SparkSession, trips: DataFrame, state_dir: str) -> dict[dt.date, int]:
    """Received days with rows not yet merged, in order, and how many rows each has (one small row per calendar day)."""
    done = _read_or_empty(spark, f"{state_dir}/done", DONE)
    days = trips.groupBy(F.to_date("received_ts").alias("day")).agg(F.count(F.lit(1)).alias("rows")).dropna()
    return {r.day: r.rows for r in days.join(done, ["day", "rows"], "left_anti").orderBy("day").collect()}


def merge_received_days(
    spark: SparkSession, trips: DataFrame, state_dir: str, max_days: int | None = None
) -> DataFrame:
    """Fold pending received days into the stored cube; returns the cube.

    With ``max_days=1`` every call merges exactly the next undone day; with
    None all pending days are merged in one pass, which gives the same table
    because each trip counts once, on the first day it was received.
    """
    days = pending_days(spark, trips, state_dir)
    if max_days is not None:
        days = dict(list(days.items())[:max_days])
    cube_path, counted_path, done_path = (f"{state_dir}/{p}" for p in ("cube", "counted", "done"))
    if days:
        batch = trips.filter(F.to_date("received_ts").isin(list(days)))
        points = trips_to_points(batch, SPEC, dedupe=False, keep=("received_ts",))
        first_seen = points.groupBy("trip_id").agg(
            F.min_by(F.struct("day", "lon", "lat", "weight"), F.col("received_ts")).alias("p"),
            F.min(F.to_date("received_ts")).alias("batch"),
        )
        cells = G.bin_points(first_seen.select("trip_id", "batch", "p.*"), SPEC).select(
            "trip_id", "batch", *CELL, "weight"
        )
        known = _read_or_empty(spark, counted_path, COUNTED)
        key = ["t", "trip_id", "batch"]
        # The layers of a year are few, so the stored tables are read for the touched ones alone.
        cells = stored(cells)
        touched = [r.t for r in cells.select("t").distinct().collect()]
        # 1. remember the received trips; they form a set, so a day added
        #    again after a stop adds nothing
        (
            cells.join(known.filter(F.col("t").isin(touched)).select(*key), key, "left_anti")
            .repartitionByRange("t", "trip_id")
            .write.mode("append")
            .partitionBy("t")
            .parquet(counted_path)
        )
        # 2. sum the touched layers anew, each trip as first received, in
        #    whatever order the days landed
        layers = _read_or_empty(spark, counted_path, COUNTED).filter(F.col("t").isin(touched))
        first = layers.groupBy("t", "trip_id").agg(
            F.min_by(F.struct("x", "y", "weight"), F.col("batch")).alias("p"), F.min("batch").alias("batch")
        )
        cube = first.groupBy("p.x", "p.y", "t").agg(
            F.sum("p.weight").cast("long").alias("value"), F.max("batch").alias("last_batch")
        )
        (
            cube.repartitionByRange("t", "x", "y")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("t")
            .parquet(cube_path)
        )
        # 3. only now mark the days done
        spark.createDataFrame(list(days.items()), DONE).write.mode("append").parquet(done_path)
        discard(cells)
    merged = _read_or_empty(spark, cube_path, "x bigint, y bigint, t bigint, value bigint, last_batch date")
    return merged.select("x", "y", F.col("t").cast("long").alias("t"), "value", "last_batch")


# --- scored cube with upserts -------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[int]:
    fs = FileSystemPaths(spark)
    out = []
    for p in fs.list(root):
        name = p.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("v=") and fs.exists(f"{p}/COMMITTED"):
            out.append(int(name[2:]))
    return sorted(out)


def _read_version(spark: SparkSession, root: str, version: int) -> tuple[DataFrame, dict]:
    fs = FileSystemPaths(spark)
    meta = json.loads(fs.read_text(f"{root}/v={version}/COMMITTED"))
    return spark.read.parquet(f"{root}/v={version}/cells"), meta


def _write_version(spark: SparkSession, root: str, version: int, cells: DataFrame, meta: dict) -> None:
    cells.write.mode("overwrite").parquet(f"{root}/v={version}/cells")
    FileSystemPaths(spark).write_text(f"{root}/v={version}/COMMITTED", json.dumps(meta))


def current_scored_cube(spark: SparkSession, root: str) -> tuple[DataFrame, dict] | None:
    versions = _versions(spark, root)
    return _read_version(spark, root, versions[-1]) if versions else None


def upsert_scored_cube(
    spark: SparkSession, points: DataFrame, root: str, batch_id: str, n: int = SPEC.n_cells
) -> DataFrame:
    """Add a batch of binned points (``x, y, t, weight``) and refresh every z.

    The first batch scores its cube in full. Later batches: changed values
    give box-sum deltas scattered to the 27 positions around each changed
    cell; new cells also take the old values around them. Moments are updated
    from the value changes alone, then z is recomputed row by row (no shuffle).
    """
    current = current_scored_cube(spark, root)
    if current is not None and batch_id in current[1]["batches"]:
        return current[0]
    delta = checkpoint(build_cube(points, count_as=None).withColumnRenamed("value", "dv"))
    if current is None:
        cube = delta.withColumnRenamed("dv", "value")
        scored = gi_star(cube, n).select(*CELL, "value", "local_sum")
        scored = checkpoint(scored)
        sums = scored.agg(F.sum("value").alias("sum_v"), F.sum(F.col("value").cast("double") ** 2).alias("sum_v2")).first()
        meta = {"batches": [batch_id], "n": n, "sum_v": int(sums.sum_v or 0), "sum_v2": float(sums.sum_v2 or 0.0)}
        version = 1
        cells = scored
    else:
        old, meta = current
        updated = checkpoint(changed_sums(old, delta))
        change = updated.agg(
            F.sum(F.col("value") - F.col("old_value")).alias("dsum"),
            F.sum(F.col("value").cast("double") ** 2 - F.col("old_value").cast("double") ** 2).alias("dsq"),
        ).first()
        meta = {
            "batches": meta["batches"] + [batch_id],
            "n": meta["n"],
            "sum_v": meta["sum_v"] + int(change.dsum or 0),
            "sum_v2": meta["sum_v2"] + float(change.dsq or 0.0),
        }
        version = _versions(spark, root)[-1] + 1
        cells = updated.drop("old_value")
    moments = with_mean_sd(
        spark.createDataFrame([(meta["n"], meta["sum_v"], meta["sum_v2"])], "n_cells bigint, sum_v bigint, sum_v2 double")
    ).first()
    z = z_expression(F.col("local_sum"), F.lit(moments.n_cells), F.lit(moments.mean), F.lit(moments.sd), 27, False)
    _write_version(spark, root, version, cells.withColumn("z_score", z), meta)
    return _read_version(spark, root, version)[0]


# --- jobs on a data folder ------------------------------------------------------

UPSERT_CUTOFF = dt.datetime(2015, 7, 1)


def incremental_cube_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge every not yet merged received day of the trip table into the stored cube."""
    from hotcube.session import folder_key, work_path
    from hotcube.sources.tables import read_table

    state = work_path(spark, "incremental_cube", folder_key(tables))
    return merge_received_days(spark, read_table(spark, tables, "trips"), state)


def scored_cube_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Score the trips received before July 2015, then upsert the rest and rescore."""
    from hotcube.session import folder_key, work_path
    from hotcube.sources.tables import read_table

    root = work_path(spark, "scored_cube", folder_key(tables))
    points = trips_to_points(read_table(spark, tables, "trips"), SPEC, keep=("received_ts",))
    cells = G.bin_points(points, SPEC)
    early = F.col("received_ts") < F.lit(UPSERT_CUTOFF)
    upsert_scored_cube(spark, cells.filter(early), root, "received-before-2015-07-01")
    final = upsert_scored_cube(spark, cells.filter(~early), root, "received-from-2015-07-01")
    return final.select(*CELL, "value", "local_sum", "z_score")


INCREMENTAL_CUBE_MERGE_SQL = """
SELECT CAST(trunc(lon / 1e-3) AS BIGINT) AS x, CAST(trunc(lat / 1e-3) AS BIGINT) AS y,
  CAST(dayofyear(day) AS BIGINT) AS t, CAST(sum(weight) AS BIGINT) AS value,
  max(CAST(received_ts AS DATE)) AS last_batch
FROM ({points}) GROUP BY ALL
""".format(points=trip_points_sql())
SCORED_CUBE_UPSERT_SQL = (
    "SELECT x, y, t, value, local_sum, z_score FROM ("
    + scores_sql(cube_sql(trip_points_sql()), SPEC.n_cells)
    + ")"
)
