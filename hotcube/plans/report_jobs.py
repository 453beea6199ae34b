"""Hot-spot reports: ranked Gi* cells of trips, raw lines and events.

Each function reads its tables from a data folder and returns the ranked
rows; jobs that publish a text report also write it. All of them are the
same plan (points, cube, box sums, moments, z, top-k, p) under different
settings, sources and weights.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.fields import DROPOFF, PICKUP, LineLayout
from hotcube.operators import grid as G
from hotcube.operators.cube import build_cube as sum_cells
from hotcube.operators.ranking import page, rank_all, top_cells
from hotcube.operators.stats import add_p_values, gi_star, significant
from hotcube.plans.hotspots import (
    cube_of_points,
    detect_hotspots,
    rank_scores,
    score_cube_table,
    score_points,
)
from hotcube.plans.report import format_lines, publish_text, read_report
from hotcube.plans.sql_fragments import (
    AREA_2015,
    N_2015,
    cube_sql,
    line_points_sql,
    p_value_sql,
    scores_sql,
    top_sql,
    trip_points_sql,
)
from hotcube.plans.storage import is_complete, read_or_empty, write_once
from hotcube.plans.trip_jobs import APPLY_TRIP_FIXES_SQL
from hotcube.session import FileSystemPaths, folder_key, stored, work_path
from hotcube.sources.events import EVENTS_SPEC, events_to_points
from hotcube.sources.lines import lines_to_points, scan_lines
from hotcube.sources.tables import read_table, table_path
from hotcube.sources.trips import apply_fixes, trips_to_points

SPEC = G.DEFAULT_SPEC


def _trip_points(spark: SparkSession, tables: str, **kwargs) -> DataFrame:
    return trips_to_points(read_table(spark, tables, "trips"), SPEC, **kwargs)


def _line_points(spark: SparkSession, tables: str, spec: G.GridSpec = SPEC, layout: LineLayout = DROPOFF) -> DataFrame:
    return lines_to_points(read_table(spark, tables, "trip_lines"), spec, layout)


# --- scores of every cell -------------------------------------------------

def gi_star_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Gi* z-score and p-value of every occupied cell of the 2015 drop-off cube."""
    scores = add_p_values(score_points(_trip_points(spark, tables), SPEC))
    return scores.select("x", "y", "t", "value", "local_sum", "z_score", "p_value")


TRIP_SCORES_SQL = scores_sql(cube_sql(trip_points_sql()), N_2015)
GI_STAR_TRIPS_SQL = f"SELECT x, y, t, value, local_sum, z_score, p_value FROM ({TRIP_SCORES_SQL})"


def rank_all_cells(spark: SparkSession, tables: str, offset: int = 0, limit: int | None = None) -> DataFrame:
    """Every occupied cell ranked by z (gap-free), optionally one page.

    The ranking is stored for the trips as they are now, so further pages only read the ranks they hold.
    """
    trips = FileSystemPaths(spark).signature(table_path(tables, "trips"))
    path = work_path(spark, "rankings", folder_key(tables), trips)
    if not is_complete(spark, path):
        ranked = rank_all(score_points(_trip_points(spark, tables), SPEC))
        write_once(spark, ranked.select("rank", "x", "y", "t", "local_sum", "z_score"), path)
    return page(spark.read.parquet(path), offset, limit)


RANK_ALL_CELLS_SQL = f"""
SELECT row_number() OVER (ORDER BY z_score DESC NULLS LAST, x, y, t) AS rank, x, y, t, local_sum, z_score
FROM ({TRIP_SCORES_SQL})
"""


def significant_cells(spark: SparkSession, tables: str, alpha: float = 0.01) -> DataFrame:
    """All occupied cells with z > 0 and p < alpha, not only the top 50."""
    scores = add_p_values(score_points(_trip_points(spark, tables), SPEC))
    return significant(scores, alpha).select("x", "y", "t", "local_sum", "z_score", "p_value")


SIGNIFICANT_CELLS_SQL = f"""
SELECT x, y, t, local_sum, z_score, p_value FROM ({TRIP_SCORES_SQL}) WHERE z_score > 0 AND p_value < 0.01
"""


def top_cells_per_layer(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k highest-z occupied cells of every daily layer."""
    scores = score_points(_trip_points(spark, tables), SPEC)
    ranked = top_cells(scores, k, by=("t",), ties=("x", "y"), rank="layer_rank")
    return ranked.select("t", "layer_rank", "x", "y", "local_sum", "z_score")


TOP_CELLS_PER_LAYER_SQL = f"""
SELECT t, layer_rank, x, y, local_sum, z_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY t ORDER BY z_score DESC, x, y) AS INTEGER) AS layer_rank
  FROM ({TRIP_SCORES_SQL}) WHERE z_score IS NOT NULL)
WHERE layer_rank <= 10
"""


# --- top 50 reports from typed trips ---------------------------------------

def hotspot_top_cells_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 drop-off hot-spot cells of 2015 from the trip landing table."""
    return detect_hotspots(_trip_points(spark, tables), SPEC)


HOTSPOT_TOP_CELLS_TRIPS_SQL = top_sql(TRIP_SCORES_SQL, "x, y, t, value, local_sum, z_score, p_value")


def hotspot_report_from_points(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """Library entry on a typed points table: every trip row counts as given."""
    trips = read_table(spark, tables, "trips")
    points = trips.select(
        F.to_date("dropoff_ts").alias("day"),
        F.col("dropoff_lon").alias("lon"),
        F.col("dropoff_lat").alias("lat"),
        F.col("passenger_count").cast("long").alias("weight"),
    )
    return detect_hotspots(points, SPEC, k)


HOTSPOT_REPORT_FROM_POINTS_SQL = top_sql(
    scores_sql(
        cube_sql(
            f"""SELECT CAST(dropoff_ts AS DATE) AS day, dropoff_lon AS lon, dropoff_lat AS lat,
                CAST(passenger_count AS BIGINT) AS weight FROM trips
                WHERE dropoff_ts IS NOT NULL AND passenger_count IS NOT NULL AND year(dropoff_ts) = 2015
                  AND {AREA_2015.replace('lon', 'dropoff_lon').replace('lat', 'dropoff_lat')}"""
        ),
        N_2015,
    ),
    "x, y, t, value, local_sum, z_score, p_value",
)


def trip_count_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 drop-off cells counting trips instead of passengers."""
    ranked = detect_hotspots(_trip_points(spark, tables, weight=F.lit(1)), SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score", "p_value")


TRIP_COUNT_HOTSPOTS_SQL = top_sql(
    scores_sql(cube_sql(trip_points_sql(weight="1")), N_2015), "x, y, t, local_sum, z_score, p_value"
)

HOURLY_SPEC = SPEC.with_(time_unit="hour")


def hourly_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 drop-off cells of 2015 with hour-long time layers."""
    ranked = detect_hotspots(_trip_points(spark, tables), HOURLY_SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score", "p_value")


HOURLY_HOTSPOTS_SQL = top_sql(
    scores_sql(cube_sql(trip_points_sql(), t_expr="24 * (dayofyear(day) - 1) + hour(ts)"), 1051 * 401 * 8760),
    "x, y, t, local_sum, z_score, p_value",
)


def publish_trip_report(spark: SparkSession, tables: str, path: str, overwrite: bool = False) -> DataFrame:
    """Publish the top-50 drop-off report as one text file and read it back.

    Fails if ``path`` exists, unless ``overwrite`` asks to replace it.
    """
    ranked = detect_hotspots(_trip_points(spark, tables), SPEC)
    publish_text(spark, format_lines(ranked), path, overwrite=overwrite)
    return read_report(spark, path)


def write_report(spark: SparkSession, tables: str) -> DataFrame:
    """The current drop-off report of a data folder; each run replaces the last one's."""
    target = work_path(spark, "reports", folder_key(tables), "write_report.txt")
    return publish_trip_report(spark, tables, target, overwrite=True)


WRITE_REPORT_SQL = top_sql(TRIP_SCORES_SQL, "x, y, t, z_score, p_value")


def publish_revision(spark: SparkSession, trips: DataFrame, fixes: DataFrame, path: str, k: int = 50) -> DataFrame:
    """Publish the top-k report of the corrected trips, and compare it with that of the trips as received.

    Returns ``x, y, t, rank_before, rank_after, z_before, z_after`` of each cell in either report. A rank is NULL
    outside that report, a z-score where no trip of that side falls into the cell.
    """
    sides = {}
    for side, rows in (("before", trips), ("after", apply_fixes(trips, fixes))):
        scores = stored(score_points(trips_to_points(rows, SPEC), SPEC))
        sides[side] = scores, stored(rank_scores(scores, k))
    publish_text(spark, format_lines(sides["after"][1]), path, overwrite=True)
    cells = sides["before"][1].select("x", "y", "t").union(sides["after"][1].select("x", "y", "t")).distinct()
    for side, (scores, ranked) in sides.items():
        # At most 2k cells are looked up.
        known = scores.join(F.broadcast(cells), ["x", "y", "t"]).select("x", "y", "t", F.col("z_score").alias(f"z_{side}"))
        ranks = ranked.select("x", "y", "t", F.col("rank").alias(f"rank_{side}"))
        cells = cells.join(known, ["x", "y", "t"], "left").join(ranks, ["x", "y", "t"], "left")
    return cells.select("x", "y", "t", "rank_before", "rank_after", "z_before", "z_after")


def hotspot_report_revision(spark: SparkSession, tables: str) -> DataFrame:
    """Re-issue the drop-off report after trip corrections; returns what entered, left or moved."""
    target = work_path(spark, "reports", folder_key(tables), "hotspot_report_revised.txt")
    return publish_revision(spark, read_table(spark, tables, "trips"), read_table(spark, tables, "trip_fixes"), target)


_FIXED_SCORES_SQL = scores_sql(cube_sql(trip_points_sql().replace("FROM trips", f"FROM ({APPLY_TRIP_FIXES_SQL})")), N_2015)
HOTSPOT_REPORT_REVISION_SQL = f"""
WITH b AS MATERIALIZED (SELECT x, y, t, z_score FROM ({TRIP_SCORES_SQL})),
a AS MATERIALIZED (SELECT x, y, t, z_score FROM ({_FIXED_SCORES_SQL})),
rb AS ({top_sql("SELECT * FROM b", "x, y, t")}),
ra AS ({top_sql("SELECT * FROM a", "x, y, t")})
SELECT x, y, t, rb.rank AS rank_before, ra.rank AS rank_after, b.z_score AS z_before, a.z_score AS z_after
FROM (SELECT x, y, t FROM rb UNION SELECT x, y, t FROM ra)
LEFT JOIN rb USING (x, y, t) LEFT JOIN ra USING (x, y, t) LEFT JOIN b USING (x, y, t) LEFT JOIN a USING (x, y, t)
"""


# --- reports from raw lines -------------------------------------------------

LINE_SCORES_SQL = scores_sql(cube_sql(line_points_sql()), N_2015)
STREAMING_HOTSPOTS_SQL = top_sql(LINE_SCORES_SQL, "x, y, t, local_sum, z_score, p_value")


def coldspot_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 occupied cells with the lowest z in the raw-lines drop-off cube."""
    ranked = rank_scores(score_points(_line_points(spark, tables), SPEC), 50, descending=False)
    return ranked.select("rank", "x", "y", "t", "z_score", "p_value")


COLDSPOT_REPORT_SQL = top_sql(LINE_SCORES_SQL, "x, y, t, z_score, p_value", descending=False)


def pickup_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 pickup cells of 2015: pickup time and position fields of raw lines."""
    ranked = detect_hotspots(_line_points(spark, tables, SPEC, PICKUP), SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score", "p_value")


PICKUP_HOTSPOTS_SQL = top_sql(
    scores_sql(cube_sql(line_points_sql(time_field=1, lon_field=5, lat_field=6)), N_2015),
    "x, y, t, local_sum, z_score, p_value",
)

WEEKLY_SPEC = SPEC.with_(step_days=7)


def weekly_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 drop-off cells of raw lines with week-long layers (``doy div 7``)."""
    ranked = detect_hotspots(_line_points(spark, tables, WEEKLY_SPEC), WEEKLY_SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score", "p_value")


WEEKLY_HOTSPOTS_SQL = top_sql(
    scores_sql(cube_sql(line_points_sql(), t_expr="dayofyear(day) // 7"), 1051 * 401 * 53),
    "x, y, t, local_sum, z_score, p_value",
)


def hotspot_report(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    cell_size: float = 0.001,
    step_days: int = 1,
    overwrite: bool = False,
    legacy: bool = False,
    k: int = 50,
) -> DataFrame:
    """Raw trip files to a published report of the k most significant cells.

    Reads every text file of ``input_folder``, drops malformed lines without
    failing, writes one text file of lines 'x, y, t, z, p' in rank order at
    ``output_path`` (replacing an existing one only with ``overwrite``) and
    returns the report's rows. Raises ValueError for a cell size <= 0, a step
    < 1 or a grid of 27 cells or fewer.
    """
    spec = SPEC.with_(cell_size=cell_size, step_days=step_days, legacy=legacy).validate()
    points = lines_to_points(scan_lines(spark, input_folder), spec)
    ranked = detect_hotspots(points, spec, k)
    publish_text(spark, format_lines(ranked), output_path, overwrite=overwrite)
    return read_report(spark, output_path)


HOTSPOT_REPORT_SQL = top_sql(LINE_SCORES_SQL, "x, y, t, z_score, p_value")
HOTSPOT_REPORT_LEGACY_SQL = top_sql(
    scores_sql(cube_sql(line_points_sql()), 1051 * 401 * 365, legacy=True), "x, y, t, z_score, p_value"
)


def daily_report(
    spark: SparkSession, input_folder: str, output_path: str, state_dir: str, k: int = 50
) -> DataFrame:
    """Restartable raw-lines report.

    The cube is persisted under ``state_dir`` once built (with Spark's
    ``_SUCCESS`` marker); a run restarted after a stop reads that cube
    instead of re-reading lines, so no line is counted twice or lost. Files
    added or changed since start a new cube. The
    report is published by an atomic rename, so readers see the old report
    or the complete new one.
    """
    spec = SPEC.validate()
    cube = cube_of_points(lines_to_points(scan_lines(spark, input_folder), spec), spec)
    run = FileSystemPaths(spark).signature(input_folder)
    kept = write_once(spark, cube, f"{state_dir.rstrip('/')}/cube-{run}")
    ranked = rank_scores(score_cube_table(kept, spec), k)
    publish_text(spark, format_lines(ranked), output_path, overwrite=True)
    return read_report(spark, output_path)


# --- the second half of the job: a stored cube ------------------------------

def report_from_cube_table(spark: SparkSession, cube_path: str, spec: G.GridSpec = SPEC, k: int = 50) -> DataFrame:
    """Score and rank a stored cube ``x, y, t, value`` without the raw input."""
    cube = read_or_empty(spark, cube_path, "x long, y long, t long, value long")
    return rank_scores(score_cube_table(cube, spec), k)


def hotspot_report_from_cube_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store the trips cube, then rank it from the stored table alone."""
    path = work_path(spark, "cubes", "trips_for_report", folder_key(tables))
    points = _trip_points(spark, tables)
    cube = sum_cells(G.bin_points(points, SPEC), count_as="trips")
    cube.repartitionByRange("t", "x", "y").write.mode("overwrite").partitionBy("t").parquet(path)
    ranked = report_from_cube_table(spark, path, SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score", "p_value")


HOTSPOT_REPORT_FROM_CUBE_TABLE_SQL = top_sql(TRIP_SCORES_SQL, "x, y, t, local_sum, z_score, p_value")


# --- the events stand-in ------------------------------------------------------

def events_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 cells of the events table, with positions derived from its ids."""
    ranked = detect_hotspots(events_to_points(read_table(spark, tables, "events")), EVENTS_SPEC)
    return ranked.select("rank", "x", "y", "t", "local_sum", "z_score")


EVENTS_HOTSPOTS_SQL = top_sql(
    scores_sql(
        cube_sql(
            """SELECT * FROM (
                 SELECT CAST(ts AS DATE) AS day,
                   (-7410005 + 10 * ((event_id * 7919) % 1009 + (user_id * 613) % 997)) / 1e5 AS lon,
                   (4048005 + 10 * ((event_id * 104729) % 2203 + (CAST(event_id AS HUGEINT) * event_id + user_id) % 2207)) / 1e5 AS lat,
                   event_id % 7 AS weight
                 FROM events)
               WHERE day IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND weight IS NOT NULL
                 AND lon BETWEEN -74.1 AND -73.9 AND lat BETWEEN 40.5 AND 40.9
                 AND day BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'""",
            size="1e-2",
            t_expr="datediff('day', DATE '2024-01-01', day) + 1",
        ),
        24600,
    ),
    "x, y, t, local_sum, z_score",
)


# --- one ranking per stored run setting --------------------------------------

def valid_specs(specs: DataFrame, require_population: bool = True) -> DataFrame:
    """The usable run settings of a settings table; the others are skipped, never fatal.

    With ``require_population`` a setting also needs a grid of more than 27 cells.
    """
    sized = G.spec_population(specs)
    return sized.filter(F.col("valid") if require_population else (F.col("cell_size") > 0) & (F.col("step_days") >= 1))


def spec_cells(points: DataFrame, specs: DataFrame, require_population: bool = True) -> DataFrame:
    """``spec_id, x, y, t, weight`` of every point under every setting holding it.

    Each setting is spread over the days of its period and meets the points by
    day, so any number of settings takes one scan of the points.
    """
    last = F.date_add("first_day", (F.col("days") - 1).cast("int"))
    daily = valid_specs(specs, require_population).filter("days >= 1").select(
        *("spec_id", "cell_size", "step_days", "min_lon", "max_lon", "min_lat", "max_lat", "first_day", "rounding"),
        F.explode(F.sequence("first_day", last)).alias("day"),
    )
    known = points.dropna(subset=["day", "lon", "lat", "weight"]).select("day", "lon", "lat", "weight")
    inside = known.join(daily, "day").filter(
        F.col("lon").between(F.col("min_lon"), F.col("max_lon")) & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    )
    return inside.select(
        "spec_id",
        G.cell_index(F.col("lon"), F.col("cell_size"), F.col("rounding")).alias("x"),
        G.cell_index(F.col("lat"), F.col("cell_size"), F.col("rounding")).alias("y"),
        G.day_layer(F.col("day"), F.col("first_day"), F.col("step_days")).alias("t"),
        F.col("weight").cast("long").alias("weight"),
    )


def hotspots_per_spec(points: DataFrame, specs: DataFrame, k: int = 50) -> DataFrame:
    """Top-k hot-spot cells of ``points`` under every valid setting of ``specs``.

    Cubes, moments, box sums and rankings are keyed by ``spec_id``, so all
    settings run in one plan; each uses its own n and legacy flag.
    """
    n = F.when(F.col("legacy"), F.col("n_cells_legacy")).otherwise(F.col("n_cells"))
    populations = valid_specs(specs).select("spec_id", n.cast("long").alias("n_cells"), "legacy")
    cube = stored(sum_cells(spec_cells(points, specs), by=("spec_id",), count_as=None))
    scores = gi_star(cube, populations, by=("spec_id",), legacy="legacy")
    ranked = add_p_values(top_cells(scores, k, by=("spec_id",)))
    return ranked.select("spec_id", "rank", "x", "y", "t", "local_sum", "z_score", "p_value")


def hotspot_report_per_spec(spark: SparkSession, tables: str) -> DataFrame:
    """The drop-off ranking once per stored run setting (several cell sizes and steps in one run)."""
    # Each setting applies its own area and period to the points.
    points = trips_to_points(read_table(spark, tables, "trips"), spec=None)
    return hotspots_per_spec(points, read_table(spark, tables, "grid_specs"))
