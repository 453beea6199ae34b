"""Jobs over raw trip lines: parsing, quarantine, quality counts and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators.grid import DEFAULT_SPEC
from hotcube.plans.sql_fragments import line_reasons_sql
from hotcube.plans.storage import read_or_empty
from hotcube.session import discard, folder_key, stored, work_path
from hotcube.sources import lines as L
from hotcube.sources.tables import read_table

SPEC = DEFAULT_SPEC


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_lines").select("value")


def parse_trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed points of every readable line (outside the area and NaN included)."""
    return L.parse_lines(_lines(spark, tables), SPEC)


PARSE_TRIP_LINES_SQL = f"""
SELECT day, lon, lat, weight FROM ({line_reasons_sql()}) WHERE reason IS NULL OR reason = 'outside'
"""


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Store rejected lines with their reason, partitioned by reason, replacing an older run."""
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)


def line_rejects(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Dropped lines with the first failing check; also written to a quarantine folder."""
    target = quarantine or work_path(spark, "quarantine", folder_key(tables))
    write_quarantine(L.line_rejects(_lines(spark, tables), SPEC), target)
    return read_or_empty(spark, target, "value string, reason string")


LINE_REJECTS_SQL = f"SELECT value, reason FROM ({line_reasons_sql()}) WHERE reason IS NOT NULL"


def line_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts per outcome and the weight of kept lines."""
    return L.line_quality(_lines(spark, tables), SPEC)


LINE_QUALITY_SUMMARY_SQL = f"""
SELECT coalesce(reason, 'kept') AS outcome, count(*) AS lines,
  CAST(sum(weight) FILTER (WHERE reason IS NULL) AS BIGINT) AS weight_sum
FROM ({line_reasons_sql()}) GROUP BY 1
"""


def land_lines(lines: DataFrame, points_path: str, quarantine_path: str, landing: str = "lines") -> DataFrame:
    """Land kept lines as a points table partitioned by landing and day, rejects in quarantine.

    Days are overwritten dynamically: a rerun of a ``landing`` replaces exactly the days it
    writes and leaves other days alone, so nothing is appended twice, and points of the
    same day from another landing stay. Likewise the rejects replace only those of an earlier
    run of the same ``landing``. The lines are classified once and stored, then split into
    the two outputs. Returns the points of all landings.
    """
    classified = stored(L.classify_lines(lines, SPEC))
    kept = classified.filter(F.col("reason").isNull()).select(*L.POINT_COLUMNS)
    (
        kept.repartitionByRange("day", "lon", "lat")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{points_path}/landing={landing}")
    )
    rejects = classified.filter(F.col("reason").isNotNull()).select("value", "reason")
    write_quarantine(rejects, f"{quarantine_path}/landing={landing}")
    discard(classified)
    landed = read_or_empty(lines.sparkSession, points_path, "landing string, day date, lon double, lat double, weight long")
    return landed.select(F.col("day").cast("date").alias("day"), "lon", "lat", F.col("weight").cast("long"))


def land_trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Land the trip lines of a data folder; returns the landed points table."""
    base = work_path(spark, "landing", folder_key(tables))
    return land_lines(_lines(spark, tables), f"{base}/points", f"{base}/quarantine")


LAND_TRIP_LINES_SQL = f"SELECT day, lon, lat, weight FROM ({line_reasons_sql()}) WHERE reason IS NULL"


STREAMING_LINE_QUARANTINE_SQL = f"""
SELECT value, reason,
  CASE WHEN reason IS NULL THEN day END AS day, CASE WHEN reason IS NULL THEN lon END AS lon,
  CASE WHEN reason IS NULL THEN lat END AS lat, CASE WHEN reason IS NULL THEN weight END AS weight
FROM ({line_reasons_sql()})
"""
