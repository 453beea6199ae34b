"""DuckDB SQL building blocks for the reference queries that test the jobs.

The reference queries restate each job's result in plain SQL over the same
tables (registered as views under their table names). They deliberately
use a different plan from the Spark jobs: neighbourhoods are a range
self-join, and the normal tail is evaluated with list folds.
"""

from __future__ import annotations

# Study area and period of the 2015 drop-off job.
AREA_2015 = "lon BETWEEN -74.3 AND -73.25 AND lat BETWEEN 40.5 AND 40.9"
N_2015 = 153829615


def p_value_sql(z: str) -> str:
    """``1 - Phi(|z|)``: Taylor series below 3, Laplace continued fraction above."""
    a = f"abs({z})"
    phi = f"(exp(-({a}) * ({a}) / 2.0) / sqrt(2.0 * pi()))"
    series = f"list_reduce(range(30, 0, -1), lambda acc, j: 1.0 + ({a}) * ({a}) / (2 * j + 1) * acc, 1.0)"
    fraction = f"list_reduce(range(40, 0, -1), lambda acc, k: ({a}) + k / acc, ({a}))"
    return f"(CASE WHEN {a} < 3 THEN 0.5 - {phi} * ({a}) * {series} ELSE {phi} / {fraction} END)"


def trip_points_sql(year_filter: bool = True, weight: str = "passenger_count") -> str:
    """Trips once per trip_id with a valid 2015 drop-off inside the area."""
    return f"""
    SELECT DISTINCT ON (trip_id) trip_id, CAST(dropoff_ts AS DATE) AS day, dropoff_ts AS ts,
           dropoff_lon AS lon, dropoff_lat AS lat, CAST({weight} AS BIGINT) AS weight, received_ts
    FROM trips
    WHERE dropoff_ts IS NOT NULL AND passenger_count IS NOT NULL
      AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
      AND dropoff_lon BETWEEN -74.3 AND -73.25 AND dropoff_lat BETWEEN 40.5 AND 40.9
      {"AND year(dropoff_ts) = 2015" if year_filter else ""}
    """


def line_fields_sql(time_field: int = 2, lon_field: int = 9, lat_field: int = 10) -> str:
    """Raw lines with their checks evaluated, DuckDB lists being 1-based."""
    return f"""
    SELECT value, f,
      CASE WHEN regexp_matches(f[{time_field + 1}], '^2015-[0-9]{{2}}-[0-9]{{2}}')
           THEN TRY_CAST(substr(f[{time_field + 1}], 1, 10) AS DATE) END AS day,
      CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
           THEN CAST(f[4] AS BIGINT) END AS weight,
      TRY_CAST(NULLIF(regexp_extract(f[{lon_field + 1}], '^[\\x00-\\x20]*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)[\\x00-\\x20]*$', 1), '') AS DOUBLE) AS lon,
      TRY_CAST(NULLIF(regexp_extract(f[{lat_field + 1}], '^[\\x00-\\x20]*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)[\\x00-\\x20]*$', 1), '') AS DOUBLE) AS lat
    FROM (SELECT value, string_split(value, ',') AS f FROM trip_lines)
    """


def line_reasons_sql(time_field: int = 2, lon_field: int = 9, lat_field: int = 10) -> str:
    return f"""
    SELECT value, day, weight, lon, lat,
      CASE WHEN len(f) < 11 THEN 'short'
           WHEN day IS NULL OR year(day) <> 2015 THEN 'date'
           WHEN weight IS NULL THEN 'weight'
           WHEN lon IS NULL OR lat IS NULL THEN 'number'
           WHEN NOT (lon BETWEEN -74.3 AND -73.25 AND lat BETWEEN 40.5 AND 40.9) OR isnan(lon) OR isnan(lat) THEN 'outside'
      END AS reason
    FROM ({line_fields_sql(time_field, lon_field, lat_field)})
    """


def line_points_sql(time_field: int = 2, lon_field: int = 9, lat_field: int = 10) -> str:
    """Kept lines as points ``day, lon, lat, weight``."""
    return f"SELECT day, lon, lat, weight FROM ({line_reasons_sql(time_field, lon_field, lat_field)}) WHERE reason IS NULL"


def cube_sql(points: str, size: str = "1e-3", t_expr: str = "dayofyear(day)") -> str:
    """Cells of points: truncated indices, summed weights."""
    return f"""
    SELECT CAST(trunc(lon / {size}) AS BIGINT) AS x, CAST(trunc(lat / {size}) AS BIGINT) AS y,
           CAST({t_expr} AS BIGINT) AS t, CAST(sum(weight) AS BIGINT) AS value, count(*) AS points
    FROM ({points}) GROUP BY ALL
    """


def scores_sql(cube: str, n: int | str, legacy: bool = False, r: int = 1, q: int = 1, by: str = "") -> str:
    """Gi* of every cell of ``cube`` (``by`` = optional cube key column)."""
    w = (2 * r + 1) ** 2 * (2 * q + 1)
    key_join = f"a.{by} = b.{by} AND " if by else ""
    key_sel = f"a.{by}, " if by else ""
    key_grp = f"{by}, " if by else ""
    factor = f"(({w} * n - {w * w}) // (n - 1))" if legacy else f"(({w} * n - {w * w}) / (n - 1))"
    moments_n = f"CAST({n} AS BIGINT)" if isinstance(n, int) else n
    return f"""
    WITH c AS ({cube}),
    s AS (
      SELECT {key_sel}a.x, a.y, a.t, a.value, CAST(sum(b.value) AS BIGINT) AS local_sum, count(*) AS neighbours
      FROM c a JOIN c b ON {key_join}b.x BETWEEN a.x - {r} AND a.x + {r}
        AND b.y BETWEEN a.y - {r} AND a.y + {r} AND b.t BETWEEN a.t - {q} AND a.t + {q}
      GROUP BY ALL),
    m AS (
      SELECT {key_grp}{moments_n} AS n, sum(value) / {moments_n} AS mean,
             sqrt(greatest(sum(CAST(value AS DOUBLE) * value) / {moments_n} - pow(sum(value) / {moments_n}, 2), 0)) AS sd
      FROM c GROUP BY ALL),
    z AS (
      SELECT s.*, CASE WHEN m.sd > 0 THEN (s.local_sum - {w} * m.mean) / (m.sd * sqrt({factor})) END AS z_score
      FROM s {"JOIN m USING (" + by + ")" if by else ", m"} WHERE m.n > {w})
    SELECT *, {p_value_sql("z_score")} AS p_value FROM z
    """


def top_sql(scores: str, columns: str, k: int = 50, descending: bool = True) -> str:
    order = "z_score DESC" if descending else "z_score ASC"
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY {order}, x, y, t) AS INTEGER) AS rank, {columns}
    FROM ({scores}) WHERE z_score IS NOT NULL
    ORDER BY {order}, x, y, t LIMIT {k}
    """
