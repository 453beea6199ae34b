"""The space-time grid: study area, resolution, binning and population size.

A point (day, lon, lat) falls into the cell (x, y, t):

* ``x = lon / cell_size`` and ``y = lat / cell_size`` as double division,
  truncated toward zero (``rounding="trunc"``, the default) or
  rounded down (``rounding="floor"``, needed for areas spanning 0 degrees).
* ``t = (days since first_day + 1) div step_days``: day numbers are 1-based
  before the division, so with a step of 7 layer 0 holds six days.
  With ``time_unit="hour"``, ``t = hours since first_day 00:00 div step``.

Only occupied cells are ever materialised; the empty ones enter the
statistics through the population size ``n``, computed here from the
parameters alone.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Study area and period of the 2015 drop-off job (degrees, inclusive edges).
DEFAULT_MIN_LON, DEFAULT_MAX_LON = -74.3, -73.25
DEFAULT_MIN_LAT, DEFAULT_MAX_LAT = 40.5, 40.9
DEFAULT_FIRST_DAY = dt.date(2015, 1, 1)
DEFAULT_DAYS = 365
# Weights are binary over a cell and its 26 neighbours.
NEIGHBOURHOOD_WEIGHT = 27


def int_div(a: Column, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def floor_div(a: Column, b: Column | int) -> Column:
    """Exact integer floor division, correct for negative ``a``."""
    b_col = b if isinstance(b, Column) else F.lit(b)
    return int_div(a - F.pmod(a, b_col), b_col)


def cell_index(coord: Column, cell_size: float | Column, rounding: str | Column = "trunc") -> Column:
    """Grid index of a coordinate: double division, then trunc or floor."""
    size = cell_size if isinstance(cell_size, Column) else F.lit(float(cell_size))
    q = coord.cast("double") / size
    if isinstance(rounding, Column):
        return F.when(rounding == F.lit("floor"), F.floor(q)).otherwise(q.cast("long"))
    if rounding == "floor":
        return F.floor(q)
    if rounding != "trunc":
        raise ValueError(f"rounding must be 'trunc' or 'floor', not {rounding!r}")
    return q.cast("long")


def day_layer(day: Column, first_day: dt.date | Column, step_days: int | Column) -> Column:
    """``(days since first_day + 1) div step``: the 1-based day bucket."""
    start = first_day if isinstance(first_day, Column) else F.lit(first_day)
    return int_div((F.datediff(day, start) + F.lit(1)).cast("long"), step_days).cast("long")


def hour_layer(ts: Column, first_day: dt.date, step_hours: int) -> Column:
    """``hours since first_day 00:00 div step``: 0-based hour bucket."""
    hours = F.datediff(F.to_date(ts), F.lit(first_day)).cast("long") * F.lit(24) + F.hour(ts)
    return int_div(hours, step_hours).cast("long")


def wall_micros(ts: Column) -> Column:
    """Microseconds of wall-clock time since 1970, whatever the session's time zone."""
    day = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("long")
    minutes = (day * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


@dataclass(frozen=True)
class GridSpec:
    """Resolution, study area and period of one hot-spot run."""

    cell_size: float = 0.001
    step_days: int = 1
    min_lon: float = DEFAULT_MIN_LON
    max_lon: float = DEFAULT_MAX_LON
    min_lat: float = DEFAULT_MIN_LAT
    max_lat: float = DEFAULT_MAX_LAT
    first_day: dt.date = DEFAULT_FIRST_DAY
    days: int = DEFAULT_DAYS
    rounding: str = "trunc"
    legacy: bool = False
    time_unit: str = "day"

    def with_(self, **changes) -> GridSpec:
        return replace(self, **changes)

    @property
    def last_day(self) -> dt.date:
        return self.first_day + dt.timedelta(days=self.days - 1)

    # Python mirrors of the Spark expressions, for parameters only.
    def index(self, coord: float) -> int:
        q = coord / self.cell_size
        return math.floor(q) if self.rounding == "floor" else int(q)

    @property
    def layer_range(self) -> tuple[int, int]:
        """First and last time layer of the period."""
        return self._layer_range()

    def _layer_range(self) -> tuple[int, int]:
        if self.time_unit == "hour":
            return 0, (24 * self.days - 1) // self.step_days
        return 1 // self.step_days, self.days // self.step_days

    @property
    def origin(self) -> tuple[int, int]:
        """Absolute indices of the south-west corner cell."""
        return self.index(self.min_lon), self.index(self.min_lat)

    @property
    def n_cells(self) -> int:
        """All cells of the grid, empty ones included: the population size."""
        t_lo, t_hi = self._layer_range()
        return (
            (self.index(self.max_lon) - self.index(self.min_lon) + 1)
            * (self.index(self.max_lat) - self.index(self.min_lat) + 1)
            * (t_hi - t_lo + 1)
        )

    @property
    def n_cells_legacy(self) -> int:
        """The legacy count: one column too many at some sizes, one layer short at steps above 1."""
        return (
            (math.ceil((self.max_lon - self.min_lon) / self.cell_size) + 1)
            * (math.ceil((self.max_lat - self.min_lat) / self.cell_size) + 1)
            * (self.days // self.step_days)
        )

    @property
    def population(self) -> int:
        return self.n_cells_legacy if self.legacy else self.n_cells

    def validate(self) -> GridSpec:
        if not self.cell_size > 0:
            raise ValueError(f"cell size must be positive, got {self.cell_size}")
        if self.step_days < 1:
            raise ValueError(f"step must be at least 1, got {self.step_days}")
        if self.rounding not in ("trunc", "floor"):
            raise ValueError(f"rounding must be 'trunc' or 'floor', got {self.rounding!r}")
        if self.time_unit not in ("day", "hour"):
            raise ValueError(f"time unit must be 'day' or 'hour', got {self.time_unit!r}")
        if self.population <= NEIGHBOURHOOD_WEIGHT:
            raise ValueError(f"grid has {self.population} cells; more than 27 are needed")
        return self

    # Spark expressions.
    def in_area(self, lon: Column, lat: Column) -> Column:
        """Inside the box, all edges inclusive; NaN compares as largest, so it never passes."""
        return lon.between(F.lit(self.min_lon), F.lit(self.max_lon)) & lat.between(
            F.lit(self.min_lat), F.lit(self.max_lat)
        )

    def in_period(self, day: Column) -> Column:
        return day.between(F.lit(self.first_day), F.lit(self.last_day))

    def x(self, lon: Column) -> Column:
        return cell_index(lon, self.cell_size, self.rounding)

    def y(self, lat: Column) -> Column:
        return cell_index(lat, self.cell_size, self.rounding)

    def t(self, day: Column, ts: Column | None = None) -> Column:
        if self.time_unit == "hour":
            if ts is None:
                raise ValueError("hourly layers need a timestamp column")
            return hour_layer(ts, self.first_day, self.step_days)
        return day_layer(day, self.first_day, self.step_days)


DEFAULT_SPEC = GridSpec()


def keep_in_grid(points: DataFrame, spec: GridSpec, day: str = "day", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points inside the study area and period (null fields never pass)."""
    return points.filter(spec.in_area(F.col(lon), F.col(lat)) & spec.in_period(F.col(day)))


def bin_points(
    points: DataFrame,
    spec: GridSpec,
    day: str = "day",
    lon: str = "lon",
    lat: str = "lat",
    ts: str | None = None,
) -> DataFrame:
    """Add the cell indices x, y, t to points already inside the grid."""
    return points.withColumns(
        {
            "x": spec.x(F.col(lon)),
            "y": spec.y(F.col(lat)),
            "t": spec.t(F.col(day), F.col(ts) if ts else None),
        }
    )


def bin_space(points: DataFrame, cell_size: float, lon: str = "lon", lat: str = "lat", rounding: str = "trunc") -> DataFrame:
    """Grid column and row of every point with finite coordinates."""
    # NaN counts as larger than infinity, so one comparison finds both.
    finite = (F.abs(F.col(lon)) < float("inf")) & (F.abs(F.col(lat)) < float("inf"))
    return points.filter(finite).withColumns(
        {"x": cell_index(F.col(lon), cell_size, rounding), "y": cell_index(F.col(lat), cell_size, rounding)}
    )


def bin_time(points: DataFrame, first_day: dt.date, step_days: int, day: str = "day") -> DataFrame:
    """1-based day number since first_day, and its layer ``doy div step``."""
    doy = (F.datediff(F.col(day), F.lit(first_day)) + F.lit(1)).cast("int")
    return points.withColumns({"doy": doy, "t": int_div(doy.cast("long"), step_days).cast("long")})


def rebase_cells(cells: DataFrame, spec: GridSpec, inverse: bool = False) -> DataFrame:
    """Shift absolute x, y to indices counted from the south-west corner (or back).

    Time layers are not shifted. Adds ``rx, ry`` (or ``x, y`` from ``rx, ry``).
    """
    x0, y0 = spec.origin
    if inverse:
        return cells.withColumns({"x": F.col("rx") + F.lit(x0), "y": F.col("ry") + F.lit(y0)})
    return cells.withColumns({"rx": F.col("x") - F.lit(x0), "ry": F.col("y") - F.lit(y0)})


def spec_population(specs: DataFrame) -> DataFrame:
    """Validity and population size of every run setting of a settings table.

    Mirrors ``GridSpec.n_cells`` / ``n_cells_legacy`` as column expressions, so
    that a whole table of settings is sized in one pass. Invalid rows (cell
    size <= 0, step < 1 or n <= 27) get ``valid = false`` and NULL counts.
    """
    size = F.col("cell_size")
    ok_params = (size > 0) & (F.col("step_days") >= 1)
    safe_size = F.when(ok_params, size)
    safe_step = F.when(ok_params, F.col("step_days"))

    def idx(c: str) -> Column:
        return cell_index(F.col(c), safe_size, F.col("rounding"))

    layers = int_div(F.col("days").cast("long"), safe_step) - int_div(F.lit(1), safe_step) + F.lit(1)
    n = (
        (idx("max_lon") - idx("min_lon") + 1)
        * (idx("max_lat") - idx("min_lat") + 1)
        * layers
    ).cast("long")
    legacy_n = (
        (F.ceil((F.col("max_lon") - F.col("min_lon")) / safe_size) + 1)
        * (F.ceil((F.col("max_lat") - F.col("min_lat")) / safe_size) + 1)
        * int_div(F.col("days").cast("long"), safe_step)
    ).cast("long")
    valid = F.coalesce(ok_params & (n > NEIGHBOURHOOD_WEIGHT), F.lit(False))
    return specs.withColumns(
        {
            "valid": valid,
            "n_cells": F.when(valid, n),
            "n_cells_legacy": F.when(valid, legacy_n),
        }
    )
