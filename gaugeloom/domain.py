"""Domain definitions shared by all jobs: archives, weather measures and study scope."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# River gauges belong to the "surface" archive, wells to the "ground" archive.
ARCHIVES = ("surface", "ground")

# Target variable: water-table altitude for wells, water level for rivers.
TARGET_EXPR = "if(archive = 'ground', altitude, level)"

# Maps each hourly weather quantity's name in the store to its key in an hourly record.
HOURLY_KEYS = {
    "temperature": "temperature",
    "cloud_cover": "cloudCover",
    "dew_point": "dewPoint",
    "humidity": "humidity",
    "pressure": "pressure",
    "uv_index": "uvIndex",
    "precipitation_probability": "precipProbability",
    "precipitation_intensity": "precipIntensity",
}
DAILY_STATISTICS = ("avg", "min", "max")

MEASURES = (
    "day_time",
    "sun_duration",
    "precipitation",
    "snow_accumulation",
    "snow_depth",
    *(
        f"{quantity}_{statistic}"
        for quantity in HOURLY_KEYS
        for statistic in DAILY_STATISTICS
    ),
)
STUDIED_MEASURES = tuple(name for name in MEASURES if not name.startswith("uv_index"))

# Measures reported by each archive's weather sites.
ARCHIVE_MEASURES = {
    "surface": tuple(
        name for name in STUDIED_MEASURES if name not in ("sun_duration", "snow_depth")
    ),
    "ground": (
        "sun_duration",
        "cloud_cover_avg",
        "precipitation",
        "snow_accumulation",
        "snow_depth",
        "temperature_avg",
        "temperature_min",
        "temperature_max",
    ),
}

# A series whose range is below this tolerance is treated as constant.
CONSTANT_RANGE_TOLERANCE = 1e-9
DAYS_PER_YEAR = 365
DEFAULT_SEED = 1234

# Forecast horizons in days: the set used in experiments, and the default for individual jobs.
HORIZONS = (1, 2, 3, 4, 5)
DEFAULT_HORIZON = 3
# Number of features kept by k-best selection. River stations have three times as many candidate features.
K_BY_ARCHIVE = {"ground": 20, "surface": 30}


def validate_measures(measures: Sequence[str]) -> None:
    """Raise ValueError unless every name is a column of the daily weather table."""
    unknown = [name for name in measures if name not in MEASURES]
    if unknown:
        raise ValueError(f"unknown weather measures: {unknown}")


@dataclass(frozen=True)
class Scope:
    """The stations, date range and weather measures a job processes.

    Date bounds are inclusive, accept ISO strings and default to the study period.
    If unset, `archive` selects both archives, `stations` selects all stations, and `measures` uses the job's default.
    """

    archive: str | None = None
    stations: Sequence[int] = ()
    exclude: Sequence[int] = ()
    date_from: date | None = date(2010, 1, 1)
    date_to: date | None = date(2017, 12, 31)
    measures: Sequence[str] = ()

    def __post_init__(self) -> None:
        for bound in ("date_from", "date_to"):
            if isinstance(getattr(self, bound), str):
                object.__setattr__(
                    self, bound, date.fromisoformat(getattr(self, bound))
                )
        object.__setattr__(self, "measures", tuple(dict.fromkeys(self.measures)))
        validate_measures(self.measures)
        if self.archive not in (None, *ARCHIVES):
            raise ValueError(f"archive must be one of {ARCHIVES}, not {self.archive!r}")
        if self.date_from and self.date_to and self.date_from > self.date_to:
            raise ValueError("date_from lies after date_to")

    @property
    def period(self) -> tuple[date, date]:
        """Return (date_from, date_to), raising ValueError if the range is open-ended."""
        if self.date_from is None or self.date_to is None:
            raise ValueError("this job needs both date_from and date_to")
        return self.date_from, self.date_to

    @property
    def n_days(self) -> int:
        start_date, end_date = self.period
        return (end_date - start_date).days + 1

    def covers(self, date_col: str) -> Column:
        """Return a predicate that checks whether `date_col` is within the date range. Unset bounds are ignored."""
        bounds = ((">=", self.date_from), ("<=", self.date_to))
        predicates = [
            f"{date_col} {operator} DATE '{bound}'"
            for operator, bound in bounds
            if bound
        ]
        return expr(" AND ".join(predicates) or "true")

    def keep_ids(self, df: DataFrame) -> DataFrame:
        """Filter rows by station_id using the `stations` and `exclude` lists."""
        if self.stations:
            df = df.filter(col("station_id").isin(list(self.stations)))
        if self.exclude:
            df = df.filter(~col("station_id").isin(list(self.exclude)))
        return df

    def keep_stations(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose archive and station_id are in scope."""
        if self.archive:
            df = df.filter(col("archive") == self.archive)
        return self.keep_ids(df)


STUDY_SCOPE = Scope()
SURFACE_WATER_SCOPE = Scope(archive="surface")
GROUNDWATER_SCOPE = Scope(archive="ground")
ALL_TIME_SCOPE = Scope(date_from=None, date_to=None)
