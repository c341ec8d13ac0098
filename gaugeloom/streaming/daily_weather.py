"""Aggregate the stream of hourly readings into daily weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from gaugeloom.domain import MEASURES
from gaugeloom.functions.dates import epoch_seconds, year_month_key, nearest_day
from gaugeloom.functions.json_text import parse_json_strict
from gaugeloom.operators.keyed import evaluate_once, date_range_predicate
from gaugeloom.session import cached, run_concurrently
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import SCHEMAS
from gaugeloom.sources.weather_json import HOUR_RECORD, daily_rollup
from gaugeloom.streaming.jobs import BatchwiseJob, StreamJob
from gaugeloom.streaming.upserts import UpsertTable

MAX_DELAY_HOURS = 24

LOCATION_DAY_KEY = ["location_id", "weather_day"]
_ROLLUP_MEASURES = [
    name for name in MEASURES if name not in ("day_time", "sun_duration", "snow_depth")
]
_KEY_SCHEMA = "location_id bigint, weather_day date"
_DAY_SCHEMA = f"{_KEY_SCHEMA}, n_hours bigint, {', '.join(f'{name} double' for name in _ROLLUP_MEASURES)}"


def validate_readings(
    readings: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS
) -> DataFrame:
    """Add weather_day, the parsed `hour` payload and `problem` (late, unreadable or null) to each reading."""
    return evaluate_once(
        readings, "hour", parse_json_strict("payload", HOUR_RECORD)
    ).selectExpr(
        "*",
        "CAST(observed_at AS date) AS weather_day",
        f"""CASE WHEN sent_at > observed_at + INTERVAL {int(max_delay_hours)} HOURS THEN 'late'
                 WHEN hour IS NULL THEN 'unreadable' END AS problem""",
    )


class DailyWeatherStream(BatchwiseJob):
    """Maintains daily aggregates per location in `daily_weather` from a stream of hourly readings.

    Readings are upserted into `readings`, and the days affected by a batch are recomputed from that table.
    Lateness is based on each reading's send time, so the result does not depend on arrival time. Late and
    malformed readings are quarantined in `set_aside`.
    """

    def __init__(self, folder: Folder, max_delay_hours: int = MAX_DELAY_HOURS):
        super().__init__(folder)
        self.max_delay_hours = max_delay_hours
        readings_schema = f"reading_id bigint, {_KEY_SCHEMA}, hour {HOUR_RECORD}"
        quarantine_schema = f"{SCHEMAS['weather_hours']}, problem string"
        partition_options = {
            "partition": year_month_key("weather_day"),
            "cluster_by": "weather_day",
        }
        self.readings = UpsertTable(
            folder / "readings", readings_schema, ["reading_id"], **partition_options
        )
        self.set_aside = UpsertTable(
            folder / "set_aside",
            quarantine_schema,
            ["reading_id"],
            year_month_key("observed_at"),
        )
        self.days = UpsertTable(
            folder / "daily_weather", _DAY_SCHEMA, LOCATION_DAY_KEY, **partition_options
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            validate_readings(batch.distinct(), self.max_delay_hours)
        ) as validated:
            valid_readings = validated.filter("problem IS NULL").select(
                "reading_id", *LOCATION_DAY_KEY, "hour"
            )
            invalid_readings = validated.filter("problem IS NOT NULL").drop(
                "weather_day", "hour"
            )
            date_filter, *_ = run_concurrently(
                self.folder.spark,
                lambda: date_range_predicate(valid_readings, "weather_day"),
                lambda: self.readings.upsert(valid_readings, batch_id),
                lambda: self.set_aside.upsert(invalid_readings, batch_id),
            )
        affected_keys = (
            self.readings.written_by(batch_id).select(*LOCATION_DAY_KEY).distinct()
        )
        readings = self.readings.read(
            lambda df: df.filter(date_filter).join(
                affected_keys, LOCATION_DAY_KEY, "left_semi"
            ),
            partitions=self.readings.touched_by(batch_id),
        )
        self.days.upsert(
            _aggregate_daily(readings.groupBy(*LOCATION_DAY_KEY)), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("batch_id")


class FinalizedDailyWeatherStream(StreamJob):
    """Append-only variant of the daily rollup that writes each day to `closed_days` once, when it is final.

    A day is final once event time has passed its end by more than the allowed lateness. The watermark then also evicts
    its state. Unlike DailyWeatherStream, this relies on readings arriving in send order.
    Each day stores its reading IDs, which `left_out` uses to identify readings that arrived too late to be included.
    """

    def __init__(self, folder: Folder, max_delay_hours: int = MAX_DELAY_HOURS):
        super().__init__(folder)
        self.max_delay_hours = max_delay_hours

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        daily_aggregates = _aggregate_daily(
            validate_readings(stream, self.max_delay_hours)
            .filter("problem IS NULL")
            .withColumn(
                "event_time", expr(f"timestamp_seconds({epoch_seconds('observed_at')})")
            )
            .withWatermark("event_time", f"{self.max_delay_hours + 1} hours")
            .dropDuplicates(["reading_id", "event_time"])
            .groupBy("location_id", window("event_time", "1 day")),
            collect_list("reading_id").alias("reading_ids"),
        )
        day_expr = f"{nearest_day('unix_seconds(window.start)')} AS weather_day"
        finalized = daily_aggregates.selectExpr("* EXCEPT (window)", day_expr)
        return finalized.writeStream.format("parquet").option(
            "path", (self.folder / "closed_days").path
        )

    def result(self) -> DataFrame:
        return (self.folder / "closed_days").read(_DAY_SCHEMA)

    def left_out(self, readings: DataFrame) -> DataFrame:
        """Return the delivered readings that will never be aggregated, with `problem`: late, unreadable or closed."""
        finalized = (self.folder / "closed_days").read(
            f"{_KEY_SCHEMA}, reading_ids array<bigint>"
        )
        last_finalized_day = finalized.agg(F.max("weather_day")).first()[0]
        validated = (
            validate_readings(readings, self.max_delay_hours)
            .drop("hour")
            .join(finalized, LOCATION_DAY_KEY, "left")
        )
        is_excluded = expr("array_contains(reading_ids, reading_id) IS NOT TRUE")
        closed_reason = when(
            (col("weather_day") <= lit(last_finalized_day).cast("date")) & is_excluded,
            "closed",
        )
        with_problems = validated.select(
            *readings.columns, coalesce("problem", closed_reason).alias("problem")
        )
        return with_problems.filter("problem IS NOT NULL").distinct()


def _aggregate_daily(readings: GroupedData, *extra_aggs: Column) -> DataFrame:
    return readings.agg(count("*").alias("n_hours"), *daily_rollup("hour"), *extra_aggs)
