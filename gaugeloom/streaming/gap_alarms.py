"""Alarms for missing days and stations that stop reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from gaugeloom.domain import TARGET_EXPR
from gaugeloom.operators.keyed import distribute
from gaugeloom.session import run_concurrently, task_count
from gaugeloom.sources.folders import Folder
from gaugeloom.streaming.jobs import BatchwiseJob
from gaugeloom.streaming.upserts import UpsertTable

_ALARM_KEY = ["station_id", "gap_start"]
_BUCKETS_PER_TASK = 8
# Each span is encoded as a 64-bit bitmask, one bit per day.
_SPAN_DAYS = 64


class GapAlarmStream(BatchwiseJob):
    """Maintains each station's gaps (consecutive days without a reading) in `alarms` from a stream of measurements.

    The state table, `coverage`, stores each station's intervals of covered days rather than individual readings, in
    `n_buckets` partitions. A batch writes only the alarms it raises, updates or withdraws, so its output can drive
    notifications. The gap after a station's last interval is stored open-ended. It extends to the feed's latest date,
    which is stored once in `feed`, so inactive stations add no work to a batch.

    A batch reads only the buckets that contain its stations. By default the bucket count scales with the session's
    shuffle partitions, and it is fixed for a folder on first use.
    """

    def __init__(self, folder: Folder, n_buckets: int | None = None):
        super().__init__(folder)
        default_buckets = _BUCKETS_PER_TASK * task_count(folder.spark)
        n_buckets = (folder / "_buckets.json").record_once(
            lambda: n_buckets or default_buckets
        )
        coverage_schema = "station_id bigint, runs array<struct<first_day: date, last_day: date>>, last_seen date"
        alarms_schema = "station_id bigint, gap_start date, gap_end date, is_open boolean, is_withdrawn boolean"
        bucket_expr = f"pmod(xxhash64(station_id), {int(n_buckets)})"
        self.coverage = UpsertTable(
            folder / "coverage", coverage_schema, ["station_id"], bucket_expr
        )
        self.alarms = UpsertTable(
            folder / "alarms", alarms_schema, _ALARM_KEY, "year(gap_start)"
        )
        self.feed = UpsertTable(
            folder / "feed",
            "feed_id int, end_day date",
            ["feed_id"],
            order="end_day DESC",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        station_ids = batch.select("station_id").distinct()
        buckets = [
            row[0]
            for row in batch.selectExpr(self.coverage.partition).distinct().collect()
        ]
        previous = self.coverage.read(
            lambda df: df.join(station_ids, "station_id", "left_semi"),
            batch_id,
            buckets,
        )
        self.coverage.upsert(_merge_coverage(batch, previous), batch_id)

        current = self.coverage.written_by(batch_id)
        previous_gaps = _find_gaps(previous).selectExpr(
            *_ALARM_KEY, "struct(gap_end, is_open) AS before"
        )
        changes = (
            _find_gaps(current)
            .join(previous_gaps, _ALARM_KEY, "full")
            .filter("NOT before <=> struct(gap_end, is_open)")
        )
        changes = changes.selectExpr(
            "* EXCEPT (before)", "is_open IS NULL AS is_withdrawn"
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.alarms.upsert(changes, batch_id),
            lambda: self.feed.upsert(
                current.selectExpr("0 AS feed_id", "max(last_seen) AS end_day"),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        end_day = lit(self.feed.read().agg(F.max("end_day")).first()[0]).cast("date")
        alarms = self.alarms.read().withColumn("gap_end", coalesce("gap_end", end_day))
        return alarms.filter("NOT is_withdrawn AND gap_start <= gap_end").selectExpr(
            *_ALARM_KEY,
            "gap_end",
            "datediff(gap_end, gap_start) + 1 AS n_days",
            "is_open",
        )


def _compute_coverage_intervals(batch: DataFrame) -> DataFrame:
    """Return the intervals of covered days per station and span, or one null interval if all its targets are null.

    A span's days are encoded as a bitmask, so tasks hold and sort one entry per span or interval instead of per day.
    """
    day_offset = f"pmod(unix_date(measured_on), {_SPAN_DAYS})"
    spans = batch.groupBy(
        "station_id", expr(f"measured_on - {day_offset} AS span_start")
    ).agg(
        expr(
            f"bit_or(if({TARGET_EXPR} IS NULL, 0L, shiftleft(1L, {day_offset}))) AS covered"
        ),
        F.max("measured_on").alias("last_seen"),
    )

    def build_boundaries_sql(shift_fn: str) -> str:
        offsets = f"filter(sequence(0, {_SPAN_DAYS - 1}), at -> bit_get(covered & ~{shift_fn}(covered, 1), at) = 1)"
        return f"transform({offsets}, at -> span_start + at)"

    intervals_expr = f"arrays_zip({build_boundaries_sql('shiftleft')}, {build_boundaries_sql('shiftrightunsigned')})"
    return spans.selectExpr(
        "station_id",
        "last_seen",
        f"inline_outer({intervals_expr}) AS (first_day, last_day)",
    )


def _merge_coverage(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Combine the batch's coverage with the stored coverage, merging overlapping or adjacent intervals per station."""
    intervals = _compute_coverage_intervals(batch).unionByName(
        stored.selectExpr("station_id", "last_seen", "inline_outer(runs)")
    )
    interval_expr = (
        "if(run_start IS NULL, NULL, struct(run_start AS first_day, last_day))"
    )
    window_spec = "PARTITION BY station_id ORDER BY first_day, last_day ROWS"
    previous_max_end = f"max(last_day) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        distribute(intervals, "station_id")
        .selectExpr(
            "*",
            f"if(first_day <= {previous_max_end} + 1, NULL, first_day) AS opens_run",
        )
        .selectExpr(
            "*", f"max(opens_run) OVER ({window_spec} UNBOUNDED PRECEDING) AS run_start"
        )
        .groupBy("station_id", "run_start")
        .agg(F.max("last_day").alias("last_day"), F.max("last_seen").alias("last_seen"))
        .groupBy("station_id")
        .agg(
            expr(f"sort_array(collect_list({interval_expr})) AS runs"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _find_gaps(coverage: DataFrame) -> DataFrame:
    """Return the gaps between each station's coverage intervals, plus an open-ended gap after the last one."""
    gaps_expr = """transform(runs, (run, place) -> named_struct(
        'gap_start', run.last_day + 1,
        'gap_end', get(runs, place + 1).first_day - 1,
        'is_open', place = size(runs) - 1))"""
    return coverage.selectExpr("station_id", f"inline({gaps_expr})")
