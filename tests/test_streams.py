from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from gaugeloom.functions.draws import poisson
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import SCHEMAS
from gaugeloom.streaming.gap_alarms import GapAlarmStream
from gaugeloom.streaming.level_lags import LevelLagStream
from gaugeloom.streaming.upserts import UpsertTable
from tests.support import day, plan_of, rows


def readings(spark, *entries):
    """Build a measurements DataFrame from (measurement ID, station ID, day offset, level) tuples."""
    data = [
        (measurement_id, "surface", station_id, day(offset), None, None, level)
        for measurement_id, station_id, offset, level in entries
    ]
    return spark.createDataFrame(data, SCHEMAS["measurements"])


def test_late_rows_split_shorten_and_withdraw_alarms(spark, out):
    job = GapAlarmStream(Folder(spark, out))
    job.apply(readings(spark, (1, 1, 0, 5.0), (2, 1, 6, 5.0), (3, 2, 4, 5.0)), 0)
    assert rows(job.result()) == [
        (1, day(1), day(5), 5, False),
        (2, day(5), day(6), 2, True),
    ]
    job.apply(readings(spark, (4, 1, 2, 5.0), (5, 1, 7, 5.0)), 1)
    assert rows(job.result(), "gap_start", "gap_end") == [
        (day(1), day(1)),
        (day(3), day(5)),
        (day(5), day(7)),
    ]
    job.apply(readings(spark, (6, 1, 1, 5.0)), 2)
    assert rows(job.alarms.written_by(2), "gap_start", "is_withdrawn") == [
        (day(1), True)
    ]
    job.apply(readings(spark), 3)
    assert job.result().count() == 2


def test_correction_updates_only_affected_days(spark, out):
    job = LevelLagStream(Folder(spark, out))
    job.apply(
        readings(
            spark, *((100 + offset, 1, offset, float(offset)) for offset in range(90))
        ),
        0,
    )
    job.apply(readings(spark, (500, 1, 30, 35.0), (1, 1, 60, -1.0)), 1)
    updated_rows = rows(
        job.features.written_by(1), "measured_on", "level_diff", "change_lags"
    )
    assert [row[0] for row in updated_rows] == [day(offset) for offset in range(30, 52)]
    assert updated_rows[0][1:] == (6, [1] * 12) and updated_rows[-1][1:] == (
        1,
        [1] * 11 + [-4],
    )


def test_lags_use_calendar_day_lookup_without_window_functions(spark, out):
    data = [
        (1, day(offset), float(offset * offset), int(offset == 2))
        for offset in (6, 0, 1, 2, 4, 5)
    ] + [(2, day(2), 1.0, 0)]
    levels_df = spark.createDataFrame(
        data, "station_id bigint, measured_on date, level double, batch_id bigint"
    )
    updated_df = LevelLagStream(Folder(spark, out), max_shift=2)._revised(levels_df, 1)
    expected = [
        (1, day(2), 4, 3, [1, None]),
        (1, day(4), 16, None, [None, 3]),
        (1, day(5), 25, 9, [None, None]),
    ]
    assert rows(updated_df) == expected and "Window" not in plan_of(updated_df)


def test_stream_handles_min_and_max_sentinel_dates(spark, out):
    job = LevelLagStream(Folder(spark, out))
    job.apply(
        readings(
            spark,
            (1, 1, (date.min - day(0)).days, 1.0),
            (2, 1, (date.max - day(0)).days, 2.0),
        ),
        0,
    )
    job.apply(readings(spark), 1)
    assert rows(job.result(), "measured_on", "level") == [(date.min, 1), (date.max, 2)]


def test_upsert_table_compacts_and_ignores_replayed_batches(spark, out):
    table = UpsertTable(
        Folder(spark, out), "key int, value int", ["key"], compact_every=3
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.createDataFrame(
                [(0, batch_id), (batch_id + 1, batch_id)], table.schema
            ),
            batch_id,
        )
    assert rows(table.read(), "key", "value") == [
        (0, 3),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert rows(table.read(before=2), "key", "value") == [(0, 1), (1, 0), (2, 1)]
    assert rows(table.written_by(2), "key") == [(0,), (3,)]
    assert len({path.rsplit("/", 3)[1] for path in table.read().inputFiles()}) == 2


def test_batches_do_not_read_or_rewrite_unaffected_partitions(spark, out):
    table = UpsertTable(
        Folder(spark, out), "key int, value int", ["key"], partition="key DIV 100"
    )
    for batch_id in range(34):
        table.upsert(
            spark.sql(
                f"SELECT {100 + batch_id % 2 if batch_id else 0} AS key, {batch_id} AS value"
            ),
            batch_id,
        )
    assert [path.parent.name for path in Path(out).glob("*/partition=0")] == [
        "000000000000-changes"
    ]
    affected_df = table.read(partitions=table.touched_by(33))
    assert (
        rows(affected_df, "key", "value") == [(100, 32), (101, 33)]
        and len(affected_df.inputFiles()) == 2
    )
    assert rows(table.read(), "key") == [(0,), (100,), (101,)]


def corrupt_files(paths):
    assert [
        path.write_text("spoilt on purpose, so that reading it would fail")
        for path in paths
    ]


def test_lags_cross_year_boundary_and_prune_out_of_range_months(spark, out):
    job = LevelLagStream(Folder(spark, out))
    job.apply(
        readings(
            spark,
            (1, 1, 364, 1.0),
            (2, 1, 333, 9.0),
            (3, 1, 430, 9.0),
            (4, 1, 2000, 9.0),
        ),
        0,
    )
    for month in (201011, 201103, 201506):
        corrupt_files(Path(out).glob(f"*/*/partition={month}/*.parquet"))
    job.apply(readings(spark, (5, 1, 365, 4.0)), 1)
    assert rows(job.features.written_by(1), "measured_on", "level_diff") == [
        (day(365), 3)
    ]


def test_batch_reads_only_affected_station_buckets_after_restart(spark, out):
    job = GapAlarmStream(Folder(spark, out))
    job.apply(
        readings(
            spark, *((station_id, station_id, 0, 5.0) for station_id in range(100))
        ),
        0,
    )
    station_bucket = (
        job.coverage.read()
        .filter("station_id = 1")
        .selectExpr(job.coverage.partition)
        .first()[0]
    )
    assert len(job.coverage.touched_by(0)) > 25
    corrupt_files(
        path
        for path in Path(out).glob("coverage/*/*/*.parquet")
        if path.parent.name != f"partition={station_bucket}"
    )
    GapAlarmStream(Folder(spark, out), n_buckets=3).apply(
        readings(spark, (100, 1, 2, 5.0)), 1
    )
    assert rows(job.result().filter("station_id = 1")) == [
        (1, day(1), day(1), 1, False)
    ]


def test_inactive_station_alarm_is_not_rewritten_as_stream_advances(spark, out):
    job = GapAlarmStream(Folder(spark, out))
    job.apply(readings(spark, (1, 1, 0, 5.0), (2, 2, 3, 5.0)), 0)
    job.apply(readings(spark, (3, 2, 4, 5.0)), 1)
    assert rows(job.result()) == [(1, day(1), day(4), 4, True)]
    assert job.alarms.written_by(1).filter("station_id = 1").isEmpty()
