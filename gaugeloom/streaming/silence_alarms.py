"""Alarms for weather locations that stop reporting, raised by event-time timers.

The watermark is the latest send time across the whole feed. Each location has one timer, set to fire when its
inactivity exceeds the timeout. An alarm therefore needs no further input from that location, and a batch does no work
for locations that have neither input rows nor an expired timer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from gaugeloom.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_micros,
    from_micros,
)
from gaugeloom.session import ship_package
from gaugeloom.sources.folders import Folder
from gaugeloom.streaming.jobs import ProcessorJob

MAX_SILENCE_HOURS = 6

_EVENT_SCHEMA = "location_id bigint, silent_since timestamp_ntz, event string, event_at timestamp_ntz"
# Watermarks and timers use milliseconds. Pass microseconds instead, so that timeouts are evaluated exactly.
# This limits event times to the years 1970 to 2262.
_MAX_TIMESTAMP = (2**63 - 1) // 1000


class SilenceAlarmStream(ProcessorJob):
    """Appends alarm and recovery events to `events` from a stream of (location_id, sent_at) in send order.

    A "raised" event is emitted once a location's inactivity exceeds the timeout, and "resumed" on its next row. Each
    event is written exactly once, and pending timers survive a restart. Duplicates and rows older than their
    location's latest are ignored. An out-of-order row ends an alarm but does not retract it.
    """

    def __init__(self, folder: Folder, timeout_hours: float = MAX_SILENCE_HOURS):
        super().__init__(folder)
        self.limit = round(timeout_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND)
        if self.limit < MICROS_PER_SECOND:
            raise ValueError("the silence limit must be at least a second")
        folder.claim(limit=self.limit)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        event_time = expr(
            f"timestamp_millis(least(greatest(last_sent, 0), {_MAX_TIMESTAMP}))"
        )
        intervals = (
            _aggregate_time_slots(stream, self.limit)
            .withColumn("clock", event_time)
            .withWatermark("clock", "0 seconds")
        )
        # Drop the watermark column: timers still fire, but rows that tie with an earlier batch are not dropped as late.
        events = (
            intervals.drop("clock")
            .groupBy("location_id")
            .transformWithStateInPandas(
                _build_silence_processor(self.limit),
                outputStructType="location_id bigint, since bigint, event string, at bigint",
                outputMode="Append",
                timeMode="EventTime",
            )
        )
        timestamped_events = events.selectExpr(
            "location_id",
            f"{from_micros('since')} AS silent_since",
            "event",
            f"{from_micros('at')} AS event_at",
        )
        return timestamped_events.writeStream.format("parquet").option(
            "path", (self.folder / "events").path
        )

    def events(self) -> DataFrame:
        """Return all events written so far. Their folder can also be read as a stream to send notifications."""
        return (self.folder / "events").read(_EVENT_SCHEMA)

    def result(self) -> DataFrame:
        """Return one row per alarm, with times in whole epoch seconds. resumed_epoch is null for active alarms."""

        def to_seconds(timestamp: str) -> str:
            return f"bigint(floor({epoch_micros(timestamp)} / {MICROS_PER_SECOND}BD))"

        aggs = (
            expr(
                f"max(if(event = '{event}', {to_seconds('event_at')}, NULL)) AS {name}"
            )
            for event, name in (("raised", "alarm_epoch"), ("resumed", "resumed_epoch"))
        )
        return (
            self.events()
            .groupBy(
                "location_id", expr(f"{to_seconds('silent_since')} AS silent_epoch")
            )
            .agg(*aggs)
        )


def _aggregate_time_slots(readings: DataFrame, timeout: int) -> DataFrame:
    """Pre-aggregate readings map-side to (location_id, first_sent, last_sent) per time slot of length `timeout`.

    No gap within a slot can trigger an alarm, so even a heavily skewed location shuffles only a few rows per task.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = pa.table(batch).group_by(["location_id", "slot"], use_threads=False)
            bounds = slots.aggregate([("sent", "min"), ("sent", "max")]).select(
                ["location_id", "sent_min", "sent_max"]
            )
            yield from bounds.rename_columns(
                ["location_id", "first_sent", "last_sent"]
            ).to_batches()

    ship_package(readings.sparkSession)
    send_times = readings.selectExpr(
        "location_id", f"{epoch_micros('sent_at')} AS sent"
    ).dropna()
    with_slots = send_times.selectExpr("*", f"sent - pmod(sent, {timeout}) AS slot")
    return with_slots.mapInArrow(
        aggregate_batches, "location_id bigint, first_sent bigint, last_sent bigint"
    )


def _build_silence_processor(timeout: int) -> StatefulProcessor:
    """Build the stateful processor that detects inactivity per location. All timestamps are epoch microseconds."""

    def get_expiry_time(last_sent: int) -> int:
        return max(last_sent + timeout, 0) + 1

    def to_dataframe(
        key: tuple[int], events: list[tuple[int, str, int]]
    ) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *event) for event in events],
            columns=["location_id", "since", "event", "at"],
        )

    class SilenceProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.timers, self.latest = handle, handle.getValueState(
                "latest", "sent bigint, is_alarmed boolean"
            )

        def handleInputRows(
            self,
            key: tuple[int],
            rows: Iterator[pd.DataFrame],
            timerValues: TimerValues,
        ) -> Iterator[pd.DataFrame]:
            intervals = sorted(
                pd.concat(rows)[["first_sent", "last_sent"]].to_numpy().tolist()
            )
            state = self.latest.get()
            (last_sent, is_alarm_active), events = state or (intervals[0][0], False), []
            for start, end in intervals:
                if end <= last_sent:
                    continue
                if start - last_sent > timeout and not is_alarm_active:
                    events.append((last_sent, "raised", last_sent + timeout))
                if start - last_sent > timeout or is_alarm_active:
                    events.append(
                        (last_sent, "resumed", start if start > last_sent else end)
                    )
                last_sent, is_alarm_active = end, False
            if state and last_sent == state[0]:
                return
            if state and not state[1]:
                self.timers.deleteTimer(get_expiry_time(state[0]))
            self.timers.registerTimer(get_expiry_time(last_sent))
            self.latest.update((last_sent, False))
            if events:
                yield to_dataframe(key, events)

        def handleExpiredTimer(
            self,
            key: tuple[int],
            timerValues: TimerValues,
            expiredTimerInfo: ExpiredTimerInfo,
        ) -> Iterator[pd.DataFrame]:
            last_sent = self.latest.get()[0]
            self.latest.update((last_sent, True))
            yield to_dataframe(key, [(last_sent, "raised", last_sent + timeout)])

    return SilenceProcessor()
