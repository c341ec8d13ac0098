from datetime import datetime, timedelta

import numpy as np
import pytest
from gaugeloom.streaming import silence_alarms
from tests.support import rows

HEARTBEAT_SCHEMA = "location_id bigint, sent_at timestamp_ntz"
ONE_MICROSECOND = timedelta(microseconds=1)


def at(hours):
    """Return a timestamp offset by `hours` from a base time just before DST ends in the test session's time zone."""
    return datetime(2018, 2, 17, 20, 0, 0, 500) + timedelta(hours=hours)


def test_high_volume_location_is_aggregated_before_shuffle(spark):
    sent_at_expr = "TIMESTAMP_NTZ '2018-01-01' + id * INTERVAL 1 SECOND AS sent_at"
    heartbeats = spark.range(100_000).selectExpr("1L AS location_id", sent_at_expr)
    assert (
        silence_alarms._aggregate_time_slots(heartbeats, 6 * 3600 * 10**6).count() < 30
    )
