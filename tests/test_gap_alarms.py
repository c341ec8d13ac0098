import numpy as np
from gaugeloom.sources.tables import SCHEMAS
from gaugeloom.streaming import gap_alarms
from tests.support import day, rows


def readings(spark, levels):
    records = [
        (i, "surface", 1, day(offset), None, None, level)
        for i, (offset, level) in enumerate(levels.items())
    ]
    return spark.createDataFrame(records, SCHEMAS["measurements"])


def test_covered_days_are_merged_into_intervals_before_sorting(spark):
    intervals = rows(
        gap_alarms._compute_coverage_intervals(
            readings(spark, dict.fromkeys(range(640), 1.0))
        ),
        "first_day",
        "last_day",
    )
    assert (
        len(intervals) <= 11
        and sum((last - first).days + 1 for first, last in intervals) == 640
    )
