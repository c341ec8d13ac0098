import pytest

from gaugeloom.functions import arrays, dates, text


def nearest_day_expr(timestamp):
    return dates.nearest_day(dates.epoch_seconds(f"TIMESTAMP_NTZ '{timestamp}'"))


ENTRIES_EXPR = "array(struct(DATE '2010-01-01' AS day, 1 AS v), struct(DATE '2010-01-03' AS day, 3 AS v))"


def test_interpolation_preserves_known_values_and_fills_only_gaps(spark):
    series = [
        [0.0, 1.0, None, 9.0, None, None, 36.0, 49.0, 64.0, None, 100.0],
        [1e308, None, -1e308],
        [],
    ]
    df = spark.createDataFrame(
        list(enumerate(series)), "place int, daily array<double>"
    ).orderBy("place")
    squares, overflowing, empty = (
        row[0] for row in df.selectExpr(arrays.interpolate_gaps("daily")).collect()
    )
    assert (
        squares == [t * t for t in range(11)]
        and overflowing[::2] == [1e308, -1e308]
        and empty == []
    )
