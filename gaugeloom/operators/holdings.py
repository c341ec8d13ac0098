"""Per-station data inventory, computed per bucket when the store is bucketed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from gaugeloom.sources.tables import Store


def summarize_station_inventory(
    store: Store, skewed_station_ids: Sequence[int] = ()
) -> DataFrame:
    """Return names, measurement counts, date range and weather row count for each listed or measured station."""
    bodies_df = store.water_bodies.selectExpr(
        "body_id", "body_name", "location_id AS site_id"
    )
    weather_df = store.daily_weather.groupBy(col("location_id").alias("site_id")).agg(
        count("*").alias("n_weather")
    )
    return (
        with_measurement_totals(store, skewed_station_ids)
        .join(bodies_df.join(weather_df, "site_id", "left"), "body_id", "left")
        .join(store.locations, "location_id", "left")
        .selectExpr(
            "station_id",
            "archive",
            "station_name",
            "body_name",
            "location_name",
            "coalesce(n_measurements, 0) AS n_measurements",
            "coalesce(n_days, 0) AS n_days",
            "first_day",
            "last_day",
            "coalesce(n_weather, 0) AS n_weather_rows",
        )
    )


def with_measurement_totals(
    store: Store, skewed_station_ids: Sequence[int] = ()
) -> DataFrame:
    """Full outer join the stations with their measurement totals.

    Bucketed tables need no shuffle, but a single task reads each bucket. Skewed stations are therefore aggregated
    separately, on a key other than the bucket key, so that Spark splits their files and aggregates them map-side.
    """

    def join_totals(station_filter: Column, daily_counts_df: DataFrame) -> DataFrame:
        totals_df = daily_counts_df.groupBy("station_id").agg(
            F.sum("count").alias("n_measurements"),
            count("measured_on").alias("n_days"),
            F.min("measured_on").alias("first_day"),
            F.max("measured_on").alias("last_day"),
        )
        return store.stations.filter(station_filter).join(
            totals_df, "station_id", "full"
        )

    is_skewed = col("station_id").isin(list(skewed_station_ids))
    group_keys = ["station_id", "measured_on"]
    non_skewed_df = join_totals(
        ~is_skewed, store.measurements.filter(~is_skewed).groupBy(*group_keys).count()
    )
    if not skewed_station_ids:
        return non_skewed_df
    skewed_counts_df = (
        store.measurements.filter(is_skewed)
        .groupBy(struct(*group_keys).alias("day"))
        .count()
    )
    return non_skewed_df.unionByName(
        join_totals(is_skewed, skewed_counts_df.select("day.*", "count"))
    )
