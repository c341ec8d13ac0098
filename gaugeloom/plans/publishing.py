"""Publish the store as catalog tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.operators.holdings import summarize_station_inventory
from gaugeloom.session import claim_output_folder
from gaugeloom.sources.published import PublishedStore
from gaugeloom.sources.tables import Store


def publish_store_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    n_buckets: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish the five store tables to `database` and return a per-station inventory of the published data.

    Rows are copied unchanged, including duplicates and orphaned records. A rerun with the same `out` skips the copy
    and only re-registers the tables; see sources.published.
    """
    source = Store(spark, data_dir)
    published = PublishedStore(
        claim_output_folder(
            spark, out, "published", source.folders, n_buckets=n_buckets
        ),
        database,
    )
    published.publish(source, n_buckets)
    return summarize_station_inventory(
        published, published.properties("measurements")["busy_stations"]
    )
