from pathlib import Path

import pytest

from gaugeloom.operators.holdings import with_measurement_totals
from gaugeloom.plans import publishing, stations
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.published import PublishedStore
from gaugeloom.sources.tables import STORE_SCHEMAS, Store
from tests.odd_tables import BUSY_RIVER
from tests.support import assert_frames_equal, run_job_sql, plan_of


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    folder = Folder(
        spark, str(tmp_path_factory.mktemp("published") / "the agency's store")
    )
    publishing.publish_store_tables(
        spark, odd_dir, database="agency", n_buckets=5, out=folder.path
    )
    return PublishedStore(folder, "agency")


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("part-*")}


def test_catalog_tables_preserve_rows_and_record_constraints(spark, odd_dir, published):
    for name in STORE_SCHEMAS:
        source = Store(spark, odd_dir).table(name)
        assert dict(spark.table(f"agency.{name}").dtypes) == dict(source.dtypes)
        assert_frames_equal(spark.sql(f"SELECT * FROM agency.{name}"), source)
    props = published.properties("measurements")
    assert (props["keys"], props["references"]) == (
        [["measurement_id"]],
        {"stations": ["archive", "station_id"]},
    )
    assert "measured_on" in props["required"] and props["busy_stations"] == [BUSY_RIVER]
    assert sorted(
        table.name for table in spark.catalog.listTables("agency") if table.database
    ) == sorted(STORE_SCHEMAS)
    assert_frames_equal(
        stations.station_availability(spark, published.data_dir),
        run_job_sql("station_availability", odd_dir),
    )


def test_archive_filter_prunes_partitions(spark, odd_dir, out):
    store = PublishedStore(Folder(spark, out))
    store.publish(Store(spark, odd_dir), 2)
    for path in Path(out).glob("measurements.parquet/archive=surface/*.parquet"):
        path.write_text("spoilt on purpose, so that reading it would fail")
    assert_frames_equal(
        *(
            source.measurements.filter("archive = 'ground'")
            for source in (store, Store(spark, odd_dir))
        )
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.measurements.filter("archive = 'surface'").collect()


def test_bucketed_join_of_stations_and_measurements_avoids_shuffle(
    spark, published, nothing_is_small
):
    joined = spark.sql(
        "SELECT * FROM agency.measurements JOIN agency.stations USING (station_id)"
    )
    for plan in map(plan_of, (joined, with_measurement_totals(published))):
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert "SelectedBucketsCount: 1 out of 5" in plan_of(
        joined.filter("station_id = 2")
    )


def test_skewed_station_uses_non_bucketed_scan(published, nothing_is_small):
    scans = plan_of(with_measurement_totals(published, [BUSY_RIVER])).split("\n\n")[1:]
    scans = [scan for scan in scans if "agency.measurements" in scan]
    assert [("Not(EqualTo" in scan, "Bucketed: true" in scan) for scan in scans] == [
        (True, True),
        (False, False),
    ]


def test_restores_catalog_tables_from_saved_definitions_without_rewriting_data(
    spark, odd_dir, published
):
    mtimes = get_data_file_mtimes(published.folder)
    options = {"database": "agency", "n_buckets": 5, "out": published.folder.path}
    spark.sql("DROP DATABASE agency CASCADE")
    PublishedStore(published.folder, "agency").restore()
    assert (
        spark.table("agency.measurements").count()
        == Store(spark, odd_dir).measurements.count()
    )
    assert_frames_equal(
        publishing.publish_store_tables(spark, odd_dir, **options),
        run_job_sql("publish_store_tables", odd_dir),
    )
    assert get_data_file_mtimes(published.folder) == mtimes


def test_publish_rejects_different_data_for_existing_path_or_table_names(
    spark, empty_dir, published, out
):
    with pytest.raises(ValueError, match="differ in input files"):
        publishing.publish_store_tables(
            spark, empty_dir, n_buckets=5, out=published.folder.path
        )
    with pytest.raises(ValueError, match="names another table"):
        publishing.publish_store_tables(spark, empty_dir, database="agency", out=out)
