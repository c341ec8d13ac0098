"""Ingest station files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeloom.functions.dates import year_month_key
from gaugeloom.operators.keyed import distribute, first_row_per_key
from gaugeloom.session import cached, run_concurrently
from gaugeloom.sources import station_csv
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.landed import DELIVERY
from gaugeloom.sources.station_csv import STATION_DAY, VALUE_COLUMNS
from gaugeloom.streaming.jobs import BatchwiseJob
from gaugeloom.streaming.upserts import UpsertTable

_LATEST_LINE_ORDER = "file_id DESC, line_no DESC"


class MeasurementFileStream(BatchwiseJob):
    """Upserts the latest values per station and day into `station_days` from a stream of landed files.

    Deduplication orders rows by file ID and line number, not arrival time, so the result does not depend on batching.
    Rejected files and invalid lines are written to `quarantine`.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.station_days = UpsertTable(
            folder / "station_days",
            "archive string, station_id bigint, measured_on date, file_id bigint, line_no int, "
            "flow double, altitude double, level double",
            STATION_DAY,
            partition=year_month_key("measured_on"),
            order=_LATEST_LINE_ORDER,
            cluster_by="measured_on",
        )
        self.quarantine = folder / "quarantine"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        files = distribute(batch.filter("kind = 'station_csv'"), *DELIVERY)
        with cached(station_csv.parse_station_files(files)) as parsed:
            latest_rows = first_row_per_key(
                station_csv.select_valid_lines(parsed).drop("file_path"),
                STATION_DAY,
                _LATEST_LINE_ORDER,
            )
            invalid_rows = parsed.filter("problem IS NOT NULL").select(
                *DELIVERY, "line_no", "problem", "line"
            )
            run_concurrently(
                self.folder.spark,
                lambda: self.station_days.upsert(latest_rows, batch_id),
                lambda: (self.quarantine / f"batch_id={batch_id}").write_once(
                    invalid_rows
                ),
            )

    def result(self) -> DataFrame:
        return self.station_days.read().select(*STATION_DAY, "file_id", *VALUE_COLUMNS)
