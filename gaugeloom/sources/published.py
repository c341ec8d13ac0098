"""Publish the store as tables in the session's catalog.

Measurements are partitioned by archive to enable partition pruning. Measurements and stations are bucketed
identically by station, so joins on station need no shuffle. The tables are external, and their definitions are saved
alongside the data. They can therefore be re-registered without copying rows when the catalog loses its metadata, as
Spark's in-memory catalog does when the application ends.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from gaugeloom.functions.text import string_literal
from gaugeloom.operators.integrity import FOREIGN_KEYS, REQUIRED_COLUMNS, UNIQUE_KEYS
from gaugeloom.session import run_concurrently, task_count
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import STORE_SCHEMAS, Store, get_table_folder

_PARTITIONED_BY = {"measurements": ["archive"]}
# Sort columns within each file of a bucketed table. The first column is the bucket key.
_SORTED_BY = {"measurements": ["station_id", "measured_on"], "stations": ["station_id"]}
_PROPERTIES = ("keys", "required", "references", "busy_stations", "files")


@dataclass(frozen=True)
class TableDefinition:
    """Metadata needed to re-register a table's files in a catalog. Constraints are recorded, not enforced.

    `keys` lists the unique keys, primary key first, and `references` maps each referenced table to the foreign key
    columns. `busy_stations` lists the skewed stations: those with more rows than an average bucket, so there are
    fewer of them than buckets.
    """

    columns: str
    keys: list[list[str]]
    required: list[str]
    references: dict[str, list[str]]
    partitioned_by: list[str]
    sorted_by: list[str]
    n_buckets: int
    busy_stations: list[int]

    @classmethod
    def of(cls, store: Store, name: str, n_buckets: int) -> TableDefinition:
        skewed_stations = []
        if name == "measurements":
            counts = store.measurements.groupBy("station_id").count()
            skewed_stations = (
                counts.filter(col("count") > store.measurements.count() / n_buckets)
                .dropna()
                .collect()
            )
        return cls(
            columns=STORE_SCHEMAS[name],
            keys=[list(key) for key in UNIQUE_KEYS[name]],
            required=list(REQUIRED_COLUMNS[name]),
            references={
                parent_table: list(UNIQUE_KEYS[parent_table][0])
                for parent_table in FOREIGN_KEYS[name]
            },
            partitioned_by=_PARTITIONED_BY.get(name, []),
            sorted_by=_SORTED_BY.get(name, []),
            n_buckets=n_buckets if name in _SORTED_BY else 0,
            busy_stations=sorted(row.station_id for row in skewed_stations),
        )

    def statement(self, table: str, location: str) -> str:
        """Build the CREATE TABLE statement, with constraints stored as table properties."""
        clauses = [f"CREATE TABLE IF NOT EXISTS {table} ({self.columns}) USING parquet"]
        if self.partitioned_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partitioned_by)})")
        if self.n_buckets:
            sort_keys = ", ".join(self.sorted_by)
            clauses.append(
                f"CLUSTERED BY ({self.sorted_by[0]}) SORTED BY ({sort_keys}) INTO {self.n_buckets} BUCKETS"
            )
        metadata = asdict(self) | {"files": location}
        properties = (
            f"'{name}' = {string_literal(json.dumps(metadata[name]))}"
            for name in _PROPERTIES
        )
        return " ".join(
            [
                *clauses,
                f"LOCATION {string_literal(location)}",
                f"TBLPROPERTIES ({', '.join(properties)})",
            ]
        )


class PublishedStore(Store):
    """A store whose tables are read by name, as `database.table`. Its folder also serves as any job's `data_dir`.

    The default database name is a hash of the folder's URI, to avoid collisions between folders.
    """

    def __init__(self, folder: Folder, database: str | None = None):
        super().__init__(folder.spark, folder.path)
        self.folder = folder
        self.database = (
            database or f"water_{hashlib.sha256(folder.uri.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and underscores, unlike {database!r}"
            )

    def publish(self, source: Store, n_buckets: int | None = None) -> None:
        """Copy any missing tables from `source` unchanged, and register all five in the catalog.

        The definitions are saved first, so an interrupted run resumes with the same bucketing even on another cluster.
        Choose `n_buckets` for about a gigabyte of measurements each; the default is the number of shuffle partitions.
        """
        n_buckets = n_buckets or task_count(self.spark)
        (self.folder / "definitions.json").record_once(
            lambda: {
                name: asdict(TableDefinition.of(source, name, n_buckets))
                for name in STORE_SCHEMAS
            }
        )
        self._create_database()
        copy_actions = (
            partial(self._copy, source.table(name), name, saved)
            for name, saved in self.definitions().items()
        )
        run_concurrently(self.spark, *copy_actions)
        self.restore()

    def restore(self) -> None:
        """Register any tables missing from the catalog, using only the folder's contents."""
        self._create_database()
        for name, definition in self.definitions().items():
            table_folder = get_table_folder(self.folder, name)
            if not table_folder.exists():
                raise ValueError(
                    f"{table_folder.path} is missing; publish the store again to finish it"
                )
            self.spark.sql(
                definition.statement(self.name_of(name), _location(table_folder))
            )
            if self.properties(name).get("files") != _location(table_folder):
                raise ValueError(
                    f"{self.name_of(name)} names another table already; choose another database"
                )
            if definition.partitioned_by:
                self.spark.catalog.recoverPartitions(self.name_of(name))

    def name_of(self, name: str) -> str:
        return f"`{self.database}`.{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name_of(name)).select(
            *re.findall(r"(\w+) \w+", STORE_SCHEMAS[name])
        )

    def definitions(self) -> dict[str, TableDefinition]:
        return {
            name: TableDefinition(**saved)
            for name, saved in (self.folder / "definitions.json").read_record().items()
        }

    def properties(self, name: str) -> dict:
        """Return a table's catalog properties: keys, required columns, references, skewed stations and location."""
        raw_properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(name)}").collect()
        )
        return {
            key: json.loads(raw_properties[key])
            for key in _PROPERTIES
            if key in raw_properties
        }

    def _create_database(self) -> None:
        # Use a separate empty folder for the database, since dropping a database deletes its folder.
        location = string_literal(_location(self.folder / "_database"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )

    def _copy(self, frame: DataFrame, name: str, definition: TableDefinition) -> None:
        def write_buckets(staging: Folder) -> None:
            # Rebalance so that each task writes whole buckets, while letting Spark split skewed ones.
            bucket = pmod(F.hash(definition.sorted_by[0]), lit(definition.n_buckets))
            rebalanced = frame.withColumn("bucket", bucket).hint(
                "rebalance", *definition.partitioned_by, "bucket"
            )
            writer = rebalanced.drop("bucket").write.partitionBy(
                *definition.partitioned_by
            )
            writer = writer.bucketBy(
                definition.n_buckets, definition.sorted_by[0]
            ).sortBy(*definition.sorted_by)
            # Bucketed writes require saveAsTable. Dropping the temporary external table leaves its files in place.
            temp_table_name = self.name_of(f"unfinished_{uuid.uuid4().hex}")
            try:
                writer.saveAsTable(temp_table_name, "parquet", path=_location(staging))
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {temp_table_name}")

        write = (
            write_buckets
            if definition.n_buckets
            else lambda staging: frame.write.parquet(staging.path)
        )
        get_table_folder(self.folder, name).publish(write)


def _location(folder: Folder) -> str:
    return unquote(folder.uri)
