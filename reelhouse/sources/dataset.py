"""Read Parquet inputs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.schemas import Table
from reelhouse.sources import files, line_archive
from reelhouse.sources.manifest import Folder, Manifest, TableFiles
from reelhouse.sources.store import Snapshot, Store
from reelhouse.workspace import new_scratch_path

_STORED_PREFIX = "stored_"

DATASET_TABLES = {
    "raw_movies": schemas.RAW_MOVIES,
    "raw_ratings": schemas.RAW_RATINGS,
    "responses": schemas.RESPONSES,
    "movie_csv_lines": schemas.CSV_LINES,
    "rating_csv_lines": schemas.CSV_LINES,
    "delete_requests": schemas.DELETE_REQUESTS,
    **{
        f"{_STORED_PREFIX}{name}": table
        for name, table in schemas.STORED_TABLES.items()
    },
}


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or folder with the schema of `table`, avoiding a schema inference job."""
    return spark.read.schema(table.ddl).parquet(str(path))


@dataclass(frozen=True)
class Dataset:
    """A folder of `DATASET_TABLES`, each stored as `<name>.parquet`. Only the tables a query reads need to exist.

    The folder may also be a store root, in which case any tables in its latest version supply the `stored_` tables.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if name.startswith(_STORED_PREFIX):
            return self._stored.read(name.removeprefix(_STORED_PREFIX))
        return read_parquet(self.spark, self.path(name), DATASET_TABLES[name])

    def stored(self, *names: str) -> list[DataFrame]:
        """Read the named tables, such as "movies" and "ratings", from the existing store."""
        return [self._stored.read(name) for name in names]

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return all five tables of the existing store, keyed by name."""
        return self._stored.tables(schemas.STORED_TABLES)

    def csv_folder(self, name: str) -> str:
        """Unpack the named table of CSV lines into files in a scratch folder and return its path."""
        return line_archive.unpack(self.read(name), new_scratch_path(self.spark, "csv"))

    def working_store(self, *names: str, root: str | None = None) -> Store:
        """Create a store seeded with the named stored tables. Jobs that run on it do not modify the dataset.

        If `root` is omitted, the store uses a scratch path that lasts for the lifetime of the application.
        """
        store = Store(self.spark, root or new_scratch_path(self.spark, "store"))
        if names:
            draft = store.draft()
            for name in names:
                draft.adopt(name, self._stored)
            draft.publish()
        return store

    @cached_property
    def _stored(self) -> Snapshot:
        snapshot = Store(self.spark, self.folder).snapshot()
        fallback_tables = {
            name: TableFiles(table.types, [Folder(f"{_STORED_PREFIX}{name}.parquet")])
            for name, table in schemas.STORED_TABLES.items()
        }
        return Snapshot(
            snapshot.store,
            snapshot.version,
            Manifest(fallback_tables | snapshot.manifest.tables),
        )
