"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a job never overwrites a table in place. It writes new folders and then commits
a small manifest that lists the folders of every table::

    <root>/tables/<table>/<version>-<unique suffix>/part-*.parquet
    <root>/versions/<version>.json

Readers use the latest manifest. If a job fails before committing, they still see the previous version and the job can
safely be rerun. Nothing is ever deleted, so every earlier version stays readable. There is no merge-on-read: Spark
jobs do all merging before the files are written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import keyed
from reelhouse.session import run_concurrently, create_small_dataframe
from reelhouse.sources import files
from reelhouse.sources.buckets import COMPRESSION, BucketSpec, bucketing_enabled
from reelhouse.sources.manifest import Folder, Manifest, TableFiles

log = logging.getLogger(__name__)


class NotInStoreError(LookupError):
    """The requested table or version does not exist in the store."""


class PublishConflictError(RuntimeError):
    """A concurrent job committed this version first. Rerun the job to apply it on top of that commit."""


class Store:
    """A collection of tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, by default the latest. Version 0 is the empty store."""
        version = self.newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, Manifest())
        if not files.exists(self.spark, self.manifest_path(version)):
            raise NotInStoreError(f"the store at {self.root} has no version {version}")
        return Snapshot(
            self,
            version,
            Manifest.from_json(
                files.read_text(self.spark, self.manifest_path(version))
            ),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest version. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(name)

    def draft(self) -> Transaction:
        """Begin a transaction for the next version."""
        return Transaction(self.snapshot())

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table with `rows`, commit, and return the written table."""
        return self.replace_all({name: rows}).read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite several tables concurrently and commit them atomically. Other tables are unchanged."""
        txn = self.draft()
        run_concurrently(
            self.spark, [partial(txn.replace, name, df) for name, df in tables.items()]
        )
        return txn.publish()

    def manifest_path(self, version: int) -> str:
        return files.join(self.root, "versions", f"{version:010d}.json")

    def path_of(self, folder: Folder) -> str:
        return folder.path if ":" in folder.path else files.join(self.root, folder.path)

    def newest_version(self) -> int:
        """Find the latest version by binary search, to avoid listing a stream's many manifests. Versions have no gaps."""
        low, high = 0, 1
        while files.exists(self.spark, self.manifest_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self.manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low


class Snapshot:
    """An immutable view of a store at one version, unaffected by later commits."""

    def __init__(self, store: Store, version: int, manifest: Manifest):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest.tables

    @property
    def names(self) -> list[str]:
        return sorted(self.manifest.tables)

    def read(self, name: str) -> DataFrame:
        """Read a table without its internal (underscore-prefixed) columns."""
        table = self.files_of(name)
        return self._scan(table, table.folders).drop(
            *(column for column in table.types if column.startswith("_"))
        )

    def read_by_key(
        self, name: str, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read all columns of a table, optionally pruned to `bucket_ids`. A bucketed table is partitioned by its key.

        Only the data outside the folder with the most buckets is shuffled to get that partitioning.
        """
        table = self.files_of(name)
        bucket_spec = self.buckets_of(name)
        folders = (
            table.folders
            if bucket_ids is None
            else table.folders_with(bucket_ids.__contains__)
        )
        if not (bucket_spec and folders):
            return self._scan(table, folders)
        *other_folders, main_folder = sorted(
            folders, key=lambda folder: len(folder.buckets)
        )
        main_df = bucket_spec.read(
            self.spark, self.store.path_of(main_folder), table.ddl, main_folder.buckets
        )
        return (
            main_df.union(bucket_spec.arrange(self._scan(table, other_folders)))
            if other_folders
            else main_df
        )

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the keys in `keys_df` map to, or the whole table if it is not bucketed."""
        bucket_spec = self.buckets_of(name)
        return self.read_by_key(
            name, bucket_spec.touched_by(keys_df) if bucket_spec else None
        )

    def buckets_of(self, name: str) -> BucketSpec | None:
        return (
            self.files_of(name).buckets
            if name in self and bucketing_enabled(self.spark)
            else None
        )

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `template_df` if it does not exist."""
        return self.read(name) if name in self else template_df.limit(0)

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all tables by default."""
        return {
            name: self.read(name) for name in (self.names if names is None else names)
        }

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each table, with 0 for tables that do not exist."""
        counts = dict.fromkeys(names, 0)
        existing = [name for name in counts if name in self]
        return counts | dict(
            zip(
                existing,
                run_concurrently(
                    self.spark, [self.read(name).count for name in existing]
                ),
            )
        )

    def files_of(self, name: str) -> TableFiles:
        if name not in self:
            raise NotInStoreError(
                f"the store at {self.store.root} has no table named {name}"
            )
        return self.manifest.tables[name]

    def _scan(self, table: TableFiles, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], table.ddl)

        def build_glob(folder: Folder) -> str:
            has_all_buckets = (
                folder.buckets is None or len(folder.buckets) == table.buckets.count
            )
            path = self.store.path_of(folder)
            return (
                path
                if has_all_buckets
                else files.join(path, table.buckets.file_pattern(folder.buckets))
            )

        return self.spark.read.schema(table.ddl).parquet(*map(build_glob, folders))


class Transaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, which others cannot see until `publish`.

    `base` is the snapshot it started from. Different tables in a transaction may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version + 1, base.manifest.copy())
        self.base = base

    def adopt(self, name: str, source: Snapshot) -> None:
        """Shallow-clone a table from another store. Its files are referenced, never copied or modified."""
        table = source.files_of(name)
        paths = (
            files.qualify_path(self.spark, source.store.path_of(folder))
            for folder in table.folders
        )
        folders = [
            Folder(path, folder.buckets) for path, folder in zip(paths, table.folders)
        ]
        self.manifest.tables[name] = replace(table, folders=folders)

    def replace(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite a table and return it as written. `rows` must already be partitioned for `bucket_spec`, if given."""
        bucket_spec = bucket_spec if bucketing_enabled(self.spark) else None
        self.manifest.tables[name] = TableFiles(
            dict(rows.dtypes), self._write(name, rows, bucket_spec), bucket_spec
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows using the table's bucketing, without rewriting existing data, and return the appended rows."""
        table = self.manifest.tables.get(name, TableFiles(dict(rows.dtypes)))
        if table.types != dict(rows.dtypes):
            raise ValueError(
                f"table {name} has the columns {table.types}, not {dict(rows.dtypes)}"
            )
        new_folders = self._write(
            name, table.buckets.arrange(rows) if table.buckets else rows, table.buckets
        )
        self.manifest.tables[name] = replace(
            table, folders=[*table.folders, *new_folders]
        )
        return self._scan(table, new_folders)

    def rewrite(
        self,
        name: str,
        key: Sequence[str],
        keys_df: DataFrame,
        transform: Callable[[DataFrame, BucketSpec], DataFrame],
    ) -> None:
        """Rewrite the buckets that `keys_df` maps to with `transform`, whose output must be partitioned by bucket.

        Other files are untouched, and nothing is written if `keys_df` is empty. A table that is not yet bucketed by
        `key` gets a one-time full rewrite; a missing table is created empty, with the schema of `keys_df`. When all
        buckets are affected, the bucket count grows to the session's number of shuffle partitions.
        """
        if name not in self:
            self.manifest.tables[name] = TableFiles(dict(keys_df.dtypes), [])
        current_spec = self.buckets_of(name)
        if current_spec and list(current_spec.key) == list(key):
            affected_buckets = current_spec.touched_by(keys_df)
        else:
            affected_buckets = set() if keys_df.isEmpty() else None
        if affected_buckets is None:
            new_spec = BucketSpec.for_session(
                self.spark, key, at_least=current_spec.count if current_spec else 1
            )
            self.replace(name, transform(self.read_by_key(name), new_spec), new_spec)
        elif affected_buckets:
            updated_df = transform(
                self.read_by_key(name, affected_buckets), current_spec
            )
            retained_folders = self.files_of(name).folders_with(
                lambda bucket_id: bucket_id not in affected_buckets
            )
            new_folders = self._write(name, updated_df, current_spec)
            self.manifest.tables[name] = TableFiles(
                dict(updated_df.dtypes), retained_folders + new_folders, current_spec
            )

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert `rows` into a table. They must be unique by `key` and are evaluated twice."""
        self.rewrite(
            name,
            key,
            rows,
            lambda existing_df, spec: spec.arrange(
                keyed.upsert_by_key(existing_df, rows, key)
            ),
        )

    def leave_out(self, name: str) -> None:
        """Drop a table from this version if it exists. Its data files are not deleted."""
        self.manifest.tables.pop(name, None)

    def compact(self, name: str) -> None:
        """Compact a table's folders into one without changing its data."""
        if len(self.files_of(name).folders) > 1:
            self.replace(
                name,
                self._scan(self.files_of(name), self.files_of(name).folders),
                self.buckets_of(name),
            )

    def publish(self) -> Snapshot:
        """Commit the transaction, making all of its writes visible atomically."""
        try:
            files.create_text_atomically(
                self.spark,
                self.store.manifest_path(self.version),
                self.manifest.to_json(),
            )
        except FileExistsError as error:
            raise PublishConflictError(
                f"version {self.version} of {self.store.root} already exists"
            ) from error
        log.info("published version %d of %s", self.version, self.store.root)
        return Snapshot(self.store, self.version, self.manifest.copy())

    def _write(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec | None
    ) -> list[Folder]:
        """Write `rows` to a new folder and return it in a list, which is empty if a bucketed write produced no files."""
        relative_path = f"tables/{name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        path = files.join(self.store.root, relative_path)
        log.info("writing %s", path)
        if bucket_spec is None:
            rows.write.parquet(path, compression=COMPRESSION)
            return [Folder(relative_path)]
        written_buckets = bucket_spec.write(rows, path)
        return [Folder(relative_path, written_buckets)] if written_buckets else []
