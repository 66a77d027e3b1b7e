"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.schemas import Table
from reelhouse.session import CODEGEN_REUSE_SETTINGS, with_settings
from reelhouse.sources import files
from reelhouse.sources.store import Transaction, Store
from reelhouse.workspace import materialize, scratch_scope

# The settings below are defaults; values set on the session take precedence.
STREAM_DEFAULTS = {
    # Use RocksDB to keep state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **CODEGEN_REUSE_SETTINGS,
}
# Long-running jobs upload only a changelog per batch. Jobs that stop after every run must not enable this: they would
# never write a state snapshot, and would replay a growing changelog on each restart.
LONG_RUNNING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# Skip no-data micro-batches that only evict expired state; the next batch with data evicts it.
CATCH_UP_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, reading at most `max_files` per micro-batch."""
    # With the default `maxFileAge`, Spark would skip a late-arriving file written a week before the newest one.
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(str(folder))


def checkpoint_path(store: Store, job_name: str) -> str:
    """Return a job's checkpoint location, which is inside its target store so that the two stay together."""
    return files.join(store.root, "streams", job_name)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, `rows`, and an `apply` function that writes each micro-batch in a store transaction.

    A batch's writes to all tables are committed atomically with its batch ID. Spark replays the last batch after a
    restart; if that batch ID is already committed, its writes are skipped, so no row is lost or duplicated.

    `state_mode` is the output mode of the stateful operator in `rows`, if any. `parameters` are the values that the
    job's state and tables depend on; resuming with different values raises an error. `settings` are SQL settings for
    this stream only. `report_state` publishes data held only in the state store, once the job has caught up.
    A long-running job never reaches that point, so it may provide `apply_while_running` to use instead of `apply`.
    """

    name: str
    rows: DataFrame
    apply: Callable[[DataFrame, Transaction], object]
    state_mode: str | None = None
    parameters: Mapping[str, int] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)
    report_state: Callable[[Store], object] | None = None
    apply_while_running: Callable[[DataFrame, Transaction], object] | None = None

    def start(self, store: Store, every: str = "1 minute") -> StreamingQuery:
        """Start or resume the job as a long-running query, with `every` as the trigger interval."""
        long_running_job = replace(self, apply=self.apply_while_running or self.apply)
        return long_running_job._start(
            store, LONG_RUNNING_SETTINGS, processingTime=every
        )

    def catch_up(self, store: Store) -> None:
        """Start or resume the job, process all available data, and stop."""
        query = self._start(store, CATCH_UP_SETTINGS, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.report_state and self.name in store.snapshot().manifest.stream_batches:
            self.report_state(store)

    def _start(
        self, store: Store, defaults: Mapping[str, str], **trigger: str | bool
    ) -> StreamingQuery:
        self._check_resumable(store)
        conf = {
            name: store.spark.conf.get(name, value)
            for name, value in {**STREAM_DEFAULTS, **defaults}.items()
        }
        # A query copies the session's settings when it starts, so they can be restored immediately afterwards.
        with with_settings(store.spark, {**conf, **self.settings}):
            return (
                self.rows.writeStream.outputMode(self.state_mode or "append")
                .option("checkpointLocation", checkpoint_path(store, self.name))
                .foreachBatch(
                    lambda batch_df, batch_id: self._commit(store, batch_df, batch_id)
                )
                .trigger(**trigger)
                .start()
            )

    def _check_resumable(self, store: Store) -> None:
        path = files.join(checkpoint_path(store, self.name), "parameters.json")
        if files.exists(store.spark, path):
            saved_parameters = json.loads(files.read_text(store.spark, path))
            if saved_parameters != self.parameters:
                raise ValueError(
                    f"stream {self.name} was started with {saved_parameters}, not {self.parameters}"
                )
        elif self.name in store.snapshot().manifest.stream_batches:
            raise FileNotFoundError(
                f"stream {self.name} has written to {store.root}, but its checkpoint is gone"
            )
        else:
            files.create_text_atomically(store.spark, path, json.dumps(self.parameters))

    def _commit(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            if self.state_mode:
                # State only advances when a batch is evaluated, so evaluate it exactly once, even on replay.
                batch_df = materialize(
                    batch_df, f"{self.name}-batch", read_with=store.spark
                )
            txn = store.draft()
            if batch_id > txn.manifest.stream_batches.get(self.name, -1):
                self.apply(batch_df, txn)
                txn.manifest.stream_batches[self.name] = batch_id
                txn.publish()
