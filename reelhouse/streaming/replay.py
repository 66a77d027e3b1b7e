"""Replay historical data through a streaming job, to backfill its results or test it before deployment."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import Table
from reelhouse.session import partitions_for_row_count, with_settings
from reelhouse.sources import files
from reelhouse.sources.store import Snapshot, Store
from reelhouse.streaming.job import StreamJob, read_stream
from reelhouse.workspace import new_scratch_path

NUM_REPLAY_BATCHES = 3


class ReplayFeed:
    """Split a table into consecutive batches of roughly equal size and expose them as a file source, `stream`.

    `order` is an integer column. Rows with equal values go in the same batch. A feed created with `after` shares
    that feed's input directory, so a job that has consumed the earlier feed continues with this one.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: Table,
        order: Column,
        deliveries: int = NUM_REPLAY_BATCHES,
        after: ReplayFeed | None = None,
    ):
        self.spark = rows.sparkSession
        self.deliveries = deliveries
        self._no_rows = rows.limit(0)
        self._staged = new_scratch_path(self.spark, f"{table.name}-staged")
        self._inbox = (
            after._inbox
            if after
            else new_scratch_path(self.spark, f"{table.name}-inbox")
        )
        self._first = after._first + after.deliveries if after else 0

        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        self.row_count, upper_bounds = rows.agg(
            F.count("*"), F.percentile_approx(order, quantiles, 100)
        ).first()
        batch_index = sum(
            ((order > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
            F.lit(0),
        )
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._staged
        )
        files.make_folder(self.spark, self._inbox)
        self.stream = read_stream(self.spark, self._inbox, table)

    def deliver(self, batch_index: int) -> None:
        """Move all files of one batch into the stream's input directory in a single rename. A batch may be empty."""
        staged_path = files.join(self._staged, f"delivery={batch_index}")
        target_path = files.join(self._inbox, str(self._first + batch_index))
        if files.exists(self.spark, staged_path):
            files.rename(self.spark, staged_path, target_path)
        else:
            self._no_rows.write.parquet(target_path)


def replay(job: StreamJob, store: Store, *feeds: ReplayFeed) -> Snapshot:
    """Run a job over all batches of its feeds, stopping after each batch and resuming from the checkpoint."""
    last_index = max(feed.deliveries for feed in feeds) - 1
    num_partitions = partitions_for_row_count(
        store.spark, sum(feed.row_count for feed in feeds)
    )
    with with_settings(
        store.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for batch_index in range(last_index + 1):
            for feed in feeds:
                feed.deliver(batch_index)
            (
                job if batch_index == last_index else replace(job, report_state=None)
            ).catch_up(store)
    return store.snapshot()
