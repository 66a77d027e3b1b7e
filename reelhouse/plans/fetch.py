"""Fetch metadata into a response table in resumable batches."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.enrichment import (
    is_definitive_outcome,
    parse_replies,
    response_request_key,
)
from reelhouse.operators.keyed import get_new_records
from reelhouse.sources import files
from reelhouse.sources.service import (
    REQUEST_TIMEOUT_SECONDS,
    MetadataService,
    call_service,
)
from reelhouse.sources.store import Store
from reelhouse.workspace import materialize, new_scratch_path, scratch_scope

REPLIES = "replies"

_REQUEST_COLUMNS = ["lookup_title", "lookup_year"]


def fetch_replies(
    requests: DataFrame,
    service: MetadataService,
    store: Store,
    *,
    retry_failures: bool = False,
    tasks: int | None = None,
    calls_per_task: int = 4,
    wave_size: int = 50_000,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
) -> DataFrame:
    """Call the service for every request not yet in the store's `replies` table, and return that table.

    Each request is attempted once, and failures are stored like any other response. With `retry_failures`, requests
    whose stored response is neither a hit nor a miss are also retried. At most `tasks * calls_per_task` calls are in
    flight. Responses are published in batches of about `wave_size`, so an interruption loses at most one batch, and
    an executor failure loses only that executor's calls in the current batch.

    The result can be used to enrich a load. Each batch is published as it completes, so use a different store
    from the load's.
    """
    snapshot = store.snapshot()
    if REPLIES in snapshot:
        completed = (
            parse_replies(snapshot.read(REPLIES)).filter(is_definitive_outcome())
            if retry_failures
            else snapshot.read(REPLIES)
        )
        completed, requests = (
            df.withColumn("request", response_request_key())
            for df in (completed, requests)
        )
        requests = get_new_records(completed, requests, ["request"]).drop("request")

    request_id = F.xxhash64(*_REQUEST_COLUMNS)
    tasks = tasks or store.spark.sparkContext.defaultParallelism
    with scratch_scope(store.spark):
        pending = materialize(
            service.prepare(requests) if service.prepare else requests,
            "pending-requests",
        )
        num_batches = max(math.ceil(pending.count() / wave_size), 1)
        for batch in (
            _iter_request_batches(pending, F.pmod(request_id, num_batches))
            if num_batches > 1
            else [pending]
        ):
            responses = call_service(
                batch.repartition(tasks, *_REQUEST_COLUMNS),
                service,
                calls_per_task,
                timeout,
            )
            responses, transaction = (
                responses.withColumn("reply_id", request_id),
                store.draft(),
            )
            if retry_failures:
                transaction.upsert(
                    REPLIES, materialize(responses, "replies"), _REQUEST_COLUMNS
                )
            else:
                transaction.append(REPLIES, responses)
            transaction.publish()
    return store.read(REPLIES)


def _iter_request_batches(pending: DataFrame, batch_id: Column) -> Iterator[DataFrame]:
    """Yield each batch of requests. They are written once, partitioned by batch, so each reads only its own files."""
    spark = pending.sparkSession
    staging_path = new_scratch_path(spark, "waves")
    pending.withColumn("wave", batch_id).repartition("wave").write.partitionBy(
        "wave"
    ).parquet(staging_path)
    for name in files.list_names(spark, staging_path):
        if name.startswith("wave="):
            yield spark.read.schema(pending.schema).parquet(
                files.join(staging_path, name)
            )
