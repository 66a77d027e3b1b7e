"""Streaming jobs over metadata service responses. Batches may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import enrichment
from reelhouse.operators.keyed import get_latest_per_key
from reelhouse.operators.skew import lookup_join
from reelhouse.schemas import METADATA_COLUMNS, MOVIES
from reelhouse.session import run_concurrently
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Transaction, Snapshot
from reelhouse.streaming.job import StreamJob
from reelhouse.workspace import materialize

_REQUESTS_TABLE = "movie_requests"
_COUNTED_OUTCOMES = {
    "hits": enrichment.HIT,
    "misses": enrichment.MISS,
    "http_errors": enrichment.HTTP_ERROR,
    "exceptions": enrichment.EXCEPTION,
}


def metadata_updates(responses: DataFrame) -> StreamJob:
    """Upsert lookup hits into `movies` as they arrive, and record each movie's source response in `metadata_sources`.

    The state holds the latest hit per request by `fetched_at`, so failed or late-arriving responses cannot
    overwrite a newer hit. A hit overwrites all five metadata columns, even with nulls.
    """
    hits = (
        enrichment.parse_replies(responses)
        .filter(F.col("outcome") == enrichment.HIT)
        .select(
            enrichment.response_request_key().alias("request"),
            "fetched_at",
            "reply_id",
            *METADATA_COLUMNS,
        )
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        matched = lookup_join(
            _get_movie_requests(txn, batch), batch, "request", spread_by="movie_id"
        )
        matched = materialize(matched, "answered-movies")
        updated = (
            txn.read_near("movies", matched)
            .drop(*METADATA_COLUMNS)
            .join(matched, "movie_id")
        )
        updated = materialize(updated, "updated-movies")
        run_concurrently(
            txn.spark,
            [
                lambda: txn.upsert("movies", MOVIES.conform(updated), MOVIES.key),
                lambda: txn.upsert(
                    "metadata_sources",
                    updated.select("movie_id", "reply_id"),
                    MOVIES.key,
                ),
            ],
        )

    latest_hits = get_latest_per_key(
        hits, ["request"], F.struct("fetched_at", "reply_id")
    )
    return StreamJob(
        "metadata_updates", latest_hits, process_batch, state_mode="update"
    )


def _get_movie_requests(txn: Transaction, hits: DataFrame) -> DataFrame:
    """Return a superset of the movies whose request keys match `hits`, from a table bucketed by `request`.

    The table is built from titles only on the first batch and after another job commits, as titles may have changed.
    """
    if txn.manifest.marks.get(_REQUESTS_TABLE) != txn.base.version:
        buckets = BucketSpec.for_session(txn.spark, ["request"])
        requests = txn.read("movies").select(
            enrichment.movie_request_key().alias("request"), "movie_id"
        )
        # The rebalance hint still partitions by request, but lets Spark split a partition skewed by a common title.
        txn.replace(
            _REQUESTS_TABLE,
            requests.hint("rebalance", buckets.count, "request"),
            buckets,
        )
    txn.manifest.raise_mark(_REQUESTS_TABLE, txn.version)
    return txn.read_near(_REQUESTS_TABLE, hits)


def get_metadata_with_sources(snapshot: Snapshot) -> DataFrame:
    """Return every movie's metadata, with the source `reply_id` for movies updated by the stream."""
    joined = snapshot.read("movies").join(
        snapshot.read("metadata_sources"), "movie_id", "left"
    )
    return joined.select("movie_id", "reply_id", *METADATA_COLUMNS)


def lookup_health(responses: DataFrame) -> StreamJob:
    """Maintain call counts by outcome and the failure rate for each UTC day in `lookup_health`.

    The state is only one row per day, so no watermark is needed and late-arriving calls are always counted.
    """
    daily_stats = (
        enrichment.parse_replies(responses)
        .groupBy(F.col("fetched_at").cast("date").alias("fetched_on"))
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(name)
                for name, outcome in _COUNTED_OUTCOMES.items()
            ),
        )
        .withColumn("failure_share", F.expr("(http_errors + exceptions) / calls"))
    )
    return StreamJob(
        "lookup_health",
        daily_stats,
        lambda batch, txn: txn.upsert("lookup_health", batch, ["fetched_on"]),
        state_mode="update",
    )
