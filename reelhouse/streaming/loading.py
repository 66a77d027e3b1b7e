"""Streaming ingestion: deduplicate movies and upsert ratings as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from reelhouse.operators import audit, movies, ratings
from reelhouse.operators.keyed import union_all
from reelhouse.operators.skew import lookup_join
from reelhouse.plans.incremental import upsert_newer_ratings
from reelhouse.schemas import QUARANTINE, USERS
from reelhouse.session import run_concurrently
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Transaction, Snapshot
from reelhouse.streaming.job import StreamJob
from reelhouse.workspace import materialize

RELEASED = "released"
ORPHAN = "orphan"
PENDING = "waiting"

_ARRIVALS_TABLE = "movie_arrivals"
_PENDING_RATINGS_TABLE = "waiting_ratings"


def load_ratings(
    raw_ratings: DataFrame,
    raw_movies: DataFrame,
    stored_movies: DataFrame | None = None,
) -> StreamJob:
    """Incrementally update `ratings`, `users`, `rejects` and the quarantine table, given the complete movie export.

    Ratings may also reference `stored_movies`. The row with the highest `src_order` is kept across all batches and
    merges, so the result matches a full load regardless of file boundaries or arrival order. Each batch is joined
    with the buckets that contain its keys, and only those buckets are rewritten.
    """
    routes = materialize(
        movies.rating_routes(movies.classify_movies(raw_movies), stored_movies),
        "rating-routes",
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        classified = ratings.classify_ratings(batch, routes)
        accepted = ratings.accepted(classified)

        def merge_users(existing: DataFrame, buckets: BucketSpec) -> DataFrame:
            return buckets.arrange(
                existing.union(buckets.arrange(ratings.build_users_table(accepted)))
            ).distinct()

        def quarantine_rejects() -> None:
            quarantined = txn.append(
                QUARANTINE.name, ratings.build_quarantine_records(classified)
            )
            txn.append(
                "rejects",
                audit.rating_rejects(
                    quarantined.withColumnRenamed("reason", "verdict")
                ),
            )

        run_concurrently(
            txn.spark,
            [
                lambda: upsert_newer_ratings(txn, accepted),
                lambda: txn.rewrite(
                    USERS.name, USERS.key, USERS.conform(accepted), merge_users
                ),
                quarantine_rejects,
            ],
        )

    return StreamJob(
        "load_ratings", raw_ratings.select(*ratings.RATING_COLUMNS), process_batch
    )


def dedup_movies(raw_movies: DataFrame) -> StreamJob:
    """Classify each incoming movie row as new or duplicate. Batches must arrive in `src_order` order.

    Results are appended to `movie_decisions` and invalid rows to `rejects`. The state store retains the first row
    for each title indefinitely and re-emits it with every batch that contains that title.
    """
    incoming = movies.with_dedup_key(
        raw_movies.select("src_order", "movie_id", "title")
    )
    canonical = movies.get_first_per_dedup_key(incoming)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        classified = movies.classify_against_canonical(
            batch.filter("src_order IS NOT NULL").select(*incoming.columns),
            batch.filter("src_order IS NULL").select(*canonical.columns),
        )
        is_duplicate = F.col("verdict") == movies.DUPLICATE
        decisions = classified.filter(movies.is_loadable()).select(
            "src_order", "movie_id", "canonical_id", is_duplicate.alias("is_duplicate")
        )
        run_concurrently(
            txn.spark,
            [
                lambda: txn.append("movie_decisions", decisions),
                lambda: txn.append(
                    "rejects",
                    audit.movie_rejects(classified.filter(~movies.is_loadable())),
                ),
            ],
        )

    return StreamJob(
        "dedup_movies",
        union_all([incoming, canonical]),
        process_batch,
        state_mode="update",
    )


def hold_early_ratings(
    raw_ratings: DataFrame, raw_movies: DataFrame, max_wait_days: int = 30
) -> StreamJob:
    """Buffer ratings that arrive before their movie. Batches of both streams must be ordered by `received_at`.

    A pending row moves from `waiting_ratings` to `released_ratings` if its movie arrives by the deadline. It moves to
    `orphan_ratings` once the movie stream's watermark passes the deadline, so a lagging movie stream does not cause
    false orphans. Rows are buffered in a table because a stream-stream join would put all ratings for a popular
    movie in one task's state, and could not retain movies indefinitely while expiring ratings.

    Only movie events can release or expire pending rows, so a batch without movies just appends to the pending table.
    """
    received_micros = epoch_micros("received_at")
    deadline = received_micros + max_wait_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    movie_events = raw_movies.filter(movies.is_loadable()).select(
        "movie_id", "received_at"
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        latest_arrival = _record_arrivals(batch.filter("user_id IS NULL"), txn)
        watermark = F.lit(
            txn.manifest.raise_mark(_ARRIVALS_TABLE, latest_arrival)
        ).cast("bigint")
        outcome = (
            F.when(F.col("arrived") <= deadline, RELEASED)
            .when(watermark > deadline, ORPHAN)
            .otherwise(PENDING)
        )
        pending, write_pending = batch.filter("user_id IS NOT NULL"), txn.append
        if latest_arrival is not None:
            pending, write_pending = (
                pending.unionByName(txn.read_or_empty(_PENDING_RATINGS_TABLE, batch)),
                txn.replace,
            )
        arrivals = txn.read_near(_ARRIVALS_TABLE, pending)
        early_ratings = materialize(
            lookup_join(pending, arrivals, "movie_id", "left", spread_by="src_order")
            .filter(F.isnull("arrived") | (F.col("arrived") > received_micros))
            .withColumn("outcome", outcome)
            .withColumn(
                "wait_seconds",
                F.floor((F.col("arrived") - received_micros) / MICROS_PER_SECOND),
            ),
            "early-ratings",
        )

        def filter_by_outcome(target_outcome: str, *extra_columns: str) -> DataFrame:
            return early_ratings.filter(F.col("outcome") == target_outcome).select(
                *batch.columns, *extra_columns
            )

        run_concurrently(
            txn.spark,
            [
                lambda: txn.append(
                    "released_ratings", filter_by_outcome(RELEASED, "wait_seconds")
                ),
                lambda: txn.append("orphan_ratings", filter_by_outcome(ORPHAN)),
                lambda: write_pending(
                    _PENDING_RATINGS_TABLE, filter_by_outcome(PENDING)
                ),
            ],
        )

    events = union_all([raw_ratings.filter(ratings.has_ids()), movie_events])
    return StreamJob(
        "hold_early_ratings",
        events,
        process_batch,
        parameters={"max_wait_days": max_wait_days},
    )


def _record_arrivals(movie_events: DataFrame, txn: Transaction) -> int | None:
    """Store each movie's earliest arrival time and return the batch's latest. Times are in epoch microseconds."""
    arrivals = movie_events.select(
        "movie_id", epoch_micros("received_at").alias("arrived")
    )

    def merge_arrivals(existing: DataFrame, buckets: BucketSpec) -> DataFrame:
        return buckets.arrange(
            existing.union(arrivals)
            .groupBy("movie_id")
            .agg(F.min("arrived").alias("arrived"))
        )

    txn.rewrite(_ARRIVALS_TABLE, ["movie_id"], arrivals, merge_arrivals)
    return arrivals.agg(F.max("arrived")).first()[0]


def get_early_rating_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every early rating with its `outcome`, treating pending rows as orphans as if the stream had ended."""
    outcomes = {
        "released_ratings": RELEASED,
        "orphan_ratings": ORPHAN,
        _PENDING_RATINGS_TABLE: ORPHAN,
    }
    early_ratings = union_all(
        snapshot.read(name).withColumn("outcome", F.lit(outcome))
        for name, outcome in outcomes.items()
    )
    return early_ratings.select(
        "src_order", "user_id", "movie_id", "outcome", "wait_seconds"
    )
