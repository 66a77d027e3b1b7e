"""Reprocess quarantined ratings for late-arriving movies, without needing the original export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import ratings
from reelhouse.operators.skew import lookup_join
from reelhouse.plans.incremental import add_users, upsert_newer_ratings
from reelhouse.schemas import QUARANTINE, RATING_ORDER_COLUMN, RATINGS, REDIRECTS
from reelhouse.session import run_concurrently
from reelhouse.sources.store import Snapshot, Store
from reelhouse.workspace import materialize

LOADED = "loaded"
SUPERSEDED = "superseded"
QUARANTINED = "held"


def replay_quarantine(store: Store) -> DataFrame:
    """Revalidate quarantined ratings against the stored movies and upsert those that are now valid.

    Movie ids are resolved through the redirects from earlier merges. An existing rating is overwritten only if its
    `src_order` is lower or unknown. Ratings, users and the remaining quarantine are published atomically, so the replay
    is idempotent. Returns each row with its `outcome`: "loaded", "superseded" by a later row, or still "held". Loaded
    and superseded rows include the table's current `rating` and `rated_at` for their user and movie.
    """
    txn = store.draft()
    classified_df = ratings.classify_ratings(
        txn.read(QUARANTINE.name).drop("reason"), _build_movie_id_mapping(txn)
    )
    classified_df = materialize(classified_df, "replayed-ratings")
    accepted_df = ratings.accepted(classified_df)
    run_concurrently(
        store.spark,
        [
            lambda: upsert_newer_ratings(txn, accepted_df),
            lambda: add_users(txn, accepted_df),
            lambda: txn.replace(
                QUARANTINE.name, ratings.build_quarantine_records(classified_df)
            ),
        ],
    )
    current_df = txn.publish().read_near(RATINGS.name, accepted_df)
    is_latest = (
        F.col("src_order") == F.col(RATING_ORDER_COLUMN)
        if RATING_ORDER_COLUMN in current_df.columns
        else F.lit(False)
    )
    matched_df = lookup_join(
        accepted_df.select("src_order", *RATINGS.key),
        current_df,
        RATINGS.key,
        spread_by="src_order",
    )
    rejected_df = ratings.get_rejected_ratings(classified_df).select(
        "src_order", F.lit(QUARANTINED).alias("outcome"), *RATINGS.key
    )
    outcome = F.when(is_latest, LOADED).otherwise(SUPERSEDED).alias("outcome")
    return matched_df.select("src_order", outcome, *RATINGS.columns).unionByName(
        rejected_df, allowMissingColumns=True
    )


def _build_movie_id_mapping(snapshot: Snapshot) -> DataFrame:
    """Map each movie id that a rating may reference to its `target_id`, ignoring redirects to deleted movies."""
    movie_ids_df = snapshot.read("movies").select("movie_id")
    targets_df = movie_ids_df.withColumnRenamed("movie_id", "canonical_id")
    redirects_df = snapshot.read_or_empty(
        REDIRECTS.name, movie_ids_df.withColumn("canonical_id", F.col("movie_id"))
    )
    id_map_df = movie_ids_df.join(
        redirects_df.join(targets_df, "canonical_id", "left_semi"), "movie_id", "full"
    )
    return materialize(
        id_map_df.select(
            "movie_id", F.coalesce("canonical_id", "movie_id").alias("target_id")
        ),
        "routes",
    )
