"""Validate exported ratings and build the ratings and users tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import is_number
from reelhouse.functions.times import iso_time
from reelhouse.operators.bloom import might_contain
from reelhouse.operators.keyed import get_latest_per_key
from reelhouse.operators.skew import fits_broadcast, lookup_join
from reelhouse.schemas import QUARANTINE, RATING_ORDER_COLUMN, RATINGS
from reelhouse.workspace import materialize

ACCEPTED = "accepted"
MISSING_ID = "missing_id"
ORPHAN = "orphan"
MISSING_VALUE = "missing_value"

# The standard scale uses half-star increments. The load does not enforce it.
MIN_RATING = 0.5
MAX_RATING = 5.0

RATING_COLUMNS = ["src_order", "user_id", "movie_id", "rating", "epoch_seconds"]


def has_ids() -> Column:
    """Check that a raw rating row has both a user id and a movie id."""
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def is_complete() -> Column:
    """Check that a raw rating row has both ids and a value. The value need not be on the standard scale."""
    return has_ids() & is_number("rating")


def is_on_scale() -> Column:
    """Check that `rating` is on the standard half-star scale."""
    return F.col("rating").between(MIN_RATING, MAX_RATING) & (
        F.col("rating") % 0.5 == 0
    )


def classify_ratings(raw_ratings: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `verdict` and the movie's `target_id` to every raw row; see `movies.rating_routes`.

    If the catalogue is too large to broadcast, the ratings are joined only with unknown or remapped ids,
    since nearly all ratings keep their movie id. If those ids are also too large to broadcast, a Bloom filter
    selects the few ratings that have to be shuffled for the join.
    """
    if fits_broadcast(routes) or fits_broadcast(raw_ratings):
        return _with_verdict(
            lookup_join(raw_ratings, routes, "movie_id", "left", spread_by="src_order")
        )
    rated_ids = (
        raw_ratings.select("movie_id").distinct().join(routes, "movie_id", "left")
    )
    id_overrides = materialize(
        rated_ids.filter("NOT target_id <=> movie_id"), "route-exceptions"
    )
    id_overrides = id_overrides.withColumn("is_exception", F.lit(True))

    def classify(rows: DataFrame) -> DataFrame:
        joined = lookup_join(
            rows, id_overrides, "movie_id", "left", spread_by="src_order"
        )
        target_id = F.expr("IF(is_exception, target_id, movie_id)")
        return _with_verdict(
            joined.withColumn("target_id", target_id).drop("is_exception")
        )

    if fits_broadcast(id_overrides):
        return classify(raw_ratings)
    needs_check = ~is_complete() | might_contain(id_overrides, "movie_id")
    candidates = materialize(raw_ratings.filter(needs_check), "doubtful-ratings")
    valid = raw_ratings.filter(~needs_check).withColumns(
        {"target_id": F.col("movie_id"), "verdict": F.lit(ACCEPTED)}
    )
    return materialize(classify(candidates), "judged-ratings").unionByName(valid)


def _with_verdict(mapped_ratings: DataFrame) -> DataFrame:
    verdict = (
        F.when(~has_ids(), MISSING_ID)
        .when(F.isnull("target_id"), ORPHAN)
        .when(~is_number("rating"), MISSING_VALUE)
        .otherwise(ACCEPTED)
    )
    return mapped_ratings.withColumn("verdict", verdict)


def accepted(classified: DataFrame) -> DataFrame:
    """Return the accepted rows, with `movie_id` replaced by `target_id`."""
    return (
        classified.filter(F.col("verdict") == ACCEPTED)
        .withColumn("movie_id", F.col("target_id"))
        .select(*RATING_COLUMNS)
    )


def get_rejected_ratings(classified: DataFrame) -> DataFrame:
    """Return the classified rows that were rejected."""
    return classified.filter(F.col("verdict") != ACCEPTED)


def build_quarantine_records(classified: DataFrame) -> DataFrame:
    """Return the rejected rows with their original values, and their verdict as the `reason`."""
    return QUARANTINE.conform(
        get_rejected_ratings(classified).withColumnRenamed("verdict", "reason")
    )


def get_orphan_ratings(classified: DataFrame) -> DataFrame:
    """Return the rows that reference an unknown movie, unchanged, so they can be reprocessed later."""
    return classified.filter(F.col("verdict") == ORPHAN).select(*RATING_COLUMNS)


def project_ratings(rows: DataFrame) -> DataFrame:
    """Project raw rows to `src_order` followed by the ratings table columns."""
    return rows.withColumn("rated_at", iso_time(F.col("epoch_seconds"))).select(
        "src_order", *RATINGS.columns
    )


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Return the last row per user and movie by file order, not timestamp, in the ratings storage schema."""
    # Format timestamps after deduplication, so the aggregation and its shuffle handle only numeric columns.
    latest = project_ratings(get_latest_per_key(rows, RATINGS.key, "src_order"))
    return RATINGS.conform(
        latest, F.col("src_order").cast("bigint").alias(RATING_ORDER_COLUMN)
    )


def build_users_table(ratings: DataFrame) -> DataFrame:
    """Return the distinct users with an accepted rating."""
    return ratings.select("user_id").distinct()
