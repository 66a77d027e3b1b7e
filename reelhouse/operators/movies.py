"""Validate and deduplicate exported movies, and map the ratings of duplicates to canonical movie ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import titles
from reelhouse.operators.keyed import get_latest_per_key
from reelhouse.operators.skew import lookup_join
from reelhouse.schemas import MOVIES

SURVIVOR = "survivor"
DUPLICATE = "duplicate_movie"
INVALID = "invalid_movie"


def is_loadable() -> Column:
    """Check that a raw movie row has an id and a non-empty title. Whitespace-only titles are valid."""
    return F.expr("movie_id IS NOT NULL AND title IS NOT NULL AND title != ''")


def with_dedup_key(raw_movies: DataFrame) -> DataFrame:
    """Add `release_year` and the deduplication key `identity`, which is null for invalid rows."""
    with_year = raw_movies.withColumn("release_year", titles.release_year("title"))
    return with_year.withColumn(
        "identity",
        F.when(is_loadable(), titles.identity("title", F.col("release_year"))),
    )


def get_first_per_dedup_key(keyed_movies: DataFrame) -> DataFrame:
    """Return the `first_order` and `canonical_id` of the first row in file order for each deduplication key."""
    return (
        keyed_movies.filter(is_loadable())
        .groupBy("identity")
        .agg(
            F.min("src_order").alias("first_order"),
            F.min_by("movie_id", "src_order").alias("canonical_id"),
        )
    )


def classify_against_canonical(
    keyed_movies: DataFrame, canonical_movies: DataFrame
) -> DataFrame:
    """Add `verdict` and `canonical_id` to each row, given the first row for each deduplication key."""
    verdict = (
        F.when(~is_loadable(), INVALID)
        .when(F.expr("src_order = first_order"), SURVIVOR)
        .otherwise(DUPLICATE)
    )
    joined = lookup_join(
        keyed_movies,
        canonical_movies,
        "identity",
        "left",
        spread_by="src_order",
        broadcast=False,
    )
    return joined.withColumn("verdict", verdict).drop("identity")


def classify_movies(raw_movies: DataFrame) -> DataFrame:
    """Add `release_year`, `verdict` and `canonical_id` to every raw row.

    Among rows with the same trimmed title and year, the first in file order is the survivor and the rest
    are duplicates; all of them get the survivor's id as `canonical_id`. Invalid rows are excluded from
    deduplication, so the first valid row with that title survives.
    """
    keyed_movies = with_dedup_key(raw_movies)
    return classify_against_canonical(
        keyed_movies, get_first_per_dedup_key(keyed_movies)
    )


def survivors(classified: DataFrame) -> DataFrame:
    """Return the rows to load. Several can share an id if the export reuses it for another title."""
    return classified.filter(F.col("verdict") == SURVIVOR).select(
        "src_order", "movie_id", "title", "release_year", "genres"
    )


def get_distinct_movies(raw_movies: DataFrame) -> DataFrame:
    """Return the trimmed `title` and `release_year` of each survivor, for callers that need no other columns."""
    dedup_keys = (
        with_dedup_key(raw_movies).filter(is_loadable()).select("identity.*").distinct()
    )
    return dedup_keys.withColumnRenamed("year", "release_year")


def duplicate_id_map(classified: DataFrame) -> DataFrame:
    """Map each id with duplicate rows to the `canonical_id` of the last one. Ids are not resolved transitively."""
    return (
        classified.filter(F.col("verdict") == DUPLICATE)
        .groupBy("movie_id")
        .agg(
            F.max_by("canonical_id", "src_order").alias("canonical_id"),
            F.count("*").alias("lost_rows"),
        )
    )


def rating_routes(
    classified: DataFrame, stored_movies: DataFrame | None = None
) -> DataFrame:
    """Map every movie id that a rating may reference to the `target_id` under which the rating is stored.

    One lookup table both remaps duplicate ids and checks that a movie exists, so the ratings need only
    one join. Stored movies are included, and map to themselves unless the export makes them duplicates.
    """
    duplicate_order = F.when(F.col("verdict") == DUPLICATE, F.col("src_order"))
    ids = classified.filter(F.col("verdict") != INVALID).select(
        "movie_id", "canonical_id", duplicate_order.alias("lost_at")
    )
    if stored_movies is not None:
        ids = ids.unionByName(
            stored_movies.select("movie_id"), allowMissingColumns=True
        )
    target_id = F.coalesce(F.max_by("canonical_id", "lost_at"), "movie_id")
    return ids.groupBy("movie_id").agg(target_id.alias("target_id"))


def project_movies(enriched: DataFrame) -> DataFrame:
    """Project enriched rows to `src_order` followed by the movies table columns. Titles are left unchanged."""
    with_decade = enriched.withColumn("decade", titles.decade(F.col("release_year")))
    return with_decade.select("src_order", *MOVIES.columns)


def build_movies_table(enriched: DataFrame) -> DataFrame:
    """Return one row per movie id, taking all columns from its last enriched survivor."""
    return get_latest_per_key(project_movies(enriched), MOVIES.key, "src_order").drop(
        "src_order"
    )
