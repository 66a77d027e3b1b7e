"""Catalogue maintenance jobs: metadata backfill, movie deduplication and full refresh preview."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import join_sorted_names
from reelhouse.operators import enrichment, genres
from reelhouse.operators.keyed import get_latest_per_key
from reelhouse.operators.skew import lookup_join
from reelhouse.plans.export import CleanedExport, Export, Responses, fetch_and_enrich
from reelhouse.plans.integrity import exclude_keys
from reelhouse.schemas import METADATA_COLUMNS, MOVIE_GENRES, MOVIES, RATINGS, Table
from reelhouse.session import run_concurrently
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Store
from reelhouse.workspace import materialize


def backfill_metadata(store: Store, responses: Responses) -> DataFrame:
    """Fetch metadata for stored movies that have none, and upsert the results into the movies table.

    Movies with any existing metadata are left unchanged. Returns each looked-up movie with its `outcome` and metadata.
    """
    txn = store.draft()
    unenriched_df = (
        txn.read("movies").filter(enrichment.lacks_metadata()).drop(*METADATA_COLUMNS)
    )
    enriched_df = materialize(
        fetch_and_enrich(unenriched_df, responses), "backfilled-movies"
    )
    txn.upsert(
        "movies",
        MOVIES.conform(enriched_df.filter(~enrichment.lacks_metadata())),
        MOVIES.key,
    )
    txn.publish()
    return enriched_df.select("movie_id", "outcome", *METADATA_COLUMNS)


def same_film_groups(movies_df: DataFrame) -> DataFrame:
    """Map each `movie_id` with a duplicated external id to its group's canonical (lowest) id, `staying_id`."""
    ids_df = movies_df.select("movie_id", "omdb_imdb_id").dropna()
    groups_df = (
        ids_df.groupBy("omdb_imdb_id")
        .agg(F.min("movie_id").alias("staying_id"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup_join(ids_df, groups_df, "omdb_imdb_id", spread_by="movie_id").select(
        "movie_id", "staying_id"
    )


def merge_by_external_id(store: Store) -> DataFrame:
    """Deduplicate movies by external id, merging each group into the movie with the lowest id.

    Genre links are unioned. Each user's latest rating in a group is kept, with null timestamps treated as oldest and
    ties broken by lowest movie id. Returns the retained ratings of the merged movies, each with its original id as
    `source_movie_id`. Only the affected buckets are rewritten.
    """
    txn = store.draft()
    id_map_df = materialize(same_film_groups(txn.read("movies")), "same-film-groups")

    def delete_duplicate_movies() -> None:
        duplicates_df = id_map_df.filter("movie_id != staying_id")
        txn.rewrite(
            "movies",
            MOVIES.key,
            duplicates_df,
            lambda df, buckets: exclude_keys(df, duplicates_df, buckets),
        )

    def remap_ids(
        table: Table, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Remap the merged movies' rows to canonical ids, apply `deduplicate`, and replace the original rows."""
        existing_df = txn.base.read_by_key(table.name)
        old_df = materialize(
            lookup_join(existing_df, id_map_df, "movie_id", spread_by=table.key),
            "leaving",
        )
        mapped_df = old_df.withColumnRenamed(
            "movie_id", "source_movie_id"
        ).withColumnRenamed("staying_id", "movie_id")
        deduped_df = materialize(deduplicate(mapped_df), "united")

        def replace_rows(df: DataFrame, buckets: BucketSpec) -> DataFrame:
            return exclude_keys(df, old_df, buckets).unionByName(
                buckets.arrange(deduped_df.select(*df.columns))
            )

        txn.rewrite(
            table.name,
            table.key,
            old_df.select(*table.key).union(deduped_df.select(*table.key)),
            replace_rows,
        )
        return deduped_df

    latest_then_lowest_id = F.struct("rated_at", F.bitwise_not("source_movie_id"))
    *_, merged_ratings_df = run_concurrently(
        store.spark,
        [
            delete_duplicate_movies,
            lambda: remap_ids(
                MOVIE_GENRES, lambda df: df.select(*MOVIE_GENRES.key).distinct()
            ),
            lambda: remap_ids(
                RATINGS,
                lambda df: get_latest_per_key(df, RATINGS.key, latest_then_lowest_id),
            ),
        ],
    )
    txn.publish()
    return merged_ratings_df.select(
        "user_id", "movie_id", "source_movie_id", "rating", "rated_at"
    )


def compute_refresh_diff(
    raw_movies_df: DataFrame,
    stored_movies_df: DataFrame,
    stored_genres_df: DataFrame,
    stored_links_df: DataFrame,
) -> DataFrame:
    """Return the movies that a full refresh from `raw_movies_df` would add, remove or change. Nothing is written.

    Titles are compared exactly. Genres are compared by name because a refresh reassigns their ids.
    """
    cleaned = CleanedExport(Export(raw_movies_df), audited=False)
    new_genre_lists_df = (
        cleaned.genre_mentions()
        .groupBy("movie_id")
        .agg(F.collect_set("name").alias("genre_names"))
    )

    def build_catalogue(
        prefix: str, movies_df: DataFrame, genre_lists_df: DataFrame
    ) -> DataFrame:
        joined_df = movies_df.join(genre_lists_df, "movie_id", "left")
        return joined_df.selectExpr(
            "movie_id", f"title AS {prefix}_title", f"genre_names AS {prefix}_genres"
        )

    old_df = build_catalogue(
        "old",
        stored_movies_df,
        genres.collect_genres_per_movie(stored_links_df, stored_genres_df),
    )
    new_df = build_catalogue("new", cleaned.movies(), new_genre_lists_df)
    old_genres, new_genres = (
        F.coalesce(f"{prefix}_genres", F.array()) for prefix in ("old", "new")
    )
    change_type = (
        F.when(F.isnull("old_title"), "added")
        .when(F.isnull("new_title"), "removed")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, "movie_id", "full")
        .select(
            "movie_id",
            change_type.alias("change_type"),
            "old_title",
            "new_title",
            join_sorted_names(F.array_except(new_genres, old_genres)).alias(
                "genres_added"
            ),
            join_sorted_names(F.array_except(old_genres, new_genres)).alias(
                "genres_removed"
            ),
        )
        .filter(
            "NOT old_title <=> new_title OR genres_added IS NOT NULL OR genres_removed IS NOT NULL"
        )
    )
