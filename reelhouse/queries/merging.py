"""Incremental loads that merge the export into one or all of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.export import Export
from reelhouse.plans.incremental import merge_export
from reelhouse.schemas import STORED_TABLES
from reelhouse.sources.dataset import Dataset


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into all five tables; return each table's before, inserted, updated and after row counts.

    Unlike a full load, this deletes nothing, so it suits an export that contains only new data.
    """
    dataset = Dataset(spark, data_dir)
    export = Export(
        dataset.read("raw_movies"),
        dataset.read("raw_ratings"),
        dataset.read("responses"),
    )
    store = dataset.working_store(*STORED_TABLES)
    return store.replace("merge_report", merge_export(export, store).report())


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched export into the movies table; return the table with the `action` taken on each row.

    An incoming movie overwrites the entire stored row, so a failed lookup clears existing metadata.
    """
    dataset = Dataset(spark, data_dir)
    export = Export(dataset.read("raw_movies"), responses=dataset.read("responses"))
    return (
        merge_export(export, dataset.working_store("movies"), ["movies"])
        .changes["movies"]
        .rows
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the ratings table; return the table with the `action` taken on each row.

    An incoming rating overwrites the stored one even if its timestamp is older. It may reference a movie that exists
    only in the store.
    """
    dataset = Dataset(spark, data_dir)
    export = Export(dataset.read("raw_movies"), dataset.read("raw_ratings"))
    store = dataset.working_store("movies", "ratings")
    return merge_export(export, store, ["ratings", "rejects"]).changes["ratings"].rows


def extend_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the export's new genres; return the genres table with an `is_new` flag. Existing ids are preserved."""
    dataset = Dataset(spark, data_dir)
    export = Export(dataset.read("raw_movies"))
    return (
        merge_export(export, dataset.working_store("genres"), ["genres"])
        .changes["genres"]
        .rows
    )


def extend_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the export's new movie-genre links; return all distinct links with an `is_new` flag. None are deleted."""
    dataset = Dataset(spark, data_dir)
    table_names = ["genres", "movie_genres"]
    merge_result = merge_export(
        Export(dataset.read("raw_movies")),
        dataset.working_store(*table_names),
        table_names,
    )
    return merge_result.changes["movie_genres"].rows


def extend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new users from the export's accepted ratings; return the users table with an `is_new` flag."""
    dataset = Dataset(spark, data_dir)
    export = Export(dataset.read("raw_movies"), dataset.read("raw_ratings"))
    return (
        merge_export(export, dataset.working_store("movies", "users"), ["users"])
        .changes["users"]
        .rows
    )
