"""Normalize the genre lists of loaded movies into a genre table and a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import genre_names
from reelhouse.operators.keyed import get_new_records
from reelhouse.operators.ranking import number_rows
from reelhouse.operators.skew import lookup_join


def genre_mentions(movies: DataFrame) -> DataFrame:
    """Explode each movie's genre list into one row per `name` with its zero-based `position`. Duplicates are kept."""
    return movies.select(
        "src_order",
        "movie_id",
        F.posexplode(genre_names("genres")).alias("position", "name"),
    )


def get_new_genres(
    mentions: DataFrame, stored_genres: DataFrame | None = None
) -> DataFrame:
    """Return the genres not yet stored, with ids following the maximum stored id in order of first appearance."""
    # Pack both sort columns into one decimal. Unlike a struct, it keeps the aggregation hash-based.
    sort_key = F.expr("CAST(src_order AS decimal(19, 0)) * 2147483648 + position")
    names = mentions.groupBy("name").agg(F.min(sort_key).alias("first_seen"))
    if stored_genres is None:
        max_id = F.lit(0)
    else:
        names = get_new_records(stored_genres, names, ["name"])
        max_id = F.coalesce(stored_genres.agg(F.max("genre_id")).scalar(), F.lit(0))
    numbered = number_rows(names, ["first_seen"], "number")
    return numbered.select((F.col("number") + max_id).alias("genre_id"), "name")


def resolve_genre_ids(mentions: DataFrame, genres: DataFrame) -> DataFrame:
    """Add `genre_id` to each mention by exact match on `name`."""
    return lookup_join(mentions, genres, "name", spread_by="src_order")


def build_genre_links(mentions: DataFrame, genres: DataFrame) -> DataFrame:
    """Return distinct (`movie_id`, `genre_id`) pairs. A movie id with several rows gets the union of their genres."""
    return resolve_genre_ids(mentions, genres).select("movie_id", "genre_id").distinct()


def named_links(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Add the `genre` name to each stored link. Links to unknown genres are dropped."""
    return lookup_join(
        movie_genres,
        genres.withColumnRenamed("name", "genre"),
        "genre_id",
        spread_by="movie_id",
    )


def collect_genres_per_movie(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the `genre_names` array and `genre_count` for each linked `movie_id`."""
    return (
        named_links(movie_genres, genres)
        .groupBy("movie_id")
        .agg(
            F.collect_list("genre").alias("genre_names"),
            F.count("*").alias("genre_count"),
        )
    )
