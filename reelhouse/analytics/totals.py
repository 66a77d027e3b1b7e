"""Rating aggregates used by most reports.

Ratings are pre-aggregated per movie before any join. Map-side aggregation shrinks the largest table, a hot key such as
a movie with a third of all ratings joins as a single row, and means at a coarser grain derive from sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import reported_mean
from reelhouse.functions.times import is_iso_time, parse_iso_date


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to ratings with a valid timestamp and add its date as `rated_on`."""
    well_formed = ratings.filter(is_iso_time("rated_at"))
    return well_formed.withColumn("rated_on", parse_iso_date("rated_at")).dropna(
        subset="rated_on"
    )


def rating_totals(ratings: DataFrame, *keys: Column | str, **more: Column) -> DataFrame:
    """Compute `rating_sum` and `rating_count` per key, plus any aggregates in `more`, aliased by keyword."""
    return ratings.groupBy(*keys).agg(
        F.sum("rating").alias("rating_sum"),
        F.count("*").alias("rating_count"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )


def roll_up(totals: DataFrame, *keys: Column | str, **more: Column) -> DataFrame:
    """Re-aggregate totals to a coarser grain. Null totals from a left join count as zero ratings."""
    return totals.groupBy(*keys).agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join movies to their rating totals, dropping unrated movies and ratings of unknown movies."""
    return movies.join(rating_totals(ratings, "movie_id"), "movie_id")


def all_movies(movies: DataFrame, ratings: DataFrame, **more: Column) -> DataFrame:
    """Left join movies to their rating totals. Unrated movies get a count of 0 and a null sum."""
    return movies.join(
        rating_totals(ratings, "movie_id", **more), "movie_id", "left"
    ).fillna({"rating_count": 0})


def genre_totals(
    ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate ratings by `genre` and any additional `keys`. A rating counts once for each linked genre.

    Genre names are joined last, after aggregation has reduced each genre to a few rows.
    """
    movie_genre_totals = rating_totals(ratings, "movie_id", *keys).join(
        movie_genres, "movie_id"
    )
    totals_with_names = roll_up(movie_genre_totals, "genre_id", *keys).join(
        genres, "genre_id"
    )
    return totals_with_names.select(
        F.col("name").alias("genre"), *keys, "rating_sum", "rating_count"
    )


def filter_by_min_ratings(totals: DataFrame, min_ratings: int) -> DataFrame:
    """Keep groups with at least `min_ratings` ratings."""
    return totals.filter(F.col("rating_count") >= min_ratings)


def rating_stats(totals: DataFrame, *keys: str) -> DataFrame:
    """Select the report columns: the keys, `avg_rating` rounded to three decimals, and `rating_count`."""
    return totals.select(*keys, reported_mean().alias("avg_rating"), "rating_count")


def ranking_order(tie_breaker: str) -> list[Column]:
    """Return the sort order for rankings: rounded mean and count descending, then `tie_breaker` for determinism."""
    return [F.desc("avg_rating"), F.desc("rating_count"), F.asc(tie_breaker)]
