"""The four standard reports. See `analytics.sql` for the equivalent SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics.totals import (
    ranking_order,
    genre_totals,
    rated_movies,
    rating_stats,
    roll_up,
    filter_by_min_ratings,
)
from reelhouse.functions.text import or_unknown
from reelhouse.operators.ranking import top_k


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` movies by mean rating. There is no minimum count, so a movie rated once can rank first."""
    return top_k(
        rating_stats(rated_movies(movies, ratings), "movie_id", "title"),
        ranking_order("movie_id"),
        k,
    )


def top_genres(
    ratings: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    k: int = 5,
    min_ratings: int = 10,
) -> DataFrame:
    """Return the top `k` genres by the mean of all their ratings, among those with at least `min_ratings` ratings."""
    eligible_genres = filter_by_min_ratings(
        genre_totals(ratings, movie_genres, genres), min_ratings
    )
    return top_k(rating_stats(eligible_genres, "genre"), ranking_order("genre"), k)


def movies_per_director(movies: DataFrame) -> DataFrame:
    """Count movies per director credit without splitting it: "A, B" and "(Unknown)" each count as one director."""
    return movies.groupBy(or_unknown("omdb_director").alias("director")).agg(
        F.count("*").alias("movie_count")
    )


def top_directors(movies: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` directors by movie count, including unrated movies."""
    return top_k(movies_per_director(movies), [F.desc("movie_count"), "director"], k)


def with_known_year(movies: DataFrame) -> DataFrame:
    """Return the movies with a non-null release year."""
    return movies.filter(F.isnotnull("release_year"))


def rating_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating mean and count per release year, oldest first. All ratings are weighted equally."""
    per_year = roll_up(rated_movies(with_known_year(movies), ratings), "release_year")
    return rating_stats(per_year, "release_year").orderBy("release_year")
