"""Standard reports, their underlying aggregates, and ad hoc SQL over the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import audience, reports, sql, totals
from reelhouse.operators.genres import named_links
from reelhouse.operators.skew import lookup_join
from reelhouse.sources.dataset import Dataset
from reelhouse.workspace import materialize

GENRE_REACH_SQL = """
WITH per_movie AS (
  SELECT movie_id, count(*) AS ratings, sum(rating) AS rating_sum
  FROM ratings LEFT SEMI JOIN users USING (user_id)
  GROUP BY movie_id
), per_genre AS (
  SELECT genre_id, decade, count(DISTINCT movie_id) AS movie_count, sum(ratings) AS rating_count,
         sum(rating_sum) / sum(ratings) AS avg_rating
  FROM per_movie JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id)
  GROUP BY genre_id, decade
)
SELECT name AS genre, decade, movie_count, rating_count, avg_rating
FROM per_genre JOIN genres USING (genre_id)
"""


def top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the highest mean rating.

    Means are compared to three decimal places, with ties broken by highest rating count and then lowest id. A movie
    with a single rating can rank first; `weighted_movie_ranking` corrects for this.
    """
    return reports.top_rated_movies(
        *Dataset(spark, data_dir).stored("movies", "ratings")
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five genres with the highest mean rating, among those with at least ten ratings.

    The mean is over ratings, not over movies, and a rating counts toward every genre of its movie.
    """
    return reports.top_genres(
        *Dataset(spark, data_dir).stored("ratings", "movie_genres", "genres")
    )


def top_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director with the most movies.

    Credits are not split, so "A, B" is one director, and movies without a director are grouped under "(Unknown)".
    `director_stats` counts co-directors individually.
    """
    return reports.top_directors(*Dataset(spark, data_dir).stored("movies"))


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count per release year.

    Ratings are grouped by the movie's year, not the rating's. Movies without a year are excluded.
    """
    return reports.rating_by_year(*Dataset(spark, data_dir).stored("movies", "ratings"))


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = GENRE_REACH_SQL
) -> DataFrame:
    """Run a SQL query over the five tables by name. The default aggregates known users' ratings by genre and decade."""
    return sql.run_sql(spark, Dataset(spark, data_dir).stored_tables(), query)


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard SQL reports on the stored tables and combine the results."""
    return sql.combine_reports(
        spark, Dataset(spark, data_dir).stored_tables(), sql.standard_reports()
    )


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to the stored movies to add the title and release year."""
    movies, ratings = Dataset(spark, data_dir).stored("movies", "ratings")
    return lookup_join(
        ratings,
        movies.select("movie_id", "title", "release_year"),
        "movie_id",
        spread_by="user_id",
    )


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to their movies' genres, returning one row per rating and genre."""
    ratings, movie_genres, genres = Dataset(spark, data_dir).stored(
        "ratings", "movie_genres", "genres"
    )
    return audience.ratings_by_genre(
        ratings, materialize(named_links(movie_genres, genres), "named-links")
    )


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each rated movie."""
    rated_movies = totals.rated_movies(
        *Dataset(spark, data_dir).stored("movies", "ratings")
    )
    return totals.rating_stats(rated_movies, "movie_id", "title")


def min_support(spark: SparkSession, data_dir: str, min_ratings: int = 10) -> DataFrame:
    """Return the mean rating and rating count for each genre with at least `min_ratings` ratings."""
    genre_totals = totals.genre_totals(
        *Dataset(spark, data_dir).stored("ratings", "movie_genres", "genres")
    )
    return totals.rating_stats(
        totals.filter_by_min_ratings(genre_totals, min_ratings), "genre"
    )


def count_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per director credit."""
    return reports.movies_per_director(*Dataset(spark, data_dir).stored("movies"))


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` movies with the highest mean rating."""
    return reports.top_rated_movies(
        *Dataset(spark, data_dir).stored("movies", "ratings"), k=k
    )


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with a known release year, sorted by year and id."""
    movies_with_year = reports.with_known_year(
        *Dataset(spark, data_dir).stored("movies")
    )
    return movies_with_year.select("release_year", "movie_id", "title").orderBy(
        "release_year", "movie_id"
    )
