"""Exact and approximate statistics for the stored movies, genres and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import audience, catalogue, genres, sketches
from reelhouse.sources.dataset import Dataset

_MOVIE_RATING_TABLES = ("movies", "ratings")
_GENRE_RATING_TABLES = ("ratings", "movie_genres", "genres")
_CATALOGUE_TABLES = ("movies", "ratings", "movie_genres", "genres")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, median and dispersion for each rated movie."""
    return catalogue.movie_rating_stats(
        *Dataset(spark, data_dir).stored(*_MOVIE_RATING_TABLES)
    )


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies, ratings and box office by director, crediting each co-director."""
    return catalogue.director_stats(
        *Dataset(spark, data_dir).stored(*_MOVIE_RATING_TABLES)
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each metadata field by decade.

    `bare_ratings` counts the ratings of movies without any metadata, which helps prioritise backfills.
    """
    return catalogue.enrichment_coverage(
        *Dataset(spark, data_dir).stored(*_MOVIE_RATING_TABLES)
    )


def movie_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return a denormalised table for dashboards: one row per movie, with genres and rating metrics."""
    dataset = Dataset(spark, data_dir)
    return dataset.working_store(root=output).replace(
        "movie_mart", catalogue.movie_mart(*dataset.stored(*_CATALOGUE_TABLES))
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by Bayesian average rating.

    The prior is ten ratings at the global mean, so a few high ratings cannot put a movie at the top.
    """
    return catalogue.weighted_ranking(
        *Dataset(spark, data_dir).stored(*_MOVIE_RATING_TABLES)
    )


def genre_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rating values for each genre."""
    return genres.rating_distribution(
        *Dataset(spark, data_dir).stored(*_GENRE_RATING_TABLES)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre, among those with at least ten ratings."""
    return genres.top_movies(*Dataset(spark, data_dir).stored(*_CATALOGUE_TABLES))


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and decade, with subtotals and a grand total that avoid double counting.

    A null genre or decade marks a rollup row. Genre rows do not sum to the total, as a movie can have several genres.
    """
    return genres.decade_cube(*Dataset(spark, data_dir).stored(*_CATALOGUE_TABLES))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rating count and mean per genre, with a trailing twelve-month mean.

    Ratings without a valid timestamp are excluded, and months without ratings are omitted.
    """
    return genres.monthly_trend(*Dataset(spark, data_dir).stored(*_GENRE_RATING_TABLES))


def metadata_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate box office, runtime and release year with mean movie rating, per genre.

    Uses Pearson correlation over movies with at least ten ratings, and requires at least three such movies.
    """
    return genres.metadata_correlation(
        *Dataset(spark, data_dir).stored(*_CATALOGUE_TABLES)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity, mean rating and most-rated genre."""
    return audience.user_profiles(
        *Dataset(spark, data_dir).stored("users", *_GENRE_RATING_TABLES)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention by cohort.

    Users are grouped by the UTC month of their first rating; `retention` is the fraction active in a later month.
    """
    return audience.cohort_retention(*Dataset(spark, data_dir).stored("ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating volume, such as those caused by a coordinated campaign.

    A day is flagged if it has at least ten ratings and ten times the movie's daily mean over the previous four weeks.
    """
    return audience.rating_bursts(*Dataset(spark, data_dir).stored("ratings"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall.

    The overall row has a null year. Estimates are typically within one percent; the rating counts are exact.
    """
    return sketches.genre_audience(
        *Dataset(spark, data_dir).stored(*_GENRE_RATING_TABLES)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users in a trailing thirty-day window for each day.

    Uses the delivery date rather than event time, so late-arriving files never change earlier results.
    """
    return sketches.active_users(Dataset(spark, data_dir).read("raw_ratings"))


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ratings per movie, box office and runtime by decade."""
    return sketches.catalogue_quantiles(
        *Dataset(spark, data_dir).stored(*_MOVIE_RATING_TABLES)
    )


def approx_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent movie ids (heavy hitters) in the rating export, with estimated row counts.

    Every id with at least 0.5% of the rows is included. These are the hot keys that would skew a regular join.
    """
    return sketches.hot_movies(Dataset(spark, data_dir).read("raw_ratings"))
