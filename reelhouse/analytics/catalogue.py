"""Aggregate statistics by movie, director and decade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.analytics.totals import all_movies, roll_up
from reelhouse.functions.numbers import mean, reported_mean
from reelhouse.functions.text import director_names, join_sorted_names, or_unknown
from reelhouse.operators.enrichment import lacks_metadata
from reelhouse.operators.genres import collect_genres_per_movie
from reelhouse.operators.ranking import number_rows
from reelhouse.workspace import materialize


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean, exact median and sample standard deviation for each rated movie.

    All four are derived from a per-movie histogram, so no task has to hold all of a movie's ratings in memory.
    """
    movie_window = Window.partitionBy("movie_id")
    histogram = ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": F.sum("n").over(movie_window.orderBy("rating")),
            "rating_count": F.sum("n").over(movie_window),
            "rating_sum": F.sum(F.expr("n * rating")).over(movie_window),
        }
    )

    def get_rating_at(position: str) -> Column:
        return F.expr(f"min(rating) FILTER (WHERE up_to >= {position})")

    median = (
        get_rating_at("(rating_count + 1) div 2")
        + get_rating_at("rating_count div 2 + 1")
    ) / 2
    sum_of_squares = F.sum(F.col("n") * F.pow(F.col("rating") - mean(), 2))
    stats = cumulative_histogram.groupBy("movie_id", "rating_count", "rating_sum").agg(
        median.alias("median_rating"),
        F.sqrt(F.try_divide(sum_of_squares, F.col("rating_count") - 1)).alias(
            "stddev_rating"
        ),
    )
    return movies.join(stats, "movie_id").select(
        "movie_id",
        "title",
        "rating_count",
        reported_mean().alias("avg_rating"),
        "median_rating",
        "stddev_rating",
    )


def director_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate movies, ratings and box office by individual director. Co-directed movies count in full for each."""
    credits = all_movies(movies, ratings).withColumn(
        "name", F.explode_outer(director_names("omdb_director"))
    )
    totals = roll_up(
        credits,
        or_unknown("name").alias("director"),
        movie_count=F.count("*"),
        total_box_office=F.sum(F.col("omdb_box_office").cast("decimal(38,0)")),
    )
    return totals.select(
        "director",
        "movie_count",
        "rating_count",
        mean().alias("avg_rating"),
        "total_box_office",
    )


def enrichment_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count, by decade, the movies with each metadata field, plus the movies with no metadata and their ratings."""
    return (
        all_movies(movies, ratings)
        .groupBy(or_unknown("decade").alias("decade"))
        .agg(
            F.count("*").alias("movie_count"),
            F.count("omdb_imdb_id").alias("with_id"),
            F.count("omdb_director").alias("with_director"),
            F.count("omdb_plot").alias("with_plot"),
            F.count("omdb_box_office").alias("with_box_office"),
            F.count("omdb_runtime_minutes").alias("with_runtime"),
            F.count_if(lacks_metadata()).alias("bare_movies"),
            F.sum(F.when(lacks_metadata(), F.col("rating_count")).otherwise(0)).alias(
                "bare_ratings"
            ),
        )
    )


def movie_mart(
    movies: DataFrame, ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Build one wide row per movie for dashboards, aggregating genres and ratings separately to avoid join fan-out."""
    movie_totals = all_movies(
        movies,
        ratings,
        first_rated_at=F.min("rated_at"),
        last_rated_at=F.max("rated_at"),
    )
    return movie_totals.join(
        collect_genres_per_movie(movie_genres, genres), "movie_id", "left"
    ).select(
        "movie_id",
        "title",
        "decade",
        or_unknown("omdb_director").alias("director"),
        join_sorted_names(F.col("genre_names")).alias("genres"),
        "rating_count",
        reported_mean().alias("avg_rating"),
        "first_rated_at",
        "last_rated_at",
    )


def movie_overview(
    movies: DataFrame, ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Summarise each loaded movie with its genres, rating count, unrounded mean rating and latest rating time."""
    movie_totals = all_movies(movies, ratings, last_rated_at=F.max("rated_at"))
    return movie_totals.join(
        collect_genres_per_movie(movie_genres, genres), "movie_id", "left"
    ).select(
        "movie_id",
        "title",
        "release_year",
        "omdb_director",
        join_sorted_names(F.col("genre_names")).alias("genres"),
        F.coalesce("genre_count", F.lit(0)).alias("genre_count"),
        "rating_count",
        mean().alias("avg_rating"),
        "last_rated_at",
    )


def weighted_ranking(
    movies: DataFrame, ratings: DataFrame, prior_weight: int = 10
) -> DataFrame:
    """Rank all movies by Bayesian average, adding `prior_weight` ratings at the global mean to smooth small samples."""
    totals = materialize(all_movies(movies.select("movie_id"), ratings), "movie-totals")
    global_mean = roll_up(totals).select(mean()).scalar()
    score = (F.coalesce("rating_sum", F.lit(0.0)) + prior_weight * global_mean) / (
        F.col("rating_count") + prior_weight
    )
    scored = totals.select("movie_id", "rating_count", score.alias("score")).filter(
        F.isnotnull("score")
    )
    return number_rows(
        scored,
        [F.round("score", 6).desc(), F.desc("rating_count"), "movie_id"],
        "place",
    )
