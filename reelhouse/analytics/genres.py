"""Aggregate statistics by genre. Each rating counts once for every genre of its movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.analytics.totals import (
    ranking_order,
    dated_ratings,
    genre_totals,
    rated_movies,
    rating_stats,
    rating_totals,
    roll_up,
    filter_by_min_ratings,
)
from reelhouse.functions.numbers import TRUSTED_DECIMALS, mean
from reelhouse.functions.text import or_unknown
from reelhouse.functions.times import month_label, month_number
from reelhouse.operators.genres import named_links
from reelhouse.operators.keyed import union_all
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.skew import lookup_join
from reelhouse.session import memory_bounded_partitions
from reelhouse.workspace import materialize

CORRELATED_ATTRIBUTES = {
    "box_office": "omdb_box_office",
    "runtime": "omdb_runtime_minutes",
    "release_year": "release_year",
}


def rating_distribution(
    ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the count, share and cumulative share of each rating value within each genre."""
    genre_window = Window.partitionBy("genre")
    total = F.sum("rating_count").over(genre_window)
    return genre_totals(ratings, movie_genres, genres, "rating").select(
        "genre",
        "rating",
        "rating_count",
        (F.col("rating_count") / total).alias("share"),
        (F.sum("rating_count").over(genre_window.orderBy("rating")) / total).alias(
            "cumulative_share"
        ),
    )


def top_movies(
    movies: DataFrame,
    ratings: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    k: int = 10,
    min_ratings: int = 10,
) -> DataFrame:
    """Return the `k` highest-rated movies per genre, among those with at least `min_ratings` ratings."""
    stats = rating_stats(
        filter_by_min_ratings(rated_movies(movies, ratings), min_ratings),
        "movie_id",
        "title",
    )
    ranked = top_k_per_group(
        stats.join(movie_genres, "movie_id"), ["genre_id"], ranking_order("movie_id"), k
    )
    return ranked.join(genres, "genre_id").select(
        F.col("name").alias("genre"),
        "place",
        "movie_id",
        "title",
        "avg_rating",
        "rating_count",
    )


def monthly_trend(
    ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Aggregate ratings by genre and month, with the previous month's count and a rolling 12-month mean.

    The window frames are ranges of calendar months, so months without ratings still count towards the window.
    """
    with_month = dated_ratings(ratings).withColumn("month", month_number("rated_on"))
    monthly_totals = genre_totals(with_month, movie_genres, genres, "month")
    month_window = Window.partitionBy("genre").orderBy("month")
    rolling_year = month_window.rangeBetween(-11, 0)
    return monthly_totals.select(
        "genre",
        month_label(F.col("month")).alias("rated_month"),
        "rating_count",
        mean().alias("avg_rating"),
        F.coalesce(
            F.sum("rating_count").over(month_window.rangeBetween(-1, -1)), F.lit(0)
        ).alias("previous_count"),
        mean(
            F.sum("rating_sum").over(rolling_year),
            F.sum("rating_count").over(rolling_year),
        ).alias("avg_12_months"),
    )


def decade_cube(
    movies: DataFrame, ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute rating count, distinct movies, distinct users and mean rating by genre and decade. Null means "all".

    A plain cube would double-count ratings of multi-genre movies in the subtotals. Instead, each movie gets one
    row per genre plus one with a null genre, and only the decade is rolled up.
    """
    decades = movies.select("movie_id", or_unknown("decade").alias("decade"))
    genre_links = named_links(movie_genres, genres).select("movie_id", "genre_id")
    cells = materialize(
        union_all([decades.join(genre_links, "movie_id"), decades]), "cube-cells"
    )

    per_movie = roll_up(
        rating_totals(ratings, "movie_id").join(cells, "movie_id"),
        "movie_id",
        "genre_id",
        "decade",
    )
    per_movie = materialize(per_movie, "cube-movies")
    user_cells = lookup_join(
        ratings.select("user_id", "movie_id"), cells, "movie_id", spread_by="user_id"
    )
    # Duplicates are rare, so distinct() retains nearly every input row. Repartition first to bound memory per task.
    num_partitions = memory_bounded_partitions(
        ratings.sparkSession, roll_up(per_movie).first().rating_count
    )
    per_user = (
        user_cells.repartition(num_partitions, "genre_id", "user_id")
        .selectExpr("genre_id", "explode(array(decade, NULL)) AS decade", "user_id")
        .distinct()
    )
    # Each movie and user now appears once per cell, so plain counts equal distinct counts.
    totals = roll_up(
        union_all([per_movie, per_movie.drop("decade"), per_user]),
        "genre_id",
        "decade",
        movie_count=F.count("movie_id"),
        user_count=F.count("user_id"),
    )
    return totals.join(genres, "genre_id", "left").select(
        F.col("name").alias("genre"),
        "decade",
        "rating_count",
        "movie_count",
        "user_count",
        mean().alias("avg_rating"),
    )


def metadata_correlation(
    movies: DataFrame,
    ratings: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    min_ratings: int = 10,
    min_movies: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation of box office, runtime and release year with mean movie rating, per genre.

    Each movie with at least `min_ratings` ratings is one observation. The result is null if either side is constant.
    """
    observations = filter_by_min_ratings(
        rated_movies(movies, ratings), min_ratings
    ).select(
        "movie_id",
        mean().alias("y"),
        *(
            F.col(column).cast("double").alias(name)
            for name, column in CORRELATED_ATTRIBUTES.items()
        ),
    )
    pearson = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    has_variance = F.expr(
        f"min(x) < max(x) AND round(max(y) - min(y), {TRUSTED_DECIMALS}) > 0"
    )
    return (
        observations.join(movie_genres, "movie_id")
        .unpivot(["genre_id", "y"], list(CORRELATED_ATTRIBUTES), "attribute", "x")
        .filter(F.isnotnull("x"))
        .groupBy("genre_id", "attribute")
        .agg(
            F.count("*").alias("movie_count"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("movie_count") >= min_movies)
        .join(genres, "genre_id")
        .select(F.col("name").alias("genre"), "attribute", "movie_count", "correlation")
    )
