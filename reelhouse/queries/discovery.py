"""Discovery queries: duplicate movie and account detection, movie similarity and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import affinity, content, duplicates, rules
from reelhouse.sources.dataset import Dataset


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored movies whose titles differ only in case, whitespace or a single character.

    The load deduplicates on exact title matches, so it may have missed these duplicates.
    """
    return duplicates.near_duplicate_titles(*Dataset(spark, data_dir).stored("movies"))


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the export's movie ids into connected components linked by shared titles.

    The load redirects ratings by only one hop, whereas a cluster contains all ids that may refer to the same movie.
    """
    return duplicates.identity_clusters(Dataset(spark, data_dir).read("raw_movies"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated nearly the same movies, such as duplicate accounts.

    Both users need at least ten ratings, and their sets of rated movies need a Jaccard similarity of at least 0.6.
    """
    return duplicates.similar_users(*Dataset(spark, data_dir).stored("ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, based on ratings.

    Uses the cosine similarity of the rating vectors and requires at least five users who rated both movies.
    """
    return affinity.similar_movies(*Dataset(spark, data_dir).stored("ratings"))


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with one or two movies in the antecedent.

    A like is a rating of 4 or more. A rule needs a support of at least ten users and 0.1% of all users with a like,
    and a confidence of at least 50%.
    """
    return rules.liked_together_rules(*Dataset(spark, data_dir).stored("ratings"))


def genre_affinity_rank(
    spark: SparkSession, data_dir: str, genre: str = "Comedy"
) -> DataFrame:
    """Score movies of any genre by their affinity to `genre`, based on shared fans.

    High-scoring movies outside the genre (`is_seed` is false) are recommendation candidates for its audience.
    """
    return affinity.genre_affinity(
        *Dataset(spark, data_dir).stored("ratings", "movie_genres", "genres"), genre
    )


def similar_movies_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by director, genres and plot, with their shared features.

    Ratings are not used, which avoids the cold-start problem for new movies.
    """
    features_df = content.compute_tfidf_features(
        *Dataset(spark, data_dir).stored("movies", "movie_genres", "genres")
    )
    return content.find_top_k_similar(features_df)
