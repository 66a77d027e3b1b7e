"""Segment users by the genre distribution of their ratings, using k-means."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.analytics.audience import user_genre_counts
from reelhouse.operators.ranking import number_rows
from reelhouse.operators.skew import lookup_join
from reelhouse.workspace import materialize


@dataclass(frozen=True)
class Segments:
    """Clustering results. `members` holds each user's `cluster_no` and `squared_distance` to the centroid.

    `clusters` holds each cluster's `size` and centroid (`mean_vector`). Its `genres` column names the vector's
    dimensions, one for each genre with at least one rating.
    """

    members: DataFrame
    clusters: DataFrame


def taste_segments(
    ratings: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    k: int = 8,
    min_total: int = 10,
    seed: int = 0,
) -> Segments:
    """Cluster users by their normalised genre counts, excluding users whose counts sum to less than `min_total`."""
    counts = materialize(
        user_genre_counts(ratings, movie_genres, genres), "genre-counts"
    )
    genre_index = number_rows(
        counts.select("genre_id", "name").distinct(), ["genre_id"], "axis"
    )
    shares = _genre_shares(counts, genre_index).filter(
        F.col("genre_total") >= min_total
    )
    assignments = _assign_clusters(materialize(shares, "genre-shares"), k, seed)

    # Recompute the centroids because the fitted ones lag one iteration behind the final assignments.
    mean_vector = vector_to_array(Summarizer.mean(F.col("features"))).alias(
        "mean_vector"
    )
    clusters = materialize(
        assignments.groupBy("cluster_no").agg(F.count("*").alias("size"), mean_vector),
        "clusters",
    )
    # Sparse squared distance: start from the centroid's squared norm and adjust for the user's non-zero features.
    centroids = clusters.withColumn(
        "from_zero", F.expr("aggregate(mean_vector, 0D, (sum, x) -> sum + x * x)")
    )
    distance = "aggregate(shares, from_zero, (sum, own) -> sum + own.share * (own.share - 2 * mean_vector[own.axis]))"
    members = lookup_join(
        assignments, centroids, "cluster_no", spread_by="user_id"
    ).selectExpr(
        "user_id",
        "genre_total",
        "cluster_no",
        f"greatest({distance}, 0D) AS squared_distance",
    )
    genre_names = genre_index.agg(
        F.sort_array(F.collect_list(F.struct("axis", "name")))["name"]
    ).scalar()
    return Segments(members, clusters.withColumn("genres", genre_names))


def _genre_shares(genre_counts: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Compute each user's `genre_total` and genre proportions, as a `shares` array and a sparse `features` vector."""
    feature_indices = genre_index.selectExpr("genre_id", "int(axis - 1) AS axis")
    # JSON is the only way to build a sparse vector without leaving the JVM.
    sparse = f"named_struct('type', 0, 'size', {genre_index.count()}, 'indices', shares.axis, 'values', shares.share)"
    features = F.from_json(
        F.expr(f"to_json(struct({sparse} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    return (
        lookup_join(genre_counts, feature_indices, "genre_id", spread_by="user_id")
        .groupBy("user_id")
        .agg(
            F.sum("genre_ratings").alias("genre_total"),
            F.sort_array(F.collect_list(F.struct("axis", "genre_ratings"))).alias(
                "counts"
            ),
        )
        .selectExpr(
            "user_id",
            "genre_total",
            "transform(counts, own -> struct(own.axis, own.genre_ratings / genre_total AS share)) AS shares",
        )
        .withColumn("features", features["vector"])
    )


def _assign_clusters(users: DataFrame, k: int, seed: int) -> DataFrame:
    """Add each user's `cluster_no`. Empty input is handled separately because k-means cannot be fitted on it."""
    if users.isEmpty():
        return users.withColumn("cluster_no", F.lit(0)).limit(0)
    # Spark's block solver fails if there are fewer than `k` distinct vectors.
    k_means = KMeans(
        k=k, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster_no", solver="row"
    )
    return k_means.fit(users).transform(users)
