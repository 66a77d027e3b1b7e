"""Detect duplicate movies and user accounts missed by exact-match deduplication at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import titles
from reelhouse.operators.graph import connected_components
from reelhouse.operators.matching import find_similar_sets, find_pairs_within_one_edit
from reelhouse.operators.movies import is_loadable, with_dedup_key
from reelhouse.operators.skew import lookup_join
from reelhouse.workspace import materialize


def near_duplicate_titles(movies: DataFrame) -> DataFrame:
    """Find all pairs of movies whose titles are within edit distance 1, ignoring case and spacing."""
    normalised_titles = movies.select(
        F.col("movie_id").alias("id"), titles.normalised("title").alias("text")
    )
    return find_pairs_within_one_edit(normalised_titles).withColumnRenamed(
        "id", "movie_id"
    )


def identity_clusters(raw_movies: DataFrame) -> DataFrame:
    """Cluster movie ids into connected components linked by shared titles.

    The load remaps a duplicate's ratings by one hop only, so a cluster with several surviving ids may indicate
    a movie that is still stored twice. `cluster_id` is the smallest id in the cluster.
    """
    entries = (
        with_dedup_key(raw_movies)
        .filter(is_loadable())
        .select("identity", "movie_id")
        .distinct()
    )
    min_ids = entries.groupBy("identity").agg(F.min("movie_id").alias("node"))
    # Each title is a node, keyed by its smallest id. Only ids with several titles add edges, so the graph is sparse.
    nodes = materialize(
        lookup_join(entries, min_ids, "identity", spread_by="movie_id").drop(
            "identity"
        ),
        "titles",
    )
    parents = nodes.groupBy("movie_id").agg(F.min("node").alias("parent"))
    edges = lookup_join(nodes.distinct(), parents, "movie_id", spread_by="node").filter(
        "node > parent"
    )
    roots = connected_components(edges)

    clustered = lookup_join(
        parents.withColumnRenamed("parent", "node"),
        roots,
        "node",
        "left",
        spread_by="movie_id",
    )
    clustered = materialize(
        clustered.selectExpr("movie_id", "coalesce(parent, node) AS cluster_id"),
        "clusters",
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    with_sizes = lookup_join(clustered, sizes, "cluster_id", spread_by="movie_id")
    return with_sizes.select("movie_id", "cluster_id", "cluster_size")


def similar_users(
    ratings: DataFrame, min_jaccard: float = 0.6, min_ratings: int = 10
) -> DataFrame:
    """Find all user pairs whose rated movies have high Jaccard similarity, which may indicate duplicate accounts."""
    pairs = find_similar_sets(
        ratings.selectExpr("user_id AS id", "movie_id AS element"),
        min_jaccard,
        min_ratings,
    )
    return pairs.withColumnsRenamed({"id": "user_id", "common": "common_movies"})
