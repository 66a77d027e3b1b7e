"""Movie similarity and genre affinity based on user ratings and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.cooccurrence import co_occurrences
from reelhouse.operators.graph import both_directions
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.skew import lookup_join
from reelhouse.session import create_small_dataframe
from reelhouse.workspace import materialize

MIN_LIKED_RATING = 4.0

# Materialize after this many iterations to keep the query plan from growing too deep.
_ITERATIONS_PER_PLAN = 10


def likes(ratings: DataFrame) -> DataFrame:
    """Return the (user, movie) pairs with a rating of at least 4."""
    return ratings.filter(F.col("rating") >= MIN_LIKED_RATING).select(
        "user_id", "movie_id"
    )


def similar_movies(
    ratings: DataFrame, k: int = 10, min_common_users: int = 5
) -> DataFrame:
    """Return each movie's top `k` neighbours by cosine similarity of their rating vectors.

    The result is exact: very active users and very popular movies are not sampled or capped. Movies whose norm is 0
    or overflows a double are excluded, since their cosine similarity is undefined.
    """
    norms = (
        ratings.groupBy("movie_id")
        .agg(
            F.sqrt(F.sum(F.expr("rating * rating"))).alias("norm"),
            F.count("*").alias("raters"),
        )
        .filter(
            (F.col("norm") > 0)
            & (F.col("norm") < float("inf"))
            & (F.col("raters") >= min_common_users)
        )
    )
    norms = materialize(norms, "norms")
    entries = lookup_join(
        ratings, norms.drop("norm"), "movie_id", spread_by="user_id"
    ).selectExpr(
        "0L AS scope",
        "movie_id AS item",
        "user_id AS holder",
        "rating AS value",
        "raters AS popularity",
    )
    pairs = with_norms = co_occurrences(
        materialize(entries, "entries"), min_common_users
    )
    for side, opposite in (("item", "other"), ("other", "item")):
        side_norms = norms.selectExpr(f"movie_id AS {side}", f"norm AS {side}_norm")
        with_norms = lookup_join(
            with_norms, side_norms, side, spread_by=opposite, keys_like=pairs
        )
    symmetric_pairs = with_norms.selectExpr(
        "stack(2, item, other, other, item) AS (movie_id, other_id)",
        "shared AS common_users",
        "product / (item_norm * other_norm) AS similarity",
    )
    top_pairs = top_k_per_group(
        symmetric_pairs, ["movie_id"], [F.round("similarity", 6).desc(), "other_id"], k
    )
    return top_pairs.select(
        "movie_id", "place", "other_id", "common_users", "similarity"
    )


def genre_affinity(
    ratings: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    genre: str,
    iterations: int = 20,
    restart: float = 0.15,
) -> DataFrame:
    """Score every liked movie by personalised PageRank on the user-movie likes graph, seeded with a genre's movies.

    Movies liked by many of the same users as the seeds score high even if they are outside the genre. Returns an
    empty DataFrame if no movie in the genre has a like.
    """
    edges = likes(ratings)
    genre_id = genres.filter(F.col("name") == genre).select("genre_id").scalar()
    seeds = (
        movie_genres.filter(F.col("genre_id") == genre_id)
        .selectExpr("movie_id", "true AS is_seed")
        .distinct()
    )
    movies = (
        edges.groupBy("movie_id")
        .agg(F.count("*").alias("degree"))
        .join(seeds, "movie_id", "left")
    )
    movies = materialize(movies.fillna({"is_seed": False}), "liked-movies")
    seed_count = movies.filter("is_seed").count()
    if not seed_count:
        return create_small_dataframe(
            ratings.sparkSession, [], "movie_id bigint, is_seed boolean, score double"
        )

    # Store the seed flag on the edges and recompute degrees in each iteration to avoid joining a node table.
    flagged_edges = lookup_join(
        edges, movies.drop("degree"), "movie_id", spread_by="user_id"
    )
    initial_score = F.when(F.col("is_seed"), 1 / seed_count).otherwise(0.0)
    incoming = (1 - restart) * F.sum(F.expr("score / degree"))
    degree = F.count("*").alias("degree")
    # The graph is bipartite, so movie scores depend only on those from two iterations earlier and one alternating
    # chain of updates suffices. Users start at 0, so after the first iteration a movie has only its restart term.
    scores = movies.withColumn(
        "score", restart * initial_score if iterations % 2 else initial_score
    )
    with both_directions(
        materialize(flagged_edges, "likes"), "movie_id", "user_id"
    ) as (from_movies, from_users):
        for iteration in range(2, iterations + 1, 2):
            users = (
                from_movies.carrying(scores.drop("is_seed"))
                .groupBy("user_id")
                .agg(incoming.alias("score"), degree)
            )
            scores = (
                from_users.carrying(users)
                .groupBy("movie_id")
                .agg(incoming.alias("score"), degree, F.max("is_seed").alias("is_seed"))
                .withColumn("score", restart * initial_score + F.col("score"))
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration + 2 > iterations:
                scores = materialize(scores, "affinity")
    return scores.select("movie_id", "is_seed", "score")
