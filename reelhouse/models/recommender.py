"""Cluster-based movie recommendations.

Users are clustered by the movies they rate, using a mixture of multinomials fitted by expectation-maximisation.
The catalogue is ranked once per cluster (`taste`), and each user is recommended their cluster's top movies that they
have not rated. Cost scales with the number of ratings, avoiding the cross join needed to score every user against
every movie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelhouse.models.holdout import scorecard
from reelhouse.operators.graph import both_directions
from reelhouse.operators.ranking import number_rows, top_k_per_group
from reelhouse.operators.skew import lookup_join
from reelhouse.sources.store import Store
from reelhouse.workspace import materialize

# Initial log-likelihood boost that each cluster gives to its seed movies.
HEAD_START = 3.0
# Additive smoothing pseudo-count per cluster and movie, so that no movie has zero probability.
SMOOTHING = 1
# A user's ratings are highly correlated, so n ratings get an effective sample size of EVIDENCE * sqrt(n).
EVIDENCE = 2
# Weight of global popularity in each cluster's scores. Breaks ties between movies that the cluster never rated.
POPULARITY_SHARE = 0.01
# Keep partitions few: each iteration shuffles a movie's parameters to and from every partition with one of its raters.
RATINGS_PER_PARTITION = 4_000_000


@dataclass(frozen=True)
class Recommender:
    """`members` maps `user_id` to a `taste` cluster; `rankings` lists each cluster's movies by 0-based `position`."""

    members: DataFrame
    rankings: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        num_clusters: int = 12,
        iterations: int = 4,
    ) -> Recommender:
        """Cluster users by the movies they rated and rank `movies` per cluster. Requires at least one iteration.

        Each cluster is seeded with a subset of the movies, assigned by hash. Random user assignment is a worse
        initialisation: with more users, the initial clusters are more similar and take longer to separate.
        """
        edges = ratings.select("user_id", "movie_id")
        taste_cols = [f"taste_{i}" for i in range(num_clusters)]
        seed_cluster = F.pmod(F.xxhash64("movie_id"), num_clusters)
        initial = {
            name: F.when(seed_cluster == i, HEAD_START).otherwise(0.0)
            for i, name in enumerate(taste_cols)
        }
        user_weights = _expectation_step(edges.withColumns(initial), taste_cols)
        with both_directions(edges, "movie_id", "user_id", RATINGS_PER_PARTITION) as (
            movie_edges,
            user_edges,
        ):
            for _ in range(iterations):
                counts, totals = _maximisation_step(
                    user_edges.carrying(user_weights), taste_cols
                )
                log_likelihoods = [
                    f"ln(({name} + {SMOOTHING}) / {total}D) AS {name}"
                    for name, total in totals.items()
                ]
                scored_edges = movie_edges.carrying(
                    counts.selectExpr("movie_id", *log_likelihoods)
                )
                # Partial aggregation by user would barely reduce the row count, and its sums would all be distinct.
                # The raw ratings are sorted by movie and repeat its values, so they compress well in the shuffle.
                user_weights = _expectation_step(
                    user_edges.arrange(scored_edges, "movie_id"), taste_cols
                )
            weights = F.array(*taste_cols)
            cluster = (F.array_position(weights, F.array_max(weights)) - 1).cast("int")
            members = materialize(
                user_weights.select("user_id", cluster.alias("taste")), "taste-members"
            )
        popularity = " + ".join(taste_cols)
        scores = [
            f"({name} + {POPULARITY_SHARE}D * ({popularity})) / {total}D"
            for name, total in totals.items()
        ]
        return cls(members, _rank(movies, counts, scores))

    @classmethod
    def most_rated(cls, ratings: DataFrame, movies: DataFrame) -> Recommender:
        """Build a popularity baseline: a single cluster for all users, with movies ranked by rating count."""
        members = materialize(
            ratings.select("user_id").distinct().withColumn("taste", F.lit(0)),
            "taste-members",
        )
        return cls(
            members,
            _rank(
                movies, ratings.groupBy("movie_id").count(), ["CAST(count AS double)"]
            ),
        )

    def save(self, store: Store) -> None:
        store.replace_all(
            {"taste_members": self.members, "taste_rankings": self.rankings}
        )

    @classmethod
    def load(cls, store: Store) -> Recommender:
        tables = store.snapshot()
        return cls(tables.read("taste_members"), tables.read("taste_rankings"))

    def recommend(self, seen: DataFrame, k: int = 10) -> DataFrame:
        """Return each member's top `k` unseen movies, however low they rank. `seen` must not contain duplicates."""
        # A user who has seen n movies has k unseen ones in the top n + k positions, so the rest can be pruned.
        users = self.members.join(seen.groupBy("user_id").count(), "user_id", "left")
        users = materialize(
            users.selectExpr("user_id", "taste", f"coalesce(count, 0) + {k} AS depth"),
            "readers",
        )
        max_depth = users.agg(F.max("depth")).scalar()
        candidates = materialize(
            self.rankings.filter(F.col("position") < max_depth), "shortlists"
        )

        excluded = lookup_join(
            seen.select("user_id", "movie_id"), users, "user_id", spread_by="movie_id"
        )
        excluded = lookup_join(
            excluded,
            candidates.drop("score"),
            ["taste", "movie_id"],
            spread_by="user_id",
        )
        top_positions = materialize(
            _first_free_positions(users, excluded.filter("position < depth"), k),
            "picks",
        )
        recommendations = lookup_join(
            top_positions, candidates, ["taste", "position"], spread_by="user_id"
        )
        return recommendations.select("user_id", "place", "movie_id", "score")


def evaluate(
    held_out: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute model and baseline hit rates: the fraction of held-out movies that were recommended to their user."""
    results = {"by_model": recommendations, "by_baseline": baseline}
    join_keys = ["user_id", "movie_id"]
    for name, df in results.items():
        held_out = held_out.join(
            df.selectExpr(*join_keys, f"1 AS {name}"), join_keys, "left"
        )
    return scorecard(
        held_out, "hit_rate", *(F.expr(f"avg(coalesce({name}, 0))") for name in results)
    )


def _maximisation_step(
    weighted_edges: DataFrame, taste_cols: list[str]
) -> tuple[DataFrame, dict[str, float]]:
    """Compute weighted rating counts per movie and cluster, and each cluster's smoothed total."""
    counts = weighted_edges.groupBy("movie_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in taste_cols)
    )
    totals = Observation()
    sums = [F.expr(f"sum({name} + {SMOOTHING}) AS {name}") for name in taste_cols]
    counts = materialize(counts.observe(totals, *sums), "taste-counts")
    return counts, {name: totals.get.get(name) or 1.0 for name in taste_cols}


def _expectation_step(log_likelihoods: DataFrame, taste_cols: list[str]) -> DataFrame:
    """Compute each user's cluster membership weights from the log likelihoods of the movies they rated."""
    return (
        log_likelihoods.groupBy("user_id")
        .agg(
            *(
                F.expr(f"{EVIDENCE} * sum({name}) / sqrt(count(*)) AS {name}")
                for name in taste_cols
            )
        )
        .withColumn("best", F.array_max(F.array(*taste_cols)))
        .selectExpr(
            "user_id", *(f"exp({name} - best) AS {name}" for name in taste_cols)
        )
        .withColumn("total", F.expr(" + ".join(taste_cols)))
        .selectExpr("user_id", *(f"{name} / total AS {name}" for name in taste_cols))
    )


def _rank(movies: DataFrame, counts: DataFrame, score_exprs: list[str]) -> DataFrame:
    """Rank the full catalogue for each cluster, given one SQL score expression over `counts` per cluster."""
    scored = (
        movies.select("movie_id")
        .join(counts, "movie_id", "left")
        .fillna(0)
        .selectExpr(
            "movie_id", f"posexplode(array({', '.join(score_exprs)})) AS (taste, score)"
        )
    )
    ranked = number_rows(scored, ["taste", F.desc("score"), "movie_id"], "position")
    return ranked.withColumn(
        "position",
        F.col("position") - 1 - F.col("taste").cast("bigint") * movies.count(),
    )


def _first_free_positions(users: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    """Return each user's first `k` positions that are not in `excluded`, with their rank as `place`.

    An available interval starts at 0 and after each excluded position, and ends at the next excluded position.
    Coinciding starts and ends cancel out. Only the first `k` intervals are needed, so no task has to sort a very
    active user's full history.
    """
    user_keys = ["user_id", "taste"]
    boundaries = (
        excluded.selectExpr(
            *user_keys, "stack(2, position, -1, position + 1, 1) AS (border, opens)"
        )
        .unionByName(users.selectExpr(*user_keys, "0L AS border", "1 AS opens"))
        .groupBy(*user_keys, "border")
        .agg(F.sum("opens").alias("opens"))
        .filter("opens != 0")
    )
    available_positions = (
        top_k_per_group(boundaries, ["user_id"], ["border"], 2 * k)
        .withColumn(
            "run_end",
            F.lead("border").over(Window.partitionBy("user_id").orderBy("border")),
        )
        .filter("opens > 0")
        .selectExpr(
            *user_keys,
            f"explode(sequence(border, least(run_end, border + {k}) - 1)) AS position",
        )
    )
    return top_k_per_group(available_positions, ["user_id"], ["position"], k)
