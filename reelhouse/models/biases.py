"""Predict ratings as a global mean plus a movie bias and a user bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.models.holdout import root_mean_square, scorecard
from reelhouse.operators.graph import both_directions
from reelhouse.operators.ratings import MAX_RATING, MIN_RATING
from reelhouse.operators.skew import lookup_join
from reelhouse.session import create_small_dataframe
from reelhouse.sources.store import Store
from reelhouse.workspace import materialize

# Materialize after this many iterations to truncate the query plan.
_ITERATIONS_PER_PLAN = 5


@dataclass(frozen=True)
class BiasModel:
    """Additive bias model. `movies` holds `movie_bias`, `rating_count` and `avg_rating`; `users` holds `user_bias`.

    Both are DataFrames, so the model scales with the number of movies and users and supports full 64-bit IDs.
    """

    mean: float
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        iterations: int = 2,
        damping: float = 3,
        clip: bool = True,
    ) -> BiasModel:
        """Fit movie and user biases with alternating updates, initialising user biases to 0.

        Each bias is the mean residual after subtracting the global mean and the other bias, regularised with `damping`
        pseudo-ratings of zero residual. This shrinks biases towards 0 for movies and users with few ratings. With
        `clip`, ratings are clamped to the rating scale so that a single outlier cannot shift every prediction.
        """
        ratings = ratings.select("user_id", "movie_id", "rating")
        rating = _clamp_to_rating_scale(F.col("rating")) if clip else F.col("rating")
        mean = ratings.agg(F.coalesce(F.avg(rating), F.lit(0.0))).first()[0]

        def compute_damped_bias(other_bias_col: str) -> Column:
            return F.sum(rating - mean - F.col(other_bias_col)) / (
                F.count("*") + damping
            )

        movie_aggs = [
            compute_damped_bias("user_bias").alias("movie_bias"),
            F.count("*").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
        ]
        user_agg = compute_damped_bias("movie_bias").alias("user_bias")

        movies = (
            ratings.withColumn("user_bias", F.lit(0.0))
            .groupBy("movie_id")
            .agg(*movie_aggs)
        )
        with both_directions(ratings, "movie_id", "user_id") as (
            movie_edges,
            user_edges,
        ):
            for iteration in range(1, iterations):
                if iteration % _ITERATIONS_PER_PLAN == 0:
                    movies = materialize(movies, "movie-biases")
                users = movie_edges.carrying(movies).groupBy("user_id").agg(user_agg)
                movies = user_edges.carrying(users).groupBy("movie_id").agg(*movie_aggs)
            movies = materialize(movies, "movie-biases")
            users = materialize(
                movie_edges.carrying(movies).groupBy("user_id").agg(user_agg),
                "user-biases",
            )
        return cls(mean, movies, users)

    def save(self, store: Store) -> None:
        mean = create_small_dataframe(store.spark, [(self.mean,)], "mean double")
        store.replace_all(
            {
                "mean_rating": mean,
                "movie_biases": self.movies,
                "user_biases": self.users,
            }
        )

    @classmethod
    def load(cls, store: Store) -> BiasModel:
        tables = store.snapshot()
        return cls(
            tables.read("mean_rating").first()["mean"],
            tables.read("movie_biases"),
            tables.read("user_biases"),
        )

    def adjusted_ratings(self) -> DataFrame:
        """Return each movie's raw mean rating and its rating adjusted for user bias."""
        adjusted = (self.mean + F.col("movie_bias")).alias("adjusted_rating")
        return self.movies.select("movie_id", "rating_count", "avg_rating", adjusted)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` clamped to the rating scale and a `baseline` (the movie's raw mean) to user-movie pairs.

        Users and movies not seen in training get a bias of 0.
        """
        joined = lookup_join(
            pairs, self.movies, "movie_id", "left", spread_by="user_id"
        )
        joined = lookup_join(
            joined, self.users, "user_id", "left", spread_by="movie_id", keys_like=pairs
        )
        estimate = self.mean + F.expr(
            "coalesce(movie_bias, 0) + coalesce(user_bias, 0)"
        )
        raw_global_mean = self.movies.selectExpr(
            "sum(avg_rating * rating_count) / sum(rating_count)"
        ).scalar()
        return joined.select(
            *pairs.columns,
            _clamp_to_rating_scale(estimate).alias("prediction"),
            F.coalesce("avg_rating", raw_global_mean).alias("baseline"),
        )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the predictions and of the baseline against the actual `rating`."""
    model, baseline = (
        root_mean_square(F.col(name) - F.col("rating"))
        for name in ("prediction", "baseline")
    )
    return scorecard(predictions, "rmse", model, baseline)


def _clamp_to_rating_scale(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(MIN_RATING)), F.lit(MAX_RATING))
