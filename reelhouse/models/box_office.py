"""Impute missing box office revenue using ridge regression on log revenue."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics.totals import all_movies
from reelhouse.functions.numbers import mean
from reelhouse.models.holdout import (
    TEST,
    TRAIN,
    movie_split,
    root_mean_square,
    scorecard,
)
from reelhouse.session import create_small_dataframe
from reelhouse.sources.store import Store
from reelhouse.workspace import materialize

MISSING = "missing"

# Out-of-range values are assumed to be data errors and treated as missing.
PLAUSIBLE_RANGES = {
    "release_year": (1880, 2100),
    "omdb_runtime_minutes": (20, 400),
    "avg_rating": (0, 6),
}
GENRE_BUCKETS = 256
_MAX_LOG_DOLLARS = math.log(2**63)


def movie_facts(
    movies: DataFrame, ratings: DataFrame, movie_genres: DataFrame
) -> DataFrame:
    """Return every movie with its raw feature columns, `box_office` label and `split`."""
    genre_ids = movie_genres.groupBy("movie_id").agg(
        F.collect_list("genre_id").alias("genre_ids")
    )
    facts = (
        all_movies(movies, ratings)
        .join(genre_ids, "movie_id", "left")
        .withColumn("avg_rating", mean())
    )
    return materialize(
        facts.select(
            "movie_id",
            movie_split(F.col("omdb_box_office") > 0, MISSING).alias("split"),
            F.col("omdb_box_office").alias("box_office"),
            *PLAUSIBLE_RANGES,
            "rating_count",
            F.coalesce("genre_ids", F.array()).alias("genre_ids"),
        ),
        "movie-facts",
    )


def _with_features(facts: DataFrame) -> DataFrame:
    numeric: dict[str, Column] = {"audience": F.log1p("rating_count")}
    for name, (low, high) in PLAUSIBLE_RANGES.items():
        in_range = F.col(name).between(low, high)
        numeric[f"{name}_known"] = F.when(in_range, 1.0).otherwise(0.0)
        numeric[f"{name}_value"] = F.when(
            in_range, (F.col(name) - low) / (high - low)
        ).otherwise(0.5)
    hashed = HashingTF(
        inputCol="genre_ids", outputCol="genres", numFeatures=GENRE_BUCKETS
    ).transform(facts)
    return VectorAssembler(
        inputCols=[*numeric, "genres"], outputCol="features"
    ).transform(hashed.withColumns(numeric))


@dataclass(frozen=True)
class BoxOfficeModel:
    """Linear model that predicts log revenue from rating count, mean rating, year, runtime and genres."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, facts: DataFrame) -> BoxOfficeModel:
        """Fit in one pass using the normal equations. Requires at least one movie with positive revenue."""
        examples = _with_features(facts).withColumn("label", F.log("box_office"))
        model = LinearRegression(solver="normal", regParam=0.02).fit(examples)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def save(self, store: Store) -> None:
        weights = create_small_dataframe(
            store.spark, [astuple(self)], "intercept double, coefficients array<double>"
        )
        store.replace("box_office_model", weights)

    @classmethod
    def load(cls, store: Store) -> BoxOfficeModel:
        return cls(*store.read("box_office_model").first())

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add an `estimate` in dollars, which is always finite and at least 1."""
        weights = F.expr(
            f"array({', '.join(f'{weight}D' for weight in self.coefficients)})"
        )
        terms = F.zip_with(
            vector_to_array("features"), weights, lambda value, weight: value * weight
        )
        log_dollars = F.aggregate(
            terms, F.lit(self.intercept), lambda total, term: total + term
        )
        estimate = F.exp(
            F.least(F.greatest(log_dollars, F.lit(0.0)), F.lit(_MAX_LOG_DOLLARS))
        )
        return _with_features(facts).select(*facts.columns, estimate.alias("estimate"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test RMSE in log dollars for the model and for a baseline that always predicts the training mean."""
    label = F.log("box_office")
    training_mean = (
        predictions.filter(F.col("split") == TRAIN).agg(F.avg(label)).scalar()
    )
    errors = predictions.filter(F.col("split") == TEST).select(
        (F.log("estimate") - label).alias("of_model"),
        (training_mean - label).alias("of_baseline"),
    )
    return scorecard(
        errors, "log_rmse", *(root_mean_square(F.col(name)) for name in errors.columns)
    )
