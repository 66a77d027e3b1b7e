"""Model training on the stored tables.

Each query writes its model, its results and a `scorecard` table of metrics against a baseline to the store at `output`.
If `output` is omitted, they go to a temporary store that lasts for the lifetime of the application.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.models import biases, box_office, plot_genres, recommender, segments
from reelhouse.models.holdout import TRAIN, split_latest
from reelhouse.session import run_concurrently
from reelhouse.sources.dataset import Dataset
from reelhouse.sources.store import Store

log = logging.getLogger(__name__)


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating, adjusted for user bias.

    `adjusted_rating` is the predicted rating from an average user. Movies with few ratings are shrunk toward the
    global mean.
    """
    ratings = Dataset(spark, data_dir).read("stored_ratings")
    return biases.BiasModel.fit(
        ratings, iterations=10, damping=10, clip=False
    ).adjusted_ratings()


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each active user's latest rating and its prediction from a model trained on all other ratings.

    Active users have at least five ratings. The baseline predicts each movie's mean rating.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(root=output)
    training, holdout = split_latest(dataset.read("stored_ratings"))
    biases.BiasModel.fit(training).save(store)
    predictions = store.replace(
        "predicted_ratings", biases.BiasModel.load(store).predict(holdout)
    )
    _append_metrics(store, biases.evaluate(predictions))
    return predictions.drop("baseline")


def recommend_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unseen movies per user, holding out each active user's latest rating from training.

    The scorecard reports the hit rate: the share of users whose held-out movie is among their recommendations. The
    baseline recommends the most-rated movies.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(root=output)
    movies, ratings = dataset.stored("movies", "ratings")
    training, holdout = split_latest(ratings)

    def recommend_personalized() -> DataFrame:
        model = recommender.Recommender.fit(training, movies)
        model.save(store)
        return store.replace("recommendations", model.recommend(training))

    def recommend_popular() -> DataFrame:
        return recommender.Recommender.most_rated(training, movies).recommend(training)

    recommendations, baseline = run_concurrently(
        spark, [recommend_personalized, recommend_popular]
    )
    _append_metrics(store, recommender.evaluate(holdout, recommendations, baseline))
    return recommendations


def predict_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre from the plot for movies without genres and for a 20% test split of the rest.

    A prediction is correct if it is one of the test movie's genres. The baseline always predicts the most common genre.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(root=output)
    plots = plot_genres.labelled_plots(
        *dataset.stored("movies", "movie_genres", "genres")
    )
    plot_genres.GenreModel.fit(plots.filter(F.col("split") == TRAIN)).save(store)
    model = plot_genres.GenreModel.load(store)
    # A model fitted on an empty training set has no labels, so its predictions are null.
    predictions = model.predict(plots.filter(F.col("split") != TRAIN)).dropna(
        subset="predicted_genre"
    )
    predictions = store.replace("predicted_genres", predictions.drop("omdb_plot"))
    _append_metrics(store, model.evaluate(predictions))
    return predictions.select("movie_id", "split", "predicted_genre")


def estimate_box_office(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate box office revenue for movies where it is missing and for a 20% test split of the rest.

    Errors are measured on a log scale, so being off by a factor of two has the same weight regardless of revenue.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(root=output)
    features = box_office.movie_facts(
        *dataset.stored("movies", "ratings", "movie_genres")
    )
    training = features.filter(F.col("split") == TRAIN)
    if training.isEmpty():
        return training.selectExpr(
            "movie_id", "split", "box_office", "CAST(NULL AS double) AS estimate"
        )
    model = box_office.BoxOfficeModel.fit(training)
    model.save(store)
    estimates = store.replace("estimated_box_office", model.predict(features))
    _append_metrics(store, box_office.evaluate(estimates))
    return estimates.filter(F.col("split") != TRAIN).select(
        "movie_id", "split", "box_office", "estimate"
    )


def user_taste_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign active users to eight clusters by the genres they rate; also write each cluster's size and mean.

    A small `squared_distance` indicates a user who is typical of their cluster.
    """
    dataset = Dataset(spark, data_dir)
    clustering = segments.taste_segments(
        *dataset.stored("ratings", "movie_genres", "genres")
    )
    tables = {
        "taste_clusters": clustering.clusters,
        "taste_cluster_members": clustering.members,
    }
    return (
        dataset.working_store(root=output)
        .replace_all(tables)
        .read("taste_cluster_members")
    )


def _append_metrics(store: Store, metrics: DataFrame) -> None:
    """Append metrics to the `scorecard` table so that model performance can be compared across training runs."""
    draft = store.draft()
    appended_metrics = draft.append(
        "scorecard", metrics.withColumn("version", F.lit(draft.version))
    )
    draft.publish()
    log.info("%s: %s", store.root, appended_metrics.first().asDict())
