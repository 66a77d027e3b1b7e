"""Each model must beat its baseline on held-out rows, and those rows must not leak into training."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.models import biases, box_office, plot_genres, recommender, segments
from reelhouse.models.holdout import split_latest
from reelhouse.queries import learning
from reelhouse.queries.definitions import build_sql_definition
from reelhouse.session import create_small_dataframe
from reelhouse.sources.dataset import Dataset
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import assert_rows_equal, rows_of, run_duckdb

SPLIT_SQL = """
    SELECT user_id, movie_id, rating,
           count(*) OVER (PARTITION BY user_id) >= 5
             AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC) = 1
    FROM stored_ratings
"""


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    """Return each dataset in turn. Results must be well-formed on both, but only the sample has learnable patterns."""
    return request.getfixturevalue(request.param)


def split_train_test(data):
    rows = run_duckdb(SPLIT_SQL, data)
    return [row[:3] for row in rows if not row[3]], [row[:3] for row in rows if row[3]]


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_split_holds_out_latest_rating_per_active_user(awkward):
    for actual_df, expected in zip(
        split_latest(awkward.read("stored_ratings")), split_train_test(awkward)
    ):
        assert_rows_equal(actual_df, expected)


def test_predicted_ratings_beat_movie_mean_baseline(spark, data, sample):
    train_rows, test_rows = split_train_test(data)
    ratings_by_movie = defaultdict(list)
    for _, movie, rating in train_rows:
        ratings_by_movie[movie].append(rating)
    global_mean = [np.mean([row[2] for row in train_rows])]

    predictions = rows_of(learning.predict_ratings(spark, data.folder))
    assert [row[:3] for row in predictions] == sorted(test_rows)
    assert all(0.5 <= row[3] <= 5 for row in predictions)
    baseline = rmse(
        np.mean(ratings_by_movie.get(movie, global_mean)) - rating
        for _, movie, rating in test_rows
    )
    if data is sample:
        assert (
            rmse(prediction - rating for *_, rating, prediction in predictions)
            < baseline
        )


def test_held_out_ratings_do_not_leak_into_bias_model(spark, awkward):
    def fit_and_predict(ratings_df):
        train_df, test_df = split_latest(ratings_df)
        return (
            biases.BiasModel.fit(train_df)
            .predict(test_df)
            .select("user_id", "prediction")
        )

    ratings_df = awkward.read("stored_ratings")
    test_df = split_latest(ratings_df)[1].select(
        "user_id", "movie_id", F.lit(99.0).alias("changed")
    )
    modified_df = ratings_df.join(test_df, ["user_id", "movie_id"], "left")
    modified_df = modified_df.withColumn("rating", F.coalesce("changed", "rating"))
    assert_rows_equal(
        fit_and_predict(modified_df), rows_of(fit_and_predict(ratings_df))
    )


def test_bias_model_is_robust_to_single_outlier(spark, awkward):
    train_df, test_df = split_latest(awkward.read("stored_ratings"))
    outlier_df = create_small_dataframe(
        spark, [(777, 777, 1.7e9)], "user_id long, movie_id long, rating double"
    )
    models = map(biases.BiasModel.fit, (train_df, train_df.union(outlier_df)))
    without_outlier, with_outlier = (
        rows_of(model.predict(test_df)) for model in models
    )
    assert [row[3] for row in with_outlier] == pytest.approx(
        [row[3] for row in without_outlier], abs=0.01
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, data, sample):
    train_rows, test_rows = split_train_test(data)
    seen = {row[:2] for row in train_rows}
    popularity = Counter(row[1] for row in train_rows)
    catalogue = [
        row[0] for row in run_duckdb("SELECT movie_id FROM stored_movies", data)
    ]
    catalogue.sort(key=lambda movie: (-popularity[movie], movie))
    recommendations = defaultdict(list)
    for user, *entry in rows_of(learning.recommend_movies(spark, data.folder)):
        recommendations[user].append(entry)

    unseen = {
        user: {movie for movie in catalogue if (user, movie) not in seen}
        for user in {row[0] for row in seen}
    }
    assert set(recommendations) == {user for user in unseen if unseen[user]}
    for user, entries in recommendations.items():
        ranks, movies, scores = map(list, zip(*entries))
        assert ranks == list(range(1, min(len(unseen[user]), 10) + 1))
        assert len(unseen[user].intersection(movies)) == len(movies)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    hits = sum(
        any(entry[1] == movie for entry in recommendations[user])
        for user, movie, _ in test_rows
    )
    baseline = sum(
        movie in islice((m for m in catalogue if (user, m) not in seen), 10)
        for user, movie, _ in test_rows
    )
    if data is sample:
        assert hits > 1.3 * baseline


def test_held_out_ratings_do_not_leak_into_recommender_or_exclusions(
    spark, awkward, tmp_path
):
    train_rows, test_rows = split_train_test(awkward)
    test_keys = {row[:2] for row in test_rows}
    tables = generate_edge_case_tables()
    # Reassign each held-out rating to an unrated movie, keeping it as the user's latest rating.
    tables["stored_ratings"] = [
        (row[0], 500, 0.5, "~") if row[:2] in test_keys else row
        for row in tables["stored_ratings"]
    ]
    modified = Dataset(spark, str(write_dataset(tmp_path, tables)))
    assert test_keys and sorted(split_train_test(modified)[0]) == sorted(train_rows)
    assert_rows_equal(
        learning.recommend_movies(spark, modified.folder),
        rows_of(learning.recommend_movies(spark, awkward.folder)),
    )


def test_evaluate_reports_model_and_baseline_metrics(spark):
    def create_pairs_df(*rows):
        return create_small_dataframe(spark, rows, "user_id long, movie_id long")

    hit_rates_df = recommender.evaluate(
        create_pairs_df((1, 5), (2, 6)),
        create_pairs_df((1, 5), (2, 6), (2, 7)),
        create_pairs_df((1, 6), (2, 6)),
    )
    assert_rows_equal(hit_rates_df, [("hit_rate", 2, 1.0, 0.5)])
    predictions = [(4.0, 3.0, 1.0), (2.0, 3.0, 5.0)]
    predictions_df = create_small_dataframe(
        spark, predictions, "rating double, prediction double, baseline double"
    )
    assert_rows_equal(biases.evaluate(predictions_df), [("rmse", 2, 1.0, 3.0)])


def test_saved_recommender_finds_unseen_movies_at_any_rank(spark, store, at_scale):
    rng = random.Random(5)
    rankings = {cluster: rng.sample(range(200), 200) for cluster in range(2)}
    seen = {
        user: set(rng.sample(range(210), count))
        for user, count in enumerate([0, 3, 100, 190, 205, 210])
    }
    seen[6] = set(rankings[0][:150])
    recommender.Recommender(
        create_small_dataframe(
            spark, [(user, user % 2) for user in seen], "user_id long, taste int"
        ),
        create_small_dataframe(
            spark,
            [
                (movie, cluster, -float(n), n)
                for cluster, movies in rankings.items()
                for n, movie in enumerate(movies)
            ],
            "movie_id long, taste int, score double, position long",
        ),
    ).save(store)

    seen_df = create_small_dataframe(
        spark,
        [(user, movie) for user in seen for movie in seen[user]],
        "user_id long, movie_id long",
    )
    unseen = {
        user: [movie for movie in rankings[user % 2] if movie not in seen[user]]
        for user in seen
    }
    assert_rows_equal(
        recommender.Recommender.load(store).recommend(seen_df).drop("score"),
        [
            (user, n + 1, movie)
            for user, movies in unseen.items()
            for n, movie in enumerate(movies[:10])
        ],
    )


def test_predicted_genres_beat_majority_class_baseline(spark, data, sample):
    labels_sql = """
        SELECT movie_id, coalesce(list(name) FILTER (name IS NOT NULL), [])
        FROM stored_movies LEFT JOIN stored_movie_genres USING (movie_id) LEFT JOIN stored_genres USING (genre_id)
        WHERE omdb_plot IS NOT NULL
        GROUP BY ALL
    """
    labels = dict(run_duckdb(labels_sql, data))
    train_label_counts = Counter(
        name for movie, names in labels.items() if movie % 5 for name in names
    )
    splits = {
        movie: "test" if names else "unlabelled"
        for movie, names in labels.items()
        if not (names and movie % 5)
    }

    predictions = rows_of(learning.predict_genres(spark, data.folder))
    assert [row[:2] for row in predictions] == sorted(splits.items())
    assert {row[2] for row in predictions} <= set(train_label_counts)
    if data is sample:
        test_results = [
            (labels[movie], genre)
            for movie, split, genre in predictions
            if split == "test"
        ]
        baseline = np.mean(
            [
                train_label_counts.most_common(1)[0][0] in names
                for names, _ in test_results
            ]
        )
        assert (
            np.mean([genre in names for names, genre in test_results])
            >= baseline + 0.15
        )


def test_uninformative_plot_falls_back_to_most_common_genre(spark, store):
    examples = [("a clown", ["Comedy"])] * 20 + [("a ghost", ["Horror"])] * 10
    plot_genres.GenreModel.fit(
        create_small_dataframe(
            spark, examples, "omdb_plot string, genre_names array<string>"
        )
    ).save(store)
    expected = {
        "": "Comedy",
        "unheard of": "Comedy",
        "A GHOST!": "Horror",
        "a " * 9_000 + "ghost": "Horror",
    }
    plots_df = create_small_dataframe(
        spark, enumerate(expected), "movie_id long, omdb_plot string"
    )
    assert_rows_equal(
        plot_genres.GenreModel.load(store).predict(plots_df).drop("movie_id"),
        expected.items(),
    )


def test_estimated_box_office_beats_mean_baseline(spark, data, sample):
    revenues = dict(
        run_duckdb("SELECT movie_id, omdb_box_office FROM stored_movies", data)
    )
    train_labels = {
        movie: math.log(revenue)
        for movie, revenue in revenues.items()
        if (revenue or 0) > 0 and movie % 5
    }

    estimates = rows_of(learning.estimate_box_office(spark, data.folder))
    assert [(row[0], row[2]) for row in estimates] == [
        (m, revenues[m]) for m in sorted(revenues) if m not in train_labels
    ]
    assert all(0 < row[3] < math.inf for row in estimates)
    test_results = [
        (math.log(revenue), math.log(estimate))
        for _, split, revenue, estimate in estimates
        if split == "test"
    ]
    if data is sample:
        baseline = rmse(
            actual - np.mean(list(train_labels.values())) for actual, _ in test_results
        )
        assert (
            rmse(actual - estimate for actual, estimate in test_results)
            <= 0.9 * baseline
        )


def test_saved_box_office_model_predicts_without_retraining_or_labels(awkward, store):
    features_df = box_office.movie_facts(
        *awkward.stored("movies", "ratings", "movie_genres")
    )
    model = box_office.BoxOfficeModel.fit(features_df.filter("split = 'train'"))
    model.save(store)
    actual_df = box_office.BoxOfficeModel.load(store).predict(
        features_df.drop("box_office")
    )
    assert_rows_equal(
        actual_df.select("movie_id", "estimate"),
        rows_of(model.predict(features_df).select("movie_id", "estimate")),
    )


def test_taste_segments_are_compact_with_correct_centroid_distances(data, sample):
    result = segments.taste_segments(*data.stored("ratings", "movie_genres", "genres"))
    clusters = result.clusters.orderBy("cluster_no").collect()
    counts = defaultdict(Counter)
    for user, genre in run_duckdb(
        f"SELECT user_id, genre FROM ({build_sql_definition('genre_ratings')})", data
    ):
        counts[user][genre] += 1
    users, totals, assignments, distances = map(np.array, zip(*rows_of(result.members)))
    assert list(zip(users, totals)) == sorted(
        (user, n.total()) for user, n in counts.items() if n.total() >= 10
    )

    vectors = (
        np.array(
            [[counts[user][genre] for genre in clusters[0].genres] for user in users]
        )
        / totals[:, None]
    )
    centroids = np.array(
        [vectors[assignments == cluster_no].mean(axis=0) for cluster_no in range(8)]
    )
    squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert np.allclose([cluster.mean_vector for cluster in clusters], centroids)
    assert [cluster.size for cluster in clusters] == list(np.bincount(assignments))
    assert np.allclose(distances, squared_distances[np.arange(len(users)), assignments])
    if data is sample:
        assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
        assert distances.sum() <= 0.65 * np.square(vectors - vectors.mean(axis=0)).sum()
