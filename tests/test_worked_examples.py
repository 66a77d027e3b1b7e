"""Test queries on small synthetic tables against results calculated by hand, independently of the library and its SQL."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from reelhouse.queries.index import all_queries
from tests.datasets import START_TIME, START_EPOCH_SECONDS, write_dataset
from tests.example import NO_METADATA
from tests.helpers import assert_rows_equal

GENRES = [(1, "Drama"), (2, "Comedy")]
RAW_MOVIES = [
    (1, 10, "Alpha (1995)", None, START_TIME),
    (2, 11, "Alpha (1995)", None, START_TIME),
    (3, 12, "Beta", None, START_TIME),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, str(write_dataset(tmp_path, tables))
    )


def noon_timestamp(day):
    return f"{day}T12:00:00"


def create_response_row(response_id, title, status=200, body=None, **fields):
    return response_id, title, None, status, body or json.dumps(fields), START_TIME


def test_cohort_retention(run):
    rating_dates = [
        (1, "2023-12-31"),
        (1, "2024-02-01"),
        (1, "2024-02-29"),
        (2, "2023-12-01"),
        (3, "2024-02-10"),
        (4, "2023-02-29"),
    ]
    ratings = [
        (user_id, movie_id, 3.0, noon_timestamp(day))
        for movie_id, (user_id, day) in enumerate(rating_dates)
    ] + [(3, 99, 3.0, None)]
    expected = [
        ("2023-12", 0, 2, 2, 1.0),
        ("2023-12", 2, 1, 2, 0.5),
        ("2024-02", 0, 1, 1, 1.0),
    ]
    assert_rows_equal(run("cohort_retention", stored_ratings=ratings), expected)


def test_rating_bursts(run):
    rating_groups = [
        (1, 1, 28, 2.0),
        (1, 29, 10, 5.0),
        (2, 1, 29, 3.0),
        (2, 29, 10, 4.0),
        (2, 30, 10, 1.0),
        (3, 1, 9, 5.0),
    ]
    ratings = [
        (100 * day + user_index, movie_id, rating, noon_timestamp(f"2024-01-{day:02}"))
        for movie_id, day, user_count, rating in rating_groups
        for user_index in range(user_count)
    ]
    expected = [
        (1, 1, 28, 2.0, 0, None),
        (1, 29, 10, 5.0, 28, 2.0),
        (2, 1, 29, 3.0, 0, None),
        (2, 30, 10, 1.0, 10, 4.0),
    ]
    assert_rows_equal(
        run("rating_bursts", stored_ratings=ratings),
        [
            (movie_id, date(2024, 1, day), *metrics)
            for movie_id, day, *metrics in expected
        ],
    )


def test_genre_decade_cube(run):
    cube_df = run(
        "genre_decade_cube",
        stored_movies=[
            (movie_id, "T", None, decade, *NO_METADATA)
            for movie_id, decade in ((1, "1990s"), (2, None), (3, "1990s"))
        ],
        stored_genres=GENRES,
        stored_movie_genres=[(1, 1), (1, 2), (2, 1), (3, 77), (9, 1)],
        stored_ratings=[
            (1, 1, 4.0, None),
            (2, 1, 2.0, None),
            (1, 2, 5.0, None),
            (3, 3, 1.0, None),
            (1, 9, 3.0, None),
        ],
    )
    assert_rows_equal(
        cube_df,
        [
            ("Drama", "1990s", 2, 1, 2, 3.0),
            ("Comedy", "1990s", 2, 1, 2, 3.0),
            ("Drama", "(Unknown)", 1, 1, 1, 5.0),
            ("Drama", None, 3, 2, 2, 11 / 3),
            ("Comedy", None, 2, 1, 2, 3.0),
            (None, "1990s", 3, 2, 3, 7 / 3),
            (None, "(Unknown)", 1, 1, 1, 5.0),
            (None, None, 4, 3, 3, 3.0),
        ],
    )


def test_genre_monthly_trend(run):
    dated_ratings = [
        (1.0, "2023-01-01"),
        (2.0, "2023-01-31"),
        (5.0, "2023-12-15"),
        (4.0, "2024-01-15"),
    ]
    ratings = [
        (user_id, 1, rating, noon_timestamp(day))
        for user_id, (rating, day) in enumerate(dated_ratings)
    ]
    assert_rows_equal(
        run(
            "genre_monthly_trend",
            stored_genres=GENRES,
            stored_movie_genres=[(1, 1)],
            stored_ratings=ratings,
        ),
        [
            ("Drama", "2023-01", 2, 1.5, 0, 1.5),
            ("Drama", "2023-12", 1, 5.0, 0, 8 / 3),
            ("Drama", "2024-01", 1, 4.0, 1, 4.5),
        ],
    )


def test_liked_together_rules(run):
    # Of 31 baskets, 20 contain movie 1, 21 contain movie 2 and 10 contain all three movies.
    baskets = [(1, 2, 3)] * 10 + [(1,)] * 10 + [(2,)] * 11
    ratings = [
        (user_id, movie_id, 4.0, None)
        for user_id, basket in enumerate(baskets)
        for movie_id in basket
    ] + [(99, 3, 3.5, None)]
    assert_rows_equal(
        run("liked_together_rules", stored_ratings=ratings),
        [
            (1, None, 2, 10, 0.5, 31 / 42),
            (1, None, 3, 10, 0.5, 31 / 20),
            (3, None, 1, 10, 1.0, 31 / 20),
            (3, None, 2, 10, 1.0, 31 / 21),
            (1, 2, 3, 10, 1.0, 31 / 10),
            (1, 3, 2, 10, 1.0, 31 / 21),
            (2, 3, 1, 10, 1.0, 31 / 20),
        ],
    )


def test_genre_affinity_rank(run):
    # One user links the seed movie to movie 2. The two movies' total score t starts at 1
    # and becomes 0.15 + 0.85^2 * t every two iterations.
    total_score = 1 / 1.85 + (1 - 1 / 1.85) * 0.85**20
    ratings = [
        (1, 1, 4.0, None),
        (1, 2, 5.0, None),
        (2, 3, 4.0, None),
        (2, 1, 3.5, None),
    ]
    assert_rows_equal(
        run(
            "genre_affinity_rank",
            stored_genres=GENRES,
            stored_movie_genres=[(1, 2), (8, 2)],
            stored_ratings=ratings,
        ),
        [
            (1, True, (total_score + 0.15) / 2),
            (2, False, (total_score - 0.15) / 2),
            (3, False, 0.0),
        ],
    )


def test_debiased_movie_ratings(run):
    # Each rating is 2 from the global mean, and each movie has the same bias b as its only user:
    # b = (2 - b) / 11 gives b = 1/6.
    debiased_df = run(
        "debiased_movie_ratings", stored_ratings=[(1, 1, 5.0, None), (2, 2, 1.0, None)]
    )
    assert_rows_equal(debiased_df, [(1, 1, 5.0, 3 + 1 / 6), (2, 1, 1.0, 3 - 1 / 6)])


def test_reconcile_load(run):
    rows = [
        (1, 1, 10, 4.0),
        (2, 1, 11, 5.0),
        (3, 2, 12, 3.0),
        (4, 2, 99, 3.0),
        (5, None, 10, 3.0),
        (6, 2, 12, None),
    ]
    assert_rows_equal(
        run(
            "reconcile_load",
            raw_movies=RAW_MOVIES,
            raw_ratings=[(*row, None, START_TIME) for row in rows],
        ),
        [
            ("movies", "loaded", 2),
            ("movies", "duplicate_movie", 1),
            ("ratings", "loaded", 2),
            ("ratings", "overwritten", 1),
            ("ratings", "orphan_rating", 1),
            ("ratings", "invalid_rating", 2),
        ],
    )


def test_source_order(run):
    lines = [
        ("b", 1, "rating"),
        ("b", 7, "3"),
        ("a", 5, "rating"),
        ("a", 6, " "),
        ("a", 9, "1"),
    ]
    assert_rows_equal(
        run("source_order", rating_csv_lines=lines),
        [(1, "a", 3, "1"), (2, "b", 2, "3")],
    )


def test_suspicious_ratings_exclude_rows_rejected_by_load(run):
    valid_row = (1, 1, 10, 4.0, START_EPOCH_SECONDS)
    off_scale_row = (2, 1, 11, 3.25, 0)
    future_row = (3, 2, 12, 1.0, START_EPOCH_SECONDS + 1)
    millis_row = (4, 3, 12, 1.0, START_EPOCH_SECONDS * 1000)
    rows = [
        valid_row,
        off_scale_row,
        future_row,
        millis_row,
        (5, 1, 99, 10.0, 0),
        (6, None, 10, 10.0, 0),
    ]
    assert_rows_equal(
        run(
            "suspicious_ratings",
            raw_movies=RAW_MOVIES,
            raw_ratings=[(*row, START_TIME) for row in rows],
        ),
        [
            (*off_scale_row, "off_scale"),
            (*off_scale_row, "time_not_after_1970"),
            (*future_row, "time_after_delivery"),
            (*millis_row, "time_in_milliseconds"),
        ],
    )


def test_rating_drift_is_large_but_finite_for_different_scale(run):
    # Additive smoothing of 0.5 per value gives proportions of 0.9 and 0.1 in one distribution
    # and the reverse in the other.
    drift_df = run(
        "rating_drift",
        raw_ratings=[
            (user_id, user_id, 1, 80.0, None, START_TIME) for user_id in range(4)
        ],
        stored_ratings=[(user_id, 1, 4.0, None) for user_id in range(4)],
    )
    assert_rows_equal(
        drift_df,
        [
            ("off_scale", 4, 0, 1.0, 0.0, 0.8 * math.log(9)),
            ("4.0", 0, 4, 0.0, 1.0, 0.8 * math.log(9)),
        ],
    )


def test_lookups_to_retry(run):
    movies = [
        (i, i, title, None, START_TIME)
        for i, title in enumerate(["Hit", "Miss", "Lost", "New"])
    ]
    responses = [
        create_response_row(1, "Hit", 500),
        create_response_row(2, "Hit", Response="True"),
        create_response_row(3, "Miss"),
        create_response_row(4, "Lost"),
        create_response_row(5, "Lost", 429),
    ]
    retry_df = run("lookups_to_retry", raw_movies=movies, responses=responses)
    assert_rows_equal(
        retry_df.select("lookup_title", "last_outcome", "last_status"),
        [("Lost", "http_error", 429), ("New", "no_reply", None)],
    )


def test_lookup_failures(run):
    responses = [
        create_response_row(1, "A", Response="True"),
        create_response_row(2, "B", Error="unknown"),
        create_response_row(3, "C", Error="unknown"),
        create_response_row(4, "D", None),
    ]
    expected = [
        ("miss", 200, "unknown", 2, START_TIME.date()),
        ("exception", None, None, 1, START_TIME.date()),
    ]
    assert_rows_equal(run("lookup_failures", responses=responses), expected)


def test_metadata_conflicts(run):
    responses = [
        create_response_row(i, "A", Response="True", Director=director, Plot="Same")
        for i, director in enumerate(["X", "Y", "X", "N/A"])
    ]
    assert_rows_equal(
        run("metadata_conflicts", responses=responses),
        [("A", None, "omdb_director", 2, "X", "X")],
    )


def test_parse_responses_accepts_valid_json_and_rejects_malformed_json(run):
    hit_template = '{"Response":"True","Director":"A [1] 12345",%s}'
    valid_members = [
        '"Runtime":{"a":1,"a":2}',
        f'"deep":{"[" * 1500}"]\\"["{"]" * 1500}',
        '"deep":' + '{"Response": ' * 1200 + '"False"' + "}" * 1200,
        f'"BoxOffice":{"9" * 2000}.{"0" * 2000}',
    ]
    invalid_bodies = [
        '{"Response":"False"}],"items":[{"Response":"True","Director":"Injected"}',
        '{"Response":"True"},{"Response":"True"}',
        *(
            hit_template % member
            for member in (
                '"a":[1,]',
                '"a":-[1]',
                '"a":[012]',
                "[1]:2",
                '"a":{"b"}',
                '"a":[1][2]',
                '"a":["\\x"]',
            )
        ),
        hit_template % f'"deep":{"[" * 1500}{"]" * 1499}',
    ]
    bodies = [
        *(f" {hit_template % member}\n" for member in valid_members),
        *invalid_bodies,
    ]
    parsed_df = run(
        "parse_responses",
        responses=[
            create_response_row(i, "A", body=body) for i, body in enumerate(bodies)
        ],
    )
    expected_outcomes = [("hit", None, "A [1] 12345", None, None, None)] * len(
        valid_members
    ) + [("exception", *NO_METADATA)] * len(invalid_bodies)
    assert_rows_equal(
        parsed_df, [(i, *outcome) for i, outcome in enumerate(expected_outcomes)]
    )


def test_quantiles_preserve_values_beyond_double_precision(run):
    movie = (1, "T", None, None, None, None, None, 9_007_199_254_740_993, None)
    quantiles_df = run("approx_catalog_quantiles", stored_movies=[movie]).filter(
        "metric = 'box_office'"
    )
    assert_rows_equal(
        quantiles_df.select("approx_value"), [(9_007_199_254_740_993,)] * 6
    )


def test_user_clustering_handles_twenty_thousand_genres(run):
    clusters_df = run(
        "user_taste_clusters",
        stored_genres=[(genre_id, f"genre {genre_id}") for genre_id in range(20_000)],
        stored_movie_genres=[(genre_id % 2, genre_id) for genre_id in range(12_000)],
        stored_ratings=[(user_id, user_id % 2, 4.0, None) for user_id in range(4)],
    ).orderBy("user_id")
    assert_rows_equal(
        clusters_df.drop("cluster_no"), [(user_id, 6_000, 0.0) for user_id in range(4)]
    )
    first, second, third, fourth = (row.cluster_no for row in clusters_df.collect())
    assert first == third != second == fourth
