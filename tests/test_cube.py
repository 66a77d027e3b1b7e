"""Tests that the genre/decade cube counts distinct users in partitions of bounded size."""

from __future__ import annotations

import re

import pytest

from reelhouse import session
from reelhouse.analytics.genres import decade_cube
from reelhouse.schemas import GENRES, MOVIE_GENRES, MOVIES
from tests.helpers import assert_rows_equal, create_table_df, get_query_plan


@pytest.mark.parametrize("users", [300, 600])
def test_partition_count_scales_with_rating_count(spark, monkeypatch, users):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    movies = create_table_df(
        spark, MOVIES, [(0, "A", 1995, "1990s"), (1, "B", 2001, "2000s")]
    )
    ratings = spark.range(2 * users).selectExpr(
        "id DIV 2 AS user_id", "id % 2 AS movie_id", "3D AS rating"
    )
    movie_genres = create_table_df(spark, MOVIE_GENRES, [(0, 1), (1, 1)])
    genres = create_table_df(spark, GENRES, [(1, "Drama")])
    cube = decade_cube(movies, ratings, movie_genres, genres)

    assert re.findall(
        r"hashpartitioning\([^)]*user_id#\w+, (\d+)\)", get_query_plan(cube)
    ) == [str(4 * users // 100)]
    movie_counts = {"1990s": 1, "2000s": 1, None: 2}
    assert_rows_equal(
        cube,
        [
            (g, d, n * users, n, users, 3.0)
            for g in ("Drama", None)
            for d, n in movie_counts.items()
        ],
    )
