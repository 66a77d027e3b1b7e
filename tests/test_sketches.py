"""Check sketch-based estimates against exact counts."""

from __future__ import annotations

import pytest
from reelhouse.queries import insights
from reelhouse.queries.definitions import build_sql_definition
from reelhouse.sources.dataset import Dataset
from tests.helpers import rows_of, run_duckdb


@pytest.fixture(params=["large", "awkward"])
def data(request, spark, data_root, awkward):
    """Return each dataset in turn. Sketches are exact at low cardinality, so one dataset must be large."""
    return (
        awkward
        if request.param == "awkward"
        else Dataset(spark, str(data_root / "sf0.1"))
    )


def assert_close_counts(estimated_rows, exact_rows):
    """Compare (*key, count, distinct count) rows, allowing a tolerance only on the distinct count."""
    expected = {row[:-1]: row[-1] for row in exact_rows}
    assert len(estimated_rows) == len(expected) and {
        row[:-1] for row in estimated_rows
    } == set(expected)
    for *key, estimate in estimated_rows:
        assert estimate == pytest.approx(expected[tuple(key)], rel=0.05, abs=2)


def test_genre_audience(spark, data):
    exact_sql = f"""
        SELECT name, year(rated_on) AS year, count(*), count(DISTINCT user_id)
        FROM ({build_sql_definition("dated_ratings")})
        JOIN stored_movie_genres USING (movie_id) JOIN stored_genres USING (genre_id)
        GROUP BY GROUPING SETS ((name, year), (name))
        HAVING year IS NOT NULL OR grouping(year) = 1
    """
    assert_close_counts(
        rows_of(insights.approx_genre_audience(spark, data.folder)),
        run_duckdb(exact_sql, data),
    )


def test_active_users(spark, data):
    exact_sql = """
        WITH visits AS (
          SELECT received_at::DATE AS day, user_id, count(*) AS n
          FROM raw_ratings
          WHERE user_id IS NOT NULL
          GROUP BY ALL
        ), days AS (SELECT day, sum(n) AS total FROM visits GROUP BY ALL)
        SELECT days.day, total, count(DISTINCT user_id)
        FROM days JOIN visits ON visits.day BETWEEN days.day - 29 AND days.day
        GROUP BY ALL
    """
    assert_close_counts(
        rows_of(insights.approx_active_users(spark, data.folder)),
        run_duckdb(exact_sql, data),
    )


def test_hot_movies(spark, data):
    exact_counts = dict(
        run_duckdb(
            "SELECT movie_id, count(*) FROM raw_ratings WHERE movie_id IS NOT NULL GROUP BY ALL",
            data,
        )
    )
    total = sum(exact_counts.values())
    actual = rows_of(insights.approx_hot_movies(spark, data.folder))
    assert {
        movie for movie, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for movie, estimate, reported_total in actual:
        assert (
            reported_total == total
            and exact_counts[movie] >= 0.004 * total
            and abs(estimate - exact_counts[movie]) <= 0.001 * total
        )
