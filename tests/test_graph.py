"""Tests that a graph iteration shuffles no more rows than necessary."""

from __future__ import annotations

import pytest

from reelhouse.operators.graph import both_directions
from reelhouse.session import with_settings
from tests.helpers import assert_rows_equal, work_done

USERS, MOVIES = 200, 50


@pytest.fixture
def edges(spark):
    """Yield a complete bipartite user-movie graph, with more shuffle partitions configured than its edges will use."""
    with with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                3 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        yield spark.range(USERS * MOVIES).selectExpr(
            f"id DIV {MOVIES} AS user_id", f"id % {MOVIES} AS movie_id"
        )


def test_vertex_join_does_not_shuffle_edges_when_partition_counts_differ(spark, edges):
    with both_directions(edges, "movie_id", "user_id") as (_, from_users), work_done(
        spark
    ) as metrics:
        totals_df = (
            from_users.carrying(edges.groupBy("user_id").count())
            .groupBy("movie_id")
            .sum("count")
        )
        assert_rows_equal(
            totals_df, [(movie_id, USERS * MOVIES) for movie_id in range(MOVIES)]
        )
    assert metrics["shuffled"] < USERS * MOVIES


def test_copartitioned_aggregates_join_to_edges_without_extra_shuffle(spark, edges):
    with both_directions(edges, "movie_id", "user_id") as (
        from_movies,
        from_users,
    ), work_done(spark) as metrics:
        degrees_df = (
            from_users.arrange(from_movies.edges, "movie_id").groupBy("user_id").count()
        )
        assert_rows_equal(
            from_users.carrying(degrees_df),
            [(u, m, MOVIES) for u in range(USERS) for m in range(MOVIES)],
        )
    assert metrics["shuffled"] == USERS * MOVIES
