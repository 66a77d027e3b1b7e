from __future__ import annotations

import re

from reelhouse.analytics import reports, sql
from reelhouse.analytics.genres import metadata_correlation
from reelhouse.queries import reporting
from reelhouse.schemas import GENRES, MOVIE_GENRES, MOVIES, RATINGS
from tests.helpers import assert_rows_equal, create_table_df, get_query_plan


def test_example_reports(loaded_example):
    movies_df, ratings_df, movie_genres_df, genres_df = map(
        loaded_example.read, ("movies", "ratings", "movie_genres", "genres")
    )
    assert reports.top_rated_movies(movies_df, ratings_df).collect() == [
        (7, 'New "Name" (1989)', 4.5, 2)
    ]
    assert reports.top_directors(movies_df, k=2).collect() == [
        ("(Unknown)", 3),
        ("A. One", 2),
    ]
    assert reports.rating_by_year(movies_df, ratings_df).collect() == [
        (1989, 4.5, 2),
        (1995, 3.5, 2),
        (2001, 3.5, 1),
    ]
    assert reports.top_genres(ratings_df, movie_genres_df, genres_df).collect() == []
    assert reports.top_genres(
        ratings_df, movie_genres_df, genres_df, min_ratings=1
    ).collect() == [
        ("Sci-Fi", 4.5, 2),
        ("Drama", 3.9, 5),
        ("Comedy", 3.5, 2),
        ("Action", 3.5, 1),
    ]


def test_top_genres_requires_at_least_ten_ratings(spark):
    ratings_df = create_table_df(
        spark,
        RATINGS,
        [(user, count, 4.0) for count in (9, 10) for user in range(count)],
    )
    movie_genres_df = create_table_df(spark, MOVIE_GENRES, [(9, 1), (10, 2)])
    genres_df = create_table_df(spark, GENRES, [(1, "Nine"), (2, "Ten")])
    assert_rows_equal(
        reports.top_genres(ratings_df, movie_genres_df, genres_df), [("Ten", 4.0, 10)]
    )


def test_floating_point_error_does_not_affect_rounding_or_correlation(spark):
    movies_df = create_table_df(
        spark, MOVIES, [(count, "T", 1900 + count) for count in (10, 13, 17)]
    )
    movie_genres_df = create_table_df(spark, MOVIE_GENRES, [(10, 1), (13, 1), (17, 1)])
    genres_df = create_table_df(spark, GENRES, [(1, "Comedy")])
    constant_ratings_df = create_table_df(
        spark, RATINGS, [(user, n, 3.7) for n in (10, 13, 17) for user in range(n)]
    ).coalesce(1)
    assert_rows_equal(
        metadata_correlation(
            movies_df, constant_ratings_df, movie_genres_df, genres_df
        ),
        [("Comedy", "release_year", 3, None)],
    )

    rounding_tie_df = create_table_df(
        spark, RATINGS, [(user, 10, 0.3 if user < 3 else 0.0) for user in range(8)]
    ).coalesce(1)
    assert_rows_equal(
        reports.top_rated_movies(movies_df, rounding_tie_df), [(10, "T", 0.113, 8)]
    )


def test_parameter_binding_prevents_sql_injection(spark, loaded_example):
    def get_movies_by_genre(genre):
        query = "SELECT movie_id FROM movie_genres JOIN genres USING (genre_id) WHERE name = :genre"
        return sql.run_sql(spark, loaded_example.tables(), query, {"genre": genre})

    assert_rows_equal(get_movies_by_genre("Action"), [(2,), (6,)])
    assert_rows_equal(get_movies_by_genre("' OR '' = '"), [])


def test_run_script_ignores_semicolons_in_comments_and_quotes(spark, loaded_example):
    script = """
        -- First; who's busiest?
        SELECT r.user_id, ROUND(AVG(r.rating), 3) FROM ratings r GROUP BY r.user_id HAVING COUNT(*) > 1;
        SELECT 'it\\'s; ' || name AS `a;b` /* not here; */ FROM genres WHERE name = "Action";
        -- Nothing follows.
    """
    active_users_df, quoted_df = sql.run_script(spark, loaded_example.tables(), script)
    assert_rows_equal(active_users_df, [(2, 4.25), (5, 4.5)])
    assert_rows_equal(quoted_df, [("it's; Action",)])


def test_combine_reports_accepts_custom_report_and_preserves_order(
    spark, loaded_example
):
    query = "SELECT user_id, count(*) AS rated FROM ratings GROUP BY user_id ORDER BY rated DESC, user_id DESC"
    combined_df = sql.combine_reports(
        spark,
        loaded_example.tables(),
        [sql.Report("busiest", query, "user_id", "rated")],
    )
    assert_rows_equal(
        combined_df.select("place", "label", "row_count"),
        [(1, "5", 2), (2, "2", 2), (3, "6", 1), (4, "1", 1)],
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_query_plan(reporting.rating_by_year(spark, sample.folder))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "movie_id:bigint,rating:double",
        "movie_id:bigint,release_year:int",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(release_year\)", plan)


def test_top_rated_movie_aggregates_before_shuffle_and_avoids_global_sort(
    spark, sample, at_scale
):
    plan_tree = get_query_plan(reporting.top_rated_movie(spark, sample.folder)).split(
        "\n\n"
    )[0]
    operators = re.findall(r"[A-Z]\w+", plan_tree)
    assert "TakeOrderedAndProject" in operators
    assert operators[-5:] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Filter",
        "Scan",
    ]
