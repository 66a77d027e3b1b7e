"""Small incremental changes must be cheap, preserve ratings bucketing, and never overwrite rows with stale data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import housekeeping, integrity, maintenance
from reelhouse.plans.export import Export
from reelhouse.plans.full_load import load_export
from reelhouse.plans.incremental import RATING_OUTPUTS, get_max_src_order, merge_export
from reelhouse.plans.quarantine import replay_quarantine
from reelhouse.queries import upkeep
from reelhouse.queries.definitions import build_sql_definition
from reelhouse.schemas import (
    DELETE_REQUESTS,
    QUARANTINE,
    RATINGS,
    RAW_MOVIES,
    RAW_RATINGS,
    RESPONSES,
)
from reelhouse.streaming import averages, loading, lookups
from reelhouse.streaming.replay import ReplayFeed, replay
from tests.datasets import START_TIME
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    assert_tables_equal,
    create_table_df,
    get_query_plan,
    plans_run,
    work_done,
)

MOVIES = [(movie, movie, f"Film {movie}", None, START_TIME) for movie in range(2_000)]
# User 0 has one rating; all others have rated the same forty movies.
USER_MOVIE_PAIRS = [
    (0, 1_999),
    *((user, movie) for user in range(1, 201) for movie in range(40)),
]


@pytest.fixture(scope="module")
def loaded(spark, empty):
    rows = [
        (i - len(USER_MOVIE_PAIRS), user, movie, 3.0)
        for i, (user, movie) in enumerate(USER_MOVIE_PAIRS)
    ]
    return load_export(
        Export(
            create_table_df(spark, RAW_MOVIES, MOVIES),
            create_table_df(spark, RAW_RATINGS, rows),
        ),
        empty.working_store(),
    )


@pytest.fixture
def filled(loaded, store):
    draft = store.draft()
    for name in loaded.names:
        draft.adopt(name, loaded)
    draft.publish()
    return store


def merge_ratings(store, *rows, **options):
    return merge_export(
        Export(None, create_table_df(store.spark, RAW_RATINGS, rows)),
        store,
        RATING_OUTPUTS,
        **options,
    )


def create_feed(spark, table, rows, after=None):
    return ReplayFeed(
        create_table_df(spark, table, rows), table, F.lit(0), deliveries=1, after=after
    )


def count_new_rating_files(store, loaded):
    return len(
        set(store.read("ratings").inputFiles())
        - set(loaded.read("ratings").inputFiles())
    )


def assert_bucketed(store):
    snapshot = store.snapshot()
    file_bucket = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c", 1).cast("int")
    expected_bucket = F.pmod(F.hash(*RATINGS.key), snapshot.buckets_of("ratings").count)
    assert snapshot.read("ratings").filter(file_bucket != expected_bucket).isEmpty()


def test_single_row_merge_rewrites_one_bucket_and_larger_merge_avoids_full_shuffle(
    spark, filled, loaded
):
    assert merge_ratings(filled, (1, 1, 1, 5.0)).changes["ratings"].updated == 1
    assert count_new_rating_files(
        filled, loaded
    ) == 1 and "Exchange" not in get_query_plan(filled.read("ratings"))
    assert_rows_equal(
        filled.read("ratings").groupBy("rating").count(),
        [(3.0, len(USER_MOVIE_PAIRS) - 1), (5.0, 1)],
    )

    with work_done(spark) as metrics:
        merge_ratings(filled, *((user, user, 50, 1.0) for user in range(2, 102)))
    assert (
        metrics["shuffled"] < len(USER_MOVIE_PAIRS) / 2
        and filled.read("ratings").count() == len(USER_MOVIE_PAIRS) + 100
    )
    assert_bucketed(filled)


def test_no_op_jobs_write_no_rating_files(spark, filled, loaded):
    integrity.cascade_delete(filled, create_table_df(spark, DELETE_REQUESTS, []))
    integrity.repair_references(filled)
    maintenance.merge_by_external_id(filled)
    merge_ratings(filled)
    assert count_new_rating_files(filled, loaded) == 0


def test_deleting_a_user_rewrites_only_their_buckets(spark, filled, loaded):
    assert (
        integrity.cascade_delete(
            filled, create_table_df(spark, DELETE_REQUESTS, [(1, None, None, 0)])
        ).count()
        == 2
    )
    assert (
        count_new_rating_files(filled, loaded) == 1
        and filled.read("ratings").count() == len(USER_MOVIE_PAIRS) - 1
    )


def test_rewrites_preserve_source_order_and_bucketing(spark, filled):
    feed = create_feed(spark, RAW_RATINGS, [(9, 1, 1, 5.0)])
    job = loading.load_ratings(feed.stream, create_table_df(spark, RAW_MOVIES, MOVIES))
    replay(job, filled, feed)
    duplicate_imdb_id = F.when(F.col("movie_id").isin(1, 2), "one film")
    filled.replace(
        "movies",
        filled.read("movies")
        .filter("movie_id != 3")
        .withColumn("omdb_imdb_id", duplicate_imdb_id),
    )

    for rewrite in (
        lambda store: merge_ratings(
            store, *((100 + user, user, 4, 2.0) for user in range(100))
        ),
        lambda store: merge_ratings(store, (5, 1, 1, 2.0), only_newer=True),
        lambda store: integrity.cascade_delete(
            store, create_table_df(spark, DELETE_REQUESTS, [(1, 5)])
        ),
        integrity.repair_references,
        maintenance.merge_by_external_id,
        lambda store: merge_ratings(store, (300, 7, 7, 2.0)),
        housekeeping.compact,
    ):
        rewrite(filled)
        assert_bucketed(filled)
    replay(
        job,
        filled,
        create_feed(spark, RAW_RATINGS, [(2, 1, 1, 1.0), (3, 1, 4, 1.0)], after=feed),
    )
    assert_rows_equal(
        filled.read("ratings").filter("user_id = 1 AND movie_id BETWEEN 1 AND 5"),
        [(1, 1, 5.0, None), (1, 4, 2.0, None)],
    )


def test_micro_batch_does_not_count_stored_ratings_or_sort_by_bucket(spark, filled):
    feed = create_feed(
        spark, RAW_RATINGS, [(user, user, 50, 1.0) for user in range(300)]
    )
    with plans_run(spark) as plans:
        replay(
            loading.load_ratings(
                feed.stream, create_table_df(spark, RAW_MOVIES, MOVIES)
            ),
            filled,
            feed,
        )
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "FullOuter" in plan
    ]
    assert write_plans and not any(
        re.search(r"CollectMetrics|pmod\(hash\(.* ASC", plan) for plan in write_plans
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert filled.read("ratings").count() == len(USER_MOVIE_PAIRS) + 300
    assert_bucketed(filled)


def test_new_export_overwrites_ratings_when_source_order_resets(filled):
    merge_ratings(filled, (50, 1, 1, 5.0), (60, 1, 9_999, 5.0))
    merge_ratings(filled, (1, 1, 1, 2.0))
    assert_rows_equal(
        filled.read("ratings").filter("user_id = 1 AND movie_id = 1"),
        [(1, 1, 2.0, None)],
    )
    assert get_max_src_order(filled.snapshot()) == 60


def test_quarantine_replay_loads_resolved_rows_and_is_idempotent(spark, filled):
    rows = [
        (1, 900, 5_000, 1.0, 0),
        (2, 900, 5_001, 2.0, 60),
        (3, 1, 5_002, 1.0),
        (4, 1, 7, 4.5),
        (5, 1, 9_999, 3.0, 7),
        (6, 1, 7),
    ]
    for _ in range(2):
        merge_ratings(filled, *rows)
    movies = [
        (1, 5_000, "New"),
        (2, 5_001, "New"),
        (3, 7, "Film 7"),
        (4, 5_002, "Film 7"),
    ]
    merge_export(Export(create_table_df(spark, RAW_MOVIES, movies)), filled)

    still_quarantined = [
        (5, "held", 1, 9_999, None, None),
        (6, "held", 1, 7, None, None),
    ]
    latest_rating = (900, 5_000, 2.0, "1970-01-01T00:01:00")
    expected = [
        (1, "superseded", *latest_rating),
        (2, "loaded", *latest_rating),
        (3, "superseded", 1, 7, 4.5, None),
        *still_quarantined,
    ]
    assert_rows_equal(replay_quarantine(filled), expected)
    first_snapshot = filled.snapshot()
    assert_rows_equal(
        first_snapshot.read(QUARANTINE.name),
        [(5, 1, 9_999, 3.0, 7, "orphan"), (6, 1, 7, None, None, "missing_value")],
    )
    assert_rows_equal(first_snapshot.read("users").filter("user_id > 200"), [(900,)])
    assert_rows_equal(replay_quarantine(filled), still_quarantined)
    assert_tables_equal(filled.snapshot(), first_snapshot)


def test_merge_does_not_shuffle_previously_quarantined_rows(spark, filled):
    orphans = [(src_order, 1, 9_999, 3.0) for src_order in range(20_000)]
    merge_ratings(filled, *orphans)
    with work_done(spark) as metrics:
        merge_ratings(filled, orphans[-1], (len(orphans), 1, 9_999, 3.0))
    assert metrics["shuffled"] < len(orphans) / 2
    assert filled.read(QUARANTINE.name).count() == len(orphans) + 1


def test_maintain_store_result_is_independent_of_cutoff_dates(spark, awkward):
    actual_df = upkeep.maintain_store(
        spark, awkward.folder, live_from="2024-01-15", daily_from="2024-02-01"
    )
    assert_matches_sql(actual_df, build_sql_definition("maintain_store"), awkward)


def count_incremental_rows_read(store, table, make_job, initial_rows, new_row):
    feed = create_feed(store.spark, table, initial_rows)
    job = make_job(feed.stream)
    replay(job, store, feed)
    incremental_feed = create_feed(store.spark, table, [new_row], after=feed)
    with work_done(store.spark) as metrics:
        replay(job, store, incremental_feed)
    return metrics["read"]


def test_new_rating_avoids_full_scan_of_counts(store):
    initial_rows = [(movie, 1, movie, 3.0) for movie in range(4_000)]
    rows_read = count_incremental_rows_read(
        store,
        RAW_RATINGS,
        lambda df: averages.movie_averages(df, 4_000),
        initial_rows,
        (-1, 2, 1, 4.0),
    )
    assert rows_read < len(initial_rows) / 2


def test_new_response_avoids_full_scan_of_movies(filled):
    first, second = (
        (i, f"Film {i}", None, 200, '{"Response":"True","Plot":"P"}', START_TIME)
        for i in (1, 2)
    )
    assert (
        count_incremental_rows_read(
            filled, RESPONSES, lookups.metadata_updates, [first], second
        )
        < len(MOVIES) / 2
    )
    assert_rows_equal(
        filled.read("movies").filter("omdb_plot = 'P'").select("movie_id"), [(1,), (2,)]
    )


def test_new_early_rating_avoids_full_scan_of_pending_ratings_and_movie_arrivals(
    spark, store
):
    movie_feed = create_feed(spark, RAW_MOVIES, MOVIES)
    movie_feed.deliver(0)
    early_ratings = [(i, 1, 9_000 + i, 3.0, 0, START_TIME) for i in range(2_001)]
    rows_read = count_incremental_rows_read(
        store,
        RAW_RATINGS,
        lambda df: loading.hold_early_ratings(df, movie_feed.stream),
        early_ratings[1:],
        early_ratings[0],
    )
    assert rows_read < len(MOVIES) / 2 and store.read("waiting_ratings").count() == len(
        early_ratings
    )
