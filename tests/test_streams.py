"""Test that streaming results are independent of batch size, restarts and, where documented, batch order."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelhouse.functions.times import epoch_micros
from reelhouse.queries.definitions import build_sql_definition
from reelhouse.schemas import GENRES, MOVIE_GENRES, RAW_MOVIES, RAW_RATINGS, RESPONSES
from reelhouse.session import with_settings
from reelhouse.sources.dataset import DATASET_TABLES
from reelhouse.sources.store import Transaction
from reelhouse.streaming import activity, averages, loading, lookups
from reelhouse.streaming.job import read_stream
from reelhouse.streaming.replay import ReplayFeed, replay
from tests.datasets import START_TIME, START_EPOCH_SECONDS
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_table_df,
    fail_first_task_attempts,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def create_out_of_order_feed(dataset, table_name):
    df = dataset.read(table_name)
    return ReplayFeed(
        df, DATASET_TABLES[table_name], F.hash(df.columns[0]), deliveries=4
    )


def create_arrival_order_feed(df, table=RAW_RATINGS, deliveries=7):
    return ReplayFeed(df, table, epoch_micros("received_at"), deliveries)


def test_load_ratings_handles_out_of_order_batches(awkward, store):
    feed = create_out_of_order_feed(awkward, "raw_ratings")
    snapshot = replay(
        loading.load_ratings(feed.stream, awkward.read("raw_movies")), store, feed
    )
    assert snapshot.manifest.stream_batches == {"load_ratings": 3}
    assert_matches_sql(
        snapshot.read("ratings"), build_sql_definition("load_ratings"), awkward
    )
    assert_matches_sql(
        snapshot.read("users"), build_sql_definition("load_users"), awkward
    )
    assert_matches_sql(
        snapshot.read("rejects"),
        build_sql_definition("reject_log") + " WHERE source = 'ratings'",
        awkward,
    )


def test_movie_averages_handle_out_of_order_batches_and_task_retries(awkward, store):
    feed = create_out_of_order_feed(awkward, "raw_ratings")
    snapshot = replay(
        averages.movie_averages(fail_first_task_attempts(feed.stream), 50_000),
        store,
        feed,
    )
    assert_matches_sql(
        snapshot.read("movie_averages"),
        build_sql_definition("stream_movie_averages"),
        awkward,
    )


def test_corrected_extreme_rating_does_not_affect_average(spark, store):
    rows = [(1, 1, 9, 0.1), (2, 2, 9, 1e300), (3, 2, 9, float("inf")), (4, 2, 9, 0.3)]
    feed = ReplayFeed(
        create_table_df(spark, RAW_RATINGS, rows),
        RAW_RATINGS,
        F.col("src_order"),
        deliveries=4,
    )
    assert_rows_equal(
        replay(averages.movie_averages(feed.stream, 4), store, feed).read(
            "movie_averages"
        ),
        [(9, 2, 0.2)],
    )


def test_metadata_updates_handle_out_of_order_batches(awkward):
    feed = create_out_of_order_feed(awkward, "responses")
    snapshot = replay(
        lookups.metadata_updates(feed.stream), awkward.working_store("movies"), feed
    )
    assert_matches_sql(
        lookups.get_metadata_with_sources(snapshot),
        build_sql_definition("stream_metadata_updates"),
        awkward,
    )


def test_genre_daily_in_small_batches_records_all_late_rows(awkward, store):
    feed = create_arrival_order_feed(awkward.read("raw_ratings"))
    snapshot = replay(activity.genre_daily(feed.stream, awkward.stored), store, feed)
    assert_matches_sql(
        snapshot.read("genre_daily").drop("rating_sum"),
        build_sql_definition("stream_genre_daily"),
        awkward,
    )
    late_ratings_sql = f"SELECT src_order FROM raw_ratings ANTI JOIN ({build_sql_definition('timely_ratings')}) USING (src_order)"
    assert_matches_sql(
        snapshot.read("late_ratings").select("src_order"), late_ratings_sql, awkward
    )


def test_trending_movies_in_small_batches_evicts_expired_days(awkward, store):
    feed = create_arrival_order_feed(awkward.read("raw_ratings"))
    snapshot = replay(activity.trending_movies(feed.stream), store, feed)
    assert_matches_sql(
        snapshot.read("trending_movies"),
        build_sql_definition("stream_trending_movies"),
        awkward,
    )
    assert snapshot.read("recent_raters").select("day").distinct().count() <= 20


@pytest.mark.parametrize("name", ["trending_movies", "genre_daily", "rating_sessions"])
def test_late_batch_is_recorded_without_changing_finalized_aggregates(
    spark, empty, name
):
    def create_rating_row(src_order, day):
        return (
            src_order,
            src_order,
            5,
            4.0,
            START_EPOCH_SECONDS + day * 86_400,
            START_TIME + timedelta(days=day),
        )

    def read_genre_tables(*table_names):
        return create_table_df(spark, MOVIE_GENRES, [(5, 1)]), create_table_df(
            spark, GENRES, [(1, "Drama")]
        )

    rows = [
        create_rating_row(1, day=0),
        create_rating_row(2, day=60),
        create_rating_row(3, day=1),
        create_rating_row(4, day=60),
    ]
    feed = ReplayFeed(
        create_table_df(spark, RAW_RATINGS, rows),
        RAW_RATINGS,
        F.col("src_order"),
        deliveries=4,
    )
    job = getattr(activity, name)(
        feed.stream, *([read_genre_tables] if name == "genre_daily" else [])
    )
    snapshot = replay(job, empty.working_store(), feed)
    assert_rows_equal(snapshot.read(activity.LATE_RATINGS_TABLE), [rows[2]])
    count_exprs = {
        "trending_movies": "sum(user_count) DIV 7",
        "genre_daily": "sum(rating_count)",
        "rating_sessions": "sum(row_count)",
    }
    assert_rows_equal(
        (
            snapshot.read(name)
            if name in snapshot
            else activity.get_all_sessions(snapshot)
        ).selectExpr(count_exprs[name]),
        [(3,)],
    )


def test_sessions_in_small_batches_close_as_time_advances(awkward):
    feed = create_arrival_order_feed(awkward.read("raw_ratings"))
    store = awkward.working_store()
    snapshot = replay(activity.rating_sessions(feed.stream), store, feed)
    assert not snapshot.read("closed_sessions").isEmpty()
    assert_matches_sql(
        activity.get_all_sessions(snapshot),
        build_sql_definition("stream_rating_sessions"),
        awkward,
    )


def test_running_job_publishes_open_sessions(awkward):
    feed = create_arrival_order_feed(awkward.read("raw_ratings"), deliveries=1)
    store = awkward.working_store()
    feed.deliver(0)
    query = activity.rating_sessions(feed.stream).start(store, every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        activity.get_all_sessions(store.snapshot()),
        build_sql_definition("stream_rating_sessions"),
        awkward,
    )


def test_pre_epoch_row_at_lateness_threshold_merges_sessions(spark, empty):
    def create_rating_row(src_order, epoch_seconds, delay):
        return (
            src_order,
            1,
            1,
            4.0,
            epoch_seconds,
            datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds) + delay,
        )

    rows = [
        create_rating_row(1, -3600, timedelta()),
        create_rating_row(2, 0, timedelta()),
        create_rating_row(3, -1800, timedelta(days=7)),
    ]
    feed = create_arrival_order_feed(
        create_table_df(spark, RAW_RATINGS, rows), deliveries=3
    )
    store = empty.working_store()
    snapshot = replay(activity.rating_sessions(feed.stream), store, feed)
    assert_rows_equal(activity.get_all_sessions(snapshot), [(1, -3600, 0, 3)])


def test_publish_open_sessions_rejects_path_containing_space(store):
    with pytest.raises(ValueError, match="needs escaping"):
        activity.publish_open_sessions(store)


@pytest.mark.parametrize("ahead", ["ratings", "movies"])
def test_early_rating_outcomes_are_independent_of_stream_order(awkward, store, ahead):
    ratings_feed = create_arrival_order_feed(
        awkward.read("raw_ratings"), RAW_RATINGS, 2
    )
    movies_feed = create_arrival_order_feed(awkward.read("raw_movies"), RAW_MOVIES, 2)
    job = loading.hold_early_ratings(ratings_feed.stream, movies_feed.stream)
    for feed in (
        (ratings_feed, movies_feed)
        if ahead == "ratings"
        else (movies_feed, ratings_feed)
    ):
        snapshot = replay(job, store, feed)
    assert_matches_sql(
        loading.get_early_rating_outcomes(snapshot),
        build_sql_definition("stream_early_ratings"),
        awkward,
    )


def test_early_rating_is_buffered_for_exactly_thirty_days(spark, store):
    movie_delays = {
        1: timedelta(days=30),
        2: timedelta(days=30, microseconds=1),
        3: timedelta(),
    }
    movie_rows = [
        (movie_id, movie_id, "T", None, START_TIME + delay)
        for movie_id, delay in movie_delays.items()
    ]
    movies_feed = create_arrival_order_feed(
        create_table_df(spark, RAW_MOVIES, movie_rows), RAW_MOVIES, deliveries=1
    )
    rating_rows = [
        (movie_id, 7, movie_id, 4.0, START_EPOCH_SECONDS, START_TIME)
        for movie_id in movie_delays
    ] + [(4, 7, 4, 4.0, 0, START_TIME + movie_delays[1])]
    ratings_feed = create_arrival_order_feed(
        create_table_df(spark, RAW_RATINGS, rating_rows), deliveries=1
    )
    snapshot = replay(
        loading.hold_early_ratings(ratings_feed.stream, movies_feed.stream),
        store,
        ratings_feed,
        movies_feed,
    )
    assert_rows_equal(
        snapshot.read("released_ratings").select("movie_id", "wait_seconds"),
        [(1, 30 * 86_400)],
    )
    assert_rows_equal(snapshot.read("orphan_ratings").select("movie_id"), [(2,)])
    assert_rows_equal(snapshot.read("waiting_ratings").select("movie_id"), [(4,)])


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_output_is_exactly_once_when_every_batch_crashes(
    awkward, store, monkeypatch, published
):
    def simulate_crash(txn, original_publish=Transaction.publish):
        if published:
            original_publish(txn)
        raise InterruptedError

    feed = create_arrival_order_feed(awkward.read("raw_ratings"), deliveries=3)
    job = activity.genre_daily(feed.stream, awkward.stored)
    for batch_index in range(feed.deliveries):
        feed.deliver(batch_index)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Transaction, "publish", simulate_crash)
            job.catch_up(store)
        job.catch_up(store)
    assert_matches_sql(
        store.read("genre_daily").drop("rating_sum"),
        build_sql_definition("stream_genre_daily"),
        awkward,
    )


def test_job_processes_new_files_and_catches_up_after_stop(awkward, store):
    feed = ReplayFeed(awkward.read("raw_movies"), RAW_MOVIES, F.col("src_order"))
    job = loading.dedup_movies(feed.stream)
    query = job.start(store, every="0 seconds")
    try:
        for batch_index in (0, 1):
            feed.deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    feed.deliver(2)
    job.catch_up(store)
    assert_matches_sql(
        store.read("movie_decisions"),
        build_sql_definition("stream_dedup_movies"),
        awkward,
    )
    assert_matches_sql(
        store.read("rejects"),
        build_sql_definition("reject_log") + " WHERE reason = 'invalid_movie'",
        awkward,
    )


def test_processes_files_with_old_modification_times(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = lookups.lookup_health(read_stream(spark, input_dir, RESPONSES))
    for name, age_days in (("fresh", 0), ("stale", 400)):
        create_table_df(
            spark, RESPONSES, [(age_days, "T", None, 500, None, START_TIME)]
        ).write.parquet(str(input_dir / name))
        mtime = time.time() - age_days * 86_400
        for file in (input_dir / name).iterdir():
            os.utime(file, (mtime, mtime))
        job.catch_up(store)
    assert_rows_equal(store.read("lookup_health").select("calls"), [(2,)])


def test_rejects_restart_with_changed_parameters_or_missing_checkpoint(empty, store):
    feed = create_arrival_order_feed(empty.read("raw_ratings"), deliveries=1)
    job = activity.trending_movies(feed.stream, days=7)
    replay(job, store, feed)
    with pytest.raises(ValueError, match="was started with"):
        activity.trending_movies(feed.stream, days=3).catch_up(store)

    txn = store.draft()
    txn.manifest.stream_batches["renamed"] = 5
    txn.publish()
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        replace(job, name="renamed").catch_up(store)
