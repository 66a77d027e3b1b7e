"""Streaming jobs that each replay a whole table in batches, stopping and restarting after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.times import epoch_micros
from reelhouse.sources.dataset import DATASET_TABLES, Dataset
from reelhouse.streaming import activity, averages, loading, lookups
from reelhouse.streaming.replay import ReplayFeed, replay


def _feed_ordered_by(
    dataset: Dataset, table_name: str, order_column: str
) -> ReplayFeed:
    return ReplayFeed(
        dataset.read(table_name), DATASET_TABLES[table_name], F.col(order_column)
    )


def _feed_by_arrival_time(dataset: Dataset, table_name: str) -> ReplayFeed:
    return ReplayFeed(
        dataset.read(table_name),
        DATASET_TABLES[table_name],
        epoch_micros("received_at"),
    )


def stream_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ratings and users tables as rating files arrive; return the ratings table.

    The result matches a full load regardless of file arrival order.
    """
    dataset = Dataset(spark, data_dir)
    feed = _feed_ordered_by(dataset, "raw_ratings", "src_order")
    job = loading.load_ratings(feed.stream, dataset.read("raw_movies"))
    return replay(job, dataset.working_store(), feed).read("ratings")


def stream_dedup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming movie row as new or as a duplicate of an earlier row."""
    dataset = Dataset(spark, data_dir)
    feed = _feed_ordered_by(dataset, "raw_movies", "src_order")
    return replay(
        loading.dedup_movies(feed.stream), dataset.working_store(), feed
    ).read("movie_decisions")


def stream_early_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer early ratings until their movie arrives or they expire after thirty days; return their outcomes.

    Without buffering, a rating that arrives before its movie would be dropped as an orphan.
    """
    dataset = Dataset(spark, data_dir)
    rating_feed = _feed_by_arrival_time(dataset, "raw_ratings")
    movie_feed = _feed_by_arrival_time(dataset, "raw_movies")
    job = loading.hold_early_ratings(rating_feed.stream, movie_feed.stream)
    return loading.get_early_rating_outcomes(
        replay(job, dataset.working_store(), rating_feed, movie_feed)
    )


def stream_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's running rating count and mean as users add and update ratings."""
    dataset = Dataset(spark, data_dir)
    feed = _feed_ordered_by(dataset, "raw_ratings", "src_order")
    job = averages.movie_averages(
        feed.stream, expected_ratings=dataset.read("raw_ratings").count()
    )
    return replay(job, dataset.working_store(), feed).read("movie_averages")


def stream_genre_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and day, excluding redelivered duplicates and late rows.

    A rating is included if it arrives within seven days of its event time.
    """
    dataset = Dataset(spark, data_dir)
    feed = _feed_by_arrival_time(dataset, "raw_ratings")
    job = activity.genre_daily(feed.stream, dataset.stored)
    return (
        replay(job, dataset.working_store(), feed)
        .read("genre_daily")
        .drop("rating_sum")
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies rated by the most users in each seven-day window, sliding by one day.

    A user counts once per movie and window, and only if their rating arrives within seven days.
    """
    dataset = Dataset(spark, data_dir)
    feed = _feed_by_arrival_time(dataset, "raw_ratings")
    return replay(
        activity.trending_movies(feed.stream), dataset.working_store(), feed
    ).read("trending_movies")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings with a thirty-minute inactivity gap.

    A rating that arrives up to seven days late can still extend a session or merge two. Open sessions are included.
    """
    dataset = Dataset(spark, data_dir)
    feed = _feed_by_arrival_time(dataset, "raw_ratings")
    return activity.get_all_sessions(
        replay(activity.rating_sessions(feed.stream), dataset.working_store(), feed)
    )


def stream_metadata_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stored movie from its latest successful lookup in the response stream; return the metadata.

    Lookups are ordered by request time, so a response that was logged late cannot overwrite a newer one.
    """
    dataset = Dataset(spark, data_dir)
    feed = _feed_ordered_by(dataset, "responses", "reply_id")
    tables = replay(
        lookups.metadata_updates(feed.stream), dataset.working_store("movies"), feed
    )
    return lookups.get_metadata_with_sources(tables)


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata service's daily counts of hits, misses, HTTP errors and exceptions.

    A miss is a valid response, so only HTTP errors and exceptions count toward `failure_share`.
    """
    dataset = Dataset(spark, data_dir)
    feed = _feed_ordered_by(dataset, "responses", "reply_id")
    return replay(
        lookups.lookup_health(feed.stream), dataset.working_store(), feed
    ).read("lookup_health")
