"""Event-time streaming aggregations: daily genre counts, trending movies and rating sessions.

These jobs aggregate only on-time rows and expect batches in `received_at` order. Whether a row is on time depends only
on the row itself, so results are independent of batch boundaries. It also means that no on-time row can fall behind
the watermark, which therefore only evicts state. If a file does arrive out of order, its on-time rows that can no
longer be fully counted are saved to the `overtaken_ratings` table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.analytics.totals import genre_totals, roll_up
from reelhouse.functions.numbers import mean
from reelhouse.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_day,
    epoch_micros,
)
from reelhouse.operators.keyed import union_all
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.ratings import has_ids, is_complete
from reelhouse.session import run_concurrently
from reelhouse.sources.store import Transaction, Snapshot, Store
from reelhouse.streaming.job import StreamJob, checkpoint_path
from reelhouse.workspace import materialize

ALLOWED_DELAY_DAYS = 7
SESSION_GAP_SECONDS = 1800

# Spark's watermark starts at 1970 and would drop anything older, so event time is shifted forward by this offset.
_EVENT_TIME_OFFSET_SECONDS = 10**11

# The extra second keeps rows that are exactly at the allowed delay.
_WATERMARK_SECONDS = ALLOWED_DELAY_DAYS * SECONDS_PER_DAY + 1
# Make Spark drop late rows by the watermark of all earlier batches instead of the previous watermark, so that the job
# can identify the dropped rows.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

LATE_RATINGS_TABLE = "overtaken_ratings"

_RATING_KEY = ["user_id", "movie_id"]
_SESSIONS_JOB = "rating_sessions"


def is_on_time() -> Column:
    """Check whether a rating was received between zero and seven days after its event time. Never null."""
    delay = F.try_subtract(
        epoch_micros("received_at"),
        F.try_multiply("epoch_seconds", F.lit(MICROS_PER_SECOND)),
    )
    return F.coalesce(
        delay.between(0, ALLOWED_DELAY_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND),
        F.lit(False),
    )


def _with_event_time(raw_ratings: DataFrame) -> DataFrame:
    """Filter to on-time rows and add a watermarked `event_time` column."""
    event_time = F.timestamp_seconds(
        F.try_add("epoch_seconds", F.lit(_EVENT_TIME_OFFSET_SECONDS))
    )
    on_time_df = raw_ratings.filter(is_on_time()).withColumn("event_time", event_time)
    return on_time_df.withWatermark("event_time", f"{_WATERMARK_SECONDS} seconds")


def _save_late_rows(
    on_time_df: DataFrame, txn: Transaction, job_name: str, gap_seconds: int = 0
) -> None:
    """Save the rows that Spark drops as behind the watermark. A row expires `gap_seconds` after its event time."""
    max_event_time = F.lit(txn.manifest.marks.get(job_name)).cast("bigint")
    txn.append(
        LATE_RATINGS_TABLE,
        on_time_df.filter(
            F.col("epoch_seconds") <= max_event_time - _WATERMARK_SECONDS - gap_seconds
        ),
    )
    txn.manifest.raise_mark(job_name, on_time_df.agg(F.max("epoch_seconds")).first()[0])


def _deduplicate_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Deduplicate on-time ratings, emitting each in the first batch that contains it.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. It emits the row in every batch that contains it, so the row is kept only when its minimum and maximum
    batch times are equal.
    """
    return (
        _with_event_time(raw_ratings.filter(is_complete()))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_RATING_KEY, "rating", "event_time")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .filter("is_first")
        .withColumn(
            "rated_on",
            F.date_from_unix_date(
                epoch_day(F.unix_seconds("event_time") - _EVENT_TIME_OFFSET_SECONDS)
            ),
        )
        .select("movie_id", "rating", "rated_on")
    )


def genre_daily(
    raw_ratings: DataFrame, catalogue: Callable[..., Sequence[DataFrame]]
) -> StreamJob:
    """Maintain the rating count and mean per genre and UTC day in `genre_daily`.

    Redelivered rows are deduplicated. Rows that are not on time go to `late_ratings` unchanged. `catalogue` returns
    stored tables by name. It is called for every batch, so movies loaded while the job runs count in later batches.
    """
    key_cols = ["genre", "rated_on"]

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        movie_genres_df, genres_df = catalogue("movie_genres", "genres")
        delta_df = genre_totals(
            batch_df.filter("rated_on IS NOT NULL"),
            movie_genres_df,
            genres_df,
            "rated_on",
        )
        delta_df = materialize(delta_df, "added-totals")
        existing_df = (
            txn.read_near("genre_daily", delta_df)
            if "genre_daily" in txn
            else delta_df.limit(0)
        )
        totals_df = roll_up(
            union_all(
                [
                    delta_df,
                    existing_df.join(delta_df.select(*key_cols), key_cols, "semi"),
                ]
            ),
            *key_cols,
        )
        raw_df = batch_df.filter("rated_on IS NULL").select(*raw_ratings.columns)
        run_concurrently(
            txn.spark,
            [
                lambda: txn.upsert(
                    "genre_daily", totals_df.withColumn("avg_rating", mean()), key_cols
                ),
                lambda: txn.append("late_ratings", raw_df.filter(~is_on_time())),
                lambda: _save_late_rows(
                    raw_df.filter(is_complete() & is_on_time()), txn, "genre_daily"
                ),
            ],
        )

    raw_and_deduped_df = union_all([raw_ratings, _deduplicate_ratings(raw_ratings)])
    return StreamJob(
        "genre_daily",
        raw_and_deduped_df,
        process_batch,
        state_mode="update",
        settings=_SINGLE_WATERMARK_SETTINGS,
    )


def trending_movies(raw_ratings: DataFrame, days: int = 7, k: int = 10) -> StreamJob:
    """Maintain the top `k` movies by distinct users per sliding window of `days` UTC days in `trending_movies`.

    Only the windows that a batch can still change, those starting on or after `first_open_day`, are reranked.
    `recent_raters` holds the user, movie and day rows for those windows. Every batch evicts older days, so batch cost
    does not grow with history. Like a watermark, `first_open_day` never decreases, so an out-of-order batch cannot
    reopen a window.
    """
    received_day = F.unix_date(F.col("received_at").cast("date"))
    rated_day = epoch_day(F.col("epoch_seconds"))

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        cutoff_day = batch_df.agg(
            F.min(received_day) - ALLOWED_DELAY_DAYS - (days - 1)
        ).first()[0]
        first_open_day = F.lit(
            txn.manifest.raise_mark("trending_movies", cutoff_day)
        ).cast("int")
        events_df = batch_df.select(*_RATING_KEY, rated_day.alias("day"))

        def rank_open_windows() -> None:
            recent_df = union_all(
                [events_df, txn.read_or_empty("recent_raters", events_df)]
            )
            recent_df = txn.replace(
                "recent_raters",
                recent_df.filter(F.col("day") >= first_open_day).distinct(),
            )
            user_counts_df = _count_users_per_window(
                recent_df.withColumn("first_open", first_open_day), days
            )
            ranked_df = top_k_per_group(
                user_counts_df, ["window_start"], [F.desc("user_count"), "movie_id"], k
            )
            ranked_df = materialize(
                ranked_df.select("window_start", "place", "movie_id", "user_count"),
                "rankings",
            )
            txn.upsert("trending_movies", ranked_df, ["window_start"])

        late_df = batch_df.filter(rated_day - (days - 1) < first_open_day)
        run_concurrently(
            txn.spark,
            [rank_open_windows, lambda: txn.append(LATE_RATINGS_TABLE, late_df)],
        )

    on_time_df = raw_ratings.filter(has_ids() & is_on_time())
    return StreamJob(
        "trending_movies", on_time_df, process_batch, parameters={"days": days, "k": k}
    )


def _count_users_per_window(events_df: DataFrame, days: int) -> DataFrame:
    """Count distinct users per movie and open window. `events_df` must be unique by user, movie and `day`.

    An event counts toward the windows that contain it, except those that also contain the previous event for the same
    user and movie. A plain count can then replace a distinct count, and the exploded rows are partially aggregated
    before the shuffle.
    """
    previous_event_day = F.lag("day").over(
        Window.partitionBy(*_RATING_KEY).orderBy("day")
    )
    return (
        events_df.withColumn(
            "first_start",
            F.greatest(F.col("day") - (days - 1), previous_event_day + 1, "first_open"),
        )
        .select("movie_id", F.explode(F.sequence("first_start", "day")).alias("start"))
        .groupBy(F.date_from_unix_date("start").alias("window_start"), "movie_id")
        .agg(F.count("*").alias("user_count"))
    )


def rating_sessions(raw_ratings: DataFrame) -> StreamJob:
    """Sessionize each user's on-time rows with a 30-minute inactivity gap.

    A session is appended to `closed_sessions` once no on-time row can extend it. The rest are published as
    `open_sessions` when the job has caught up. A long-running job publishes them one batch behind, because Spark can
    only read the state of a completed batch.
    """
    on_time_df = raw_ratings.filter(F.isnotnull("user_id") & is_on_time())
    session_window = F.session_window("event_time", f"{SESSION_GAP_SECONDS} seconds")
    sessions_df = _windows_to_sessions(
        _with_event_time(on_time_df).groupBy("user_id", session_window).count()
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            "closed_sessions",
            batch_df.filter("row_count IS NOT NULL").select(*sessions_df.columns),
        )
        raw_df = batch_df.filter("row_count IS NULL").select(*on_time_df.columns)
        _save_late_rows(raw_df, txn, _SESSIONS_JOB, SESSION_GAP_SECONDS)
        # Drop the stale open sessions table so that no session appears as both open and closed.
        txn.leave_out("open_sessions")

    def process_batch_with_open_sessions(batch_df: DataFrame, txn: Transaction) -> None:
        process_batch(batch_df, txn)
        if _SESSIONS_JOB in txn.manifest.stream_batches:
            # A user's sessions close in chronological order.
            closed_df = (
                batch_df.filter("row_count IS NOT NULL")
                .groupBy("user_id")
                .agg(F.max("last_second").alias("until"))
            )
            previous_open_df = _read_open_sessions(txn).join(
                closed_df, "user_id", "left"
            )
            txn.replace(
                "open_sessions",
                previous_open_df.filter("until IS NULL OR first_second > until").drop(
                    "until"
                ),
            )

    return StreamJob(
        _SESSIONS_JOB,
        union_all([on_time_df, sessions_df]),
        process_batch,
        state_mode="append",
        # Also merge sessions before the shuffle to limit skew from very active users.
        settings={
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            **_SINGLE_WATERMARK_SETTINGS,
        },
        report_state=publish_open_sessions,
        apply_while_running=process_batch_with_open_sessions,
    )


def get_all_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the union of closed and open sessions. Call this after the job has caught up."""
    return snapshot.read("closed_sessions").unionByName(snapshot.read("open_sessions"))


def publish_open_sessions(store: Store) -> None:
    """Overwrite `open_sessions` with the sessions in the state store as of the last committed batch."""
    txn = store.draft()
    txn.replace("open_sessions", _read_open_sessions(txn))
    txn.publish()


def _read_open_sessions(snapshot: Snapshot) -> DataFrame:
    store = snapshot.store
    if re.search(r"[\s%?#\[\]]", store.root):
        raise ValueError(
            f"Spark cannot read the state of a stream from a path that needs escaping: {store.root}"
        )
    reader = store.spark.read.format("statestore").option(
        "batchId", snapshot.manifest.stream_batches[_SESSIONS_JOB]
    )
    return _windows_to_sessions(
        reader.load(checkpoint_path(store, _SESSIONS_JOB)).select("value.*")
    )


def _windows_to_sessions(windows_df: DataFrame) -> DataFrame:
    return windows_df.select(
        "user_id",
        (F.unix_seconds("session_window.start") - _EVENT_TIME_OFFSET_SECONDS).alias(
            "first_second"
        ),
        (
            F.unix_seconds("session_window.end")
            - _EVENT_TIME_OFFSET_SECONDS
            - SESSION_GAP_SECONDS
        ).alias("last_second"),
        F.col("count").alias("row_count"),
    )
