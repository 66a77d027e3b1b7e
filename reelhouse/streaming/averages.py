"""Incrementally maintain each movie's rating count and mean as users add and update ratings.

The latest rating per user and movie is held in Spark's state store, so a batch never rescans the rating history. An
updated rating is emitted as two user count deltas: -1 for the old value and +1 for the new one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelhouse.analytics.totals import roll_up
from reelhouse.functions.numbers import mean
from reelhouse.operators.ratings import is_complete
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Transaction
from reelhouse.streaming.job import StreamJob
from reelhouse.workspace import materialize

# Ratings are hashed into shared state entries. This avoids skew from popular movies or very active users, and
# Python is called once per entry instead of once per rating.
RATINGS_PER_STATE_ENTRY = 2_000
MIN_STATE_ENTRIES = 32

_RATING_DTYPE = np.dtype(
    [("user_id", "<i8"), ("movie_id", "<i8"), ("src_order", "<i8"), ("rating", "<f8")]
)
_RATING_COUNT_KEY = ["movie_id", "rating"]


def movie_averages(raw_ratings: DataFrame, expected_ratings: int) -> StreamJob:
    """Maintain `movie_averages` from the latest rating per user and movie by `src_order`, regardless of batch order.

    `expected_ratings` estimates the total number of ratings over the stream's lifetime. It sizes the state, so it must
    not change between restarts, but it does not affect results.
    """
    num_entries = max(
        math.ceil(expected_ratings / RATINGS_PER_STATE_ENTRY), MIN_STATE_ENTRIES
    )
    ratings_df = raw_ratings.where(is_complete()).select(*_RATING_DTYPE.names)
    changes_df = (
        ratings_df.mapInArrow(_deduplicate_batches, ratings_df.schema)
        .withColumn("entry", F.pmod(F.xxhash64("user_id", "movie_id"), num_entries))
        .groupBy("entry")
        .applyInPandasWithState(
            _update_rating_state,
            outputStructType="movie_id array<bigint>, rating array<double>, users array<bigint>",
            stateStructType="opinions binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(F.inline(F.arrays_zip(*_RATING_COUNT_KEY, "users")))
    )
    return StreamJob(
        "movie_averages",
        changes_df,
        _apply_changes,
        state_mode="append",
        parameters={"state_entries": num_entries},
        # Limit the Arrow batch size, since each row may carry an entire state entry.
        settings={"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"},
    )


def _get_latest_indices(ratings: np.ndarray) -> np.ndarray:
    """Return the index of the latest rating for each user and movie."""
    sorted_indices = np.lexsort(
        (ratings["src_order"], ratings["movie_id"], ratings["user_id"])
    )
    sorted_keys = ratings[["user_id", "movie_id"]][sorted_indices]
    return np.delete(
        sorted_indices, np.flatnonzero(sorted_keys[:-1] == sorted_keys[1:])
    )


def _to_rating_array(batch: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
    return np.rec.fromarrays(
        [batch[name].to_numpy() for name in _RATING_DTYPE.names], _RATING_DTYPE
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop superseded ratings from each Arrow batch before the shuffle, to avoid skew from hot (user, movie) keys."""
    for batch in batches:
        yield batch.take(_get_latest_indices(_to_rating_array(batch)))


def _update_rating_state(
    entry: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new rows into one state entry and yield one row of arrays: the ratings retracted (-1) and added (+1)."""
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", _RATING_DTYPE
    )
    for pdf in arrivals:
        candidates = np.concatenate([current, _to_rating_array(pdf)])
        current = candidates[_get_latest_indices(candidates)]
    state.update((current.tobytes(),))

    retracted = previous[~np.isin(previous["src_order"], current["src_order"])]
    added = current[~np.isin(current["src_order"], previous["src_order"])]
    changed = np.concatenate([retracted, added])
    count_deltas = np.repeat([-1, 1], [len(retracted), len(added)])
    yield pd.DataFrame(
        {
            "movie_id": [changed["movie_id"]],
            "rating": [changed["rating"]],
            "users": [count_deltas],
        }
    )


def _apply_changes(changes: DataFrame, draft: Transaction) -> None:
    """Apply deltas to `rating_counts` (users per movie and rating) and upsert the affected movies' averages.

    Counts are stored because, unlike floating-point sums, they can be retracted exactly.
    """

    def merge_counts(existing_df: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
        counts_df = (
            existing_df.unionByName(changes)
            .groupBy(*_RATING_COUNT_KEY)
            .agg(F.sum("users").alias("users"))
        )
        return bucket_spec.arrange(counts_df.where("users > 0"))

    draft.rewrite("rating_counts", ["movie_id"], changes, merge_counts)
    totals_df = (
        draft.read_near("rating_counts", changes)
        .join(changes.select("movie_id").distinct(), "movie_id", "semi")
        .selectExpr("movie_id", "users * rating AS rating_sum", "users AS rating_count")
    )
    averages_df = roll_up(totals_df, "movie_id").select(
        "movie_id", "rating_count", mean().alias("avg_rating")
    )
    draft.upsert("movie_averages", materialize(averages_df, "averages"), ["movie_id"])
