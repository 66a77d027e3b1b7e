"""Data quality checks for anomalies in an export that pass load validation but are worth reviewing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import redact_credentials
from reelhouse.functions.times import MAX_EPOCH_SECONDS, MICROS_PER_SECOND, epoch_micros
from reelhouse.operators import enrichment, movies
from reelhouse.operators.keyed import union_all
from reelhouse.operators.ratings import (
    ACCEPTED,
    RATING_COLUMNS,
    is_complete,
    is_on_scale,
    classify_ratings,
)
from reelhouse.schemas import METADATA_COLUMNS
from reelhouse.workspace import materialize

OFF_SCALE = "off_scale"


def suspicious_ratings(raw_ratings: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Flag accepted ratings with an off-scale value or an implausible timestamp, returning one row per `finding`."""
    rated_seconds = F.col("epoch_seconds")
    received_seconds = F.floor(epoch_micros("received_at") / MICROS_PER_SECOND)
    value_finding = F.when(~is_on_scale(), OFF_SCALE)
    time_finding = (
        F.when(rated_seconds <= 0, "time_not_after_1970")
        .when(
            (rated_seconds > MAX_EPOCH_SECONDS)
            & (rated_seconds / 1000 <= received_seconds),
            "time_in_milliseconds",
        )
        .when(rated_seconds > received_seconds, "time_after_delivery")
    )
    finding = F.explode(F.array(value_finding, time_finding)).alias("finding")
    flagged = raw_ratings.filter(
        is_complete() & F.coalesce(value_finding, time_finding).isNotNull()
    )
    classified = classify_ratings(
        materialize(flagged, "flagged"),
        movies.rating_routes(movies.classify_movies(raw_movies)),
    )
    return (
        classified.filter(F.col("verdict") == ACCEPTED)
        .select(*RATING_COLUMNS, finding)
        .dropna(subset="finding")
    )


def rating_drift(raw_ratings: DataFrame, stored_ratings: DataFrame) -> DataFrame:
    """Compare the rating distributions of an export and the store. Off-scale values share one bucket.

    `drift` sums to the population stability index (PSI). By convention, 0.1 indicates a moderate shift and 0.25 a
    major one, such as a source changing its rating scale. The PSI uses additive smoothing (0.5 added to each count),
    so a value present on only one side makes a large but finite contribution.
    """
    combined = union_all(
        [
            raw_ratings.filter(is_complete()).select(
                "rating", F.lit(1).alias("in_export")
            ),
            stored_ratings.select("rating", F.lit(1).alias("in_store")),
        ]
    )
    counts = combined.groupBy(
        F.when(is_on_scale(), F.col("rating")).alias("rating")
    ).agg(
        F.count("in_export").alias("export_rows"),
        F.count("in_store").alias("stored_rows"),
    )
    counts = materialize(counts, "rating-values")

    def compute_share(source: str, smoothing: float = 0.0) -> Column:
        row_count = F.col(f"{source}_rows") + smoothing
        return F.try_divide(row_count, counts.agg(F.sum(row_count)).scalar())

    smoothed_export = compute_share("export", 0.5)
    smoothed_stored = compute_share("stored", 0.5)
    return counts.select(
        F.coalesce(F.col("rating").cast("string"), F.lit(OFF_SCALE)).alias("value"),
        "export_rows",
        "stored_rows",
        compute_share("export").alias("export_share"),
        compute_share("stored").alias("stored_share"),
        (
            (smoothed_export - smoothed_stored)
            * F.log(smoothed_export / smoothed_stored)
        ).alias("drift"),
    )


def lookup_failures(responses: DataFrame) -> DataFrame:
    """Count unsuccessful lookups by outcome, HTTP status and service error message."""
    failed = enrichment.parse_replies(responses).filter(
        F.col("outcome") != enrichment.HIT
    )
    return failed.groupBy(
        "outcome", "status", redact_credentials("service_error").alias("service_error")
    ).agg(
        F.count("*").alias("calls"),
        F.max(F.col("fetched_at").cast("date")).alias("last_seen_on"),
    )


def metadata_conflicts(responses: DataFrame) -> DataFrame:
    """Find lookups that returned conflicting values for a `field`, and report the first and last value.

    A load uses only the latest response, so the metadata for these movies depends on when the load ran.
    """
    hits = enrichment.parse_replies(responses).filter(
        F.col("outcome") == enrichment.HIT
    )
    lookup_keys = ["lookup_title", "lookup_year"]
    field_values = (
        hits.select(
            *lookup_keys,
            "reply_id",
            *(F.col(column).cast("string") for column in METADATA_COLUMNS),
        )
        .unpivot([*lookup_keys, "reply_id"], METADATA_COLUMNS, "field", "value")
        .dropna(subset="value")
        .groupBy(*lookup_keys, "field", "value")
        .agg(
            F.min("reply_id").alias("first_reply"),
            F.max("reply_id").alias("last_reply"),
        )
    )
    return (
        field_values.groupBy(*lookup_keys, "field")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", "first_reply").alias("first_value"),
            F.max_by("value", "last_reply").alias("last_value"),
        )
        .filter("value_count > 1")
    )
