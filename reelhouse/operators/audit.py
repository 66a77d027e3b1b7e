"""Audit outputs for a load: a reject log and ten summary counters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import genre_names
from reelhouse.operators import enrichment, movies, ratings
from reelhouse.operators.keyed import union_all
from reelhouse.schemas import REJECTS, SUMMARY

INVALID_RATING = "invalid_rating"
ORPHAN_RATING = "orphan_rating"


class _Event(NamedTuple):
    """Log entry template for a verdict or outcome. `detail` is a SQL expression evaluated on the logged row."""

    level: str
    reason: str
    detail: str


_MOVIE_EVENTS = {
    movies.INVALID: _Event(
        "ERROR", "invalid_movie", "IF(movie_id IS NULL, 'no movie id', 'no title')"
    ),
    movies.DUPLICATE: _Event(
        "SKIP", "duplicate_movie", "concat('same title and year as row ', first_order)"
    ),
}
# Details reference a response by id and never quote it, because error messages can echo the caller's credentials.
_LOOKUP_EVENTS = {
    enrichment.HTTP_ERROR: _Event(
        "WARN", "lookup_http", "concat('reply ', reply_id, ' has status ', status)"
    ),
    enrichment.MISS: _Event(
        "WARN", "lookup_miss", "concat('reply ', reply_id, ' names no film')"
    ),
    enrichment.EXCEPTION: _Event(
        "ERROR",
        "lookup_exception",
        "concat('reply ', reply_id, IF(status IS NULL, ' failed in transport', ' is no JSON object'))",
    ),
    enrichment.NO_REPLY: _Event(
        "ERROR", "lookup_exception", "'the request has no reply'"
    ),
}
_RATING_EVENTS = {
    ratings.MISSING_ID: _Event(
        "ERROR", INVALID_RATING, "IF(user_id IS NULL, 'no user id', 'no movie id')"
    ),
    ratings.ORPHAN: _Event("SKIP", ORPHAN_RATING, "'the movie is not known'"),
    ratings.MISSING_VALUE: _Event(
        "ERROR", INVALID_RATING, "'the rating is missing or not a number'"
    ),
}


def _build_log_entries(
    df: DataFrame, source: str, column: str, events: dict[str, _Event]
) -> DataFrame:
    """Build a log entry for each row whose `column` value is a key of `events`."""
    cases = " ".join(
        f"WHEN '{value}' THEN named_struct('level', '{level}', 'reason', '{reason}', 'detail', {detail})"
        for value, (level, reason, detail) in events.items()
    )
    id_exprs = [
        name if name in df.columns else f"NULL AS {name}"
        for name in ("movie_id", "user_id", "canonical_id")
    ]
    return REJECTS.conform(
        df.filter(F.col(column).isin(*events))
        .withColumn("event", F.expr(f"CASE {column} {cases} END"))
        .selectExpr(f"'{source}' AS source", "src_order", "event.*", *id_exprs)
    )


def movie_rejects(validated_movies: DataFrame) -> DataFrame:
    """Return log entries for invalid and duplicate movie rows."""
    return _build_log_entries(validated_movies, "movies", "verdict", _MOVIE_EVENTS)


def lookup_rejects(enriched_movies: DataFrame) -> DataFrame:
    """Return log entries for movies loaded without metadata because their lookup missed or failed."""
    return _build_log_entries(enriched_movies, "movies", "outcome", _LOOKUP_EVENTS)


def rating_rejects(validated_ratings: DataFrame) -> DataFrame:
    """Return log entries for invalid and orphan rating rows. Overwritten ratings are not rejects."""
    return _build_log_entries(validated_ratings, "ratings", "verdict", _RATING_EVENTS)


def rejected_lines(
    validated_movies: DataFrame, validated_ratings: DataFrame
) -> DataFrame:
    """Return every rejected line of a CSV export with its location, text and rejection reason."""

    def select_rejected(
        validated_df: DataFrame, source: str, accepted_verdict: str
    ) -> DataFrame:
        reason = F.when(F.col("malformed"), "malformed_line").otherwise(
            F.col("verdict")
        )
        return validated_df.filter(F.col("verdict") != accepted_verdict).select(
            F.lit(source).alias("source"),
            "src_order",
            "file_name",
            "line_no",
            "line_text",
            reason.alias("reason"),
        )

    rejected_movies = select_rejected(validated_movies, "movies", movies.SURVIVOR)
    return rejected_movies.unionByName(
        select_rejected(validated_ratings, "ratings", ratings.ACCEPTED)
    )


def load_summary(
    validated_movies: DataFrame, raw_ratings: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return one row of load counters. They count attempts, not the rows that end up in the tables.

    A duplicate movie is neither ok nor an error, a genre repeated in a list counts twice, and an overwritten rating
    still counts as ok. `users_ok` counts every rating of a known movie, with or without a value. Links and users are
    written in bulk and cannot fail individually, so their error counters are always 0.

    The rating counters are derived from the reject log and a raw row count to avoid validating the ratings twice.
    """
    is_survivor = F.col("verdict") == movies.SURVIVOR
    movie_counts = validated_movies.agg(
        F.count("*").alias("movies_total"),
        F.count_if(is_survivor).alias("movies_ok"),
        F.count_if(F.col("verdict") == movies.INVALID).alias("movies_err"),
        F.sum(F.when(is_survivor, F.size(genre_names("genres")))).alias(
            "genre_links_ok"
        ),
    )
    reject_counts = rejects.filter(F.col("source") == "ratings").agg(
        F.count("*").alias("ratings_err"),
        F.count_if(~ratings.has_ids() | (F.col("reason") == ORPHAN_RATING)).alias(
            "unplaced"
        ),
    )
    counts = union_all(
        [
            movie_counts,
            raw_ratings.agg(F.count("*").alias("ratings_total")),
            reject_counts,
        ]
    )
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return SUMMARY.conform(
        totals.selectExpr(
            "*",
            "ratings_total - ratings_err AS ratings_ok",
            "ratings_total - unplaced AS users_ok",
            "0 AS genre_links_err",
            "0 AS users_err",
        )
    )


def count_row_outcomes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count input rows by outcome from the tables of a full load. Per source, `row_count` sums to the input total.

    Unlike the summary counters, this distinguishes loaded rows from those overwritten by a later row.
    """

    def select_count(
        df: DataFrame, source: str, outcome: str, count_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{source}' AS source",
            f"'{outcome}' AS fate",
            f"{count_expr} AS row_count",
        )

    non_fatal_reasons = {event.reason for event in _LOOKUP_EVENTS.values()}
    rejected_df = tables["rejects"].filter(~F.col("reason").isin(*non_fatal_reasons))
    partial_counts = [
        rejected_df.selectExpr("source", "reason AS fate", "1L AS row_count")
    ]
    for source in ("movies", "ratings"):
        partial_counts += [
            select_count(tables[source], source, "loaded", "count(*)"),
            select_count(tables["summary"], source, "overwritten", f"{source}_ok"),
            select_count(tables[source], source, "overwritten", "-count(*)"),
        ]
    outcome_counts = (
        union_all(partial_counts)
        .groupBy("source", "fate")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return outcome_counts.filter("row_count != 0")
