"""Export inputs and the cleaning steps shared by full and incremental loads."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import audit, enrichment, genres, movies, ratings
from reelhouse.operators.keyed import union_all
from reelhouse.session import create_small_dataframe
from reelhouse.sources.dataset import read_parquet
from reelhouse.sources.store import Transaction
from reelhouse.workspace import materialize

# A response log, or a function that builds one from lookup requests, such as `plans.fetch.fetch_replies`.
Responses = DataFrame | Callable[[DataFrame], DataFrame]


def fetch_and_enrich(movies_df: DataFrame, responses: Responses | None) -> DataFrame:
    """Enrich movies with `enrichment.enrich`, fetching their metadata first if `responses` is a callable."""
    response_log = (
        responses(enrichment.build_lookup_requests(movies_df))
        if callable(responses)
        else responses
    )
    return enrichment.enrich(movies_df, response_log)


class Export:
    """Raw movies and ratings with their metadata source. Enrichment is disabled if `responses` is None."""

    def __init__(
        self,
        raw_movies: DataFrame | None,
        raw_ratings: DataFrame | None = None,
        responses: Responses | None = None,
    ):
        if raw_movies is None:
            raw_movies = create_small_dataframe(
                raw_ratings.sparkSession, [], schemas.RAW_MOVIES.ddl
            )
        if raw_ratings is None:
            raw_ratings = create_small_dataframe(
                raw_movies.sparkSession, [], schemas.RAW_RATINGS.ddl
            )
        self.raw_movies = _require_src_order(raw_movies)
        self.raw_ratings = _require_src_order(raw_ratings)
        self.responses = responses

    def after(self, max_src_order: int) -> Export:
        """Return a copy with the ratings' 1-based `src_order` offset to continue from a previous export."""
        renumbered = self.raw_ratings.withColumn(
            "src_order", F.col("src_order") + max_src_order
        )
        return Export(self.raw_movies, renumbered, self.responses)

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        movies_path: str,
        ratings_path: str | None,
        responses_path: str | None,
    ) -> Export:
        """Read each input with its declared schema."""

        def read_optional(path: str | None, table: schemas.Table) -> DataFrame | None:
            return None if path is None else read_parquet(spark, path, table)

        return cls(
            read_optional(movies_path, schemas.RAW_MOVIES),
            read_optional(ratings_path, schemas.RAW_RATINGS),
            read_optional(responses_path, schemas.RESPONSES),
        )


class CleanedExport:
    """The results of cleaning an export. Steps are evaluated lazily, and shared steps run only once.

    `stored_movies` are the movies that ratings may reference in addition to those in the export. Set `audited` if the
    reject log will be read as well as the tables, so that the steps feeding both are materialized.
    """

    def __init__(
        self,
        export: Export,
        stored_movies: DataFrame | None = None,
        *,
        audited: bool = True,
    ):
        self.export = export
        self.stored_movies = stored_movies
        self.audited = audited
        self.judged_movies = materialize(
            movies.classify_movies(export.raw_movies), "judged-movies"
        )
        self.survivors = movies.survivors(self.judged_movies)
        self.enriched = _memoize(self._enrich)
        self.judged_ratings = _memoize(self._judge_ratings)
        self.rejected_ratings = _memoize(
            lambda: materialize(
                ratings.get_rejected_ratings(self.judged_ratings()), "rejected-ratings"
            )
        )

    def _enrich(self) -> DataFrame:
        """Enrich the survivors with metadata. Deduplication runs first to avoid redundant lookups."""
        responses = self.export.responses
        enriched = fetch_and_enrich(self.survivors.drop("genres"), responses)
        return (
            materialize(enriched, "enriched-movies")
            if self.audited and responses is not None
            else enriched
        )

    def _judge_ratings(self) -> DataFrame:
        routes = materialize(
            movies.rating_routes(self.judged_movies, self.stored_movies),
            "rating-routes",
        )
        return ratings.classify_ratings(self.export.raw_ratings, routes)

    def movies(self) -> DataFrame:
        return movies.build_movies_table(self.enriched())

    def genre_mentions(self) -> DataFrame:
        return genres.genre_mentions(self.survivors)

    def accepted_ratings(self) -> DataFrame:
        return ratings.accepted(self.judged_ratings())

    def ratings(self) -> DataFrame:
        return ratings.latest_ratings(self.accepted_ratings())

    def rejects(self) -> DataFrame:
        return union_all(
            [
                audit.movie_rejects(self.judged_movies),
                audit.lookup_rejects(self.enriched()),
                audit.rating_rejects(self.rejected_ratings()),
            ]
        )

    def quarantine_lines(self, transaction: Transaction) -> None:
        """Keep `rejected_lines` in sync with the reject log. The table is omitted for non-text exports."""
        if all(
            "line_text" in df.columns
            for df in (self.export.raw_movies, self.export.raw_ratings)
        ):
            transaction.replace(
                "rejected_lines",
                audit.rejected_lines(self.judged_movies, self.rejected_ratings()),
            )
        else:
            transaction.leave_out("rejected_lines")


def _require_src_order(df: DataFrame) -> DataFrame:
    """Fail the load before it is published if any row has a null `src_order`, which deduplication depends on."""
    checked_order = F.expr(
        "coalesce(src_order, raise_error('every row of an export needs a src_order'))"
    )
    return df.withColumn("src_order", checked_order).drop("received_at")


def _memoize(func: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Wrap `func` so that it runs only once, on first use, even if called from several threads concurrently."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> DataFrame:
        with lock:
            return cached_func()

    return wrapper
