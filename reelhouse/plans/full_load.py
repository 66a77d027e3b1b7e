"""Full refresh: overwrite the five tables from an export and write the reject log, quarantine and load summary."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import audit, genres, ratings
from reelhouse.operators.quality import validate_error_rate, validate_constraints
from reelhouse.plans.export import CleanedExport, Export
from reelhouse.schemas import (
    GENRES,
    MOVIE_GENRES,
    MOVIES,
    QUARANTINE,
    RATINGS,
    REDIRECTS,
    REJECTS,
    STORED_TABLES,
    SUMMARY,
    USERS,
    Table,
)
from reelhouse.session import run_concurrently
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Transaction, Snapshot, Store
from reelhouse.workspace import scratch_scope

ALL_OUTPUTS = (*STORED_TABLES, REJECTS.name, SUMMARY.name)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a full load.

    outputs: the tables to overwrite.
    validate: check key, not-null and foreign key constraints on the written files, and raise `ConstraintError` instead
        of publishing if any is violated.
    max_error_share: raise `ConstraintError` instead of publishing if the error rate of the movie or rating rows exceeds
        this threshold, or if either input is empty, e.g. when the wrong files are delivered. Disabled by default.
    before_ratings: hook called with the unpublished tables after movies, genres and links are written, but before
        ratings. It may raise to abort the load before the expensive phase. If unset, both phases run concurrently.
    """

    outputs: Collection[str] = ALL_OUTPUTS
    validate: bool = True
    max_error_share: float | None = None
    before_ratings: Callable[[Snapshot], None] | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.outputs) - set(ALL_OUTPUTS):
            raise ValueError(f"a load has no output named {', '.join(sorted(unknown))}")


def load_parquet(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str | None,
    responses_path: str | None,
    output: str,
    *,
    enrich: bool = True,
    options: LoadOptions = LoadOptions(),
) -> Snapshot:
    """Load a Parquet export into the store at `output`. If `enrich` is false, skip responses and set no metadata."""
    export = Export.from_parquet(
        spark, movies_path, ratings_path, responses_path if enrich else None
    )
    return load_export(export, Store(spark, output), options)


def load_export(
    export: Export, store: Store, options: LoadOptions = LoadOptions()
) -> Snapshot:
    """Atomically overwrite the store's tables with the export.

    Invalid rows and failed lookups are logged without failing the load. No existing data carries over, so the load is
    idempotent. A failed or interrupted run leaves the existing tables unchanged.
    """
    txn = store.draft()
    with scratch_scope(store.spark):
        _FullLoad(export, txn, options).write()
    return txn.publish()


class _FullLoad:
    """Writes the outputs of a full load within a single transaction."""

    def __init__(self, export: Export, txn: Transaction, options: LoadOptions):
        self.draft = txn
        self.options = options
        self.cleaned = CleanedExport(
            export, audited=self._wants(REJECTS) and self._wants(MOVIES, RATINGS, USERS)
        )

    def write(self) -> None:
        spark = self.draft.spark
        catalogue_steps = [self._write_movies, self._write_genres_and_links]
        remaining_steps = [
            self._write_ratings_and_users,
            self._write_rejects_and_summary,
            self._write_quarantine,
        ]
        if self.options.before_ratings:
            run_concurrently(spark, catalogue_steps)
            self.options.before_ratings(self.draft)
            run_concurrently(spark, remaining_steps)
        else:
            run_concurrently(spark, catalogue_steps + remaining_steps)
        if self.options.validate and self._wants(*STORED_TABLES.values()):
            validate_constraints(
                {
                    name: self.draft.read_by_key(name)
                    for name in STORED_TABLES
                    if name in self.draft
                }
            )

    def _write_movies(self) -> None:
        if self._wants(MOVIES):
            self._output(MOVIES, self.cleaned.movies())
            self.draft.leave_out(REDIRECTS.name)

    def _write_genres_and_links(self) -> None:
        if self._wants(GENRES, MOVIE_GENRES):
            mentions_df = self.cleaned.genre_mentions()
            genres_df = self._output(GENRES, genres.get_new_genres(mentions_df))
            if self._wants(MOVIE_GENRES):
                self._output(
                    MOVIE_GENRES, genres.build_genre_links(mentions_df, genres_df)
                )

    def _write_ratings_and_users(self) -> None:
        if self._wants(RATINGS):
            buckets = BucketSpec.for_session(self.draft.spark, RATINGS.key)
            ratings_df = self.draft.replace(
                RATINGS.name, buckets.arrange(self.cleaned.ratings()), buckets
            )
            self._output(USERS, ratings.build_users_table(ratings_df))
        elif self._wants(USERS):
            self._output(
                USERS, ratings.build_users_table(self.cleaned.accepted_ratings())
            )

    def _write_rejects_and_summary(self) -> None:
        cleaned = self.cleaned
        max_error_rate = self.options.max_error_share
        if self._wants(REJECTS, SUMMARY) or max_error_rate is not None:
            rejects_df = self._output(REJECTS, cleaned.rejects())
            metrics_df = audit.load_summary(
                cleaned.judged_movies, cleaned.export.raw_ratings, rejects_df
            )
            summary_df = self._output(SUMMARY, metrics_df)
            if max_error_rate is not None:
                validate_error_rate(summary_df, max_error_rate)

    def _write_quarantine(self) -> None:
        if self._wants(REJECTS):
            self.draft.replace(
                QUARANTINE.name,
                ratings.build_quarantine_records(self.cleaned.rejected_ratings()),
            )
            self.cleaned.quarantine_lines(self.draft)

    def _wants(self, *tables: Table) -> bool:
        return any(table.name in self.options.outputs for table in tables)

    def _output(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` if the table is a requested output, so later steps read the files instead of recomputing it."""
        return (
            self.draft.replace(table.name, table.conform(df))
            if self._wants(table)
            else df
        )
