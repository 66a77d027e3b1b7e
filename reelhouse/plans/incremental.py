"""Incremental load: merge an export into the existing tables instead of overwriting them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.operators import genres, keyed, movies, ratings
from reelhouse.plans.export import CleanedExport, Export
from reelhouse.schemas import (
    GENRES,
    METADATA_COLUMNS,
    MOVIE_GENRES,
    MOVIES,
    QUARANTINE,
    RATING_ORDER_COLUMN,
    RATINGS,
    REDIRECTS,
    REJECTS,
    STORED_TABLES,
    USERS,
    Table,
)
from reelhouse.session import run_concurrently, create_small_dataframe
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Transaction, Snapshot, Store
from reelhouse.workspace import materialize

ALL_OUTPUTS = (*STORED_TABLES, REJECTS.name)
RATING_OUTPUTS = (RATINGS.name, USERS.name, REJECTS.name)


@dataclass(frozen=True)
class TableChange:
    """The result of a merge for one table.

    `rows` is the merged table with an `action` column (movies and ratings) or an `is_new` flag (other tables). It is
    evaluated lazily, so it costs nothing unless read.
    """

    rows: DataFrame
    inserted: int
    updated: int


@dataclass(frozen=True)
class Merge:
    """The snapshots before and after a merge, and the changes to each merged table."""

    before: Snapshot
    after: Snapshot
    changes: dict[str, TableChange]

    def report(self) -> DataFrame:
        """Return each merged table's row counts before and after the merge, and its insert and update counts.

        Duplicate movie-genre links, which externally written files may contain, count as one row.
        """
        before = self.before.row_counts(self.changes)
        after = self.after.row_counts(self.changes)
        if before.get(MOVIE_GENRES.name):
            before[MOVIE_GENRES.name] = (
                self.before.read_by_key(MOVIE_GENRES.name).distinct().count()
            )
        return create_small_dataframe(
            self.after.spark,
            [
                (name, before[name], diff.inserted, diff.updated, after[name])
                for name, diff in self.changes.items()
            ],
            "table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint",
        )


def merge_export(
    export: Export,
    store: Store,
    outputs: Collection[str] = ALL_OUTPUTS,
    *,
    only_newer: bool = False,
) -> Merge:
    """Merge an export into the selected tables of a store and publish them atomically.

    Movies and ratings are upserted by key, rewriting only the affected buckets. Genres, links and users are
    insert-only. Nothing is deleted, so the merge is idempotent. Titles are deduplicated only within the export, but
    its ratings may also reference existing movies.

    Set `only_newer` when loading part of a delivery whose other parts may already have been loaded or streamed. A
    rating then only overwrites one with a lower `src_order`.

    A failed lookup overwrites a movie's metadata with nulls. With enrichment disabled no lookups run, so a movie keeps
    its metadata unless its title changes.
    """
    if unknown := set(outputs) - set(ALL_OUTPUTS):
        raise ValueError(f"a merge has no output named {', '.join(sorted(unknown))}")
    if "movie_genres" in outputs and "genres" not in outputs:
        raise ValueError(
            "new links may need new genres, so movie_genres cannot be merged without genres"
        )
    txn = store.draft()
    cleaned = CleanedExport(export, _stored(txn, MOVIES), audited="rejects" in outputs)
    changes: dict[str, TableChange] = {}

    def merge_movies() -> None:
        batch_df = cleaned.movies()
        if export.responses is None:
            batch_df = _with_stored_metadata(batch_df, _stored(txn, MOVIES))
        changes["movies"] = _upsert(txn, MOVIES, batch_df, cleaned.survivors)

    def update_redirects() -> None:
        redirects_df = REDIRECTS.conform(movies.duplicate_id_map(cleaned.judged_movies))
        incoming_df = cleaned.judged_movies.filter(movies.is_loadable())
        if not incoming_df.isEmpty():
            prior_df = keyed.get_new_records(
                incoming_df, txn.read_or_empty(REDIRECTS.name, redirects_df), MOVIES.key
            )
            txn.replace(REDIRECTS.name, prior_df.unionByName(redirects_df))

    def merge_genres() -> None:
        mentions_df = cleaned.genre_mentions()
        changes["genres"] = _append(
            txn, GENRES, genres.get_new_genres(mentions_df, _stored(txn, GENRES))
        )
        if "movie_genres" in outputs:
            links_df = genres.build_genre_links(mentions_df, txn.read("genres"))
            changes["movie_genres"] = _add_links(txn, links_df)

    def merge_users() -> None:
        changes["users"] = add_users(txn, cleaned.accepted_ratings())

    def merge_ratings() -> None:
        changes["ratings"] = upsert_ratings(
            txn, cleaned.accepted_ratings(), only_newer=only_newer
        )

    def log_rejects() -> None:
        txn.replace("rejects", cleaned.rejects())
        cleaned.quarantine_lines(txn)

    def quarantine_ratings() -> None:
        rejected_df = ratings.build_quarantine_records(cleaned.rejected_ratings())
        txn.append(QUARANTINE.name, _exclude_quarantined(rejected_df, txn))

    steps = {
        "movies": [merge_movies, update_redirects],
        "genres": [merge_genres],
        "users": [merge_users],
        "ratings": [merge_ratings],
        "rejects": [log_rejects, quarantine_ratings],
    }
    run_concurrently(
        store.spark, [step for name in steps if name in outputs for step in steps[name]]
    )
    return Merge(
        txn.base,
        txn.publish(),
        {name: changes[name] for name in STORED_TABLES if name in changes},
    )


def upsert_ratings(
    txn: Transaction, accepted_df: DataFrame, *, only_newer: bool
) -> TableChange:
    """Upsert accepted raw ratings within the transaction, tracking the maximum `src_order` for each key."""
    latest_df = ratings.latest_ratings(accepted_df)
    return _upsert(
        txn,
        RATINGS,
        latest_df,
        accepted_df,
        order=RATING_ORDER_COLUMN,
        only_newer=only_newer,
    )


def upsert_newer_ratings(txn: Transaction, accepted_df: DataFrame) -> None:
    """Like `upsert_ratings` with `only_newer`, but skip change counts, which add overhead for every existing row."""
    merge_fn = _make_merge_fn(
        RATINGS,
        ratings.latest_ratings(accepted_df),
        order=RATING_ORDER_COLUMN,
        only_newer=True,
    )
    _rewrite(
        txn,
        RATINGS,
        accepted_df,
        lambda existing_df, buckets: merge_fn(existing_df, buckets).drop("action"),
    )


def add_users(txn: Transaction, accepted_df: DataFrame) -> TableChange:
    """Insert the users from accepted ratings that are not yet in the users table."""
    existing_df = (
        txn.read_near(USERS.name, accepted_df)
        if USERS.name in txn
        else _stored(txn, USERS)
    )
    return _append(
        txn,
        USERS,
        keyed.get_new_records(
            existing_df, ratings.build_users_table(accepted_df), USERS.key
        ),
    )


def get_max_src_order(snapshot: Snapshot) -> int:
    """Return the maximum `src_order` across stored and quarantined ratings, or 0 if there is none."""
    columns = {RATINGS.name: RATING_ORDER_COLUMN, QUARANTINE.name: "src_order"}
    tables = [
        name
        for name, column in columns.items()
        if name in snapshot and column in snapshot.files_of(name).types
    ]
    return max(
        (
            snapshot.read_by_key(name).agg(F.max(columns[name])).first()[0] or 0
            for name in tables
        ),
        default=0,
    )


def _stored(txn: Transaction, table: Table) -> DataFrame:
    """Read a table from the pre-merge snapshot, or return an empty DataFrame if it did not exist."""
    return (
        txn.base.read_by_key(table.name)
        if table.name in txn.base
        else create_small_dataframe(txn.spark, [], table.ddl)
    )


def _exclude_quarantined(df: DataFrame, txn: Transaction) -> DataFrame:
    """Drop rows that are already quarantined, comparing only against the input's `src_order` range."""
    if QUARANTINE.name not in txn:
        return df
    min_order, max_order = df.agg(F.min("src_order"), F.max("src_order")).first()
    return df.subtract(
        txn.read(QUARANTINE.name).filter(
            F.col("src_order").between(min_order, max_order)
        )
    )


def _with_stored_metadata(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    join_keys = ["movie_id", "title"]
    return batch_df.drop(*METADATA_COLUMNS).join(
        existing_df.select(*join_keys, *METADATA_COLUMNS), join_keys, "left"
    )


def _make_merge_fn(
    table: Table, batch_df: DataFrame, **upsert_options: str | bool
) -> Callable[[DataFrame, BucketSpec], DataFrame]:
    def merge(existing_df: DataFrame, buckets: BucketSpec) -> DataFrame:
        return keyed.upsert(
            buckets.arrange(existing_df),
            buckets.arrange(batch_df),
            table.key,
            **upsert_options,
        )

    return merge


def _rewrite(
    txn: Transaction,
    table: Table,
    keys_df: DataFrame,
    merge_fn: Callable[[DataFrame, BucketSpec], DataFrame],
) -> None:
    if table.name not in txn:
        txn.replace(table.name, _stored(txn, table))
    typed_keys_df = keys_df.select(
        *(F.col(column).cast(table.types[column]) for column in table.key)
    )
    txn.rewrite(table.name, table.key, typed_keys_df, merge_fn)


def _upsert(
    txn: Transaction,
    table: Table,
    batch_df: DataFrame,
    keys_df: DataFrame,
    **upsert_options: str | bool,
) -> TableChange:
    """Upsert a batch and count the changes. `keys_df` provides the batch's keys in a form that is cheap to read.

    Changes are counted during the write, so existing rows are scanned once and, if bucketed, are not shuffled.
    """
    observations: list[Observation] = []
    merge_fn = _make_merge_fn(table, batch_df, **upsert_options)

    def merge_and_count(existing_df: DataFrame, buckets: BucketSpec) -> DataFrame:
        observations.append(Observation())
        metrics = [
            F.count_if(F.col("action") == action).alias(action)
            for action in (keyed.INSERTED, keyed.UPDATED)
        ]
        return (
            merge_fn(existing_df, buckets)
            .observe(observations[0], *metrics)
            .drop("action")
        )

    _rewrite(txn, table, keys_df, merge_and_count)
    counts = observations[0].get if observations else {}
    merged_df = merge_fn(
        _stored(txn, table),
        txn.buckets_of(table.name) or BucketSpec.for_session(txn.spark, table.key),
    )
    return TableChange(
        merged_df.drop(RATING_ORDER_COLUMN),
        counts.get(keyed.INSERTED, 0),
        counts.get(keyed.UPDATED, 0),
    )


def _add_links(txn: Transaction, links_df: DataFrame) -> TableChange:
    """Insert new movie-genre links. An unbucketed table may have duplicates, so it is rewritten once to drop them."""
    name, key = MOVIE_GENRES.name, MOVIE_GENRES.key
    if txn.buckets_of(name):
        return _append(
            txn,
            MOVIE_GENRES,
            keyed.get_new_records(txn.read_near(name, links_df), links_df, key),
        )
    existing_df = _stored(txn, MOVIE_GENRES)
    new_df = materialize(keyed.get_new_records(existing_df, links_df, key), "new-links")
    buckets = BucketSpec.for_session(txn.spark, key)
    txn.replace(
        name, buckets.arrange(existing_df.unionByName(new_df)).distinct(), buckets
    )
    return _build_append_change(existing_df.distinct(), new_df)


def _append(txn: Transaction, table: Table, new_df: DataFrame) -> TableChange:
    return _build_append_change(_stored(txn, table), txn.append(table.name, new_df))


def _build_append_change(existing_df: DataFrame, new_df: DataFrame) -> TableChange:
    merged_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    return TableChange(merged_df, new_df.count(), 0)
