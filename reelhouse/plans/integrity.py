"""Referential integrity jobs: cascading deletes and repair of orphaned rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keyed import get_new_records, union_all
from reelhouse.operators.ratings import build_users_table
from reelhouse.operators.skew import lookup_join
from reelhouse.schemas import MOVIE_GENRES, RATINGS, STORED_TABLES, USERS, Table
from reelhouse.session import run_concurrently
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.store import Transaction, Store
from reelhouse.workspace import materialize

PARENT_TABLES = {"movie_id": "movies", "genre_id": "genres", "user_id": "users"}


def cascade_delete(store: Store, requests_df: DataFrame) -> DataFrame:
    """Delete the requested movies, genres and users, along with the links and ratings that reference them.

    `requests_df` has the nullable columns `movie_id`, `genre_id` and `user_id`. Ids without a parent row are ignored,
    and deletes never cascade from child to parent. All five tables are published atomically, and only the affected
    buckets are rewritten. Returns the `table_name` and key of every deleted row, with links deduplicated.
    """
    txn = store.draft()

    def find_existing_ids(column: str) -> DataFrame | None:
        requested_ids_df = requests_df.select(column).dropna().distinct()
        parent_df = txn.base.read(PARENT_TABLES[column]).select(column)
        return _none_if_empty(parent_df.join(requested_ids_df, column, "left_semi"))

    existing_ids = run_concurrently(
        store.spark, [partial(find_existing_ids, column) for column in PARENT_TABLES]
    )
    ids_to_delete = dict(zip(PARENT_TABLES, existing_ids))

    def delete_from(table: Table) -> DataFrame:
        deleted_df = _delete_by_ids(txn, table, ids_to_delete, table.key)
        deleted_df = deleted_df.distinct() if table is MOVIE_GENRES else deleted_df
        return deleted_df.withColumn("table_name", F.lit(table.name))

    deleted_keys = run_concurrently(
        store.spark, [partial(delete_from, table) for table in STORED_TABLES.values()]
    )
    txn.publish()
    return union_all(deleted_keys).select("table_name", *PARENT_TABLES)


def repair_references(store: Store) -> DataFrame:
    """Restore referential integrity without losing any rows.

    Links and ratings that reference a missing movie or genre are moved to `dangling_movie_genres` and
    `dangling_ratings`. Missing users are inserted, since a user record is only an id. Returns the `table_name`,
    `action` and key of every row that was moved or inserted.
    """
    txn = store.draft()

    def find_missing_ids(df: DataFrame, column: str) -> DataFrame | None:
        parent_df = txn.base.read(PARENT_TABLES[column])
        return _none_if_empty(
            get_new_records(parent_df, df.select(column).distinct(), [column])
        )

    def quarantine(table: Table, foreign_keys: Sequence[str]) -> DataFrame:
        df = txn.base.read(table.name)
        orphans_df = _delete_by_ids(
            txn,
            table,
            {key: find_missing_ids(df, key) for key in foreign_keys},
            table.columns,
        )
        quarantined_df = txn.append(f"dangling_{table.name}", orphans_df)
        return quarantined_df.selectExpr(
            f"'{table.name}' AS table_name", "'quarantined' AS action", *table.key
        )

    quarantined = run_concurrently(
        store.spark,
        [
            partial(quarantine, MOVIE_GENRES, MOVIE_GENRES.key),
            partial(quarantine, RATINGS, ["movie_id"]),
        ],
    )
    added_df = txn.append(
        "users",
        get_new_records(
            txn.read("users"), build_users_table(txn.read("ratings")), USERS.key
        ),
    )
    txn.publish()
    actions_df = union_all(
        [
            *quarantined,
            added_df.selectExpr(
                "'users' AS table_name", "'added' AS action", "user_id"
            ),
        ]
    )
    return actions_df.select("table_name", "action", *PARENT_TABLES)


def _none_if_empty(ids_df: DataFrame) -> DataFrame | None:
    ids_df = materialize(ids_df, "ids")
    return None if ids_df.isEmpty() else ids_df


def _delete_by_ids(
    txn: Transaction,
    table: Table,
    ids: Mapping[str, DataFrame | None],
    returning: Sequence[str],
) -> DataFrame:
    """Delete rows where any key column matches `ids`, and return their `returning` columns.

    The ids must be distinct. If none are given for the table's key columns, the table is not scanned.
    """
    columns = [column for column in table.key if ids.get(column) is not None]
    existing_df = txn.base.read(table.name).select(*returning)
    if not columns:
        return existing_df.limit(0)

    flagged_df = existing_df
    for column in columns:
        lookup_df = ids[column].withColumn(f"{column}_is_listed", F.lit(True))
        flagged_df = lookup_join(
            flagged_df,
            lookup_df,
            column,
            "left",
            spread_by=table.key,
            keys_like=existing_df,
        )
    should_delete = F.coalesce(
        *(f"{column}_is_listed" for column in columns), F.lit(False)
    )
    deleted_df = materialize(
        flagged_df.filter(should_delete).select(*returning), "removed-rows"
    )
    txn.rewrite(
        table.name,
        table.key,
        deleted_df,
        lambda df, buckets: exclude_keys(df, deleted_df, buckets),
    )
    return deleted_df


def exclude_keys(df: DataFrame, keys_df: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Anti-join a bucketed DataFrame against `keys_df`. Only `keys_df` is shuffled, regardless of its size."""
    return get_new_records(
        buckets.arrange(keys_df.select(*buckets.key)), buckets.arrange(df), buckets.key
    )
