"""Key-based load operations: deduplicate by key and upsert a batch into stored rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "kept"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the greatest `order` for each key. `order` must be non-null and unique within a key.

    This uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    agg_exprs = [
        F.max_by(column, order).alias(column)
        for column in df.columns
        if column not in key
    ]
    return df.groupBy(*key).agg(*agg_exprs).select(*df.columns)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: str | None = None,
    only_newer: bool = False,
) -> DataFrame:
    """Merge a batch into stored rows; both must be unique by `key`.

    A batch row overwrites every value of the stored row, even with nulls. The `action` column records the result
    for each key: "inserted", "updated", "unchanged", or "kept" if the key is not in the batch.

    The `order` column, which the stored rows may lack, retains the greatest value seen for each key. With
    `only_newer`, a batch row with a lower `order` than the stored row is skipped, and its key is "kept".
    """
    value_columns = [column for column in batch.columns if column not in (*key, order)]

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        order_col = F.col(order) if order in df.columns else F.lit(None).cast("bigint")
        return df.select(
            *key,
            F.struct(*value_columns).alias(alias),
            order_col.alias(f"{alias}_order"),
        )

    old = F.col("_old")
    new = F.expr("IF(_new_order < _old_order, NULL, _new)" if only_newer else "_new")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), RETAINED)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    merged = {column: F.coalesce(new, old)[column] for column in value_columns}
    merged[order] = F.greatest("_old_order", "_new_order")
    return (
        pack_values(stored, "_old")
        .join(pack_values(batch, "_new"), list(key), "full")
        .select(
            *(
                merged.get(column, F.col(column)).alias(column)
                for column in batch.columns
            ),
            action.alias("action"),
        )
    )


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch plus the stored rows whose key is not in it. Matching is null-safe, and keys may repeat."""
    batch_keys = batch.select(
        *(F.col(column).alias(f"_new_{column}") for column in key)
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _new_{column}" for column in key)
    )
    return stored.join(batch_keys, join_condition, "left_anti").unionByName(batch)


def get_new_records(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet stored, for an insert-if-absent load."""
    return batch.join(stored.select(*key), list(key), "left_anti")
