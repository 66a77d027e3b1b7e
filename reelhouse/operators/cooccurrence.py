"""Item co-occurrence: the exact sparse matrix product used for movie similarity and association rules.

A holder is typically a user and an item a movie. A self-join on holder would shuffle one row per item pair per holder.
Instead, items are hash-partitioned into groups, and a holder's item list is sent once, as a stripe, to each group that
contains one of its items. A task pairs a group's items with the more popular items in its stripes, aggregates in
memory and emits only the pairs that meet the minimum support (the number of shared holders).

The work per task stays bounded regardless of data skew:

* a pair is counted under its less popular item, so the most popular items have the fewest partners;
* an item that is still too expensive is sharded by holder, and the partial sums are merged afterwards;
* a long list is split into runs by item hash, and each pair of runs (a tile) is processed separately;
* a dominant holder, which would cost more than all others combined, is excluded and added back with a lookup join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.skew import lookup_join
from reelhouse.session import get_shuffle_partitions
from reelhouse.workspace import materialize

_HOLDER_KEY = ["scope", "holder"]
_PAIR_KEY = ["scope", "item", "other"]
_PAIR_SCHEMA = "scope bigint, item bigint, other bigint, shared bigint, product double"
_MAX_DOMINANT_HOLDERS = 8
# Sized so that a task can sort the stripes of all its groups in memory.
_GROUPS_PER_TASK = 24
_HASH_FACTOR = np.int64(0x61C8864680B583EB)


@dataclass(frozen=True)
class Limits:
    """Work size limits: items per run, average products per group, and maximum products per item in one task."""

    run_length: int = 1_000
    usual_products: int = 1_000_000
    most_products: int = 4_000_000


def co_occurrences(
    entries: DataFrame, min_shared: int, limits: Limits = Limits()
) -> DataFrame:
    """Return the item pairs in each scope that share at least `min_shared` holders, with `item` < `other`.

    `entries` has the bigint columns `scope`, `item` and `holder`, which form a unique key, a double `value`, and
    the item's `popularity`; it is read several times. Scopes are independent datasets that are processed together. The
    result has `scope`, `item`, `other`, the `shared` holder count, and the dot `product` of the two items' values.
    """
    dominant, num_products = _profile_holder_skew(
        entries, min(min_shared - 1, _MAX_DOMINANT_HOLDERS), limits
    )
    is_dominant = F.col("holder").isin(dominant)
    regular_entries = entries.where(~is_dominant)
    runs = materialize(_pack_runs(regular_entries, limits.run_length), "runs")
    # An item pairs with each entry at most once, so a small table cannot have heavy items.
    heavy_items = (
        _find_heavy_items(_build_tiles(runs), limits.most_products)
        if entries.count() > limits.most_products
        else None
    )
    if heavy_items is not None:
        runs = materialize(
            _pack_runs(regular_entries, limits.run_length, heavy_items), "runs"
        )
    groups = max(math.ceil(num_products / limits.usual_products), 1)
    tasks = max(
        get_shuffle_partitions(entries.sparkSession), groups // _GROUPS_PER_TASK
    )
    stripes = _build_stripes(_build_tiles(runs, tasks), groups).repartition(
        tasks, "group"
    )
    pairs = materialize(
        _aggregate_stripes(
            stripes, needed=min_shared - len(dominant), sharded=heavy_items is not None
        ),
        "pairs",
    )
    if dominant:
        pairs = _add_holder_contributions(pairs, entries.where(is_dominant), dominant)
        pairs = materialize(pairs.where(F.col("shared") >= min_shared), "pairs")
    return pairs


def _profile_holder_skew(
    entries: DataFrame, max_dominant: int, limits: Limits
) -> tuple[list[int], float]:
    """Return the dominant holders and the estimated number of products for all remaining holders.

    There are fewer dominant holders than the minimum support, so every qualifying pair still occurs among the rest.
    """
    costs = (
        entries.groupBy(*_HOLDER_KEY)
        .count()
        .groupBy("holder")
        .agg(F.sum(F.pow("count", 2) / 2).alias("products"))
    )
    with_total = costs.orderBy(F.desc("products")).withColumn(
        "total", costs.agg(F.sum("products")).scalar()
    )
    top_holders = with_total.take(max_dominant + 1)
    total_cost = top_holders[0].total if top_holders else 0
    remaining_cost = total_cost - sum(
        row.products for row in top_holders[:max_dominant]
    )
    dominant = [
        row
        for row in top_holders[:max_dominant]
        if row.products > max(remaining_cost, limits.most_products)
    ]
    return [row.holder for row in dominant], total_cost - sum(
        row.products for row in dominant
    )


def _pack_runs(
    entries: DataFrame, run_length: int, heavy_items: DataFrame | None = None
) -> DataFrame:
    """Split each holder's entries into `runs` of about `run_length` items, each sorted by ascending popularity.

    `shards` contains the holder's shard number for each item in `heavy_items`, and null for the other items.
    """
    long_lists = (
        entries.groupBy(*_HOLDER_KEY)
        .agg(F.ceil(F.count("*") / run_length).alias("runs"))
        .where("runs > 1")
    )
    joined = lookup_join(
        entries,
        materialize(long_lists, "long-lists"),
        _HOLDER_KEY,
        "left",
        spread_by="item",
    )
    shard = F.lit(None).cast("bigint")
    if heavy_items is not None:
        joined = lookup_join(
            joined,
            heavy_items,
            ["scope", "item"],
            "left",
            spread_by="holder",
            keys_like=entries,
        )
        shard = F.pmod(F.xxhash64("holder"), "shards")
    array_exprs = [
        "run.popularity AS ranks",
        "run.item AS items",
        "run.value AS values",
        "run.shard AS shards",
    ]
    return (
        joined.fillna({"runs": 1})
        .groupBy(
            *_HOLDER_KEY, "runs", F.pmod(F.xxhash64("item"), "runs").alias("run_no")
        )
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("popularity", "item", "value", shard.alias("shard"))
                )
            ).alias("run")
        )
        .selectExpr(*_HOLDER_KEY, "runs", "run_no", *array_exprs)
    )


def _build_tiles(runs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Build a tile for each ordered pair of a holder's runs, including each run paired with itself.

    `partners` holds the number of trailing `later_items` that each item pairs with.
    """
    later_exprs = [
        "run_no AS later_no",
        "ranks AS later_ranks",
        "items AS later_items",
        "values AS later_values",
    ]
    run_numbers = F.explode(F.sequence(F.lit(0), F.col("runs") - 1))
    tile_key = [*_HOLDER_KEY, "run_no", "later_no"]
    split_runs = runs.where("runs > 1")
    later_runs = (
        split_runs.selectExpr(*_HOLDER_KEY, "runs", *later_exprs)
        .withColumn("run_no", run_numbers)
        .drop("runs")
    )
    # After merging both runs, an item's index increases by the number of `later_items` that sort before it.
    merged = """sort_array(concat(zip_with(ranks, items, (rank, item) -> struct(rank, item, true AS own)),
                      zip_with(later_ranks, later_items, (rank, item) -> struct(rank, item, false AS own))))"""
    positions = f"filter(transform({merged}, (entry, place) -> IF(entry.own, place, -1)), place -> place >= 0)"
    partner_counts = (
        f"transform({positions}, (place, index) -> size(later_items) - (place - index))"
    )
    return (
        runs.where("runs = 1")
        .selectExpr("*", *later_exprs)
        .unionByName(
            split_runs.withColumn("later_no", run_numbers).join(later_runs, tile_key)
        )
        .repartition(tasks or get_shuffle_partitions(runs.sparkSession), *tile_key)
        .withColumn(
            "partners",
            F.expr(
                f"IF(run_no = later_no, sequence(size(items) - 1, 0), {partner_counts})"
            ),
        )
    )


def _build_stripes(tiles: DataFrame, groups: int) -> DataFrame:
    """Build one row per tile and `group`, with the group's entries as `owners` and their partners as `others`."""
    # Zip the arrays first, because an array referenced inside a lambda may be recomputed for every element.
    entries = "arrays_zip(items, values, shards, partners)"
    owner = f"""struct(pmod(xxhash64(scope, entry.items, entry.shards), {groups}) AS group, entry.partners AS partners,
                       entry.items AS item, entry.values AS value, entry.shards IS NULL AS is_whole)"""
    ends = "filter(sequence(1, size(dealt)), place -> dealt[place - 1].group IS DISTINCT FROM get(dealt, place).group)"
    return (
        tiles.withColumn(
            "dealt", F.expr(f"sort_array(transform({entries}, entry -> {owner}))")
        )
        .withColumn("ends", F.expr(ends))
        # A non-outer explode would make Spark infer a size filter that recomputes the arrays.
        .select("*", F.posexplode_outer("ends").alias("number", "stop"))
        .selectExpr(
            "*",
            "coalesce(get(ends, number - 1), 0) AS start",
            "dealt[stop - 1] AS rarest",
        )
        # Without coalesce, Spark would infer a not-null filter that also recomputes them.
        .where("coalesce(rarest.partners, 0) > 0")
        .selectExpr(
            "rarest.group",
            "scope",
            "slice(dealt, start + 1, stop - start) AS owners",
            "slice(later_items, -rarest.partners, rarest.partners) AS others",
            "slice(later_values, -rarest.partners, rarest.partners) AS other_values",
        )
    )


def _aggregate_stripes(stripes: DataFrame, needed: int, sharded: bool) -> DataFrame:
    """Aggregate stripes into pairs with at least `needed` holders.

    A shard covers only some holders, so its pairs are filtered after the partial counts are merged.
    """

    def count_group_pairs(group: pa.Table) -> pa.Table:
        return _count_pairs(group, needed)

    pairs = stripes.groupBy("group").applyInArrow(count_group_pairs, _PAIR_SCHEMA)
    if sharded:
        pairs = pairs.groupBy(*_PAIR_KEY).agg(
            F.sum("shared").alias("shared"), F.sum("product").alias("product")
        )
    return pairs.where(F.col("shared") >= needed)


def _find_heavy_items(tiles: DataFrame, max_products: int) -> DataFrame | None:
    """Return the items that exceed `max_products` with the number of `shards` each needs, or None if there are none."""
    entries = tiles.select(
        "scope", F.inline(F.arrays_zip("items", "partners")).alias("item", "partners")
    )
    shard_counts = entries.groupBy("scope", "item").agg(
        F.ceil(F.sum("partners") / max_products).alias("shards")
    )
    heavy_items = materialize(shard_counts.where("shards > 1"), "heavy-items")
    return None if heavy_items.isEmpty() else heavy_items


def _count_pairs(stripes: pa.Table, needed: int) -> pa.Table:
    """Count and sum the products per pair in one group. The `needed` threshold applies only to unsharded items."""
    owners = pa.Table.from_struct_array(pc.list_flatten(stripes["owners"]))
    item, value, n_partners, is_unsharded = (
        owners[name].to_numpy() for name in ("item", "value", "partners", "is_whole")
    )
    other, other_value = (
        pc.list_flatten(stripes[name]).to_numpy() for name in ("others", "other_values")
    )
    n_owners, n_others = (
        pc.list_value_length(stripes[name]).to_numpy() for name in ("owners", "others")
    )
    scope = np.repeat(stripes["scope"].to_numpy(), n_owners)
    stripe_end = np.repeat(np.cumsum(n_others), n_owners)
    owner_idx, other_idx = _candidate_products(
        item, other, n_partners, stripe_end, np.where(is_unsharded, needed, 1)
    )

    # Encode each pair as one integer, from the index of the item's first owner and the partner's factorized code.
    item_codes = pd.factorize(
        pd.factorize(scope)[0] * len(item) + pd.factorize(item)[0]
    )[0]
    first_owner_idx = np.unique(item_codes, return_index=True)[1][item_codes]
    other_codes, other_ids = pd.factorize(other[other_idx])
    pair_codes, pair_keys = pd.factorize(
        first_owner_idx[owner_idx] * len(other_ids) + other_codes
    )
    shared = np.bincount(pair_codes)
    product = np.bincount(pair_codes, value[owner_idx] * other_value[other_idx]).astype(
        float
    )

    keep_mask = (shared >= needed) | ~is_unsharded[pair_keys // len(other_ids)]
    item_idx, partner_idx = np.divmod(pair_keys[keep_mask], len(other_ids))
    min_id = np.minimum(item[item_idx], other_ids[partner_idx])
    max_id = np.maximum(item[item_idx], other_ids[partner_idx])
    return pa.table(
        [scope[item_idx], min_id, max_id, shared[keep_mask], product[keep_mask]],
        [*_PAIR_KEY, "shared", "product"],
    )


def _candidate_products(
    item: np.ndarray,
    other: np.ndarray,
    n_partners: np.ndarray,
    stripe_end: np.ndarray,
    needed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owner and `other` indices of each product whose pair may reach that owner's `needed` threshold.

    Most pairs fall far below it. Counting by hash bucket prunes them cheaply and can only overestimate their support.
    """
    other_idx = np.repeat(stripe_end - np.cumsum(n_partners), n_partners)
    other_idx += np.arange(len(other_idx))
    bucket = np.repeat(item * _HASH_FACTOR, n_partners)
    bucket ^= other[other_idx]
    bucket *= _HASH_FACTOR
    hash_bits = max(len(other_idx).bit_length(), 1)
    bucket >>= 64 - hash_bits
    bucket &= 2**hash_bits - 1
    candidate_idx = np.flatnonzero(
        np.bincount(bucket)[bucket] >= np.repeat(needed, n_partners)
    )
    return (
        np.repeat(np.arange(len(item)), n_partners)[candidate_idx],
        other_idx[candidate_idx],
    )


def _add_holder_contributions(
    pairs: DataFrame, entries: DataFrame, holders: list[int]
) -> DataFrame:
    """Add the counts and products of a few excluded holders to pairs that were aggregated without them."""
    values = F.array(
        *(
            F.max(F.when(F.col("holder") == holder, F.col("value")))
            for holder in holders
        )
    )
    item_values = materialize(
        entries.groupBy("scope", "item").agg(values.alias("of_item")),
        "dominant-holders",
    )
    other_values = item_values.withColumnsRenamed(
        {"item": "other", "of_item": "of_other"}
    )
    joined = lookup_join(
        pairs, item_values, ["scope", "item"], "left", spread_by="other"
    )
    joined = lookup_join(
        joined,
        other_values,
        ["scope", "other"],
        "left",
        spread_by="item",
        keys_like=pairs,
    )
    products = [F.col("of_item")[i] * F.col("of_other")[i] for i in range(len(holders))]
    shared = sum(
        (product.isNotNull().cast("int") for product in products), F.col("shared")
    )
    dot_product = sum(
        (F.coalesce(product, F.lit(0.0)) for product in products), F.col("product")
    )
    return joined.select(
        *_PAIR_KEY, shared.alias("shared"), dot_product.alias("product")
    )
