"""Skew-resistant joins using broadcasting and key salting.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which is not
the case when one side is an aggregate. These joins do not rely on AQE: a side within the session's broadcast
threshold is broadcast, and otherwise hot keys are detected and salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import get_shuffle_partitions

# Each split of a hot key targets a quarter of an average partition, subject to a minimum size.
SPLITS_PER_PARTITION = 4
MIN_PIECE_ROWS = 1_000
SLOTS_PER_SPLIT = 16
# Rows per key are estimated from a sample; this is the expected sample count for the smallest split.
SAMPLES_PER_SPLIT = 20

SALT_COLUMN = "_salt"

Columns = str | Sequence[str]


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


@dataclass(frozen=True)
class SaltingPlan:
    """The number of splits (salt values) to use for each join key.

    Keys are counted per hash slot rather than individually, so at most two slots per shuffle partition are collected
    regardless of data size. The few cold keys that share a hot slot are also salted, which grows the replicated side
    by about a sixteenth at worst. Inaccurate counts affect performance but never correctness.
    """

    key: tuple[str, ...]
    slots: int
    pieces_by_slot: dict[int, int]

    @classmethod
    def measure(
        cls, rows: DataFrame, key: Sequence[str], work: Column | None = None
    ) -> SaltingPlan:
        """Detect hot keys in one pass over the key columns, by row count or by the sum of `work`."""
        if work is None:
            sample_fraction = min(SAMPLES_PER_SPLIT / MIN_PIECE_ROWS, 1.0)
            rows = rows.select(*key).sample(sample_fraction, seed=0)
            work = F.lit(1 / sample_fraction)
        num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        num_slots = SLOTS_PER_SPLIT * num_splits
        slot_loads = rows.groupBy(
            F.pmod(F.xxhash64(*key), num_slots).alias("slot")
        ).agg(F.sum(work).alias("load"))
        split_size = F.greatest(
            slot_loads.agg(F.sum("load")).scalar() / num_splits, F.lit(MIN_PIECE_ROWS)
        )
        hot_slots = slot_loads.select(
            "slot", F.ceil(F.col("load") / split_size).alias("pieces")
        ).filter("pieces > 2")
        return cls(tuple(key), num_slots, dict(hot_slots.collect()))

    @property
    def is_even(self) -> bool:
        return not self.pieces_by_slot

    @property
    def join_key(self) -> list[str]:
        """The columns used to join the outputs of `split` and `replicate`."""
        return list(self.key) if self.is_even else [*self.key, SALT_COLUMN]

    def pieces(self) -> Column:
        """Return the number of splits for a row's key, which is 1 unless the key is hot."""
        if self.is_even:
            return F.lit(1)
        slots_by_load = sorted(
            self.pieces_by_slot, key=self.pieces_by_slot.get, reverse=True
        )
        slot_expr = f"pmod(xxhash64({', '.join(self.key)}), {self.slots})"
        hot_slots = ", ".join(f"{slot}L" for slot in slots_by_load)
        map_entries = ", ".join(
            f"{slot}L, {self.pieces_by_slot[slot]}" for slot in slots_by_load
        )
        # Spark scans a map linearly but hashes an IN list, so check IN first to skip the map lookup for cold keys.
        return F.expr(
            f"IF({slot_expr} IN ({hot_slots}), map({map_entries})[{slot_expr}], 1)"
        )

    def split(self, rows: DataFrame, spread_by: Columns) -> DataFrame:
        """Assign a salt to each row. The salt is hash-based, so it is deterministic across task retries."""
        if self.is_even:
            return rows
        return rows.withColumn(
            SALT_COLUMN,
            F.pmod(F.xxhash64(*_as_list(spread_by)), self.pieces()).cast("int"),
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.is_even:
            return rows
        return rows.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.pieces() - 1))
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: Columns, how: str = "inner"
    ) -> DataFrame:
        return (
            self.split(rows, spread_by)
            .join(self.replicate(lookup), self.join_key, how)
            .drop(SALT_COLUMN)
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Columns,
    how: str = "inner",
    *,
    spread_by: Columns,
    keys_like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup table of any size.

    `how` is "inner", "left", "left_semi" or "left_anti". The salt is derived from `spread_by`, columns of `rows` that
    vary within a key. If neither side is small, an extra scan of the key columns of `rows` detects hot keys. When that
    is expensive, such as after another join, pass a cheaper table with the same keys as `keys_like` to scan instead.

    Disable `broadcast` when the lookup is about as large as `rows`. Broadcasting through the driver would save little,
    and Spark's size estimate, extrapolated from compressed files, can be many times too low.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    key = _as_list(key)
    if not broadcast:
        lookup = lookup.hint("merge")
    elif fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    if fits_broadcast(rows):
        return rows.join(lookup, key, how)
    return SaltingPlan.measure(rows if keys_like is None else keys_like, key).join(
        rows, lookup, spread_by, how
    )


def _as_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
