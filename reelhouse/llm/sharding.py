"""Range-partition a corpus into shards of nearly equal byte size, using sampled splitters.

Keys are sampled with probability proportional to record size, and the sample quantiles become the splitters between
key ranges. Exact range sizes are then computed, and oversized ranges are resampled and subdivided. This uses only
keys and sizes; the full records are shuffled once, by their final range. Duplicates of a single record cannot be
separated by a splitter, so an oversized run of duplicates is split by row number instead.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.arrays import to_struct_array
from reelhouse.llm.frames import (
    materialise_frame,
    deterministic_uniform,
    unused_column_name,
    with_fields,
)
from reelhouse.operators.ranking import number_rows
from reelhouse.session import get_shuffle_partitions

ID_BYTES = 8
# Sampling collects about PIECES * SAMPLES_PER_PIECE keys for each shard and each shuffle partition.
PIECES = 16
SAMPLES_PER_PIECE = 8

# Records are sorted by key, with a hash of the id and text as the tiebreaker.
SortKey = tuple[str, int]
_MIN_ID = -(2**63)


@dataclass(frozen=True)
class _KeyRange:
    """Statistics for the records between two splitters. `start` is the range's cumulative byte offset."""

    number: int
    start: int
    size: int
    rows: int
    first: SortKey
    last: SortKey


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and `slot` within the shard, consecutive from 0 in key order.

    A row's size is the UTF-8 byte length of `text` plus eight for `doc_id`. Every shard's size differs from the mean
    by at most `tolerance` times the mean or the largest row size, whichever is greater. Keys are sorted as strings.
    The default key is a hash of the text, which randomises the order and co-locates identical texts. Rows with the
    same key are split across shards only when needed for balance.

    A null text counts as zero bytes, and a null key as the empty string. Rows with identical key, id and text can
    also be split. With fewer rows than shards, some shards are empty. Existing output columns are overwritten.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance must be above 0"
        )
    key = (
        F.lpad(F.hex(F.xxhash64("text")), 16, "0")
        if key is None
        else F.coalesce(key.cast("string"), F.lit(""))
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES
    sharding_cols = [
        key.alias("key"),
        F.xxhash64("doc_id", "text").alias("tie"),
        size.alias("size"),
    ]
    key_stats = documents.select(*sharding_cols).groupBy("key", "tie")
    key_stats = key_stats.agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
    )
    splitters, ranges, run_ids = _choose_ranges(
        materialise_frame(key_stats, "keys"), num_shards, tolerance
    )

    total_bytes = sum(key_range.size for key_range in ranges)
    shard_row_counts = Counter()
    run_splits = []
    assignments = np.zeros((len(splitters) + 1, 2), np.int64)
    for key_range in ranges:
        if key_range.number in run_ids:
            for shard, count in _split_run_across_shards(
                key_range, num_shards, total_bytes
            ):
                run_splits.append((shard, shard_row_counts[shard], count))
                shard_row_counts[shard] += count
        else:
            shard = _shard_of(key_range.start, key_range.size, num_shards, total_bytes)
            assignments[key_range.number] = shard, shard_row_counts[shard]
            shard_row_counts[shard] += key_range.rows

    keyed_df = documents.select(F.struct("*").alias("row"), *sharding_cols)
    keyed_df = _assign_ranges(
        keyed_df, splitters, shard=assignments[:, 0], first_slot=assignments[:, 1]
    )
    row_offset = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "tie", "size"))
        - 1
    )
    in_run = F.col("range").isin(run_ids) if run_ids else F.lit(False)
    assigned_df = keyed_df.filter(~in_run).select(
        "row", "size", "shard", (F.col("first_slot") + row_offset).alias("slot")
    )
    if run_ids:
        assigned_df = assigned_df.unionByName(
            _assign_duplicate_slots(keyed_df.filter(in_run), run_splits)
        )
    temp_col = unused_column_name(documents, "placed")
    assignment_struct = F.struct(
        "size", F.col("shard").cast("int").alias("shard"), "slot"
    ).alias(temp_col)
    return with_fields(
        assigned_df.select("row.*", assignment_struct),
        F.col(temp_col),
        ["size", "shard", "slot"],
    ).drop(temp_col)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as a new Parquet dataset partitioned by shard, each file sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _shard_of(start: int, size: int, num_shards: int, total_bytes: int) -> int:
    """Return the shard that contains the midpoint of the byte range."""
    return (2 * start + size) * num_shards // (2 * total_bytes)


def _split_run_across_shards(
    run: _KeyRange, num_shards: int, total_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield (shard, row count) for each shard that a run of duplicates spans."""
    row_size, offset = run.size // run.rows, 0

    def get_shard(row_idx: int) -> int:
        return _shard_of(
            run.start + row_idx * row_size, row_size, num_shards, total_bytes
        )

    while offset < run.rows:
        end = bisect_left(range(run.rows), get_shard(offset) + 1, key=get_shard)
        yield get_shard(offset), end - offset
        offset = end


def _assign_duplicate_slots(
    duplicates: DataFrame, run_splits: list[tuple[int, int, int]]
) -> DataFrame:
    """Number the rows of all duplicate runs and assign them in order to the (shard, first slot, row count) splits."""
    shard, first_slot, count = np.array(run_splits, np.int64).T
    starts = np.cumsum(count) - count + 1

    @F.arrow_udf("shard long, slot long")
    def lookup_slot(batch: pa.Array) -> pa.Array:
        row_numbers = batch.to_numpy()
        split_idx = np.searchsorted(starts, row_numbers, "right") - 1
        return to_struct_array(
            shard=shard[split_idx],
            slot=first_slot[split_idx] + row_numbers - starts[split_idx],
        )

    # Duplicates may differ in their other columns. The arbitrary id breaks ties only when those match too.
    sort_cols = {
        "rest": F.xxhash64(F.to_json("row")),
        "copy": F.monotonically_increasing_id(),
    }
    duplicates = materialise_frame(
        duplicates.select("row", "size", "range").withColumns(sort_cols), "copies"
    )
    numbered_df = number_rows(duplicates, ["range", *sort_cols], "number")
    return with_fields(numbered_df, lookup_slot("number"), ["shard", "slot"]).select(
        "row", "size", "shard", "slot"
    )


def _choose_ranges(
    key_stats: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[SortKey], list[_KeyRange], set[int]]:
    """Subdivide ranges until each fits in one task and none is large enough to unbalance a shard that ends in it.

    Returns the splitters, the ranges, and the ids of ranges that remain oversized, which are runs of duplicates.
    """
    total_bytes, max_row_bytes = key_stats.agg(F.sum("size"), F.max("largest")).first()
    if total_bytes is None:
        return [], [], set()
    tolerance_bytes = tolerance * total_bytes / num_shards
    task_bytes = max(
        total_bytes / get_shuffle_partitions(key_stats.sparkSession), max_row_bytes
    )

    def is_oversized(key_range: _KeyRange) -> bool:
        spans_shards = (
            key_range.start * num_shards // total_bytes
            != (key_range.start + key_range.size - 1) * num_shards // total_bytes
        )
        allowed_bytes = (
            max(tolerance_bytes, max_row_bytes)
            if key_range.first[0] == key_range.last[0]
            else tolerance_bytes
        )
        return key_range.rows > 1 and (
            key_range.size > task_bytes
            or (spans_shards and key_range.size > allowed_bytes)
        )

    splitters: list[SortKey] = []
    while True:
        ranges = _compute_range_stats(key_stats, splitters)
        oversized = [
            key_range
            for key_range in ranges
            if is_oversized(key_range) and key_range.first != key_range.last
        ]
        if not oversized:
            return (
                splitters,
                ranges,
                {key_range.number for key_range in ranges if is_oversized(key_range)},
            )
        split_counts = {
            key_range: PIECES
            * math.ceil(key_range.size / min(task_bytes, total_bytes / num_shards))
            for key_range in oversized
        }
        splitters = sorted(
            {*splitters, *_subdivide_ranges(key_stats, splitters, split_counts)}
        )


def _assign_ranges(
    df: DataFrame, splitters: list[SortKey], **values_by_range: np.ndarray
) -> DataFrame:
    """Add each record's `range` id, plus one column for each given integer array, looked up by that id."""
    fields = {"range": np.arange(len(splitters) + 1), **values_by_range}
    broadcast_lookup = df.sparkSession.sparkContext.broadcast((splitters, fields))

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in fields)}>")
    def lookup_range(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        bounds, values = broadcast_lookup.value
        range_ids = [
            bisect_right(bounds, sort_key)
            for sort_key in zip(keys.to_pylist(), tiebreakers.to_pylist())
        ]
        return to_struct_array(
            **{name: entries[range_ids] for name, entries in values.items()}
        )

    return with_fields(
        df, lookup_range.asNondeterministic()("key", "tie"), list(fields)
    )


def _compute_range_stats(
    key_stats: DataFrame, splitters: list[SortKey]
) -> list[_KeyRange]:
    sort_key = F.struct("key", "tie")
    ranges = []
    start = 0
    by_range = _assign_ranges(key_stats, splitters).groupBy("range")
    range_stats = by_range.agg(
        F.sum("size"), F.sum("rows"), F.min(sort_key), F.max(sort_key)
    )
    for range_id, size, row_count, first, last in sorted(range_stats.collect()):
        ranges.append(
            _KeyRange(range_id, start, size, row_count, tuple(first), tuple(last))
        )
        start += size
    return ranges


def _subdivide_ranges(
    key_stats: DataFrame, splitters: list[SortKey], split_counts: dict[_KeyRange, int]
) -> set[SortKey]:
    """Compute new splitters for the given ranges from a sample that weights each key by max(`size`, `stride`)."""
    strides = np.zeros(len(splitters) + 1, np.int64)
    for key_range, count in split_counts.items():
        strides[key_range.number] = math.ceil(
            key_range.size / count / SAMPLES_PER_PIECE
        )
    stride = F.col("stride")
    random_value = deterministic_uniform("key", "tie", F.lit(len(splitters)))
    sampled_df = _assign_ranges(key_stats, splitters, stride=strides).filter(
        (stride > 0) & (random_value * stride < F.col("size"))
    )
    weighted_df = sampled_df.groupBy("range", "key", "tie").agg(
        F.sum(F.greatest("size", "stride"))
    )
    samples = defaultdict(list)
    for range_id, key, tiebreaker, weight in weighted_df.collect():
        samples[range_id].append(((key, tiebreaker), weight))
    return {
        splitter
        for key_range, count in split_counts.items()
        for splitter in _quantile_splitters(
            key_range, sorted(samples[key_range.number]), count
        )
    }


def _quantile_splitters(
    key_range: _KeyRange, sample: list[tuple[SortKey, int]], num_splits: int
) -> set[SortKey]:
    """Return at least one splitter inside the range. Splitters fall between keys unless the range has only one key."""
    cumulative_weights = np.cumsum([weight for _, weight in sample])
    quantile_indices = (
        np.searchsorted(
            cumulative_weights,
            cumulative_weights[-1] * np.arange(1, num_splits) / num_splits,
        )
        if sample
        else []
    )
    quantiles = [sample[idx][0] for idx in quantile_indices]
    if key_range.first[0] == key_range.last[0]:
        upper_bounds = [
            (key, tiebreaker + 1)
            for (key, tiebreaker), count in Counter(quantiles).items()
            if count > 1
        ]
        return {
            splitter
            for splitter in (*quantiles, *upper_bounds)
            if key_range.first < splitter <= key_range.last
        } or {key_range.last}
    key_counts = Counter(key for key, _ in quantiles)
    # A hot key that spans several quantiles also gets an upper bound, which isolates it in its own range.
    keys = {
        *key_counts,
        *(f"{key}\0" for key, count in key_counts.items() if count > 1),
    }
    keys_in_range = {
        key for key in keys if key_range.first[0] < key <= key_range.last[0]
    } or {key_range.last[0]}
    return {(key, _MIN_ID) for key in keys_in_range}
