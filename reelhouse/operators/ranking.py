"""Ranking and row numbering that avoid processing a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows. Each task keeps only its local top `k`, which avoids a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group_columns: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies limits of up to 1,000 within each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, which must have no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the preceding partitions.
    """
    local_number = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) + 1
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_number}
        ),
        "numbered",
    )
    return partitioned.withColumn(
        output_col, F.col(output_col) + _partition_offset(partitioned, F.lit(1))
    ).drop("_range")


def running_total(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column `value_col`. The order must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value_col).over(cumulative_window) + _partition_offset(
        partitioned, F.col(value_col)
    )
    return partitioned.withColumn(output_col, total).drop("_range")


def _partition_offset(partitioned: DataFrame, value: Column) -> Column:
    """Return the sum of `value` over all partitions preceding the row's own. Collects one total per partition."""
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
    )
