"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import with_settings
from reelhouse.workspace import materialize, new_scratch_path, scratch_scope

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch has several off-heap copies across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialise_frame(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and let Spark clean up its shuffle files so they do not accumulate on disk."""
    with with_settings(df.sparkSession, _MATERIALISE_CONF):
        return materialize(df, label)


def materialise_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of `step` like `materialise_frame`, then delete the step's intermediate tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        df = step()
        with with_settings(spark, _MATERIALISE_CONF):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column, fields: Sequence[str]) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1), so that retries produce the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, limit: int, *key_columns: str) -> pa.Table:
    """Sample at most `limit` rows for model fitting, selected and ordered by a hash of `key_columns`."""
    uniform = deterministic_uniform(*key_columns)
    return (
        df.filter(uniform * df.count() < 1.1 * limit)
        .orderBy(uniform)
        .limit(limit)
        .toArrow()
    )
