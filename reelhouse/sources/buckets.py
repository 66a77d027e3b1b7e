"""Parquet folders bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

Each bucket has its own files, so a small change reads and rewrites only the buckets that contain its keys.

Spark reads bucketing metadata only from its catalog, so a folder is temporarily registered as an external table while
it is written or opened; dropping an external table does not delete its files. If the catalog must not be modified, set
`spark.sql.sources.bucketing.enabled` to false to use unbucketed folders instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import get_shuffle_partitions, with_shared_settings
from reelhouse.sources import files

# Spark encodes the bucket ID in each file name.
_BUCKET_ID_PATTERN = r"_([0-9]+)\.c[0-9]+\."
# At this many keys per bucket, almost every bucket is affected, so the remaining keys are not scanned.
KEYS_PER_BUCKET = 8
# A store retains every version of a rewritten bucket, so use stronger compression than Spark's default.
COMPRESSION = "zstd"
# After `arrange`, each task holds one bucket, but Spark still sorts by bucket ID unless concurrent writers are enabled.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def bucketing_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.sources.bucketing.enabled").lower() == "true"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, assigned by hashing the `key` columns."""

    key: Sequence[str]
    count: int

    @classmethod
    def for_session(
        cls, spark: SparkSession, key: Sequence[str], at_least: int = 1
    ) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition, so rows shuffled on `key` need no repartitioning."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            list(key), min(max(get_shuffle_partitions(spark), at_least), max_buckets)
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to match the buckets. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *self.key)

    def touched_by(self, keys: DataFrame) -> set[int] | None:
        """Return the bucket IDs for these keys, or None for all buckets. Reads only a bounded number of keys."""
        key_limit = KEYS_PER_BUCKET * self.count
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys.select(F.pmod(F.hash(*self.key), self.count)).take(
                key_limit
            )
        ]
        return set(bucket_ids) if len(bucket_ids) < key_limit else None

    def write(self, df: DataFrame, path: str) -> list[int]:
        """Write `df` to a new folder and return the IDs of the buckets written.

        Partition `df` with `arrange` first; otherwise every task writes a file for every bucket.
        """
        spark = df.sparkSession
        with _temp_table_name(spark) as name, with_shared_settings(
            spark, _UNSORTED_WRITE_SETTINGS
        ):
            writer = (
                df.write.format("parquet")
                .option("compression", COMPRESSION)
                .bucketBy(self.count, *self.key)
            )
            writer.option("path", files.qualify_path(spark, path)).saveAsTable(name)
        return sorted(
            {
                int(n)
                for name in files.list_names(spark, path)
                for n in re.findall(_BUCKET_ID_PATTERN, name)
            }
        )

    def read(
        self, spark: SparkSession, path: str, ddl: str, bucket_ids: Sequence[int]
    ) -> DataFrame:
        """Read the given buckets from a folder written with this spec, pruning the files of all other buckets."""
        with _temp_table_name(spark) as name:
            bucket_clause = (
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
            )
            create_sql = f"CREATE EXTERNAL TABLE {name} ({ddl}) USING parquet {bucket_clause} LOCATION :path"
            spark.sql(create_sql, args={"path": files.qualify_path(spark, path)})
            return spark.read.option(
                "pathGlobFilter", self.file_pattern(bucket_ids)
            ).table(name)

    def file_pattern(self, bucket_ids: Sequence[int]) -> str:
        """Return a glob pattern that matches the files of the given buckets."""
        if len(bucket_ids) == self.count:
            return "part-*"
        return (
            f"part-*_{{{','.join(f'{bucket_id:05d}' for bucket_id in bucket_ids)}}}.c*"
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"reelhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
