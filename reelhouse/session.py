"""Helpers for creating and working with a Spark session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Micro-batches and iterations repeat the same stages. Omitting the stage ID from generated class names lets them
# reuse compiled, JIT-warmed code, which makes an iterative job about twice as fast.
CODEGEN_REUSE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    **CODEGEN_REUSE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_PARTITION = 500_000

_shared_settings_lock = threading.Lock()
_shared_settings_refcounts: Counter[tuple] = Counter()
_shared_settings: dict[tuple, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The default settings affect only performance, not job results."""
    builder = SparkSession.builder.appName("reelhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_row_count(
    spark: SparkSession, row_count: int, rows_each: int = ROWS_PER_PARTITION
) -> int:
    """Return a partition count for cached or stateful data, which Spark never coalesces.

    The count scales with `row_count` and is capped at the session's shuffle partition count.
    """
    target_partitions = max(
        row_count // rows_each, spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def memory_bounded_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased for large inputs so that each task's rows fit in memory."""
    return max(row_count // ROWS_PER_PARTITION, get_shuffle_partitions(spark))


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def with_shared_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like `with_settings`, but reference-counted across threads: the last to exit restores the previous values."""
    key = (spark, *settings.items())
    with _shared_settings_lock:
        if not _shared_settings_refcounts[key]:
            _shared_settings[key] = ExitStack()
            _shared_settings[key].enter_context(with_settings(spark, settings))
        _shared_settings_refcounts[key] += 1
    try:
        yield
    finally:
        with _shared_settings_lock:
            _shared_settings_refcounts[key] -= 1
            if not _shared_settings_refcounts[key]:
                del _shared_settings_refcounts[key]
                _shared_settings.pop(key).close()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy while one action's straggler tasks finish. All actions complete before an error is
    raised, so no write is still in progress when the caller handles it.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
