"""Scratch space for intermediate results, on storage shared by the whole cluster.

Lineage is truncated by writing a Parquet table there. Unlike cached blocks, the table survives executor loss; it
also gives Spark accurate size statistics and allows column pruning downstream.

This is the only module that deletes anything, and it only deletes directories that it named and created itself.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's directory under the shared root. It is created on first use and deleted on exit."""
    root = get_shared_root(spark)
    if root not in _run_folders:
        folder = files.join(root, f"reelhouse-{uuid.uuid4().hex}")
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _run_folders[root] = folder
    return _run_folders[root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the enclosing `scratch_scope` or the application exits."""
    return files.join(
        _scope_folder.get() or _get_run_folder(spark),
        f"{label}-{uuid.uuid4().hex[:12]}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in a long-running application."""
    folder = new_scratch_path(spark, "scope")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, label: str, read_with: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back. Use for results that are reused or must not change."""
    spark = read_with or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
