"""Storage maintenance: compaction, rollback and retention. These jobs never modify rows or delete files."""

from __future__ import annotations

from functools import partial

from reelhouse.session import run_concurrently
from reelhouse.sources import files
from reelhouse.sources.store import Snapshot, Store


def compact(store: Store) -> Snapshot:
    """Compact each multi-folder table into a single folder to minimise read cost."""
    txn = store.draft()
    run_concurrently(store.spark, [partial(txn.compact, name) for name in txn.names])
    return txn.publish()


def roll_back(store: Store, version: int) -> Snapshot:
    """Restore an earlier version by republishing its manifest, e.g. after a bad load. No data is copied."""
    txn = store.draft()
    target_manifest = store.snapshot(version).manifest
    if target_manifest.stream_batches != txn.manifest.stream_batches:
        raise ValueError(
            f"a stream has written since version {version} and would not deliver its rows again"
        )
    for path in (
        store.path_of(folder)
        for table in target_manifest.tables.values()
        for folder in table.folders
    ):
        if not files.exists(store.spark, path):
            raise FileNotFoundError(f"version {version} needs {path}, which is gone")
    txn.manifest = target_manifest
    return txn.publish()


def find_unused_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """List the folders not referenced by the latest `keep_versions` versions, for a retention policy to clean up.

    Folders that a running job has written for the next version are excluded.
    """
    if keep_versions < 1:
        raise ValueError("the newest version is always needed")
    latest = store.newest_version()
    retained = (
        store.snapshot(version)
        for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
    )
    in_use = {
        folder.path
        for snap in retained
        for table in snap.manifest.tables.values()
        for folder in table.folders
    }
    return [
        files.join(store.root, "tables", table, folder)
        for table in files.list_names(store.spark, files.join(store.root, "tables"))
        for folder in files.list_names(
            store.spark, files.join(store.root, "tables", table)
        )
        if f"tables/{table}/{folder}" not in in_use
        and folder < f"{latest + 1:010d}"
        and folder[0].isdigit()
    ]
