from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from reelhouse.plans import housekeeping
from reelhouse.session import create_small_dataframe, with_settings
from reelhouse.sources.buckets import BucketSpec
from reelhouse.sources.dataset import Dataset
from reelhouse.sources.store import NotInStoreError, PublishConflictError, Store
from tests.datasets import write_dataset
from tests.helpers import assert_rows_equal, get_query_plan


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, pairs, "id bigint, value string"
    )


def publish_upsert(store, updates_df):
    txn = store.draft()
    txn.upsert("t", updates_df, ["id"])
    txn.publish()


def test_writes_become_visible_atomically_on_publish(store, rows):
    store.replace_all({"a": rows((1, "old")), "b": rows((1, "old"))})
    txn = store.draft()
    txn.replace("a", rows((2, "new")))
    txn.append("b", rows((2, "new")))
    assert store.snapshot().row_counts("abc") == {"a": 1, "b": 1, "c": 0}
    assert_rows_equal(store.read("a"), [(1, "old")])

    txn.publish()
    assert_rows_equal(store.read("a"), [(2, "new")])
    assert_rows_equal(store.read("b"), [(1, "old"), (2, "new")])
    assert_rows_equal(store.snapshot(1).read("a"), [(1, "old")])


def test_second_concurrent_publish_raises_conflict(store, rows):
    first_txn = store.draft()
    second_txn = store.draft()
    first_txn.replace("t", rows((1, "first")))
    second_txn.replace("t", rows((1, "second")))
    first_txn.publish()
    with pytest.raises(PublishConflictError):
        second_txn.publish()
    assert_rows_equal(store.read("t"), [(1, "first")])


def test_rejects_unknown_table_and_schema_mismatch(store, rows):
    store.replace("t", rows((1, "x")))
    with pytest.raises(NotInStoreError, match="no table named other"):
        store.read("other")
    with pytest.raises(ValueError, match="has the columns"):
        store.draft().append("t", rows((2, "y")).drop("value"))


def test_upserted_table_returns_latest_rows_without_shuffle(store, rows):
    store.replace("t", rows((0, "base"), (9, "base"), (None, "base")))
    for i in range(5):
        publish_upsert(store, rows((i % 3, None if i == 4 else str(i))))
    publish_upsert(store, rows((None, "new")))
    expected = [(0, "3"), (1, None), (2, "2"), (9, "base"), (None, "new")]
    assert "Exchange" not in get_query_plan(store.read("t"))
    assert_rows_equal(store.read("t"), expected)
    assert_rows_equal(store.snapshot().read_by_key("t"), expected)

    compacted = housekeeping.compact(store)
    assert len(compacted.files_of("t").folders) == 1
    assert_rows_equal(
        compacted.read_near("t", rows((2, None))).filter("id = 2"), [(2, "2")]
    )


def test_upsert_overwrites_rows_adopted_from_older_store(spark, store, rows, tmp_path):
    for value in "abc":
        publish_upsert(store, rows((1, value)))
    new_store_txn = Store(spark, str(tmp_path / "young")).draft()
    new_store_txn.adopt("t", store.snapshot())
    new_store_txn.upsert("t", rows((1, "new")), ["id"])
    assert_rows_equal(new_store_txn.read("t"), [(1, "new")])


def test_group_by_bucket_key_avoids_shuffle(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's 100% a store"))
    bucket_spec = BucketSpec.for_session(spark, ["id"])
    txn = store.draft()
    txn.replace("t", bucket_spec.arrange(spark.range(100)), bucket_spec)
    txn.publish()

    counts_df = store.snapshot().read_by_key("t").groupBy("id").count()
    assert "Exchange" not in get_query_plan(counts_df)
    assert_rows_equal(counts_df, [(i, 1) for i in range(100)])
    assert len(list(Path(store.root).rglob("*.parquet"))) == bucket_spec.count
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_bucketing_can_be_disabled(spark, store):
    with with_settings(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        txn = store.draft()
        txn.replace("t", spark.range(3), BucketSpec.for_session(spark, ["id"]))
    assert txn.manifest.tables["t"].buckets is None
    assert txn.read_by_key("t").count() == 3


def test_copied_store_reads_from_new_location(spark, store, rows, tmp_path):
    store.replace("t", rows((1, "x")))
    copied_store = Store(spark, shutil.copytree(store.root, tmp_path / "copy"))
    assert all("/copy/" in path for path in copied_store.read("t").inputFiles())
    assert_rows_equal(copied_store.read("t"), [(1, "x")])


def test_rollback_publishes_earlier_tables_as_new_version(store, rows):
    store.replace("t", rows((1, "good")))
    store.replace_all({"t": rows((1, "bad")), "more": rows()})
    assert housekeeping.roll_back(store, 1).version == 3
    assert store.snapshot().names == ["t"]
    assert_rows_equal(store.read("t"), [(1, "good")])


def test_rejects_rollback_to_version_with_missing_files(spark, store, rows, tmp_path):
    store.replace("t", rows((1, "old")))
    store.replace("t", rows((1, "new")))
    pruned_root = shutil.copytree(
        store.root, tmp_path / "pruned", ignore=shutil.ignore_patterns("0000000001-*")
    )
    with pytest.raises(FileNotFoundError, match="which is gone"):
        housekeeping.roll_back(Store(spark, pruned_root), 1)


def test_store_in_dataset_directory_does_not_shadow_dataset_tables(
    spark, rows, tmp_path
):
    dataset_dir = str(write_dataset(tmp_path, {"stored_users": [(7,)]}))
    Store(spark, dataset_dir).replace("t", rows())
    assert_rows_equal(Dataset(spark, dataset_dir).read("stored_users"), [(7,)])


def test_rejects_rollback_past_streaming_batch(store, rows):
    store.replace("t", rows())
    txn = store.draft()
    txn.manifest.stream_batches["job"] = 0
    txn.publish()
    with pytest.raises(ValueError, match="a stream has written"):
        housekeeping.roll_back(store, 1)


def test_unused_folders_exclude_retained_versions_and_open_transactions(store, rows):
    for _ in range(3):
        store.replace("t", rows())
    store.draft().replace("t", rows())

    def get_unused_versions(num_retained):
        return [
            int(Path(folder).name.split("-")[0])
            for folder in housekeeping.find_unused_folders(store, num_retained)
        ]

    assert (get_unused_versions(1), get_unused_versions(2), get_unused_versions(9)) == (
        [1, 2],
        [1],
        [],
    )
