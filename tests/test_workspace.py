from __future__ import annotations

from types import SimpleNamespace

import pytest

from reelhouse import workspace
from reelhouse.session import run_concurrently, with_settings
from reelhouse.sources import files


def create_fake_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_root_uses_cluster_checkpoint_dir():
    cluster_session = create_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_root(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(create_fake_session(master, {}))


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return workspace.materialize(spark.range(1), "test").inputFiles()[0]

    unscoped_path = write_scratch_file()
    with pytest.raises(InterruptedError), workspace.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)
        raise InterruptedError
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, unscoped_path)


def test_with_settings_restores_original_config(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "5",
    }
    with with_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
