"""Check queries against their SQL definitions on sample, edge-case and empty data, and with large-scale query plans."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelhouse.analytics import affinity
from reelhouse.models import biases
from reelhouse.operators import skew
from reelhouse.queries.definitions import build_sql_definition, has_sql_definition
from reelhouse.queries.index import all_queries
from reelhouse.sources.dataset import Dataset
from reelhouse.workspace import materialize
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import NO_BROADCAST, assert_matches_sql, get_query_plan, rows_of

QUERIES = all_queries()

# Maps each case to its dataset fixture and Spark session settings.
CASES = {
    "sample": ("sample", {}),
    "awkward": ("awkward", {"spark.sql.shuffle.partitions": "3"}),
    "awkward_at_scale": ("awkward", NO_BROADCAST),
    "empty": ("empty", {"spark.sql.shuffle.partitions": "2"}),
}


def check(name, data, settings):
    spark = data.spark.newSession()
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    result_df = QUERIES[name](spark, data.folder)

    plan = get_query_plan(result_df)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    ), plan
    if has_sql_definition(name):
        assert_matches_sql(result_df, build_sql_definition(name), data)
    else:
        # Smoke test only: models, approximate queries and content search have dedicated tests.
        assert bool(rows_of(result_df)) != data.read("stored_ratings").isEmpty()


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected checks concurrently, since a single query on tables this small leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(skew, "MIN_PIECE_ROWS", 1)
        futures = {}
        for params in selected_params:
            dataset, settings = CASES[params["case"]]
            data = request.getfixturevalue(dataset)
            futures[params["name"], params["case"]] = pool.submit(
                check, params["name"], data, settings
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "extend_movie_genres",
        "genre_affinity_rank",
        "genre_decade_cube",
        "incremental_load",
        "cascade_delete",
    ],
)
def test_results_stay_distinct_with_duplicate_movie_genres(spark, tmp_path, name):
    tables = generate_edge_case_tables()
    tables["stored_movie_genres"] += tables["stored_movie_genres"][::2]
    check(name, Dataset(spark, str(write_dataset(tmp_path, tables))), {})


@pytest.mark.parametrize(
    ("name", "module"),
    [("genre_affinity_rank", affinity), ("debiased_movie_ratings", biases)],
)
def test_iterative_queries_recover_from_cache_and_shuffle_loss(
    spark, awkward, monkeypatch, name, module
):
    def materialize_after_data_loss(df, label):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            removed_rdd_ids.append(rdd_id)
        return materialize(df, label)

    removed_rdd_ids = []
    monkeypatch.setattr(module, "materialize", materialize_after_data_loss)
    check(name, awkward, {})
    assert removed_rdd_ids


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
