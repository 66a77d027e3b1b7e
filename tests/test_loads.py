"""Tests for full and incremental loads: expected results for the example dataset and invariants for any export."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelhouse.operators import ratings
from reelhouse.operators.quality import ConstraintError, validate_constraints
from reelhouse.plans.export import Export
from reelhouse.plans.full_load import LoadOptions, load_export, load_parquet
from reelhouse.plans.incremental import merge_export
from reelhouse.queries.definitions import build_sql_definition
from reelhouse.schemas import RAW_MOVIES, RAW_RATINGS, STORED_TABLES
from reelhouse.session import with_settings
from reelhouse.sources import files
from tests import example
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows_equal,
    assert_tables_equal,
    create_table_df,
    fail_first_task_attempts,
    get_query_plan,
    rows_of,
    work_done,
)

INPUT_TABLES = ("raw_movies", "raw_ratings", "responses")


@pytest.fixture(scope="module")
def export(awkward):
    return Export(*map(awkward.read, INPUT_TABLES))


@pytest.fixture(scope="module")
def loaded(awkward, export):
    return load_export(export, awkward.working_store())


@pytest.mark.parametrize("name", STORED_TABLES)
def test_example_tables(loaded_example, name):
    assert dict(loaded_example.read(name).dtypes) == STORED_TABLES[name].types
    assert_rows_equal(loaded_example.read(name), example.EXPECTED_TABLES[name])


def test_example_summary_counts_attempts(loaded_example):
    assert_rows_equal(loaded_example.read("summary"), [(8, 7, 0, 9, 0, 10, 7, 3, 9, 0)])


def test_example_reject_log(loaded_example):
    assert_rows_equal(
        loaded_example.read("rejects").drop("detail"),
        [
            ("movies", 3, "SKIP", "duplicate_movie", 3, None, 10),
            ("movies", 4, "ERROR", "lookup_exception", 4, None, None),
            ("movies", 6, "WARN", "lookup_miss", 6, None, None),
            ("movies", 8, "WARN", "lookup_http", 7, None, None),
            ("ratings", 5, "ERROR", "invalid_rating", 2, 2, None),
            ("ratings", 6, "SKIP", "orphan_rating", 99, 3, None),
            ("ratings", 7, "ERROR", "invalid_rating", 2, 4, None),
        ],
    )


def test_example_rejected_lines_include_source_location(loaded_example):
    assert_rows_equal(
        loaded_example.read("rejected_lines").drop("source", "src_order"),
        [
            ("movies.csv", 4, '3," Alpha (1995)",Horror', "duplicate_movie"),
            ("ratings.csv", 6, "2,2,,172800", "missing_value"),
            ("ratings.csv", 7, "3,99,4.0,1", "orphan"),
            ("ratings.csv", 8, "4,2,,1", "missing_value"),
        ],
    )


def test_movie_id_remapping_is_not_transitive_and_uses_last_duplicate(spark, store):
    movie_rows = [(1, 1, "A"), (2, 2, "B"), (3, 2, "A"), (4, 3, "A"), (5, 3, "B")]
    rating_rows = [(1, 7, 2, 1.0), (2, 7, 3, 2.0)]
    snapshot = load_export(
        Export(
            create_table_df(spark, RAW_MOVIES, movie_rows),
            create_table_df(spark, RAW_RATINGS, rating_rows),
        ),
        store,
    )
    assert_rows_equal(snapshot.read("ratings"), [(7, 1, 1.0, None), (7, 2, 2.0, None)])


def test_classify_ratings_avoids_shuffle_when_catalogue_exceeds_broadcast_threshold(
    spark,
):
    id_mapping_df = spark.range(50_000).selectExpr(
        "id AS movie_id", "IF(id = 7, 3, id) AS target_id"
    )
    ratings_df = spark.range(50_001).selectExpr(
        "id AS src_order", "1L AS user_id", "id AS movie_id", "4D AS rating"
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        classified_df = ratings.classify_ratings(ratings_df, id_mapping_df)
        assert "hashpartitioning" not in get_query_plan(classified_df)
    assert_rows_equal(
        classified_df.filter("NOT movie_id <=> target_id").select(
            "movie_id", "target_id", "verdict"
        ),
        [(7, 3, "accepted"), (50_000, None, "orphan")],
    )


def test_ratings_are_shuffled_and_written_once_when_broadcast_is_disabled(spark, store):
    movies_df = spark.range(100).selectExpr(
        "id AS src_order", "id AS movie_id", "string(id % 99) AS title", "'' AS genres"
    )
    ratings_df = spark.range(100_000).selectExpr(
        "id AS src_order",
        "id DIV 102 AS user_id",
        "id % 102 AS movie_id",
        "4D AS rating",
        "id AS epoch_seconds",
    )
    with with_settings(spark, NO_BROADCAST), work_done(spark) as metrics:
        snapshot = load_export(Export(movies_df, ratings_df), store)
    assert metrics["shuffled"] < 125_000 and metrics["wrote"] < 125_000
    assert snapshot.row_counts(["ratings", "quarantined_ratings"]) == {
        "ratings": 97_060,
        "quarantined_ratings": 1_960,
    }


def test_load_is_independent_of_physical_row_order(awkward, loaded, store):
    shuffled_dfs = (
        awkward.read(name).repartition(5).sortWithinPartitions(F.rand(3))
        for name in INPUT_TABLES
    )
    assert_tables_equal(load_export(Export(*shuffled_dfs), store), loaded)


def test_load_is_deterministic_under_task_retries(awkward, loaded, store, at_scale):
    retried = load_export(
        Export(
            *(fail_first_task_attempts(awkward.read(name)) for name in INPUT_TABLES)
        ),
        store,
    )
    assert_tables_equal(retried, loaded)
    assert_rows_equal(retried.read("summary"), rows_of(loaded.read("summary")))


def test_cancelled_load_preserves_existing_tables_and_rerun_overwrites_them(
    awkward, export, loaded
):
    def cancel_load(staged):
        assert_rows_equal(staged.read("movies"), rows_of(loaded.read("movies")))
        assert not files.exists(
            store.spark, files.join(store.root, "tables", "ratings")
        )
        raise InterruptedError

    store = awkward.working_store(*STORED_TABLES)
    before = store.snapshot()
    with pytest.raises(InterruptedError):
        load_export(export, store, LoadOptions(before_ratings=cancel_load))
    assert store.snapshot().manifest == before.manifest
    assert_tables_equal(load_export(export, store), loaded)


def test_constraint_violation_prevents_publish(export, store, monkeypatch):
    monkeypatch.setattr(ratings, "latest_ratings", ratings.project_ratings)
    with pytest.raises(ConstraintError, match="ratings: duplicate_key"):
        load_export(export, store)
    assert store.newest_version() == 0


def test_responses_are_not_read_when_enrichment_is_disabled(spark, awkward, store):
    paths = awkward.path("raw_movies"), None, "/no/such/replies"
    movies_df = load_parquet(
        spark, *paths, store.root, enrich=False, options=LoadOptions(["movies"])
    ).read("movies")
    assert {row[4:] for row in rows_of(movies_df)} == {example.NO_METADATA}


@pytest.mark.parametrize("job", [load_export, merge_export])
def test_null_src_order_prevents_publish(spark, store, job):
    invalid_export = Export(
        create_table_df(spark, RAW_MOVIES, [(1, 1, "A")]),
        create_table_df(spark, RAW_RATINGS, [(None, 1, 1, 4.0)]),
    )
    with pytest.raises(PySparkException, match="needs a src_order"):
        job(invalid_export, store)
    assert store.newest_version() == 0


def test_unknown_outputs_are_rejected(export, store):
    with pytest.raises(ValueError, match="no output named films"):
        LoadOptions(["films"])
    with pytest.raises(ValueError, match="no output named films"):
        merge_export(export, store, ["films"])


def test_merge_into_empty_store_matches_full_load(export, loaded, store):
    merged = merge_export(export, store).after
    assert_tables_equal(merged, loaded)
    validate_constraints(merged.tables())


def test_merge_is_idempotent(awkward, export):
    store = awkward.working_store(*STORED_TABLES)
    first_merge = merge_export(export, store)
    for name, change in first_merge.changes.items():
        assert_rows_equal(
            first_merge.after.read(name), rows_of(change.rows.drop("action", "is_new"))
        )

    second_merge = merge_export(export, store)
    assert {
        (change.inserted, change.updated) for change in second_merge.changes.values()
    } == {(0, 0)}
    assert_tables_equal(second_merge.after, second_merge.before)


def test_merge_without_enrichment_preserves_metadata_for_unchanged_titles(
    spark, loaded_example, store
):
    store.replace_all(loaded_example.tables(["movies", "rejected_lines"]))
    batch_df = create_table_df(
        spark, RAW_MOVIES, [(1, 10, "Alpha (1995)"), (2, 5, "No longer Gamma")]
    )
    merged = merge_export(Export(batch_df), store, ["movies", "rejects"]).after
    directors_df = (
        merged.read("movies")
        .filter("movie_id IN (5, 10)")
        .select("movie_id", "omdb_director")
    )
    assert_rows_equal(directors_df, [(5, None), (10, "A. One")])
    assert "rejected_lines" not in merged


def test_failed_merge_preserves_existing_tables(awkward, export):
    def raise_connection_error(requests_df):
        raise ConnectionError

    store = awkward.working_store(*STORED_TABLES)
    before = store.snapshot()
    with pytest.raises(ConnectionError):
        merge_export(
            Export(export.raw_movies, export.raw_ratings, raise_connection_error), store
        )
    assert files.exists(store.spark, files.join(store.root, "tables", "ratings"))
    assert store.snapshot().manifest == before.manifest
    assert_matches_sql(
        merge_export(export, store).report(),
        build_sql_definition("incremental_load"),
        awkward,
    )


@pytest.mark.parametrize(("partitions", "buckets"), [(3, 8), (8, 8), (12, 12)])
def test_merge_writes_one_file_per_bucket(
    spark, awkward, export, loaded, store, partitions, buckets
):
    load_export(
        Export(export.raw_movies, export.raw_ratings.filter("src_order < 0")),
        store,
        LoadOptions(["ratings"]),
    )
    with with_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        result = merge_export(export, store, ["ratings"])
        assert ("Bucketed: true" in get_query_plan(result.changes["ratings"].rows)) == (
            buckets == 8
        )
    assert len(result.after.read("ratings").inputFiles()) == buckets
    assert_rows_equal(
        result.after.read_by_key("ratings"), rows_of(loaded.read_by_key("ratings"))
    )
