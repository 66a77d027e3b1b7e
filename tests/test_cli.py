from __future__ import annotations

import pytest

from reelhouse import cli
from reelhouse.queries.definitions import build_sql_definition
from reelhouse.schemas import DELETE_REQUESTS, RESPONSES, STORED_TABLES
from reelhouse.streaming.index import JOBS, StreamInputs
from tests import example
from tests.helpers import assert_matches_sql, assert_rows_equal, create_table_df


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_store_lifecycle_end_to_end(spark, run, store, example_files, tmp_path):
    export_args = ["--movies", example_files[0], "--ratings", example_files[1]]
    create_table_df(spark, RESPONSES, example.RESPONSES).write.parquet(
        str(tmp_path / "replies")
    )
    create_table_df(spark, DELETE_REQUESTS, [(1, 7)]).write.parquet(
        str(tmp_path / "requests")
    )
    (tmp_path / "titles.sql").write_text("SELECT 1; SELECT title FROM movies;")

    assert "orphan_rating" in run("load", store.root, *export_args)
    assert "hit" in run("backfill", store.root, "--responses", tmp_path / "replies")
    assert 'New "Name" (1989)' in run("report", store.root)
    run("delete", store.root, tmp_path / "requests")
    assert "1989" not in run("sql", store.root, "SELECT title FROM movies")
    assert "1989" in run(
        "sql", store.root, "--version", 1, "--file", tmp_path / "titles.sql"
    )
    assert "inserted" in run("merge", store.root, *export_args)
    assert "tables/movies/0000000001-" in run("compact", store.root)
    assert "is sound" in run("check", store.root)

    run("roll-back", store.root, 2)
    for name, rows in example.EXPECTED_TABLES.items():
        assert_rows_equal(store.read(name), rows)


def test_check_fails_until_store_is_repaired(run, sample):
    root = sample.working_store(*STORED_TABLES).root
    assert "dangling" in run("check", root, status=1)
    run("repair", root)
    run("check", root)


def test_query_writes_full_result(spark, run, sample, tmp_path):
    run("query", "rating_by_year", sample.folder, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        build_sql_definition("rating_by_year"),
        sample,
    )


def test_queries_do_not_modify_source_store(run, loaded_example, store):
    root = loaded_example.store.root
    assert "Drama|Sci-Fi" in run("query", "movie_mart", root, "--keep", store.root)
    run("query", "predict_ratings", root, "--keep", store.root)
    assert {"movie_mart", "movie_biases", "scorecard"} <= set(store.snapshot().names)

    run("query", "repair_references", root)
    assert loaded_example.store.newest_version() == loaded_example.version
    assert "no model or mart" in run(
        "query", "top_genres", root, "--keep", store.root, status=1
    )


def test_stream_processes_backlog_in_micro_batches(run, awkward, store, tmp_path):
    awkward.read("responses").repartition(3).write.parquet(str(tmp_path / "inbox"))
    run(
        "stream",
        store.root,
        "lookup_health",
        "--responses",
        tmp_path / "inbox",
        "--max-files",
        2,
    )
    assert store.snapshot().manifest.stream_batches == {"lookup_health": 1}
    assert_matches_sql(
        store.read("lookup_health"),
        build_sql_definition("stream_lookup_health"),
        awkward,
    )


def test_stream_publishes_open_sessions_after_single_batch(run, awkward, tmp_path):
    awkward.read("raw_ratings").write.parquet(str(tmp_path / "inbox"))
    store = awkward.working_store()
    run("stream", store.root, "rating_sessions", "--ratings", tmp_path / "inbox")
    assert_matches_sql(
        store.read("open_sessions"),
        build_sql_definition("stream_rating_sessions"),
        awkward,
    )


@pytest.mark.parametrize("name", JOBS)
def test_streaming_job_builds_and_reports_missing_input(
    spark, loaded_example, tmp_path, name
):
    inputs = StreamInputs(
        spark, *[str(tmp_path)] * 3, loaded_example.store.root, expected_ratings=10
    )
    assert JOBS[name](inputs).rows.isStreaming
    with pytest.raises(ValueError, match="needs the input"):
        JOBS[name](StreamInputs(spark))


def test_backfill_from_service_requires_api_key(run, store, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    assert cli.API_KEY_VARIABLE in run(
        "backfill", store.root, "--service-url", "https://films.invalid/", status=1
    )


def test_load_rejects_swapped_input_files(run, store, example_files):
    swapped_args = ["--movies", example_files[1], "--ratings", example_files[0]]
    expected_error = "movies file ratings.csv lacks title; ratings file movies.csv lacks rating|userId"
    assert expected_error in run("load", store.root, *swapped_args, status=1)
    assert store.newest_version() == 0


def test_load_rejects_header_only_file_when_error_threshold_is_set(
    run, store, example_files, tmp_path
):
    (tmp_path / "cut.csv").write_text("userId,movieId,rating\n")
    export_args = [
        "--movies",
        example_files[0],
        "--ratings",
        tmp_path / "cut.csv",
        "--max-error-share",
        0.5,
    ]
    assert "ratings: the export has no rows" in run(
        "load", store.root, *export_args, status=1
    )
    assert store.newest_version() == 0


def test_export_with_mostly_orphan_ratings_can_be_loaded_and_replayed(
    run, store, tmp_path
):
    def write_export(movies, ratings):
        (tmp_path / "movies.csv").write_text(f"movieId,title\n{movies}")
        (tmp_path / "ratings.csv").write_text(f"userId,movieId,rating\n{ratings}")
        return (
            store.root,
            "--movies",
            tmp_path / "movies.csv",
            "--ratings",
            tmp_path / "ratings.csv",
        )

    load_args = write_export("1,A", "7,1,4\n7,2,1\n8,2,2")
    assert "2 of 3 rows are errors" in run(
        "load", *load_args, "--max-error-share", 0.5, status=1
    )
    run("load", *load_args)
    run("merge", *write_export("2,B", "7,2,5"))
    assert "superseded" in run("replay", store.root)
    assert_rows_equal(
        store.read("ratings").drop("rated_at"), [(7, 1, 4.0), (7, 2, 5.0), (8, 2, 2.0)]
    )


def test_user_errors_print_message_instead_of_traceback(run, store):
    assert "no table named movies" in run("report", store.root, status=1)
    assert "no version 9" in run("roll-back", store.root, 9, status=1)
    assert "PARSE_SYNTAX_ERROR" in run("sql", store.root, "SELEC 1", status=1)
