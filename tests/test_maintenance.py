"""Tests for store state after maintenance jobs. Their return values are checked against SQL in the query tests."""

from __future__ import annotations

import pytest

from reelhouse.operators import quality
from reelhouse.plans import integrity, maintenance
from reelhouse.schemas import STORED_TABLES
from tests.example import NO_METADATA
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    create_table_df,
    rows_of,
)


@pytest.fixture
def filled(awkward):
    return awkward.working_store(*STORED_TABLES)


def test_cascade_delete_removes_exactly_the_reported_rows(awkward, filled):
    before = filled.snapshot()
    requests_df = awkward.read("delete_requests")
    deleted_rows = integrity.cascade_delete(filled, requests_df).collect()
    for name, table in STORED_TABLES.items():
        deleted_keys = {
            tuple(row[column] for column in table.key)
            for row in deleted_rows
            if row.table_name == name
        }
        assert deleted_keys
        assert_rows_equal(
            filled.read(name),
            [
                row
                for row in rows_of(before.read(name))
                if row[: len(table.key)] not in deleted_keys
            ],
        )
    assert integrity.cascade_delete(filled, requests_df).isEmpty()


def test_repair_restores_referential_integrity_without_data_loss(filled):
    before = filled.snapshot()
    with pytest.raises(quality.ConstraintError, match="dangling"):
        quality.validate_constraints(before.tables())
    integrity.repair_references(filled)
    assert integrity.repair_references(filled).isEmpty()

    after = filled.snapshot()
    assert quality.find_foreign_key_violations(after.tables()).isEmpty()
    for name in ("movie_genres", "ratings"):
        assert_rows_equal(
            after.read(name).union(after.read(f"dangling_{name}")),
            rows_of(before.read(name)),
        )


def test_backfill_updates_only_metadata_of_unenriched_movies(sample):
    store = sample.working_store("movies")
    before = rows_of(store.read("movies"))
    metadata_by_id = {
        row[0]: row[2:]
        for row in rows_of(
            maintenance.backfill_metadata(store, sample.read("responses"))
        )
    }
    assert set(metadata_by_id.values()) != {NO_METADATA}
    assert_rows_equal(
        store.read("movies"),
        [
            (*row[:4], *metadata_by_id[row[0]]) if row[4:] == NO_METADATA else row
            for row in before
        ],
    )

    after_first_run = store.snapshot()
    maintenance.backfill_metadata(store, sample.read("responses"))
    assert_tables_equal(store.snapshot(), after_first_run)


def test_merge_by_external_id_keeps_genres_and_one_rating_per_user(filled):
    movies, movie_genres, ratings = (
        rows_of(filled.read(name)) for name in ("movies", "movie_genres", "ratings")
    )
    canonical_ids = {
        movie[0]: min(other[0] for other in movies if other[4] == movie[4])
        for movie in movies
        if movie[4]
    }
    merged_ratings = rows_of(
        maintenance.merge_by_external_id(filled).drop("source_movie_id")
    )
    merged_ids = {row[1] for row in merged_ratings}

    assert_rows_equal(
        filled.read("movies"),
        [
            movie
            for movie in movies
            if canonical_ids.get(movie[0], movie[0]) == movie[0]
        ],
    )
    assert_rows_equal(
        filled.read("movie_genres"),
        {(canonical_ids.get(movie, movie), genre) for movie, genre in movie_genres},
    )
    assert_rows_equal(
        filled.read("ratings"),
        merged_ratings
        + [row for row in ratings if canonical_ids.get(row[1]) not in merged_ids],
    )
    assert maintenance.merge_by_external_id(filled).isEmpty()


def test_count_violations_covers_all_constraint_types(spark):
    invalid_tables = {
        "movies": [(1, "A"), (1, "B"), (2, None)],
        "genres": [(1, "Drama"), (2, "Drama")],
        "movie_genres": [(1, 1), (9, 9)],
        "users": [(1,), (None,)],
        "ratings": [(1, 1, 4.0), (1, 1, float("nan")), (9, 1, 3.0)],
    }
    assert_rows_equal(
        quality.count_violations(
            {
                name: create_table_df(spark, STORED_TABLES[name], rows)
                for name, rows in invalid_tables.items()
            }
        ),
        [
            ("movies", "duplicate_key", 2),
            ("movies", "null_title", 1),
            ("genres", "duplicate_key", 2),
            ("movie_genres", "dangling_movie_id", 1),
            ("movie_genres", "dangling_genre_id", 1),
            ("users", "null_user_id", 1),
            ("ratings", "duplicate_key", 2),
            ("ratings", "null_rating", 1),
            ("ratings", "dangling_user_id", 1),
        ],
    )
