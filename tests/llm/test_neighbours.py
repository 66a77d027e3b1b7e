from __future__ import annotations

import math

import numpy as np
import pytest

from reelhouse.llm import neighbours, queries
from reelhouse.llm.neighbours import (
    build_index,
    depth_for_recall,
    nearest_cells,
    search,
)
from reelhouse.llm.tables import read_table
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import add_extra_columns

UNLIMITED = 10**9


def create_embeddings_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows, query_rows, k):
    for query_id, query in query_rows:
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


def recall(result, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in result}
    ) / len(expected_pairs)


def test_nearest_cells_yields_non_empty_cells_by_summed_distance_up_to_depth():
    rng = np.random.default_rng(0)
    left_distances = rng.random(9)
    right_distances = rng.random(7)
    sizes = rng.integers(0, 4, 63)
    expected = [
        cell
        for cell in np.argsort(np.add.outer(left_distances, right_distances).ravel())
        if sizes[cell]
    ]
    assert (
        list(nearest_cells(left_distances, right_distances, sizes, UNLIMITED))
        == expected
    )
    assert (
        list(nearest_cells(left_distances, right_distances, sizes, 20))
        == expected[: np.searchsorted(np.cumsum(sizes[expected]), 20) + 1]
    )


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(1)
    centroids = 4 * rng.normal(size=(60, 17))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(0, 60, 6000)] + rng.normal(size=(6000, 17))
            ).tolist()
        )
    )
    embeddings = create_embeddings_df(spark, rows)
    index = build_index(embeddings, sample_rows=2000)
    depth = depth_for_recall(index, 10)
    assert index.cell_sizes.sum() == 6000 and depth < 600
    result = rows_of(search(index, embeddings.filter("vec_id % 20 = 0"), 10, depth))
    assert recall(result, brute_force_knn(rows, rows[::20], 10)) >= 0.9


def test_heavily_duplicated_vector_spans_blocks_and_ties_break_by_smallest_id(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "MIN_BLOCK_ROWS", 1)
    vectors = np.random.default_rng(2).normal(size=(600, 4)).tolist()
    rows = [
        (vec_id, vectors[0] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings = create_embeddings_df(spark, rows)
    result = search(
        build_index(embeddings), embeddings.filter("vec_id % 10 = 0"), 5, UNLIMITED
    )
    assert_rows_equal(result, brute_force_knn(rows, rows[::10], 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (1, [0.0, 2.0]), (2, [-3.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    embeddings = add_extra_columns(
        create_embeddings_df(spark, rows), "vector", "cell", "score", "query_id"
    )
    assert_rows_equal(
        search(build_index(embeddings), embeddings),
        brute_force_knn(valid_rows, dict(valid_rows).items(), 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_rows_when_there_are_no_neighbours(spark, rows):
    embeddings = create_embeddings_df(spark, rows)
    assert search(build_index(embeddings), embeddings).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_and_exact_scores_on_corpus(spark, data_root, size):
    corpus = str(data_root / size)
    vectors = dict(
        rows_of(read_table(spark, corpus, "embeddings").select("vec_id", "embedding"))
    )
    result = rows_of(queries.nearest_neighbours(spark, corpus))
    ground_truth = list(
        brute_force_knn(
            vectors.items(), [row for row in vectors.items() if row[0] % 100 == 0], 10
        )
    )
    assert len(result) == len(ground_truth) and recall(result, ground_truth) >= 0.9
    assert all(
        math.isclose(score, math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in result
    )
