from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.near_duplicates import (
    TensoredBands,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelhouse.llm.shingles import SimilarityCriteria, find_cross_group_candidates
from reelhouse.llm.tables import read_table
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    split_on_whitespace,
    create_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    add_extra_columns,
)


def build_shingle_sets(rows, size=5):
    return {
        doc_id: shingles(split_on_whitespace(ascii_lower(text)), size)
        for doc_id, text in rows
    }


def find_similar_pairs(shingle_sets, threshold_pct):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                yield left_id, right_id


def brute_force_near_duplicates(rows, threshold_pct, size=5):
    shingle_sets = build_shingle_sets(rows, size)
    group_by_doc = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in find_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted((group_by_doc[left_id], group_by_doc[right_id]))
        if low != high:
            group_by_doc = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_by_doc.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_by_doc.items()
    ]


def test_tensoring_builds_many_tables_from_few_minhashes():
    bands = TensoredBands.for_threshold(0.85)
    assert (bands.collections * bands.hashes_each, bands.tables) == (96, 276)
    assert bands.miss_chance(0.85) <= 1e-6 and bands.miss_chance(0.2) > 0.999


def test_transitive_matches_threshold_boundaries_edge_cases_and_long_texts(spark):
    base_words = generate_text("base", 400).split()
    long_text = generate_text("long", 200_000)
    chain = [" ".join(base_words[start : start + 104]) for start in range(0, 120, 8)]
    boundary_words = generate_text("edge", 104).split()
    boundary_texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]).upper(),
        " ".join(boundary_words[21:]),
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "a b",
                "a  b\n",
                "b a",
                *chain[::-1],
                *boundary_texts,
            ],
            -5,
        )
    )
    rows += [(2**40, long_text), (2**41, replace_random_words(long_text, 0, 50))]
    expected = brute_force_near_duplicates(rows, 80)
    assert [is_kept for *_, is_kept in expected[-5:]] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert_rows_equal(find_near_duplicates(create_documents_df(spark, rows)), expected)


def test_finds_all_matches_in_large_buckets(spark, at_scale):
    original = generate_text("original", 120)
    boilerplate = generate_text("boilerplate", 100)
    texts = [original] * 50 + [
        replace_random_words(original, i, 1 + i % 5) for i in range(150)
    ]
    texts += [f"{boilerplate} {generate_text(i // 2, 22)} tail{i}" for i in range(120)]
    rows = list(enumerate(texts[::-1]))
    assert_rows_equal(
        find_near_duplicates(
            create_documents_df(spark, rows), SimilarityCriteria(0.85)
        ),
        brute_force_near_duplicates(rows, 85),
    )


def test_finds_pairs_that_match_no_bucket_leader(spark):
    # One MinHash per half-key and a small vocabulary fill every bucket with dissimilar texts.
    rows = [(i, generate_text(i, 22, vocabulary=24)) for i in range(150)]
    result = find_near_duplicates(
        create_documents_df(spark, rows),
        SimilarityCriteria(0.8, 1),
        TensoredBands(16, 1),
    )
    assert_rows_equal(result, brute_force_near_duplicates(rows, 80, size=1))


def test_cross_group_candidates_exclude_boilerplate_and_same_group_pairs(spark):
    original = generate_text("original", 200)
    boilerplate = generate_text("boilerplate", 100)
    rows = [(i, replace_random_words(original, i, 1)) for i in range(40)]
    rows += [(i, f"{boilerplate} {generate_text(i, 30)}") for i in range(40, 80)]
    shingle_sets = build_shingle_sets(rows)
    grouped_rows = [
        (doc_id, doc_id if doc_id >= 39 else 0, len(shingle_sets[doc_id]), text)
        for doc_id, text in rows
    ]
    documents = create_small_dataframe(
        spark, grouped_rows, "doc_id long, group long, n_shingles long, text string"
    )
    pairs = {
        tuple(sorted(pair))
        for pair in rows_of(
            find_cross_group_candidates(documents, SimilarityCriteria()).select(
                "doc_id", "other_id"
            )
        )
    }
    assert pairs == {(i, 39) for i in range(39)}


def test_deduplication_preserves_columns_and_null_ids_and_drops_duplicate_rows(spark):
    text = generate_text(1, 50)
    extra_columns = ("kept", "group", "text_hash")
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, "short"),
        (None, text),
        (3, None),
        (4, None),
    ]
    documents = add_extra_columns(
        create_documents_df(spark, rows), *extra_columns
    ).select("text", "doc_id", *extra_columns)
    assert_rows_equal(
        drop_near_duplicates(documents),
        [(text, doc_id, *extra_columns) for doc_id, text in (rows[0], *rows[3:])],
    )


def test_compares_every_text_of_a_duplicate_id(spark):
    long_text = generate_text("long", 90)
    short_text = generate_text("short", 40)
    other_text = generate_text("other", 60)
    expected_rows = [(1, long_text), (2, short_text), (4, f"{other_text} more")]
    documents = create_documents_df(
        spark,
        [*expected_rows, (2, long_text), (3, f"{short_text} more"), (4, other_text)],
    )
    assert_rows_equal(drop_near_duplicates(documents), expected_rows)
    expected_groups = [
        (1, 86, 1, True),
        (2, 86, 1, False),
        (3, 37, 1, False),
        (4, 57, 4, True),
    ]
    assert_rows_equal(find_near_duplicates(documents), expected_groups)


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityCriteria(0)


def test_corpus_report_matches_brute_force(spark, corpus):
    rows = rows_of(read_table(spark, corpus, "documents").select("doc_id", "text"))
    assert_rows_equal(
        queries.near_duplicate_groups(spark, corpus),
        brute_force_near_duplicates(rows, 85),
    )


def test_heavily_duplicated_row_is_kept_once(spark, at_scale):
    unique_rows = [(i, generate_text(i, 30)) for i in range(10, 210)]
    repeated_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 20)),
        (3, None),
        (None, "no id"),
        (None, "another"),
    ]
    rows = [
        *unique_rows,
        *repeated_rows,
        *repeated_rows,
        *[repeated_rows[0]] * 100,
        (2, generate_text(1, 30)),
        (2, generate_text(1, 30)),
    ]
    documents = add_extra_columns(
        create_documents_df(spark, rows), "row", "digest", "count"
    )
    deduplicated = drop_near_duplicates(
        documents.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    )
    assert deduplicated.columns == [*documents.columns, "tags"]
    assert_rows_equal(
        deduplicated.drop("tags"),
        [(*row, "row", "digest", "count") for row in (*unique_rows, *repeated_rows)],
    )
