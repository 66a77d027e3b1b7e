from __future__ import annotations

import hashlib

import numpy as np
import pytest

from reelhouse.llm import queries, repeated_passages, words
from reelhouse.llm.repeated_passages import remove_repeated_passages
from reelhouse.llm.tables import read_table
from tests.helpers import assert_rows_equal, fail_first_task_attempts, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    create_documents_df,
    replace_random_words,
    generate_text,
    windows,
    add_extra_columns,
)


def brute_force_remove_repeated_passages(rows, ngram_size):
    """Yield each row's ID, word count, removed word count and remaining words joined by spaces."""
    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            windows(split_on_whitespace(text), ngram_size) if doc_id is not None else ()
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        tokens, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate(windows(tokens, ngram_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        yield doc_id, len(tokens), len(removed_positions), " ".join(
            token for i, token in enumerate(tokens) if i not in removed_positions
        )


def assert_matches_brute_force(documents, rows, ngram_size, **options):
    result = remove_repeated_passages(documents, ngram_size, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeated_passages(rows, ngram_size), key=repr
    )


def test_keeps_passage_in_first_document_and_preserves_whitespace_in_others(spark):
    rows = [(2, "Intro:\n\na b\tc  then\na b c"), (1, "a b c a b c"), (3, "A b c ab c")]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), 3
        ).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        "a b c a b c",
        "Intro:\n\nthen\n",
        "A b c ab c",
    ]
    assert [tuple(span) for span in result[2].removed] == [(1, 4), (5, 8)]


def test_overlapping_source_ngrams_are_matched_independently(spark):
    rows = [(1, "a b c d"), (2, "b c d x a b c"), (3, "x a"), (4, "b c y")]
    assert_matches_brute_force(create_documents_df(spark, rows), rows, 3)


@pytest.mark.parametrize(
    ("vocabulary", "size", "passes"), [(2, 9, 1), (4, 5, 3), (300, 1, 2)]
)
def test_random_texts_with_many_repeats_match_brute_force(
    spark, vocabulary, size, passes
):
    rows = [
        ((i * 37) % 101 - 50, generate_text(i, i % 60, vocabulary)) for i in range(100)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, rows), rows, size, passes=passes
    )


def test_edge_case_texts_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "p q r"),
        (20, "p q r"),
        (20, "p q r"),
        (20, "s t u v"),
        (21, "t u v p q"),
    ]
    documents = add_extra_columns(
        create_documents_df(spark, rows), "shard", "n_words", "removed", "source_id"
    )
    assert_matches_brute_force(documents, rows, 2)
    assert_rows_equal(
        remove_repeated_passages(documents, 50).select("doc_id", "text"), rows
    )


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_long_duplicates_and_common_passage_span_multiple_automata(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_LETTERS", 20_000)
    monkeypatch.setattr(repeated_passages, "BUCKET_TEXT_BYTES", 10_000)
    long_text = generate_text("long", 60_000)
    passage = generate_text("passage", 60)
    rows = [
        (-2, long_text),
        (-1, replace_random_words(long_text, 1, 9)),
        *(
            (i, f"{generate_text(i, 20)} {passage} {generate_text(-i, 5)}")
            for i in range(500)
        ),
    ]
    assert_matches_brute_force(
        fail_first_task_attempts(create_documents_df(spark, rows)), rows, 13
    )


def test_fingerprint_collisions_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr(words, "scramble", lambda values: values % np.uint64(7))
    rows = [(i, generate_text(i, 30)) for i in range(20)]
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, rows), 4).select(
            "doc_id", "text"
        ),
        rows,
    )


def test_corpus_report_matches_brute_force(spark, corpus):
    rows = rows_of(read_table(spark, corpus, "documents").select("doc_id", "text"))
    expected = [
        (*fields, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *fields, remaining_text in brute_force_remove_repeated_passages(rows, 13)
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)
