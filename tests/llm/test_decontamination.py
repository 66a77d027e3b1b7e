from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from reelhouse.llm import queries, words
from reelhouse.llm.decontamination import decontaminate, find_contamination
from reelhouse.llm.tables import TABLE_SCHEMAS, read_table
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, get_query_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    shingles,
    windows,
    add_extra_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids"]


def tokenize_normalized(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in shingles(tokenize_normalized(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize_normalized(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, TABLE_SCHEMAS["benchmark"])


def test_ignores_case_and_punctuation_and_preserves_clean_text(spark):
    # The benchmark question is synthetic.
    benchmark = create_benchmark_df(spark, [(7, "What is two plus two?")])
    rows = [
        (1, "Quiz:\nWHAT, is_two (plus) TWO? Four."),
        (2, "What is two minus one?"),
        (3, None),
    ]
    documents = add_extra_columns(
        create_documents_df(spark, rows), "found", "hit_words"
    )
    clean_rows = [(*row, "found", "hit_words") for row in rows[1:]]
    assert_rows_equal(decontaminate(documents, benchmark, 4), clean_rows)
    assert_rows_equal(
        decontaminate(documents, benchmark, 4, "spans"),
        [(1, "Quiz:\nFour.", "found", "hit_words"), *clean_rows],
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 150])
def test_short_duplicate_and_edge_case_items_across_broadcast_sizes(
    spark, broadcast_bytes
):
    items = [(i, generate_text(i, 3 + i % 6, 5)) for i in range(14)]
    items += [
        items[3],
        (100, items[3][1]),
        (None, "one"),
        *((50, text) for text in EDGE_CASE_TEXTS if text != "one"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(-i, 40, 5) for i in range(40)),
                generate_text("long", 400_000, 40),
            ]
        )
    ]
    rows += [rows[9], (None, rows[9][1])]
    documents = add_extra_columns(
        create_documents_df(spark, rows), "n_words", "more", "fields"
    )
    result = find_contamination(
        documents, create_benchmark_df(spark, items), 4, broadcast_bytes
    )
    assert_rows_equal(
        result.select(*RESULT_COLUMNS, "more", "fields"),
        [(*row, "more", "fields") for row in brute_force_contamination(rows, items, 4)],
    )


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(words, "scramble", lambda values: values % np.uint64(3))
    items = [(1, generate_text(1, 30))]
    rows = [(1, generate_text(1, 10)), (2, generate_text(2, 30))]
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), 4
    )
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), brute_force_contamination(rows, items, 4)
    )


def test_empty_tables(spark):
    assert_rows_equal(
        decontaminate(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        ),
        [(1, "a")],
    )
    assert_rows_equal(
        decontaminate(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, "a")]),
            remove="spans",
        ),
        [],
    )


def test_corpus_report_uses_one_scan_and_no_shuffle(spark, corpus):
    rows = rows_of(read_table(spark, corpus, "documents").select("doc_id", "text"))
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force_contamination(
            rows, rows_of(read_table(spark, corpus, "benchmark")), 10
        )
    ]
    report = queries.benchmark_overlap(spark, corpus)
    assert (
        "Exchange" not in get_query_plan(report)
        and get_query_plan(report).count("benchmark_hits(") == 1
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(report, expected)
