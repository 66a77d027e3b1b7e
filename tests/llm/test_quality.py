from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries, recipe
from reelhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    non_negative_slopes,
)
from reelhouse.llm.tables import read_table
from reelhouse.llm.text_signals import SIGNALS, text_signals
from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_extra_columns,
)


def generate_spam(seed):
    """Generate synthetic low-quality text with symbols between the words."""
    return generate_text(seed, 80).replace(" ", "$$$ ")


def test_text_signals_match_hand_computed_values():
    signals = dict(
        zip(
            SIGNALS,
            text_signals(pa.array(["x", "go go GO go,\n| 42! go go go", None]))[
                1
            ].tolist(),
        )
    )
    counts = [19, 9, 1, 1, 2, 1, 2, 1, 4, 1]
    assert signals == pytest.approx(
        dict(zip(SIGNALS, [np.log(10), *(count / 9 for count in counts)]))
    )


def test_negative_class_risk_is_clamped_at_zero():
    positive = np.array([2.0, 3.0])
    unlabelled = np.array([2.0, -9.0, -9.0, -9.0])
    assert not non_negative_slopes(positive, unlabelled, prior=0.9)[1].any()
    assert (non_negative_slopes(positive, unlabelled, prior=0.1)[1] > 0).all()


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_learns_prior_and_classes_without_negative_labels(spark, good_share):
    n_good = int(1500 * good_share)
    rng = random.Random(1)
    rows = [
        (
            i,
            (
                generate_text(i, rng.randrange(40, 120))
                if i < n_good
                else generate_spam(i)
            ),
        )
        for i in range(1500)
    ]
    documents = create_documents_df(spark, rows)
    model = fit_quality_model(
        documents, documents.filter(f"doc_id < {n_good} AND doc_id % 3 = 0")
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    retained_ids = {
        doc_id for doc_id, _ in rows_of(filter_by_quality(documents, model))
    }
    assert max(retained_ids) < n_good and len(retained_ids) >= 0.98 * n_good


def test_edge_case_rows_column_name_collisions_and_long_text_with_trailing_spam(spark):
    rows = [
        (i, generate_spam(i) if i % 4 == 0 else generate_text(i, 20 + i))
        for i in range(400)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        rows[1],
        (None, "a b"),
        (2000, f"{generate_text(0, 20_000)} {generate_spam(0) * 3000}"),
    ]
    documents = add_extra_columns(
        create_documents_df(spark, rows), "trusted", "signals", "score"
    )
    model = fit_quality_model(
        documents, documents.filter("doc_id < 400 AND doc_id % 2 = 1")
    )
    scores = dict(rows_of(documents.select("doc_id", model.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[1000], scores[1001], scores[1002]] == [0, 0, 0] and scores[
        2000
    ] < 0.3
    assert filter_by_quality(documents, model).columns == documents.columns


def test_null_ids_are_treated_as_unlabelled_even_when_frequent(spark, at_scale):
    rows = [
        (None, generate_spam(i)) if i % 3 == 0 else (i, generate_text(i, 80))
        for i in range(1500)
    ]
    documents = create_documents_df(spark, rows)
    model = fit_quality_model(
        documents, documents.filter("doc_id IS NULL OR doc_id % 2 = 0")
    )
    assert model.prior == pytest.approx(2 / 3, abs=0.05)
    assert filter_by_quality(documents, model).filter("doc_id IS NULL").isEmpty()


def test_score_defaults_to_half_without_trusted_documents(spark):
    empty_df = create_documents_df(spark, [])
    documents = create_documents_df(spark, [(1, "a"), (2, None)])
    assert_rows_equal(
        documents.select(fit_quality_model(documents, empty_df).score("text")),
        [(0.5,), (0.0,)],
    )
    assert_rows_equal(
        filter_by_quality(empty_df, fit_quality_model(empty_df, empty_df)), []
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_on_corpus(spark, data_root, size):
    corpus = str(data_root / size)
    scored = (
        queries.quality_scores(spark, corpus)
        .join(read_table(spark, corpus, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored) == read_table(spark, corpus, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in scored
                    if row.held_out and row.quality == quality
                ]
            )
            >= min_recall
        )


def test_held_out_and_negative_labels_do_not_influence_the_model(spark, corpus):
    documents, labels = (
        read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality",
        F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    assert recipe.train_quality_model(documents, labels) == recipe.train_quality_model(
        documents, flipped_labels.filter("quality = 1")
    )
