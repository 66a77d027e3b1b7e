from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from reelhouse.llm.frames import materialise_frame
from reelhouse.llm.tables import TABLE_SCHEMAS, read_table
from reelhouse.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    add_extra_columns,
)

EXTRA_COLUMNS = ("score", "kept", "found", "copies", "key", "row")


def write_corpus(spark, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = add_extra_columns(
            create_small_dataframe(spark, tables.get(name, []), TABLE_SCHEMAS[name]),
            *EXTRA_COLUMNS,
        )
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # All texts are synthetic; the spam, duplicates and leaked benchmark question are injected deliberately.
    clean = {i: generate_text(i, 100 + i) for i in range(300)} | {
        300: generate_text("long", 100_000, 10**6)
    }
    spam = {
        i: generate_text(i, 90).replace(" ", " | ") for i in range(400, 460)
    } | dict(enumerate(EDGE_CASE_TEXTS[:3], 470))
    duplicates = {
        500: clean[1],
        501: replace_random_words(clean[200], 0, 2),
        502: clean[300],
    }
    question = generate_text("question", 30)
    contaminated = {
        600: f"{generate_text(600, 150)} {question} {generate_text(601, 20)}"
    }
    texts = clean | spam | duplicates | contaminated
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, None) for doc_id in clean if doc_id % 2 == 0] + [
        (None, None, None)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[5]],
        labels=labels,
        benchmark=[(1, question), (2, None)],
    )

    documents = original = read_table(spark, corpus_dir, "documents")
    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents.schema == original.schema
        documents = materialise_frame(stage(spark, documents, corpus_dir), name)
        stage_id_counts.append(
            Counter(row.doc_id for row in documents.select("doc_id").collect())
        )
    assert [set(id_counts) for id_counts in stage_id_counts[:3]] == [
        {*clean, *duplicates, *contaminated},
        {*clean, *contaminated},
        set(clean),
    ]
    assert stage_id_counts[0][5] == 2 and set(stage_id_counts[1].values()) == {1}
    assert stage_id_counts[3] == stage_id_counts[4] != stage_id_counts[2] and all(
        count <= 2 * stage_id_counts[2][doc_id]
        for doc_id, count in stage_id_counts[3].items()
    )
    assert all(
        row.text == texts[row.doc_id] and row.kept == "kept"
        for row in documents.collect()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0


def test_cli_writes_balanced_shards(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([corpus, str(tmp_path / "shards")])
    sizes = [
        size
        for _, size in spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert sizes == pytest.approx([sum(sizes) / 24] * 24, rel=0.25)
