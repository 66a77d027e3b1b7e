from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.sharding import assign_shards, write_shards
from reelhouse.llm.tables import read_table
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_extra_columns,
)


def assert_valid_shards(rows, n_shards, tolerance=0.01):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / n_shards
    assert set(rows_by_shard) <= set(range(n_shards))
    for shard in range(n_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(sum(row.size for row in rows_by_shard[shard]) - mean_size) <= max(
            tolerance * mean_size, *(row.size for row in rows)
        )


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    rng = random.Random(3)
    texts = [generate_text("hot", 30)] * 3000 + [
        generate_text(i, rng.randrange(1, 60)) for i in range(3000)
    ] * 2
    rows = list(enumerate([*texts, generate_text("long", 150)]))
    documents = create_documents_df(spark, rows)
    assigned = assign_shards(documents, 7, tolerance=0.001)
    assigned_rows = assigned.collect()
    assert_valid_shards(assigned_rows, 7, 0.001)
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert rows_of(
        assign_shards(documents.repartition(5), 7, tolerance=0.001)
    ) == rows_of(assigned)


def test_written_shards_are_ordered_by_custom_key(spark, tmp_path):
    documents = create_documents_df(
        spark, [(i, generate_text(i, 1 + i // 10)) for i in range(1000)]
    )
    write_shards(
        assign_shards(documents, 5, key=F.lpad("doc_id", 4, "0")),
        str(tmp_path / "shards"),
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [row.doc_id for row in written_rows] == list(range(1000))
    assert_valid_shards(written_rows, 5)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_splits_hot_key_without_unique_ids(spark, doc_id):
    rows = [(doc_id if i % 3 == 0 else i, generate_text(i, 20)) for i in range(900)]
    assert_valid_shards(
        assign_shards(
            create_documents_df(spark, rows), 8, key=F.col("doc_id")
        ).collect(),
        8,
    )


def test_splits_duplicate_rows_across_shards_and_preserves_other_columns(spark):
    rows = (
        [(7, generate_text("hot", 20))] * 500
        + [(None, generate_text("no id", 20))] * 500
        + [(8, generate_text("hot", 20))]
    )
    rows += [(i, generate_text(i, 20)) for i in range(500)]
    rows = [(*row, i % 50) for i, row in enumerate(rows)]
    documents = create_small_dataframe(
        spark, rows, "doc_id long, text string, copy long"
    )
    assigned = assign_shards(documents, 24)
    assert_valid_shards(assigned.collect(), 24)
    assert_rows_equal(assigned.select(documents.columns), rows)
    assert rows_of(assign_shards(documents.repartition(5), 24)) == rows_of(assigned)


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_edge_case_rows_and_column_name_collisions(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (7, "twice"),
        (7, "twice"),
        (8, generate_text(1, 200_000)),
    ]
    extra_columns = ("key", "range", "row", "placed")
    assigned = assign_shards(
        add_extra_columns(create_documents_df(spark, rows), "slot", *extra_columns),
        shards,
    )
    assert_valid_shards(assigned.collect(), shards)
    expected = [
        (doc_id, text, *extra_columns, len((text or "").encode()) + 8)
        for doc_id, text in rows
    ]
    assert_rows_equal(assigned.drop("shard", "slot"), expected)


def test_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []


def test_corpus_report_has_valid_shard_layout(spark, corpus):
    report = queries.shard_layout(spark, corpus)
    assert_valid_shards(report.collect(), 24)
    texts = rows_of(read_table(spark, corpus, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(report.drop("shard", "slot"), expected)
