from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries, recipe
from reelhouse.llm.mixing import balance_sources, mix_sources
from reelhouse.llm.tables import read_table
from reelhouse.session import create_small_dataframe
from tests.helpers import assert_rows_equal, get_query_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    generate_text,
    add_extra_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def create_weights_df(spark, weights):
    return create_small_dataframe(spark, weights, "source string, weight double")


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def compute_capped_targets(sizes, weights, share, max_copies):
    """Compute target sizes by capping sources and redistributing the remainder until none exceeds its cap."""
    targets, remaining = {}, dict(weights)
    while remaining:
        size_per_weight = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        over_cap = [
            source
            for source, weight in remaining.items()
            if weight * size_per_weight > max_copies * sizes[source]
        ]
        for source in over_cap or list(remaining):
            targets[source] = min(
                remaining.pop(source) * size_per_weight, max_copies * sizes[source]
            )
    return targets


def assert_balanced(rows, weights, share, max_copies):
    rows_by_source = group_by_source(rows)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_capped_targets(sizes, weights, share, max_copies)
    for source, source_rows in rows_by_source.items():
        target = targets.get(source, 0)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert all(
            math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), max_copies)
            for row in source_rows
        )
        max_group_size = max(
            size * count
            for (_, size), count in Counter(
                (row.doc_id, row.size) for row in source_rows
            ).items()
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max_group_size / 2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-6)


def test_exponentially_tilted_rates_meet_targets_with_skewed_sources(spark, at_scale):
    rng = random.Random(5)
    sources = (
        ["hot"] * 3000
        + ["small"] * 40
        + ["nearly full"] * 700
        + ["thin"] * 1000
        + [None] * 300
        + ["unlisted"] * 50
    )
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    documents = create_small_dataframe(
        spark, rows, "doc_id long, source string, tokens long"
    )
    weights = {"hot": 5.0, "small": 4.0, "nearly full": 2.0, "thin": 0.01, None: 0.7}
    args = create_weights_df(spark, weights.items()), 1.0, 2, F.col("tokens")
    mixed = balance_sources(documents, *args)
    assert_balanced(mixed.collect(), weights, 1.0, 2)
    assert rows_of(balance_sources(documents.repartition(5), *args)) == rows_of(mixed)


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [(doc_id, "a", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "x y"),
        (9, "", generate_text(1, 300_000)),
        (10, "blank", None),
        (11, "a", "p q"),
        (11, "a", "p q"),
    ]
    documents = add_extra_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "key",
        "row",
        "mix",
        "tilt",
        "odd.name",
    )
    weights = {"a": 1.0, None: 1.0, "": 2.0, "blank": 1.0}
    mixed = balance_sources(
        documents, create_weights_df(spark, weights.items()), 1.7, 3
    ).collect()
    assert all(
        row.size == len(split_on_whitespace(row.text)) and row.key == "key"
        for row in mixed
    ) and len(mixed) == len(rows)
    assert_balanced(mixed, weights, 1.7, 3)


def test_upsampling_is_capped_at_max_copies(spark):
    rows = [(1, "a", "x y"), (2, "b", "z"), (3, "c", "left out"), (4, "a", "")]
    weights = create_weights_df(
        spark, [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", None), ("unknown", 9.0)]
    )
    mixed = mix_sources(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        weights,
        share=10,
        max_copies=3,
    )
    assert_rows_equal(mixed, rows[:2] * 3)


def test_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(empty_df, recipe.source_weights(empty_df)).count() == 0


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = create_small_dataframe(
        spark, [(name,) for name in (None, "🎬", "Ａ", "b", "B", "b")], "source string"
    )
    assert_rows_equal(
        recipe.source_weights(sources),
        [("B", 3), ("b", 1), ("Ａ", 2), ("🎬", 3), (None, 1)],
    )


def test_corpus_report_uses_no_python_udfs(spark, corpus):
    report = queries.source_mix(spark, corpus)
    rows = report.collect()
    assert_balanced(
        rows, dict(zip(sorted(group_by_source(rows)), (3, 1, 2) * 7)), 1.5, 2
    )
    texts = rows_of(read_table(spark, corpus, "documents").select("doc_id", "text"))
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_on_whitespace(text)) for doc_id, text in texts
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert not any(
        keyword in get_query_plan(report) for keyword in ("Python", "Arrow", "Pandas")
    )
