from __future__ import annotations

import pytest

from reelhouse.operators import bloom
from reelhouse.session import create_small_dataframe
from tests.helpers import get_query_plan


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(bloom.MAX_WORDS, 1_000), (500, 30_000)]
)
def test_no_false_negatives_and_bounded_false_positives_even_when_saturated(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    filtered = spark.range(100_000).filter(
        bloom.might_contain(spark.range(0, 100_000, 10), "id")
    )
    assert "Exchange" not in get_query_plan(filtered)
    assert (
        filtered.filter("id % 10 = 0").count() == 10_000
        and filtered.count() <= 10_000 + most_others
    )


def test_empty_filter_returns_false_for_all_ids_including_null(spark):
    df = create_small_dataframe(spark, [(1,), (None,)], "id long")
    assert df.filter(~bloom.might_contain(spark.range(0), "id")).count() == 2
