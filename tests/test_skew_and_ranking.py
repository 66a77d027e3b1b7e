"""Check the skew-handling and ranking operators against their built-in Spark equivalents."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from reelhouse.analytics.history import rating_versions
from reelhouse.operators import keyed, ranking
from reelhouse.operators.skew import SaltingPlan, fits_broadcast, lookup_join
from reelhouse.schemas import RAW_RATINGS
from reelhouse.session import create_small_dataframe, with_settings
from tests.helpers import assert_rows_equal, create_table_df, get_query_plan, rows_of

ROW_COUNT = 24_000


@pytest.fixture
def many_partitions(spark, at_scale):
    """Disable AQE coalescing to keep all eight shuffle partitions, although the data would fit in one."""
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how, at_scale):
    joined_df = lookup_join(skewed, lookup, "key", how, spread_by="id")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows_equal(joined_df, rows_of(skewed.join(lookup, "key", how)))


def test_salted_join_balances_partitions(skewed, lookup, many_partitions):
    def get_max_partition_size(joined_df):
        return max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(skewed.join(lookup, "key", "left")) >= ROW_COUNT / 3
    assert (
        get_max_partition_size(
            lookup_join(skewed, lookup, "key", "left", spread_by="id")
        )
        < 2 * ROW_COUNT / 8
    )


def test_evenly_distributed_keys_are_not_salted(lookup, at_scale):
    assert SaltingPlan.measure(lookup, ["key"]).is_even


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, lookup, "key", spread_by="id")
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(lookup)


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(skewed, lookup, "key", "full", spread_by="id")


def test_row_numbers_and_running_totals_span_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr("id", "id % 7 AS amount")
    descending_ids = list(reversed(range(500)))
    numbered_df = ranking.number_rows(df, [F.desc("id")], "number")
    assert len(numbered_df.inputFiles()) == 8
    assert_rows_equal(numbered_df.drop("amount"), zip(descending_ids, range(1, 501)))

    totals_df = ranking.running_total(df, [F.desc("id")], "amount", "total")
    assert_rows_equal(
        totals_df.drop("amount"),
        zip(descending_ids, accumulate(row_id % 7 for row_id in descending_ids)),
    )


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_df = ranking.top_k_per_group(
        skewed.filter("key = 0"), ["key"], [F.desc("id")], 2
    )
    assert (
        "Partial"
        in get_query_plan(top_df).partition(") WindowGroupLimit")[2].split("\n\n")[0]
    )
    assert_rows_equal(top_df, [(0, ROW_COUNT - 3, 1), (0, ROW_COUNT - 6, 2)])


def test_latest_per_key_preserves_null_keys_and_values(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, "old"), (1, 2, None), (None, 3, "a"), (None, 4, "b")],
        "k int, n int, v string",
    )
    assert_rows_equal(
        keyed.get_latest_per_key(df, ["k"], "n"), [(1, 2, None), (None, 4, "b")]
    )


def test_upsert_labels_all_four_actions(spark):
    target_df = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (3, None)], "k int, v string"
    )
    batch_df = create_small_dataframe(
        spark, [(2, None), (3, None), (4, None)], "k int, v string"
    )
    assert_rows_equal(
        keyed.upsert(target_df, batch_df, ["k"]),
        [
            (1, "a", "kept"),
            (2, None, "updated"),
            (3, None, "unchanged"),
            (4, None, "inserted"),
        ],
    )


def test_rating_versions_of_hot_key_are_merged_across_range_partitions(
    spark, many_partitions
):
    rng = random.Random(4)
    values = [
        value
        for _ in range(40)
        for value in [float(rng.randrange(3))] * rng.choice([1, 2, 300])
    ]
    runs = [(value, len(list(run))) for value, run in groupby(values)]
    starts = [0, *accumulate(length for _, length in runs[:-1]), None]
    ratings_df = create_table_df(
        spark,
        RAW_RATINGS,
        [(src_order, 1, 1, value) for src_order, value in enumerate(values)],
    )
    assert_rows_equal(
        rating_versions(ratings_df),
        [
            (1, 1, n + 1, value, starts[n], starts[n + 1], length)
            for n, (value, length) in enumerate(runs)
        ],
    )
