"""Catalogue-sized tables must use shuffle joins, even when Spark estimates they are small enough to broadcast."""

from __future__ import annotations

from reelhouse.operators import enrichment, movies, quality
from reelhouse.queries.merging import upsert_movies
from tests.helpers import get_query_plan


def test_load_does_not_broadcast_titles_responses_or_parent_tables(awkward):
    classified_df = movies.classify_movies(awkward.read("raw_movies"))
    enriched_df = enrichment.enrich(
        movies.survivors(classified_df), awkward.read("responses")
    )
    for df in (
        classified_df,
        enriched_df,
        quality.count_violations(awkward.stored_tables()),
    ):
        df.collect()
        assert "Broadcast" not in get_query_plan(df)


def test_upsert_movies_does_not_broadcast(spark, awkward):
    merged_df = upsert_movies(spark, awkward.folder)
    assert merged_df.collect() and "Broadcast" not in get_query_plan(merged_df)
