"""Ingestion queries for CSV files and the metadata service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import enrichment, movies
from reelhouse.plans.csv_load import malformed_lines
from reelhouse.plans.fetch import fetch_replies
from reelhouse.schemas import METADATA_COLUMNS
from reelhouse.sources import csv_files
from reelhouse.sources.dataset import Dataset
from reelhouse.sources.service import create_replay_service


def _scan(
    dataset: Dataset, table_name: str, fields: Sequence[csv_files.CsvField]
) -> DataFrame:
    parsed_df = csv_files.CsvFiles(
        dataset.spark, dataset.csv_folder(table_name), fields
    ).scan()
    dataset.working_store().replace("malformed_lines", malformed_lines(parsed_df))
    return parsed_df.drop("line_no", "line_text")


def scan_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie CSV files into typed rows in file order. Malformed lines are flagged and quarantined.

    A line is malformed if it has an unclosed quote or more fields than the header. Ids that are not valid 64-bit
    integers become null.
    """
    return _scan(Dataset(spark, data_dir), "movie_csv_lines", csv_files.MOVIE_FIELDS)


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating CSV files into typed rows in file order. Malformed lines are flagged and quarantined.

    Unparseable fields become null without invalidating the rest of the line. Timestamps are truncated to seconds.
    """
    return _scan(Dataset(spark, data_dir), "rating_csv_lines", csv_files.RATING_FIELDS)


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rating `src_order` to its file, line number and raw text, to trace logged rows to their source."""
    folder = Dataset(spark, data_dir).csv_folder("rating_csv_lines")
    return csv_files.scan_ratings(spark, folder).select(
        "src_order", "file_name", "line_no", "line_text"
    )


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata requests needed to load the export, deduplicated to avoid redundant calls."""
    raw_movies_df = Dataset(spark, data_dir).read("raw_movies")
    return enrichment.build_lookup_requests(movies.get_distinct_movies(raw_movies_df))


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch job for every request, replaying logged responses instead of calling the service.

    Uses no network or API quota. A request with no logged response is recorded as a failed call and does not raise.
    """
    dataset = Dataset(spark, data_dir)
    service = create_replay_service(dataset.read("responses"))
    return fetch_replies(
        lookup_requests(spark, data_dir), service, dataset.working_store()
    ).drop("reply_id")


def lookups_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's requests that were never sent or whose latest outcome was neither a hit nor a miss."""
    return enrichment.get_requests_to_retry(
        lookup_requests(spark, data_dir), Dataset(spark, data_dir).read("responses")
    )


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as a hit, miss, HTTP error or exception, with cleaned metadata for hits."""
    parsed_df = enrichment.parse_replies(Dataset(spark, data_dir).read("responses"))
    return parsed_df.select("reply_id", "outcome", *METADATA_COLUMNS)
