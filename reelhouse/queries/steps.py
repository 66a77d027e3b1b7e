"""Individual load steps, each run over a whole table, for debugging how a row was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.reports import with_known_year
from reelhouse.functions import titles
from reelhouse.functions.text import or_unknown
from reelhouse.functions.times import iso_time
from reelhouse.operators import audit, enrichment, genres, movies, ratings
from reelhouse.operators.keyed import get_new_records, union_all
from reelhouse.plans.export import CleanedExport, Export
from reelhouse.schemas import METADATA_COLUMNS, STORED_TABLES, USERS
from reelhouse.sources.dataset import Dataset


def _clean_export(
    dataset: Dataset, stored_movies: DataFrame | None = None
) -> CleanedExport:
    export = Export(
        dataset.read("raw_movies"),
        dataset.read("raw_ratings"),
        dataset.read("responses"),
    )
    return CleanedExport(export, stored_movies, audited=False)


def _read_classified_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.classify_movies(Dataset(spark, data_dir).read("raw_movies"))


def _read_parsed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = (
        Dataset(spark, data_dir)
        .read("raw_movies")
        .withColumn("release_year", titles.release_year("title"))
    )
    return df.withColumns(
        {
            "decade": titles.decade(F.col("release_year")),
            "lookup_title": titles.lookup_title("title"),
        }
    )


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year, decade and lookup title for each raw movie row."""
    return _read_parsed_titles(spark, data_dir).select(
        "src_order", "release_year", "decade", "lookup_title"
    )


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw title with the release year parsed from it."""
    return _read_parsed_titles(spark, data_dir).select(
        "src_order", "title", "release_year"
    )


def bucket_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year and decade for each raw movie row."""
    return _read_parsed_titles(spark, data_dir).select(
        "src_order", "release_year", "decade"
    )


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw title with the normalized title sent to the metadata service."""
    return _read_parsed_titles(spark, data_dir).select(
        "src_order", "title", "lookup_title"
    )


def dedup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw movie rows by title and year, keeping the first occurrence."""
    return movies.survivors(_read_classified_movies(spark, data_dir))


def duplicate_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping from duplicate movie ids to the canonical ids used for their ratings."""
    id_map = movies.duplicate_id_map(_read_classified_movies(spark, data_dir))
    return Dataset(spark, data_dir).working_store().replace("duplicate_id_map", id_map)


def accept_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful lookups in the response log, with their lookup keys and cleaned metadata."""
    parsed_responses = enrichment.parse_replies(
        Dataset(spark, data_dir).read("responses")
    )
    hits = parsed_responses.filter(F.col("outcome") == enrichment.HIT)
    return hits.select("reply_id", "lookup_title", "lookup_year", *METADATA_COLUMNS)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text fields of each successful lookup, with blanks and "N/A" converted to null."""
    return accept_responses(spark, data_dir).select(
        "reply_id", "omdb_imdb_id", "omdb_director", "omdb_plot"
    )


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box office revenue in whole dollars for each successful lookup."""
    return accept_responses(spark, data_dir).select("reply_id", "omdb_box_office")


def parse_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie runtime in minutes for each successful lookup."""
    return accept_responses(spark, data_dir).select("reply_id", "omdb_runtime_minutes")


def enrich_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated movie row with its matching response, lookup outcome and metadata."""
    return _clean_export(Dataset(spark, data_dir)).enriched()


def project_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the enriched movie rows to the movies table schema, before deduplication by id."""
    return movies.project_movies(enrich_movies(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the export's genre lists into one row per entry, with its source row and list position."""
    return genres.genre_mentions(Dataset(spark, data_dir).read("raw_movies"))


def resolve_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated movie row's genre names with the ids that a full load assigns to them."""
    mentions = _clean_export(Dataset(spark, data_dir)).genre_mentions()
    return genres.resolve_genre_ids(mentions, genres.get_new_genres(mentions))


def genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the genres table after a merge, without publishing it."""
    dataset = Dataset(spark, data_dir)
    stored_genres = dataset.read("stored_genres")
    return stored_genres.unionByName(
        genres.get_new_genres(_clean_export(dataset).genre_mentions(), stored_genres)
    )


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the movie-genre bridge table after a merge, without publishing it."""
    dataset = Dataset(spark, data_dir)
    stored_genres, stored_links = dataset.stored("genres", "movie_genres")
    mentions = _clean_export(dataset).genre_mentions()
    links = genres.build_genre_links(
        mentions,
        stored_genres.unionByName(genres.get_new_genres(mentions, stored_genres)),
    )
    return stored_links.unionByName(links).distinct()


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the users table after a merge, without publishing it."""
    dataset = Dataset(spark, data_dir)
    stored_movies, stored_users = dataset.stored("movies", "users")
    incoming_users = ratings.build_users_table(
        _clean_export(dataset, stored_movies).accepted_ratings()
    )
    return stored_users.unionByName(
        get_new_records(stored_users, incoming_users, USERS.key)
    )


def epoch_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw rating's epoch seconds with the ISO timestamp stored as `rated_at`."""
    raw_ratings = Dataset(spark, data_dir).read("raw_ratings")
    return raw_ratings.select(
        "src_order", "epoch_seconds", iso_time(F.col("epoch_seconds")).alias("rated_at")
    )


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the raw ratings to the ratings table schema, before validation and deduplication."""
    return ratings.project_ratings(Dataset(spark, data_dir).read("raw_ratings"))


def remap_rating_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw rating with its source movie id and its canonical id after movie deduplication."""
    return (
        _clean_export(Dataset(spark, data_dir))
        .judged_ratings()
        .selectExpr(
            "src_order",
            "user_id",
            "movie_id AS delivered_id",
            "coalesce(target_id, movie_id) AS movie_id",
        )
    )


def ratings_with_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ratings that match a loaded movie, remapped to its canonical id, even if otherwise invalid."""
    matched_ratings = (
        _clean_export(Dataset(spark, data_dir))
        .judged_ratings()
        .filter(F.isnotnull("target_id"))
    )
    return matched_ratings.withColumn("movie_id", F.col("target_id")).select(
        *ratings.RATING_COLUMNS
    )


def reject_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie and rating rows rejected because a required value is missing."""
    cleaned = _clean_export(Dataset(spark, data_dir))
    rejects = audit.movie_rejects(cleaned.judged_movies).unionByName(
        audit.rating_rejects(cleaned.judged_ratings())
    )
    return rejects.filter(F.col("level") == "ERROR").drop("level", "canonical_id")


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five stored tables to a new store in a single commit; return the row count read back from each."""
    dataset = Dataset(spark, data_dir)
    snapshot = dataset.working_store().replace_all(dataset.stored_tables())
    return union_all(
        snapshot.read(name).select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in STORED_TABLES
    )


def filter_known_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored movies that have a release year and are therefore included in the report by year."""
    return with_known_year(Dataset(spark, data_dir).read("stored_movies"))


def label_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored movie with the director label used in reports, or "(Unknown)" if it has no director."""
    stored_movies = Dataset(spark, data_dir).read("stored_movies")
    return stored_movies.select(
        "movie_id", or_unknown("omdb_director").alias("director")
    )
