"""Full loads of the entire export or of a single table."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import catalogue, sql
from reelhouse.operators import audit
from reelhouse.plans.csv_load import load_csv
from reelhouse.plans.full_load import LoadOptions, load_parquet
from reelhouse.schemas import STORED_TABLES
from reelhouse.session import run_concurrently, create_small_dataframe
from reelhouse.sources.dataset import Dataset
from reelhouse.sources.store import Snapshot, Store


def _load(
    dataset: Dataset,
    options: LoadOptions = LoadOptions(),
    *,
    store: Store | None = None,
    enrich: bool = True,
) -> Snapshot:
    input_paths = map(dataset.path, ("raw_movies", "raw_ratings", "responses"))
    return load_parquet(
        dataset.spark,
        *input_paths,
        (store or dataset.working_store()).root,
        enrich=enrich,
        options=options,
    )


def _load_catalogue(
    dataset: Dataset, options: LoadOptions, *, enrich: bool = False
) -> Snapshot:
    """Load the movie catalogue without reading the ratings."""
    input_paths = dataset.path("raw_movies"), None, dataset.path("responses")
    return load_parquet(
        dataset.spark,
        *input_paths,
        dataset.working_store().root,
        enrich=enrich,
        options=options,
    )


def _partial_load_options(*outputs: str) -> LoadOptions:
    """Return options to load only `outputs`, skipping validation because it requires the tables they reference."""
    return LoadOptions(outputs, validate=False)


def _build_movie_overview(snapshot: Snapshot) -> DataFrame:
    return catalogue.movie_overview(
        **snapshot.tables(["movies", "ratings", "movie_genres", "genres"])
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into five tables, a summary and a reject log; return an overview of the loaded movies.

    The overview is read back from the published tables, so it reflects what downstream readers will see.
    """
    return _build_movie_overview(_load(Dataset(spark, data_dir))).drop("genres")


def full_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw CSV lines to files and load them; return an overview of the loaded movies.

    Column order may vary between files, and the genre and timestamp columns are optional.
    """
    dataset = Dataset(spark, data_dir)
    movies_dir, ratings_dir = run_concurrently(
        spark,
        [
            lambda: dataset.csv_folder("movie_csv_lines"),
            lambda: dataset.csv_folder("rating_csv_lines"),
        ],
    )
    store = dataset.working_store()
    responses = dataset.read("responses")
    snapshot = load_csv(
        spark, movies_dir, ratings_dir, store.root, responses, check_headings=False
    )
    return _build_movie_overview(snapshot).drop("genre_count")


def reload_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery by interrupting a full refresh of a populated store and then rerunning it.

    Returns each table's published row count before the refresh, after the interruption and after the rerun.
    """

    def abort_load(staged: Snapshot) -> None:
        raise InterruptedError(
            f"version {staged.version} is cancelled before its ratings are written"
        )

    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(*STORED_TABLES)
    counts_before = store.snapshot().row_counts(STORED_TABLES)
    with suppress(InterruptedError):
        _load(dataset, LoadOptions(before_ratings=abort_load), store=store)
    counts_while_stopped = store.snapshot().row_counts(STORED_TABLES)
    _load(dataset, store=store)
    counts_after = store.snapshot().row_counts(STORED_TABLES)
    report = create_small_dataframe(
        spark,
        [
            (name, counts_before[name], counts_while_stopped[name], counts_after[name])
            for name in STORED_TABLES
        ],
        "table_name string, rows_before bigint, rows_while_stopped bigint, rows_after bigint",
    )
    return store.replace("recovery_report", report)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies table: deduplicate titles, derive year and decade, add metadata and keep one row per id."""
    return _load_catalogue(
        Dataset(spark, data_dir),
        _partial_load_options("movies", "rejects"),
        enrich=True,
    ).read("movies")


def load_movies_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies table without enrichment from the metadata service.

    It has the same rows and schema as the enriched table, with all metadata null; `backfill_metadata` can fill it later.
    """
    return _load_catalogue(
        Dataset(spark, data_dir), _partial_load_options("movies"), enrich=False
    ).read("movies")


def load_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the genres table, assigning ids in order of first appearance."""
    return _load_catalogue(
        Dataset(spark, data_dir), _partial_load_options("genres")
    ).read("genres")


def load_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie-genre bridge table, validating its foreign keys against the movies and genres loaded with it."""
    options = LoadOptions(["movies", "genres", "movie_genres"])
    return _load_catalogue(Dataset(spark, data_dir), options).read("movie_genres")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings table, keeping the last accepted rating per user and movie. Rejected rows go to the reject log."""
    return _load(
        Dataset(spark, data_dir),
        _partial_load_options("ratings", "rejects"),
        enrich=False,
    ).read("ratings")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users table with every user who has an accepted rating."""
    return _load(
        Dataset(spark, data_dir), _partial_load_options("users"), enrich=False
    ).read("users")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and return the ten summary counters of processed, accepted and failed rows.

    The counters track attempts, so an overwritten rating still counts as ok. Use `reconcile_load` for final row counts.
    """
    return _load(
        Dataset(spark, data_dir), LoadOptions(validate=False), enrich=False
    ).read("summary")


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input row that the load skips, rejects or cannot enrich, with a severity level and a reason.

    ERROR marks invalid rows and lookup exceptions, SKIP marks duplicates and orphans, and WARN marks lookups that the
    service rejected or could not answer.
    """
    return _load(Dataset(spark, data_dir), _partial_load_options("rejects")).read(
        "rejects"
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and count its rows by outcome: loaded, overwritten by a later row, or rejected (by reason)."""
    return audit.count_row_outcomes(
        _load(Dataset(spark, data_dir), enrich=False).tables()
    )


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables from the raw input and run the four standard SQL reports on them."""
    snapshot = _load(Dataset(spark, data_dir))
    return sql.combine_reports(
        spark, snapshot.tables(STORED_TABLES), sql.standard_reports()
    )
