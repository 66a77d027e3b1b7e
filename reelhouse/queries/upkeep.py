"""Store maintenance: deletes, repairs, backfills, duplicate movie merges, refresh previews and rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics import catalogue, history
from reelhouse.functions.times import epoch_micros
from reelhouse.operators.quality import validate_constraints
from reelhouse.plans import integrity, maintenance, quarantine
from reelhouse.plans.export import Export
from reelhouse.plans.incremental import RATING_OUTPUTS, merge_export
from reelhouse.schemas import RAW_RATINGS, STORED_TABLES
from reelhouse.session import run_concurrently
from reelhouse.sources.dataset import Dataset
from reelhouse.streaming.loading import load_ratings
from reelhouse.streaming.replay import ReplayFeed, replay


def maintain_store(
    spark: SparkSession,
    data_dir: str,
    live_from: str = "2024-07-01",
    daily_from: str = "2024-12-31",
) -> DataFrame:
    """Run the full maintenance sequence on one store; return an overview of the remaining movies.

    Merges the catalogue, streams live ratings, merges the last day as a batch, repairs references, streams an older
    backlog and applies the delete requests. Stale ratings never overwrite newer ones.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(*STORED_TABLES)
    raw_movies = dataset.read("raw_movies")
    raw_ratings = dataset.read("raw_ratings")
    is_daily = F.col("received_at") >= F.lit(daily_from).cast("timestamp_ntz")
    is_backlog = ~is_daily & (
        F.col("received_at") < F.lit(live_from).cast("timestamp_ntz")
    )

    def build_feeds() -> tuple[ReplayFeed, ReplayFeed]:
        live = ReplayFeed(
            raw_ratings.filter(~is_daily & ~is_backlog),
            RAW_RATINGS,
            epoch_micros("received_at"),
            2,
        )
        return live, ReplayFeed(
            raw_ratings.filter(is_backlog),
            RAW_RATINGS,
            epoch_micros("received_at"),
            2,
            after=live,
        )

    def merge_catalogue() -> None:
        merge_export(Export(raw_movies, responses=dataset.read("responses")), store)

    (live, backlog), _ = run_concurrently(spark, [build_feeds, merge_catalogue])
    job = load_ratings(live.stream, raw_movies, store.read("movies"))
    replay(job, store, live)
    merge_export(
        Export(raw_movies, raw_ratings.filter(is_daily)),
        store,
        RATING_OUTPUTS,
        only_newer=True,
    )
    integrity.repair_references(store)
    replay(job, store, backlog)
    integrity.cascade_delete(store, dataset.read("delete_requests"))

    snapshot = store.snapshot()
    validate_constraints({name: snapshot.read_by_key(name) for name in STORED_TABLES})
    return catalogue.movie_overview(
        **snapshot.tables(["movies", "ratings", "movie_genres", "genres"])
    ).drop("genres")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ratings before their movies, then replay the quarantined rows; return each row's outcome.

    The replay reads only from the store and never overwrites a rating that appeared later in the source file.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(*STORED_TABLES)
    merge_export(Export(None, dataset.read("raw_ratings")), store, RATING_OUTPUTS)
    merge_export(
        Export(dataset.read("raw_movies"), responses=dataset.read("responses")), store
    )
    return quarantine.replay_quarantine(store)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests to the five tables; return the key of every deleted row.

    Deletes cascade from a movie to its genre links and ratings, from a genre to its links, and from a user to their
    ratings.
    """
    dataset = Dataset(spark, data_dir)
    return integrity.cascade_delete(
        dataset.working_store(*STORED_TABLES), dataset.read("delete_requests")
    )


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine links and ratings whose movie or genre is missing and insert missing users; return affected rows."""
    return integrity.repair_references(
        Dataset(spark, data_dir).working_store(*STORED_TABLES)
    )


def backfill_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored movies that have no metadata; return each with its lookup outcome and any metadata found."""
    dataset = Dataset(spark, data_dir)
    return maintenance.backfill_metadata(
        dataset.working_store("movies"), dataset.read("responses")
    )


def merge_by_external_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored movies that share an external id; return the ratings retained for the merged movies.

    This catches duplicates with differently spelled titles, which the load's exact-match deduplication misses.
    """
    store = Dataset(spark, data_dir).working_store("movies", "movie_genres", "ratings")
    return maintenance.merge_by_external_id(store)


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that a full refresh from the export would add, remove or change.

    This is a dry run, so unexpected changes can be caught before the export overwrites the store.
    """
    dataset = Dataset(spark, data_dir)
    return maintenance.compute_refresh_diff(
        dataset.read("raw_movies"), *dataset.stored("movies", "genres", "movie_genres")
    )


def rating_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the export's rating change history for each user and movie.

    The load keeps only the last value. Here, each run of consecutive equal values in file order is one version.
    """
    dataset = Dataset(spark, data_dir)
    return dataset.working_store().replace(
        "rating_versions", history.rating_versions(dataset.read("raw_ratings"))
    )
