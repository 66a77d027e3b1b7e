"""Data quality checks on the export before loading and on the store after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics import screening
from reelhouse.operators import quality, ratings
from reelhouse.operators.keyed import union_all
from reelhouse.plans.export import CleanedExport, Export
from reelhouse.schemas import MOVIES, RATINGS
from reelhouse.sources.dataset import Dataset

PROFILED_COLUMNS = {
    "raw_movies": ["movie_id", "title", "genres"],
    "raw_ratings": ["user_id", "movie_id", "rating", "epoch_seconds"],
}


def profile_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's columns for missing values, distinct values and the frequency of the most common value.

    Run this before a load to detect a corrupt column or a skewed join key.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(
        quality.profile_columns(dataset.read(name), columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in PROFILED_COLUMNS.items()
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export's violations of its target tables' unique key and not-null constraints.

    The load handles all of these; the report is intended for the upstream producer.
    """
    dataset = Dataset(spark, data_dir)
    violations = union_all(
        quality.find_key_violations(dataset.read(name), target).withColumn(
            "table_name", F.lit(name)
        )
        for name, target in {"raw_movies": MOVIES, "raw_ratings": RATINGS}.items()
    )
    return violations.select(
        "table_name", "violation", "user_id", "movie_id", "row_count"
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in `movie_genres` and `ratings` that reference a missing movie, genre or user.

    The result is empty if referential integrity holds. Use `repair_references` to fix violations.
    """
    return quality.find_foreign_key_violations(Dataset(spark, data_dir).stored_tables())


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ratings whose movie is missing from the export; return a summary per missing movie.

    Where `in_store` is true, an incremental load would keep the ratings that a full load drops.
    """
    dataset = Dataset(spark, data_dir)
    cleaned = CleanedExport(
        Export(dataset.read("raw_movies"), dataset.read("raw_ratings")), audited=False
    )
    orphans = dataset.working_store().replace(
        "orphan_ratings", ratings.get_orphan_ratings(cleaned.judged_ratings())
    )
    return quality.summarize_orphans(orphans, dataset.read("stored_movies"))


def suspicious_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's ratings that a load accepts despite an off-scale value or an implausible timestamp."""
    dataset = Dataset(spark, data_dir)
    return screening.suspicious_ratings(
        dataset.read("raw_ratings"), dataset.read("raw_movies")
    )


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the rating distributions of the export and the store."""
    dataset = Dataset(spark, data_dir)
    return screening.rating_drift(
        dataset.read("raw_ratings"), dataset.read("stored_ratings")
    )


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unsuccessful metadata lookups by outcome, status and the reason reported by the service."""
    return screening.lookup_failures(Dataset(spark, data_dir).read("responses"))


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies and fields for which the metadata service returned conflicting values."""
    return screening.metadata_conflicts(Dataset(spark, data_dir).read("responses"))
