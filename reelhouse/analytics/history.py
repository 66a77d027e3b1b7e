"""Reconstruct the change history that the rating upsert overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ratings import is_complete
from reelhouse.operators.skew import SaltingPlan
from reelhouse.session import get_shuffle_partitions
from reelhouse.workspace import materialize

_USER_MOVIE_KEY = ["user_id", "movie_id"]
_COLUMNS = [
    *_USER_MOVIE_KEY,
    "version_no",
    "rating",
    "from_order",
    "to_order",
    "row_count",
]


def rating_versions(raw_ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per user and movie, with one row per run of equal ratings in file order.

    A version is valid from `from_order` until `to_order`, which is null for the current version. Most keys are
    processed in a single window partition. Hot keys with too many rows for one task, e.g. from a looping client,
    are range-partitioned and the results merged.
    """
    ratings = raw_ratings.filter(is_complete()).select(
        *_USER_MOVIE_KEY, "src_order", "rating"
    )
    salting = SaltingPlan.measure(ratings, _USER_MOVIE_KEY)
    versions = _build_versions(
        ratings.filter(salting.pieces() == 1), _USER_MOVIE_KEY
    ).select(*_COLUMNS)
    return (
        versions
        if salting.is_even
        else versions.unionByName(
            _build_versions_by_range(ratings.filter(salting.pieces() > 1))
        )
    )


def _build_versions(ratings: DataFrame, group_keys: list[str]) -> DataFrame:
    """Build versions within each group. Keeping only each version's first row needs just one shuffle and sort."""
    window = Window.partitionBy(*group_keys).orderBy("src_order")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = ratings.withColumns(
        {
            "earlier": F.lag("rating").over(window),
            "row_no": F.row_number().over(window),
            "rows": F.count("*").over(unbounded_window),
        }
    ).filter("earlier IS NULL OR earlier != rating")
    return version_starts.select(
        *group_keys,
        F.row_number().over(window).alias("version_no"),
        "rating",
        F.col("src_order").alias("from_order"),
        F.lead("src_order").over(window).alias("to_order"),
        (
            F.coalesce(F.lead("row_no").over(window), F.col("rows") + 1)
            - F.col("row_no")
        ).alias("row_count"),
    )


def _build_versions_by_range(ratings: DataFrame) -> DataFrame:
    """Build versions per range partition, then renumber them and merge those that span partition boundaries."""
    partitioned = ratings.repartitionByRange(
        get_shuffle_partitions(ratings.sparkSession), *_USER_MOVIE_KEY, "src_order"
    )
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "rating-ranges"
    )
    local_versions = materialize(
        _build_versions(partitioned, [*_USER_MOVIE_KEY, "range"]), "range-versions"
    )

    range_window = Window.partitionBy(*_USER_MOVIE_KEY).orderBy("range")
    continues_previous = (
        F.col("first_rating")
        .eqNullSafe(F.lag("last_rating").over(range_window))
        .cast("int")
    )
    offsets = (
        local_versions.groupBy(*_USER_MOVIE_KEY, "range")
        .agg(
            F.count("*").alias("versions"),
            F.min("from_order").alias("range_start"),
            F.min_by("rating", "version_no").alias("first_rating"),
            F.max_by("rating", "version_no").alias("last_rating"),
        )
        .withColumn("started", F.col("versions") - continues_previous)
        .select(
            *_USER_MOVIE_KEY,
            "range",
            (F.sum("started").over(range_window) - F.col("versions")).alias("offset"),
            F.lead("range_start").over(range_window).alias("next_range_start"),
        )
    )
    return (
        local_versions.join(offsets, [*_USER_MOVIE_KEY, "range"])
        .groupBy(
            *_USER_MOVIE_KEY, F.expr("CAST(version_no + offset AS int) AS version_no")
        )
        .agg(
            F.min_by("rating", "from_order").alias("rating"),
            F.min("from_order").alias("from_order"),
            F.max_by(F.coalesce("to_order", "next_range_start"), "from_order").alias(
                "to_order"
            ),
            F.sum("row_count").alias("row_count"),
        )
    )
