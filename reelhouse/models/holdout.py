"""Train/test splits and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.skew import lookup_join
from reelhouse.workspace import materialize

TRAIN = "train"
TEST = "test"


def split_latest(
    ratings: DataFrame, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test) ratings, holding out the latest rating of each user with at least `min_ratings`.

    Null timestamps sort as oldest, and ties go to the highest movie ID. Rating values do not affect the split.
    """
    latest = (
        ratings.groupBy("user_id")
        .agg(
            F.max(F.struct("rated_at", "movie_id"))["movie_id"].alias("latest_id"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") >= min_ratings)
    )
    tagged = lookup_join(
        ratings.drop("rated_at"), latest, "user_id", "left", spread_by="movie_id"
    )
    tagged = materialize(
        tagged.selectExpr(
            "user_id", "movie_id", "rating", "movie_id <=> latest_id AS held"
        ),
        "split",
    )
    return tagged.filter("NOT held").drop("held"), tagged.filter("held").drop("held")


def movie_split(has_label: Column, default: str) -> Column:
    """Split labelled movies 80/20 into train and test by ID. Unlabelled movies get `default`."""
    return F.when(
        has_label, F.when(F.col("movie_id") % 5 == 0, TEST).otherwise(TRAIN)
    ).otherwise(default)


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def scorecard(
    test_set: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    """Return one row with the test row count and the aggregated metric for the model and its baseline."""
    return test_set.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("test_rows"),
        model.alias("model"),
        baseline.alias("baseline"),
    )
