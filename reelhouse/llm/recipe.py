"""Pipeline steps and parameters for turning a corpus directory into training shards.

Each step takes a Spark session, the documents returned by the previous step, and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import decontaminate
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.near_duplicates import drop_near_duplicates
from reelhouse.llm.quality import QualityModel, fit_quality_model, filter_by_quality
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.shingles import SimilarityCriteria
from reelhouse.llm.tables import read_table
from reelhouse.operators.ranking import number_rows

MIN_QUALITY = 0.3
NEAR_DUPLICATE_CRITERIA = SimilarityCriteria(threshold=0.8, shingle_words=5)
BENCHMARK_WINDOW_WORDS = 10
WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
SHARDS = 24


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set reserved for evaluating the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model using the positive labels, excluding the holdout set. Negative labels are ignored."""
    return fit_quality_model(
        documents.filter(~is_held_out()),
        labels.filter("quality = 1").filter(~is_held_out()),
    )


def source_weights(documents: DataFrame) -> DataFrame:
    """Assign the `WEIGHT_CYCLE` weights round-robin to the sources, ordered by name with nulls last."""
    sources = number_rows(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.get(
        F.lit(list(WEIGHT_CYCLE)),
        ((F.col("number") - 1) % len(WEIGHT_CYCLE)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def filter_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that score below `MIN_QUALITY`, including all those with null or blank text."""
    return filter_by_quality(
        documents,
        train_quality_model(documents, read_table(spark, data_dir, "labels")),
        MIN_QUALITY,
    )


def deduplicate(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group and one copy of any repeated row.

    Blank texts are not treated as duplicates of each other.
    """
    return drop_near_duplicates(documents, NEAR_DUPLICATE_CRITERIA)


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null or blank texts are never considered contaminated."""
    return decontaminate(
        documents, read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    )


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight. Copies keep their id."""
    return mix_sources(documents, source_weights(documents), MIX_SHARE, MAX_COPIES)


def shard(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Assign a `size`, a `shard` and a unique `slot` to every row, including duplicates and rows without text."""
    return assign_shards(documents, SHARDS)
