"""Corpus operators exposed as queries. Each takes a Spark session and a corpus directory and covers a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import recipe
from reelhouse.llm.decontamination import find_contamination
from reelhouse.llm.frames import materialise_frame
from reelhouse.llm.mixing import balance_sources
from reelhouse.llm.near_duplicates import find_near_duplicates
from reelhouse.llm.neighbours import build_index, search
from reelhouse.llm.repeated_passages import remove_repeated_passages
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.shingles import SimilarityCriteria
from reelhouse.llm.tables import read_table
from reelhouse.llm.urls import Rule, classify_urls
from reelhouse.llm.words import word_count

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching URL rule, falling back to the URL's terms."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether it is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityCriteria(threshold=0.85)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        documents, benchmark, recipe.BENCHMARK_WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialise_frame(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sized"
    )
    mixed = balance_sources(
        doc_sizes,
        recipe.source_weights(doc_sizes),
        recipe.MIX_SHARE,
        recipe.MAX_COPIES,
        F.col("size"),
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into shards of equal byte size and return each document's shard, slot and text checksum."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(documents, recipe.SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10)
