"""MinHash near-duplicate detection with tensored LSH banding.

Standard banding needs independent minhashes for every hash table. Here each document gets `m` half-keys of a few
minhashes each, and every pair of half-keys is the key of one table, as in Andoni and Indyk, "Efficient Algorithms for
Substring Near Neighbor Problem" (2006). This yields `m(m-1)/2` tables from roughly the square root of the usual number
of minhashes.

Buckets are never expanded into all pairs. Each member is verified against the bucket's leader, and only buckets that
still span multiple groups go through an exact filter, so no match within a bucket is lost regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    text_slices,
)
from reelhouse.llm.frames import materialise_frame
from reelhouse.llm.shingles import (
    SimilarityCriteria,
    verify_candidate_pairs,
    find_cross_group_candidates,
)
from reelhouse.llm.words import hash_multipliers, scramble
from reelhouse.operators.bloom import might_contain
from reelhouse.operators.graph import connected_components
from reelhouse.operators.skew import lookup_join

_TEXT_KEY = ["owner_id", "text_hash"]


@dataclass(frozen=True)
class TensoredBands:
    """LSH with `collections` half-keys of `hashes_each` minhashes. Documents collide if any two half-keys match."""

    collections: int
    hashes_each: int = 4

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_rate: float = 1e-6
    ) -> TensoredBands:
        """Return the smallest banding whose false negative rate at `threshold` is at most `max_miss_rate`."""
        return next(
            bands
            for bands in map(cls, count(2))
            if bands.miss_chance(threshold) <= max_miss_rate
        )

    @property
    def tables(self) -> int:
        return self.collections * (self.collections - 1) // 2

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match on at most one half-key."""
        p_match = similarity**self.hashes_each
        return (1 - p_match) ** (self.collections - 1) * (
            1 - p_match + self.collections * p_match
        )

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the half-keys of each shingle set. An empty set has none."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(shingles)
        multipliers = hash_multipliers(self.collections * self.hashes_each, seed=1)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, permuted), starts)
            for factor in multipliers
        ]
        keys = (
            scramble(np.array(minhashes))
            .reshape(self.collections, self.hashes_each, len(starts))
            .sum(axis=1)
        )
        return to_list_array(
            keys.T.ravel().view(np.int64),
            lengths_to_offsets(non_empty * self.collections),
        )


def find_near_duplicates(
    documents: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
    bands: TensoredBands | None = None,
) -> DataFrame:
    """Group documents into connected components of near-duplicate texts.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its group) and `kept` (whether
    it has that id). Every match is verified on the full shingle sets. By default the false negative rate is one in a
    million for a pair exactly at the threshold, and far lower for more similar pairs.

    A null or blank text forms its own group. Rows with a null id are excluded. Rows with the same id are treated as
    one document: any of its texts can link it to others, and `n_shingles` is the maximum across them. Other columns
    are ignored.
    """
    texts = _group_texts(documents, criteria, bands)
    doc_groups = texts.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min("group").alias("group"),
        F.max("group").alias("last_group"),
    )
    doc_groups = materialise_frame(doc_groups, "folded")
    # If a document has texts in several groups, merge those groups.
    multi_group_docs = doc_groups.filter("`group` < last_group").selectExpr(
        "doc_id", "`group` AS least"
    )
    if not multi_group_docs.isEmpty():
        edges = lookup_join(
            texts, multi_group_docs, "doc_id", spread_by="text_hash"
        ).filter("`group` != least")
        doc_groups = doc_groups.drop("group").join(
            _merge_groups(doc_groups, edges, "group", "least"), "doc_id"
        )
    return doc_groups.selectExpr(
        "doc_id", "n_shingles", "`group` AS component_id", "doc_id = `group` AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, criteria: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Keep the text with the smallest id in each group, with all its columns. Rows with a null id are not grouped.

    Different texts with the same id are evaluated independently. Rows with the same id and text, nulls included, are
    deduplicated deterministically. Only documents that a Bloom filter flags as possible duplicates are shuffled.
    """
    duplicates = _group_texts(documents, criteria).filter("NOT kept")
    original_id = F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    duplicates = materialise_frame(
        duplicates.select(original_id, "text_hash"), "duplicates"
    )
    documents = _drop_exact_duplicates(documents)
    is_candidate = might_contain(duplicates, "doc_id")
    is_duplicate = F.expr(
        "doubted.doc_id = losers.doc_id AND xxhash64(doubted.text) = losers.text_hash"
    )
    deduped = (
        documents.filter(is_candidate)
        .alias("doubted")
        .join(duplicates.alias("losers"), is_duplicate, "left_anti")
    )
    return documents.filter(~is_candidate).unionByName(deduped)


def _group_texts(
    documents: DataFrame,
    criteria: SimilarityCriteria,
    bands: TensoredBands | None = None,
) -> DataFrame:
    """Return each distinct (`doc_id`, `text_hash`) with `n_shingles` and `group`, the smallest id in its group.

    One text per group is marked `kept`: the one with the smallest id, with ties broken by the most shingles.
    """
    bands = bands or TensoredBands.for_threshold(criteria.threshold)
    texts = documents.selectExpr(
        "bigint(doc_id) AS owner_id", "xxhash64(text) AS text_hash", "text"
    )
    signatures = materialise_frame(
        _compute_signatures(texts.filter("owner_id IS NOT NULL"), criteria, bands),
        "signatures",
    )

    # Search only the top-ranked text of each distinct shingle set. Owner ids may repeat, so each set gets a surrogate
    # `doc_id`, which is made stable by materialising it and does not affect the result.
    rank = F.struct("owner_id", (-F.col("n_shingles")).alias("brevity"), "text_hash")
    first = F.min_by(
        F.struct("owner_id", "text_hash", "n_shingles", "half_keys"), rank
    ).alias("first")
    sets = signatures.filter("n_shingles > 0").groupBy("set_hash").agg(first)
    sets = materialise_frame(
        sets.select(
            "set_hash", "first.*", F.monotonically_increasing_id().alias("doc_id")
        ),
        "sets",
    )
    entries = materialise_frame(_bucket_entries(sets), "buckets")
    groups = _cluster_candidates(
        entries,
        materialise_frame(_fetch_candidate_texts(entries, sets, texts), "candidates"),
        criteria,
    )

    grouped_sets = materialise_frame(
        sets.join(groups, "doc_id").select("set_hash", "group", rank.alias("rank")),
        "linked",
    )
    best_ranks = grouped_sets.groupBy("group").agg(F.min("rank").alias("winner"))
    best_ranks = lookup_join(grouped_sets, best_ranks, "group", spread_by="set_hash")
    best_by_set = sets.join(best_ranks, "set_hash", "left").select(
        "set_hash", F.coalesce("winner", rank).alias("winner")
    )
    best_rank = F.coalesce("winner", rank)
    return lookup_join(
        signatures.drop("half_keys"),
        best_by_set,
        "set_hash",
        "left",
        spread_by=_TEXT_KEY,
    ).select(
        F.col("owner_id").alias("doc_id"),
        "text_hash",
        "n_shingles",
        best_rank["owner_id"].alias("group"),
        (best_rank == rank).alias("kept"),
    )


def _drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per id and text. Map-side aggregation prevents heavily repeated rows from causing skew."""
    duplicate_ids = materialise_frame(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return documents
    is_candidate = might_contain(duplicate_ids, "doc_id")
    rows = documents.filter(is_candidate).select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
    )
    deduped = rows.groupBy("doc_id", "digest").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return documents.filter(~is_candidate).union(deduped.select("row.*"))


def _compute_signatures(
    texts: DataFrame, criteria: SimilarityCriteria, bands: TensoredBands
) -> DataFrame:
    def compute_slice_signatures(batch: pa.Array) -> pa.Array:
        shingles, offsets = criteria.sets(batch)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        half_keys = bands.half_keys(shingles, offsets)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_hash=pa.array(digests, pa.binary()),
            half_keys=half_keys,
        )

    @F.arrow_udf("n_shingles long, set_hash binary, half_keys array<long>")
    def signature_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice_signatures(chunk) for chunk in text_slices(batch)]
        )

    signatures = texts.select(*_TEXT_KEY, signature_udf("text").alias("signature"))
    return signatures.dropDuplicates(_TEXT_KEY).select(*_TEXT_KEY, "signature.*")


def _bucket_entries(sets: DataFrame) -> DataFrame:
    """Return one row per document and shared LSH bucket, with the bucket's `size` and leader.

    Unique half-keys are dropped before pairing, and the rest are replaced by the smallest id of the documents that
    have them. Documents that match on two half-keys still get the same table key, but near-duplicates collide in a few
    tables instead of a hundred. The leader is the member with the most frequent half-keys, which in a cluster of
    edited copies is the one closest to the original.
    """
    doc_cols = ["doc_id", "n_shingles"]
    half_keys = sets.select("doc_id", F.explode("half_keys").alias("half_key"))
    key_counts = half_keys.groupBy("half_key").agg(
        F.count("*").alias("uses"), F.min("doc_id").alias("name")
    )
    shared_keys = (
        lookup_join(
            half_keys,
            materialise_frame(key_counts.filter("uses > 1"), "half-keys"),
            "half_key",
            spread_by="doc_id",
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.sum("uses").alias("popularity"),
        )
        .join(sets.select(*doc_cols), "doc_id")
    )
    pairs_sql = "transform(names, (one, place) -> transform(slice(names, 1, place), other -> xxhash64(one, other)))"
    entries = shared_keys.selectExpr(
        *doc_cols,
        "popularity",
        f"explode(array_distinct(flatten({pairs_sql}))) AS bucket",
    )
    entries = materialise_frame(entries, "table-keys")

    leader = F.min(F.struct(-F.col("popularity"), "doc_id", "n_shingles"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        leader["doc_id"].alias("leader_id"),
        leader["n_shingles"].alias("leader_shingles"),
    )
    return lookup_join(
        entries, buckets.filter("size > 1"), "bucket", spread_by="doc_id"
    ).drop("popularity")


def _fetch_candidate_texts(
    entries: DataFrame, sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the text of each bucketed document. A Bloom filter keeps the rest of the corpus out of the shuffle."""
    candidate_keys = materialise_frame(
        sets.select("doc_id", *_TEXT_KEY).join(
            entries.select("doc_id").distinct(), "doc_id"
        ),
        "wanted",
    )
    prefiltered = texts.filter(might_contain(candidate_keys, "owner_id"))
    return (
        prefiltered.dropDuplicates(_TEXT_KEY)
        .join(candidate_keys, _TEXT_KEY)
        .select("doc_id", "text")
    )


def _cluster_candidates(
    entries: DataFrame, texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Assign each bucketed document to a `group`, identified by its smallest id."""
    non_leaders = entries.filter("doc_id != leader_id")
    leader_pairs = non_leaders.filter(
        criteria.sizes_allow("n_shingles", "leader_shingles")
    )
    leader_pairs = materialise_frame(
        leader_pairs.selectExpr("doc_id", "leader_id AS other_id").distinct(), "pairs"
    )
    singletons = texts.selectExpr("doc_id", "doc_id AS `group`")
    groups = materialise_frame(
        _merge_groups(
            singletons,
            verify_candidate_pairs(leader_pairs, texts, criteria),
            "doc_id",
            "other_id",
        ),
        "groups",
    )

    # Every member has been checked against its leader, but two members may match even if neither matches the leader.
    members = non_leaders.filter("size > 2").select("bucket", "doc_id", "n_shingles")
    members = materialise_frame(members.join(groups, "doc_id"), "crowded")
    multi_group_buckets = (
        members.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("divided"))
        .filter("divided")
    )
    unresolved = (
        lookup_join(
            members, multi_group_buckets, "bucket", "left_semi", spread_by="doc_id"
        )
        .drop("bucket")
        .distinct()
    )
    cross_group_pairs = materialise_frame(
        find_cross_group_candidates(texts.join(unresolved, "doc_id"), criteria), "pairs"
    )
    return _merge_groups(
        groups,
        verify_candidate_pairs(cross_group_pairs, texts, criteria),
        "group",
        "other_group",
    )


def _merge_groups(
    groups: DataFrame, links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Merge the groups connected by `links`, whose `src_col` and `dst_col` columns hold group ids."""
    edges = links.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    components = connected_components(edges).withColumnRenamed("node", "group")
    joined = lookup_join(groups, components, "group", "left", spread_by="doc_id")
    return joined.select("doc_id", F.coalesce("parent", "group").alias("group"))
