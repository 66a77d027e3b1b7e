"""Word shingling and exact Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    byte_lengths,
    to_list_array,
    slice_by_size,
    text_slices,
)
from reelhouse.llm.frames import materialise_frame
from reelhouse.llm.words import CASELESS, TokenisedBatch
from reelhouse.operators.skew import lookup_join


@dataclass(frozen=True)
class SimilarityCriteria:
    """Two texts are similar if the Jaccard similarity of their shingle sets is at least `threshold`.

    A shingle is the 64-bit hash of `shingle_words` consecutive whitespace-separated words, with A-Z lowercased. A
    shorter text forms a single shingle. A null or blank text has no shingles and never matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles in one flat array, along with the per-text offsets."""
        words = TokenisedBatch(texts, CASELESS)
        starts, shingles = words.shingles(self.shingle_words)
        offsets = np.searchsorted(starts, words.first)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]

    def sizes_allow(self, left_col: str, right_col: str) -> Column:
        """Return whether sets with the sizes in these two columns can meet the threshold (length filter)."""
        numerator, denominator = self.ratio
        return (
            F.least(left_col, right_col) * denominator
            >= F.greatest(left_col, right_col) * numerator
        )

    def holds(self, left_col: str, right_col: str) -> Column:
        """Return whether the texts in two columns meet the threshold, comparing their full shingle sets."""
        numerator, denominator = self.ratio

        @F.arrow_udf("boolean")
        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            results = []
            for row_slice in slice_by_size(
                byte_lengths(left_texts) + byte_lengths(right_texts)
            ):
                shingles, offsets = self.sets(
                    pa.concat_arrays([left_texts[row_slice], right_texts[row_slice]])
                )
                sets = np.split(shingles, offsets[1:-1])
                for left, right in zip(sets[: len(sets) // 2], sets[len(sets) // 2 :]):
                    overlap = len(np.intersect1d(left, right, assume_unique=True))
                    results.append(
                        overlap > 0
                        and overlap * denominator
                        >= (len(left) + len(right) - overlap) * numerator
                    )
            return pa.array(results, pa.bool_())

        return is_similar(left_col, right_col)


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return the (`doc_id`, `other_id`) pairs whose texts are similar. Handles skew on `other_id`."""
    other_texts = texts.selectExpr("doc_id AS other_id", "text AS other_text")
    text_pairs = lookup_join(pairs, other_texts, "other_id", spread_by="doc_id").join(
        texts.select("doc_id", "text"), "doc_id"
    )
    compared_pairs = text_pairs.select(
        *pairs.columns, criteria.holds("text", "other_text").alias("alike")
    )
    return materialise_frame(compared_pairs, "links").filter("alike")


def find_cross_group_candidates(
    texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Find candidate pairs of documents from different groups, with no false negatives.

    `texts` has `doc_id`, `group`, `n_shingles` and `text`; the result has `doc_id`, `group`, `other_id` and
    `other_group`. Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008): similar sets must share one of their rarest shingles. Documents that share only
    boilerplate are therefore never paired. Each document is first checked against aggregated bounds for every other
    group, which also avoids generating pairs within a large group.
    """
    prefixes = materialise_frame(_rarest_shingles(texts, criteria), "prefixes")
    # The smaller set in a pair must be able to match a set of at least its own size.
    smaller_prefixes = prefixes.filter("reach >= n_shingles").selectExpr(
        "shingle",
        "doc_id AS other_id",
        "`group` AS other_group",
        "n_shingles AS other_size",
        "reach AS other_reach",
    )
    group_bounds = smaller_prefixes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = "other_size <= least(reach, n_shingles) AND n_shingles <= other_reach"
    group_matches = lookup_join(
        prefixes,
        materialise_frame(group_bounds, "prefix-groups"),
        "shingle",
        spread_by="doc_id",
    )
    group_matches = materialise_frame(
        group_matches.filter(f"`group` != other_group AND {size_filter}").drop(
            "other_size", "other_reach"
        ),
        "met",
    )
    pairs = lookup_join(
        smaller_prefixes,
        group_matches,
        ["shingle", "other_group"],
        spread_by="other_id",
    ).filter(size_filter)
    return pairs.select("doc_id", "group", "other_id", "other_group").distinct()


def _rarest_shingles(texts: DataFrame, criteria: SimilarityCriteria) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one it shares with a similar set.

    `reach` is the size of the largest set that can meet the threshold if it shares no rarer shingle with the document.
    """
    numerator, denominator = criteria.ratio

    @F.arrow_udf("array<long>")
    def extract_shingles(batch: pa.Array) -> pa.Array:
        sets = map(criteria.sets, text_slices(batch))
        return pa.concat_arrays(
            [
                to_list_array(shingles.view(np.int64), offsets)
                for shingles, offsets in sets
            ]
        )

    doc_cols = ["doc_id", "group", "n_shingles"]
    doc_shingles = materialise_frame(
        texts.select(
            *doc_cols, F.explode_outer(extract_shingles("text")).alias("shingle")
        ),
        "shingles",
    )
    shared_shingles = materialise_frame(
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1"),
        "shared-shingles",
    )
    # Shingles unique to one document sort first, so dropping them does not change the suffix after any shared shingle.
    ranked_shingles = (
        lookup_join(doc_shingles, shared_shingles, "shingle", spread_by="doc_id")
        .groupBy(*doc_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("ranked"),
            F.count("*").alias("n_shared"),
        )
    )
    min_overlap = f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
    prefix = f"slice(ranked.shingle, 1, int(greatest(n_shared - {min_overlap} + 1, 0)))"
    return ranked_shingles.selectExpr(
        *doc_cols, "n_shared", f"posexplode({prefix}) AS (place, shingle)"
    ).selectExpr(
        *doc_cols,
        "shingle",
        f"(n_shared - place) * {numerator + denominator} DIV {numerator} - n_shingles AS reach",
    )
