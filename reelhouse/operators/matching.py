"""Exact similarity joins: strings within edit distance 1, and sets that meet a Jaccard threshold.

Both group identical values first, so a value that repeats a million times is matched once. Groups are
expanded to their members only in the final step, where every generated row is an output row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.skew import SaltingPlan, lookup_join
from reelhouse.session import run_concurrently, get_shuffle_partitions
from reelhouse.workspace import materialize

_SIGNATURE_COLUMNS = [f"bits_{word}" for word in range(4)]


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand (`group`, `other_group`) pairs, including self-pairs, to member pairs with `id` < `other_id`."""
    score_columns = [
        column
        for column in group_pairs.columns
        if column not in ("group", "other_group")
    ]
    left_expanded = lookup_join(
        members, materialize(group_pairs, "group-pairs"), "group", spread_by="id"
    )
    left_expanded = left_expanded.repartition(
        get_shuffle_partitions(members.sparkSession), "id"
    )
    other_members = members.selectExpr("id AS other_id", "group AS other_group")
    return (
        lookup_join(left_expanded, other_members, "other_group", spread_by="id")
        .filter("group != other_group OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            *score_columns,
        )
    )


def find_pairs_within_one_edit(texts: DataFrame) -> DataFrame:
    """Find all pairs of (`id`, `text`) rows with a Levenshtein distance of at most 1, measured in code points.

    Returns `id`, `other_id` and `distance`, with `id` < `other_id`. The join key is the hash of each text with up to
    one code point deleted, so the join produces only true matches, apart from hash collisions.
    """
    members = texts.selectExpr("id", "text AS group")
    text_counts = (
        members.groupBy("group")
        .count()
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    distinct_texts = materialize(text_counts, "distinct-texts")
    # `cut` is the deleted position. The full text (0) matches a longer text's variants; others match by position.
    variant_expr = "IF(cut = 0, group, overlay(group PLACING '' FROM cut FOR 1))"
    variants = (
        distinct_texts.repartition(
            get_shuffle_partitions(texts.sparkSession), "text_no"
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("group"))))
        .selectExpr("text_no", "cut", f"xxhash64({variant_expr}) AS remainder")
    )
    other_variants = variants.selectExpr(
        "text_no AS other_no", "cut AS other_cut", "remainder"
    )
    pairs = (
        variants.join(other_variants.hint("merge"), "remainder")
        .filter(
            "(cut = 0 AND other_cut > 0) OR (cut = other_cut AND text_no < other_no)"
        )
        .select("text_no", "other_no")
        .distinct()
    )
    pairs = lookup_join(
        materialize(pairs, "close-texts"),
        distinct_texts.drop("count"),
        "text_no",
        spread_by="other_no",
    )
    other_texts = distinct_texts.selectExpr(
        "text_no AS other_no", "group AS other_group"
    )
    fuzzy_matches = (
        lookup_join(pairs, other_texts, "other_no", spread_by="text_no")
        .select(
            "group",
            "other_group",
            F.levenshtein("group", "other_group", 1).alias("distance"),
        )
        .filter("distance = 1")
    )
    exact_matches = distinct_texts.filter("count > 1").selectExpr(
        "group", "group AS other_group", "0 AS distance"
    )
    return _expand_group_pairs(fuzzy_matches.unionByName(exact_matches), members)


def find_similar_sets(
    entries: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `min_size` elements and a Jaccard similarity of at least `min_jaccard`.

    `entries` holds distinct (`id`, `element`) rows, where `id` identifies the set. Returns `id` < `other_id` with the
    intersection size (`common`) and `jaccard`. There are no false negatives. Candidates come from prefix filtering
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): two similar sets must share one of
    their rarest elements, so a frequent element pairs up only the sets that have too few rarer ones. The cost is
    quadratic in the number of such sets. No set is ever collected into a single row.
    """
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must lie above 0 and not above 1")
    sets, ranks = run_concurrently(
        entries.sparkSession,
        [
            lambda: _build_set_signatures(entries, min_size),
            lambda: _rank_elements(entries),
        ],
    )
    groups = sets.filter("id = group").drop("group")
    ranked = lookup_join(
        entries, groups.select("id"), "id", "left_semi", spread_by="element"
    )
    ranked = materialize(
        lookup_join(ranked, ranks, "element", spread_by="id", keys_like=entries),
        "ranked-elements",
    )

    candidates = materialize(
        _generate_candidate_pairs(
            _build_prefixes(ranked, groups, threshold), threshold
        ),
        "candidate-sets",
    )
    candidate_elements = lookup_join(
        ranked.select("id", "element"), candidates, "id", spread_by="element"
    )
    overlaps = (
        candidate_elements.join(
            ranked.selectExpr("id AS other_id", "element"), ["other_id", "element"]
        )
        .groupBy(
            F.col("id").alias("group"),
            F.col("other_id").alias("other_group"),
            "both_sizes",
        )
        .agg(F.count("*").alias("common"))
        .filter(
            F.col("common") * threshold.denominator
            >= F.expr("both_sizes - common") * threshold.numerator
        )
        .selectExpr(
            "group",
            "other_group",
            "common",
            "common / (both_sizes - common) AS jaccard",
        )
    )
    exact_matches = groups.filter("copies > 1").selectExpr(
        "id AS group", "id AS other_group", "size AS common", "1D AS jaccard"
    )
    return _expand_group_pairs(
        overlaps.unionByName(exact_matches), sets.select("id", "group")
    )


def _build_set_signatures(entries: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's `size`, its 256-bit signature, and the `group` id and count (`copies`) of identical sets."""
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "element")).alias(f"half_{seed}")
            for seed in (0, 1)
        )
    )
    signature = [
        F.expr(
            f"bit_or(IF(bit div 64 = {word}, shiftleft(1L, CAST(bit % 64 AS int)), 0L)) AS {name}"
        )
        for word, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    sets = (
        entries.withColumn(
            "bit", F.pmod(F.xxhash64("element"), 64 * len(_SIGNATURE_COLUMNS))
        )
        .groupBy("id")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"), *signature)
        .filter(F.col("size") >= min_size)
    )
    sets = materialize(sets, "sets")
    groups = sets.groupBy("fingerprint").agg(
        F.min("id").alias("group"), F.count("*").alias("copies")
    )
    return materialize(
        lookup_join(sets, groups, "fingerprint", spread_by="id").drop("fingerprint"),
        "grouped-sets",
    )


def _rank_elements(entries: DataFrame) -> DataFrame:
    """Rank elements by frequency, rarest first. There are at most a few thousand ranks, regardless of the data."""
    rank = F.floor(F.log2(F.count("*")) * 8) * 8 + F.pmod(F.xxhash64("element"), 8)
    return materialize(
        entries.groupBy("element").agg(rank.cast("int").alias("rank")), "element-ranks"
    )


def _build_prefixes(
    ranked: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: enough of its rarest elements that any similar set must contain one.

    A prefix is defined by its last rank and the number of elements after it (`left`). A set needs its `long`
    prefix when compared with smaller sets, and only its `short` prefix for sets of equal or greater size.
    """
    set_window = Window.partitionBy("id")
    size = F.sum("count").over(set_window)
    per_rank = ranked.groupBy("id", "rank").count()
    per_rank = per_rank.withColumns(
        {"size": size, "left": size - F.sum("count").over(set_window.orderBy("rank"))}
    )

    def get_prefix_bound(overlap: Fraction) -> Column:
        below_min_overlap = (
            F.col("left") * overlap.denominator < F.col("size") * overlap.numerator
        )
        return F.struct(
            F.min(F.when(below_min_overlap, F.col("rank"))).alias("rank"),
            F.max(F.when(below_min_overlap, F.col("left"))).alias("left"),
        )

    prefix_bounds = per_rank.groupBy("id").agg(
        get_prefix_bound(threshold).alias("long"),
        get_prefix_bound(2 * threshold / (1 + threshold)).alias("short"),
    )
    sets_with_bounds = materialize(
        prefix_bounds.join(sets.drop("copies"), "id"), "prefix-ends"
    )
    return lookup_join(ranked, sets_with_bounds, "id", spread_by="element").filter(
        "rank <= long.rank"
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the set pairs that share a prefix element and pass the lossless size, signature and overlap filters."""
    p, q = threshold.numerator, threshold.denominator
    smaller = prefixes.filter("rank <= short.rank").select(
        "element", "id", "size", "short", *_SIGNATURE_COLUMNS
    )
    larger = prefixes.selectExpr(
        "element",
        *(f"{c} AS other_{c}" for c in ("id", "size", "long", *_SIGNATURE_COLUMNS)),
    )
    salting_plan = SaltingPlan.measure(
        prefixes.groupBy("element").count(), ["element"], work=F.pow("count", 2)
    )

    size_filter = f"(size < other_size OR (size = other_size AND id < other_id)) AND size * {q} >= other_size * {p}"
    # Each differing signature bit implies an element that is in only one of the two sets.
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _SIGNATURE_COLUMNS
    )
    signature_filter = (
        f"({hamming_distance}) * {q + p} <= (size + other_size) * {q - p}"
    )
    # Any uncounted common element must come after the prefix that ends first.
    max_uncounted = "IF(short.rank <= other_long.rank, short.left, other_long.left)"
    return (
        salting_plan.join(smaller, larger.hint("merge"), "id")
        .filter(f"{size_filter} AND {signature_filter}")
        .groupBy(
            "id",
            "other_id",
            F.expr("size + other_size AS both_sizes"),
            F.expr(f"{max_uncounted} AS uncounted"),
        )
        .count()
        .filter(f"(count + uncounted) * {q + p} >= both_sizes * {p}")
        .select("id", "other_id", "both_sizes")
    )
