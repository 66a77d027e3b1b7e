"""Content-based movie similarity, which also supports recommending movies that have no ratings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import director_names, words
from reelhouse.operators.genres import named_links
from reelhouse.operators.keyed import union_all
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.skew import lookup_join
from reelhouse.session import memory_bounded_partitions, get_shuffle_partitions
from reelhouse.workspace import materialize

# Features that occur in more than this many movies are treated as common.
BLOCK_SIZE = 1_000
# A common feature's bucket is shuffled in runs of about this many blocks to limit row replication.
BLOCKS_PER_RUN = 64
# Round similarities to this many decimals so that ties do not depend on summation order.
DECIMALS = 10
# Rounds upper bounds the same way as similarities, with a margin for floating-point error.
_ROUNDING_OFFSET = 0.51
# Maximum cells in a dense matrix. Blocks with many distinct features use fewer rows to stay within it.
_MAX_CELLS_PER_BATCH = 2_000_000
# `units` is the similarity as a fixed-point integer, scaled by 10**DECIMALS.
_PAIR_SCHEMA = "movie_id long, other_id long, units long"
# Default threshold for a movie with fewer than k neighbours so far: any candidate passes.
_NO_THRESHOLD = {"last_units": -1, "last_id": 0}


def compute_tfidf_features(
    movies: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the TF-IDF `weight` of each feature (`trait`) of each movie.

    A feature is a director, a genre or any word in the plot. `holders` is its document frequency across movies.
    """

    def extract_features(rows: DataFrame, prefix: str, names: Column) -> DataFrame:
        exploded = rows.select("movie_id", F.explode(names).alias("name"))
        return exploded.select(
            "movie_id", F.concat(F.lit(f"{prefix}: "), "name").alias("trait")
        )

    repartitioned = movies.repartition(
        get_shuffle_partitions(movies.sparkSession), "movie_id"
    )
    feature_dfs = [
        extract_features(movies, "director", director_names(F.lower("omdb_director"))),
        extract_features(
            named_links(movie_genres, genres).join(movies, "movie_id", "left_semi"),
            "genre",
            F.array("genre"),
        ),
        extract_features(repartitioned, "plot", words("omdb_plot")),
    ]
    term_freqs = materialize(
        union_all(df.groupBy("movie_id", "trait").count() for df in feature_dfs),
        "traits",
    )
    doc_freqs = materialize(
        term_freqs.groupBy("trait").agg(F.count("*").alias("holders")), "holders"
    )
    # A few common features account for most rows. Rare features are numerous, but none is a hot key.
    common = materialize(
        doc_freqs.filter(F.col("holders") > BLOCK_SIZE), "common-traits"
    )
    joined = lookup_join(term_freqs, common, "trait", "left", spread_by="movie_id")
    rare = (
        joined.filter("holders IS NULL")
        .drop("holders")
        .join(doc_freqs.hint("merge"), "trait")
    )
    weight = F.col("count") * F.log((movies.count() + 1) / F.col("holders"))
    features = joined.filter("holders IS NOT NULL").unionByName(rare)
    return features.select("movie_id", "trait", weight.alias("weight"), "holders")


def find_top_k_similar(
    features: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each movie's top `k` neighbours by cosine `similarity` over all features, breaking ties by lowest id.

    Movies are bucketed by each feature from `compute_tfidf_features`. A movie is first compared with all members of
    its small buckets (up to `block_size` movies) and with one block of movies that have similar common features. Its
    `k`-th best score is then used as a lower bound to prune its large buckets. The result is exact for any
    `block_size`, which only limits the work per batch. `shared_traits` lists the features that two movies have in
    common.
    """
    vectors = materialize(_build_unit_vectors(features, block_size), "vectors")
    candidates = _search_small_buckets(vectors, k, block_size).union(
        _search_sorted_blocks(vectors, k, block_size)
    )
    initial_pairs = materialize(_top_k_pairs(candidates, k), "near")
    top_pairs = materialize(
        _top_k_pairs(
            initial_pairs.drop("place").union(
                _search_large_buckets(vectors, initial_pairs, k, block_size)
            ),
            k,
        ),
        "related",
    )

    other_keys = vectors.selectExpr("movie_id AS other_id", "keys AS theirs")
    with_other_keys = lookup_join(
        top_pairs, other_keys, "other_id", spread_by="movie_id", broadcast=False
    )
    shared_features = "filter(traits, (trait, i) -> array_contains(theirs, keys[i]))"
    return with_other_keys.join(vectors.hint("merge"), "movie_id").selectExpr(
        "movie_id",
        "place",
        "other_id",
        f"units / {10**DECIMALS} AS similarity",
        f"array_join(sort_array({shared_features}), ' | ') AS shared_traits",
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return each movie's top `k` pairs, deduplicating by maximum score so that full scores replace partial ones."""
    pairs = (
        pairs.repartition("movie_id")
        .groupBy("movie_id", "other_id")
        .agg(F.max("units").alias("units"))
    )
    return top_k_per_group(pairs, ["movie_id"], [F.desc("units"), "other_id"], k)


def _build_unit_vectors(features: DataFrame, block_size: int) -> DataFrame:
    """Build each movie's sparse vector: `traits` sorted rarest first, their hashed `keys` and L2-normalised `weights`.

    The first `rare` features have small buckets. `reaches` holds the norm of the suffix starting at each feature.
    """
    return (
        features.filter("movie_id IS NOT NULL")
        .repartition(get_shuffle_partitions(features.sparkSession), "movie_id")
        .groupBy("movie_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "holders", F.xxhash64("trait").alias("key"), "trait", "weight"
                    )
                )
            ),
            F.sqrt(F.sum(F.pow("weight", 2))),
            F.count_if(F.col("holders") <= block_size).cast("int"),
        )
        .toDF("movie_id", "vector", "length", "rare")
        .withColumn(
            "weights", F.expr("transform(vector.weight, weight -> weight / length)")
        )
        .selectExpr(
            "movie_id",
            "rare",
            "vector.trait AS traits",
            "vector.key AS keys",
            "weights",
            "transform(weights, (weight, i) ->"
            " sqrt(aggregate(slice(weights, i + 1, size(weights)), 0D, (sum, w) -> sum + w * w))) AS reaches",
        )
    )


def _build_vector_suffixes(
    vectors: DataFrame, condition: str, *extra_columns: str
) -> DataFrame:
    """Emit the suffix at each position (`place`) matching `condition`, with its `bucket` and its norm (`reach`).

    In the bucket of two movies' rarest shared feature, their cosine similarity is the dot product of their suffixes,
    so it is bounded by the product of the suffix norms. Other buckets yield lower, partial scores, which are harmless.
    """
    return (
        vectors.selectExpr("*", "posexplode(keys) AS (place, bucket)")
        .filter(condition)
        .selectExpr(
            "movie_id",
            "bucket",
            "reaches[place] AS reach",
            *(
                f"slice({column}, place + 1, size(keys)) AS {column}"
                for column in ("keys", "weights")
            ),
            *extra_columns,
        )
    )


def _search_small_buckets(vectors: DataFrame, k: int, block_size: int) -> DataFrame:
    """Find each movie's top `k` neighbours per rare feature, batching buckets into groups of about one block."""
    suffixes = _build_vector_suffixes(vectors, "place < rare")
    row_count = suffixes.count()
    batched = suffixes.withColumn(
        "pack", F.pmod("bucket", F.lit(row_count // block_size + 1))
    )
    groups = batched.repartition(
        memory_bounded_partitions(vectors.sparkSession, row_count), "pack"
    ).groupBy("pack")
    return groups.applyInArrow(
        lambda group: _top_k_within_buckets(group, k, block_size), _PAIR_SCHEMA
    )


def _search_sorted_blocks(vectors: DataFrame, k: int, block_size: int) -> DataFrame:
    """Sort movies by their common features, rarest first, and find each movie's top `k` neighbours in its block."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield from _top_k_within_buckets(
                    pa.table(batch.slice(start, block_size)), k, block_size
                ).to_batches()

    sort_keys = [*(F.get("keys", i) for i in range(3)), "movie_id"]
    suffixes = _build_vector_suffixes(vectors, "place = rare").withColumn(
        "bucket", F.lit(0)
    )
    partitioned = suffixes.repartitionByRange(
        get_shuffle_partitions(vectors.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(search, _PAIR_SCHEMA)


def _search_large_buckets(
    vectors: DataFrame, initial_pairs: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Find pairs that outrank a movie's `k`-th initial pair, including all top neighbours sharing only common features.

    A suffix is a query only if the largest norm in its bucket could meet its threshold, and a candidate only if its own
    norm could meet some query's threshold. Both sides of a bucket are hashed into runs, which are then cross-joined.
    """
    thresholds = initial_pairs.filter(F.col("place") == k).selectExpr(
        "movie_id", "units AS last_units", "other_id AS last_id"
    )
    with_thresholds = (
        vectors.drop("traits")
        .join(thresholds.hint("merge"), "movie_id", "left")
        .fillna(_NO_THRESHOLD)
    )
    suffixes = _build_vector_suffixes(
        materialize(with_thresholds, "bounded"), "place >= rare", *_NO_THRESHOLD
    )
    min_norm = (F.col("last_units") - 1) / 10**DECIMALS / F.col("reach")
    is_query = min_norm <= F.col("most_reach")
    is_candidate = F.col("reach") >= F.col("least_need")

    def join_suffixes(bucket_stats: DataFrame) -> DataFrame:
        return lookup_join(suffixes, bucket_stats, "bucket", spread_by="movie_id")

    bounds = suffixes.groupBy("bucket").agg(
        F.max("reach").alias("most_reach"), F.min(min_norm).alias("least_need")
    )
    bounds = materialize(bounds.filter("least_need <= most_reach"), "limits")
    side_counts = F.count_if(is_query).alias("asking"), F.count_if(is_candidate).alias(
        "offered"
    )
    sizes = materialize(
        join_suffixes(bounds).groupBy(*bounds.columns).agg(*side_counts), "sizes"
    )
    query_runs, candidate_runs = (
        F.ceil(F.col(side) / (BLOCKS_PER_RUN * block_size))
        for side in ("asking", "offered")
    )

    def salt_and_replicate(
        rows: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), num_replicas - 1))
        return rows.select(
            *suffixes.columns,
            F.pmod(F.xxhash64("movie_id"), num_salts).alias(salt_col),
            replica_id.alias(replica_col),
        )

    with_sizes = join_suffixes(sizes)
    queries = salt_and_replicate(
        with_sizes.filter(is_query), "run", query_runs, "other_run", candidate_runs
    )
    candidates = salt_and_replicate(
        with_sizes.filter(is_candidate), "other_run", candidate_runs, "run", query_runs
    ).drop(*_NO_THRESHOLD)
    row_count = (
        sizes.agg(
            F.sum(F.col("asking") * candidate_runs + F.col("offered") * query_runs)
        ).first()[0]
        or 0
    )

    def search(rows: pa.Table) -> pa.Table:
        query_mask = pc.is_valid(rows["last_units"])
        return _top_k_candidates(
            rows.filter(query_mask), rows.filter(pc.invert(query_mask)), k, block_size
        )

    group_keys = ["bucket", "run", "other_run"]
    combined = union_all([queries, candidates]).repartition(
        memory_bounded_partitions(vectors.sparkSession, row_count), *group_keys
    )
    return combined.groupBy(*group_keys).applyInArrow(search, _PAIR_SCHEMA)


def _top_k_within_buckets(suffixes: pa.Table, k: int, block_size: int) -> pa.Table:
    """Return each suffix's top `k` neighbours within its bucket."""
    for column, value in _NO_THRESHOLD.items():
        suffixes = suffixes.append_column(column, pa.repeat(value, len(suffixes)))
    return _top_k_candidates(suffixes, suffixes, k, block_size)


def _top_k_candidates(
    queries: pa.Table, candidates: pa.Table, k: int, block_size: int
) -> pa.Table:
    """For each query suffix, return up to `k` nearest candidates in the same bucket that outrank its threshold."""
    keys = pc.unique(pc.list_flatten(pa.concat_tables([queries, candidates])["keys"]))
    sorted_candidates = _VectorSuffixes(
        candidates.sort_by([("reach", "descending"), ("movie_id", "ascending")]), keys
    )
    # Sort by required norm so that queries batched together are pruned at about the same candidate block.
    queries = queries.take(
        np.argsort(queries["last_units"].to_numpy() / queries["reach"].to_numpy())
    )
    batch_size = _rows_per_batch(len(keys), block_size)
    blocks = (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    )
    return pa.concat_tables(
        _top_k_for_block(block, sorted_candidates, keys, k, block_size)
        for block in blocks
    )


def _top_k_for_block(
    block: pa.Table,
    candidates: _VectorSuffixes,
    keys: pa.Array,
    k: int,
    block_size: int,
) -> pa.Table:
    """Scan candidates by descending suffix norm, raising each query's top-`k` threshold as neighbours are found."""
    queries = _VectorSuffixes(block, keys)
    query_keys = np.unique(queries.keys)
    # Features absent from all queries map to one extra column, which is zero in the query matrix.
    key_to_column = np.full(len(keys), len(query_keys))
    key_to_column[query_keys] = np.arange(len(query_keys))
    queries_f64 = queries.matrix(0, len(block), key_to_column, np.float64)
    queries_f32 = queries_f64.astype(np.float32)
    # With positive weights, the relative error of a float32 dot product is less than half this tolerance.
    rtol = (np.diff(queries.starts).max() + 4) * float(np.finfo(np.float32).eps)

    threshold_score, threshold_id = (
        block[column].to_numpy()[:, None] for column in _NO_THRESHOLD
    )
    top_scores = threshold_score.repeat(k, axis=1)
    top_ids = threshold_id.repeat(k, axis=1)
    batch_size = _rows_per_batch(len(query_keys), 2 * block_size)
    for start in range(0, len(candidates.ids), batch_size):
        end = min(start + batch_size, len(candidates.ids))
        upper_bound = np.floor(
            queries.reach * candidates.reach[start] * 10**DECIMALS + _ROUNDING_OFFSET
        )
        active = np.flatnonzero(
            _outranks(
                upper_bound,
                candidates.ids[start:end].min(),
                top_scores[:, -1],
                top_ids[:, -1],
            )
        )
        if not len(active):
            continue
        products = (
            queries_f32[active]
            @ candidates.matrix(start, end, key_to_column, np.float32).T
        )
        if candidates.is_mixed:
            products *= queries.buckets[active, None] == candidates.buckets[start:end]
        # Keep `k` + 1 candidates to allow for a self-match.
        query_idx, matches = _select_candidates(
            products, top_scores[active, -1] / 10**DECIMALS, k + 1, rtol
        )
        query_idx = active[query_idx]
        matches = start + matches
        scores = np.rint(
            candidates.products(matches, queries_f64, query_idx, key_to_column)
            * 10**DECIMALS
        ).astype(np.int64)
        matches = candidates.ids[matches]
        is_better = (queries.ids[query_idx] != matches) & _outranks(
            scores, matches, top_scores[query_idx, -1], top_ids[query_idx, -1]
        )
        _merge_top_k(
            top_scores,
            top_ids,
            query_idx[is_better],
            scores[is_better],
            matches[is_better],
        )
    query_idx, rank = np.nonzero(
        _outranks(top_scores, top_ids, threshold_score, threshold_id)
    )
    return pa.table(
        {
            "movie_id": queries.ids[query_idx],
            "other_id": top_ids[query_idx, rank],
            "units": top_scores[query_idx, rank],
        }
    )


class _VectorSuffixes:
    """Vector suffixes in compressed sparse row (CSR) layout, with each key encoded as its index in the given `keys`."""

    def __init__(self, rows: pa.Table, keys: pa.Array):
        self.ids, self.buckets, self.reach = (
            rows[column].to_numpy() for column in ("movie_id", "bucket", "reach")
        )
        self.is_mixed = self.buckets.min() != self.buckets.max()
        self.keys = pc.index_in(pc.list_flatten(rows["keys"]), keys).to_numpy()
        self.weights = pc.list_flatten(rows["weights"]).to_numpy()
        self.starts = np.append(
            0, np.cumsum(pc.list_value_length(rows["keys"]).to_numpy())
        )

    def matrix(
        self, start: int, end: int, key_to_column: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Build a dense weight matrix with one row per suffix from `start` to `end`."""
        entries = slice(self.starts[start], self.starts[end])
        rows = np.repeat(np.arange(end - start), np.diff(self.starts[start : end + 1]))
        dense = np.zeros((end - start, key_to_column.max() + 1), dtype)
        dense[rows, key_to_column[self.keys[entries]]] = self.weights[entries]
        return dense

    def products(
        self,
        suffix_idx: np.ndarray,
        matrix: np.ndarray,
        rows: np.ndarray,
        key_to_column: np.ndarray,
    ) -> np.ndarray:
        """Compute the dot product of each selected suffix with its corresponding matrix row, given by `rows`."""
        sums = np.zeros(len(suffix_idx))
        pairs = np.arange(len(suffix_idx))
        entries = self.starts[suffix_idx]
        ends = self.starts[suffix_idx + 1]
        flat_matrix = matrix.ravel()
        row_offsets = rows * matrix.shape[1]
        while len(pairs):
            sums[pairs] += (
                flat_matrix[row_offsets[pairs] + key_to_column[self.keys[entries]]]
                * self.weights[entries]
            )
            has_next = entries + 1 < ends[pairs]
            pairs = pairs[has_next]
            entries = entries[has_next] + 1
        return sums


def _rows_per_batch(num_columns: int, max_rows: int) -> int:
    return min(max(_MAX_CELLS_PER_BATCH // num_columns, 1), max_rows)


def _outranks(
    score: np.ndarray,
    other_id: np.ndarray,
    threshold_score: np.ndarray,
    threshold_id: np.ndarray,
) -> np.ndarray:
    return (score > threshold_score) | (
        (score == threshold_score) & (other_id < threshold_id)
    )


def _select_candidates(
    products: np.ndarray, min_scores: np.ndarray, k: int, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of approximate products that may meet their row's minimum and be in its top `k`."""

    def apply_tolerance(scores: np.ndarray) -> np.ndarray:
        lower_bound = scores.astype(np.float64) * (1 - rtol) - 2 / 10**DECIMALS
        return np.maximum(lower_bound, np.finfo(np.float32).tiny).astype(np.float32)[
            :, None
        ]

    is_candidate = products >= apply_tolerance(min_scores)
    rows_to_prune = np.flatnonzero(
        np.count_nonzero(np.packbits(is_candidate, axis=1), axis=1) > 2 * k
    )
    if len(rows_to_prune):
        rows = products[rows_to_prune]
        is_candidate[rows_to_prune] = rows >= apply_tolerance(
            np.partition(rows, -k, axis=1)[:, -k]
        )
    return np.divmod(np.flatnonzero(is_candidate), products.shape[1])


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new neighbours into rows `query_idx` of `scores` and `ids` in place, keeping the top k per row."""
    rows, k = np.unique(query_idx), scores.shape[1]
    query_idx = np.append(query_idx, rows.repeat(k))
    new_scores = np.append(new_scores, scores[rows])
    new_ids = np.append(new_ids, ids[rows])
    order = np.lexsort((new_ids, query_idx * 2 * 10**DECIMALS - new_scores))
    top_idx = order[np.searchsorted(query_idx[order], rows)[:, None] + np.arange(k)]
    scores[rows], ids[rows] = new_scores[top_idx], new_ids[top_idx]
