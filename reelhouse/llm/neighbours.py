"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised separately, and each pair of centroids defines a cell. A
query probes cells in order of summed distance until it has enough candidates, which are reranked by exact distance.

Cells are packed into blocks of bounded size, and a large cell spans several blocks. Queries are shuffled to the blocks
they probe, so neither the index nor the queries are ever broadcast; only the centroids and cell sizes are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import as_matrix, lengths_to_offsets, to_list_array, ranges
from reelhouse.llm.frames import bounded_sample, materialise_frame
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.skew import SaltingPlan
from reelhouse.session import get_shuffle_partitions

ENTRIES_PER_CELL = 4
MAX_CENTROIDS = 2048
LLOYD_STEPS = 12
BLOCK_VALUES = 1 << 22
MIN_BLOCK_ROWS = 256
# Blocks are hash-partitioned, so several are needed per partition to balance the load.
BLOCKS_PER_PARTITION = 4

_PROBE_SCHEMA = "block long, query_id long, query array<double>, cells array<int>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell int"

Codebooks = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: subvector codebooks, entry counts per cell and `entries` (`vec_id`, `vector`, `cell`)."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame

    @property
    def dimensions(self) -> int:
        return sum(centroids.shape[1] for centroids in self.codebooks)


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero `embedding`."""
    is_finite = "forall(embedding, value -> abs(value) < double('inf'))"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    )
    return valid_rows.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")


def build_index(embeddings: DataFrame, sample_rows: int = 20_000) -> MultiIndex:
    """Index every valid row of `embeddings` (`vec_id`, `embedding`), fitting centroids on at most `sample_rows` rows.

    Rows with a null id are excluded, as are vectors that are null, zero, non-finite or not of the most common length.
    Duplicate rows are indexed separately. Other columns are ignored.
    """
    vectors = select_valid_vectors(embeddings)
    dimensions, n_rows = vectors.groupBy(F.size("vector")).count().orderBy(
        F.desc("count"), 1
    ).first() or (0, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)
    sample = as_matrix(
        bounded_sample(vectors, sample_rows, "vec_id", "vector")["vector"], dimensions
    )
    n_centroids = min(math.ceil(math.sqrt(n_rows / ENTRIES_PER_CELL)), MAX_CENTROIDS)
    left, right = (
        _k_means(subvectors, n_centroids) for subvectors in _split_subvectors(sample)
    )

    @F.arrow_udf("int")
    def assign_cell_udf(batch: pa.Array) -> pa.Array:
        left_codes, right_codes = map(
            _nearest_centroids,
            _split_subvectors(as_matrix(batch, dimensions)),
            (left, right),
        )
        return pa.array(left_codes * len(right) + right_codes, pa.int32())

    entries = materialise_frame(
        vectors.withColumn("cell", assign_cell_udf("vector")), "entries"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(left) * len(right), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex((left, right), cell_sizes, entries)


def depth_for_recall(
    index: MultiIndex, k: int, recall: float = 0.98, sample_queries: int = 200
) -> int:
    """Estimate how many entries a search must scan to reach the target `recall` at `k`.

    The depth is measured against brute-force ground truth, using at most `sample_queries` index entries as queries.
    """
    sample = bounded_sample(index.entries, sample_queries, "vector", "vec_id")
    query_ids = sample["vec_id"].to_numpy()
    vectors = as_matrix(sample["vector"], index.dimensions)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                batch, query_ids, vectors, [np.arange(len(batch))] * len(vectors), k
            ).to_batches()

    ground_truth = _top_k_matches(
        index.entries.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
    ).toArrow()
    depths = []
    for query_id, vector in zip(query_ids, vectors):
        distances = np.add.outer(*_subvector_distances(vector, index.codebooks)).ravel()
        cells = ground_truth["cell"].to_numpy()[
            ground_truth["query_id"].to_numpy() == query_id
        ]
        distance_bins = np.searchsorted(np.sort(distances[cells]), distances, "right")
        depths += np.cumsum(np.bincount(distance_bins, index.cell_sizes))[
            : len(cells)
        ].tolist()
    return int(np.quantile(depths, recall, method="higher")) + 1 if depths else 1


def search(
    index: MultiIndex, queries: DataFrame, k: int = 10, depth: int | None = None
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each valid query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the Euclidean distance in double precision. Ties are
    broken by the smaller id. An entry with the query's own id is never returned. At least `depth` entries are reranked
    (by default, the result of `depth_for_recall`), and cells are always scanned in full. Query ids should be unique:
    if one is duplicated, only its maximum vector is used.
    """
    depth = max(depth_for_recall(index, k) if depth is None else depth, k + 1)
    spark = queries.sparkSession
    dimensions = index.dimensions
    target_block_rows = math.ceil(
        index.cell_sizes.sum() / get_shuffle_partitions(spark) / BLOCKS_PER_PARTITION
    )
    block_rows = min(
        max(target_block_rows, MIN_BLOCK_ROWS), BLOCK_VALUES // max(dimensions, 1)
    )
    metadata_bc = spark.sparkContext.broadcast(
        (index.codebooks, index.cell_sizes, lengths_to_offsets(index.cell_sizes))
    )

    @F.arrow_udf("long")
    def assign_block_udf(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        _, sizes, offsets = metadata_bc.value
        return pa.array(
            (offsets[cells.to_numpy()] + hashes.to_numpy() % sizes[cells.to_numpy()])
            // block_rows
        )

    def plan_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, sizes, offsets = metadata_bc.value
        for batch in batches:
            for row, vector in enumerate(as_matrix(batch["query"], dimensions)):
                cells = np.fromiter(
                    nearest_cells(
                        *_subvector_distances(vector, codebooks), sizes, depth
                    ),
                    np.int32,
                )
                blocks, cells_by_block = _group_cells_by_block(
                    cells, offsets, block_rows
                )
                query = batch.take(np.full(len(blocks), row))
                yield query.add_column(0, "block", pa.array(blocks)).append_column(
                    "cells", cells_by_block
                )

    def search_block(entries: pa.Table, probes: pa.Table) -> pa.Table:
        entries = entries.sort_by("cell")
        entry_cells = entries["cell"].to_numpy()

        def get_row_indices(cells: pa.ListScalar) -> np.ndarray:
            low, high = (
                np.searchsorted(entry_cells, cells.values, side)
                for side in ("left", "right")
            )
            return ranges(low, high - low)

        vectors = as_matrix(probes["query"], dimensions)
        return _rerank(
            entries,
            probes["query_id"].to_numpy(),
            vectors,
            map(get_row_indices, probes["cells"]),
            k,
        )

    valid_queries = (
        select_valid_vectors(queries)
        .filter(F.size("vector") == dimensions)
        .withColumnRenamed("vec_id", "query_id")
    )
    # Cell traversal is expensive relative to the size of the query data, so Spark must not coalesce these partitions.
    valid_queries = valid_queries.repartition(
        get_shuffle_partitions(spark), "query_id"
    ).groupBy("query_id")
    valid_queries = valid_queries.agg(
        F.max("vector").cast("array<double>").alias("query")
    )
    probes = materialise_frame(
        valid_queries.mapInArrow(plan_probes, _PROBE_SCHEMA), "visits"
    )
    salting = SaltingPlan.measure(probes, ["block"])
    blocks = salting.replicate(
        index.entries.withColumn(
            "block", assign_block_udf("cell", F.xxhash64("vec_id"))
        )
    )
    grouped_entries, grouped_probes = (
        side.repartition(get_shuffle_partitions(spark), *salting.join_key).groupBy(
            *salting.join_key
        )
        for side in (blocks, salting.split(probes, "query_id"))
    )
    matches = _top_k_matches(
        grouped_entries.cogroup(grouped_probes).applyInArrow(
            search_block, _MATCH_SCHEMA
        ),
        k,
    )
    return matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def nearest_cells(
    left_dists: np.ndarray, right_dists: np.ndarray, cell_sizes: np.ndarray, depth: int
) -> Iterator[int]:
    """Yield non-empty cells in ascending order of summed subvector distance until they cover `depth` entries.

    With both centroid lists sorted, the next pair is always adjacent to one already visited, so a heap of the frontier
    is sufficient and the remaining pairs are never evaluated.
    """
    left_order = np.argsort(left_dists).tolist()
    right_order = np.argsort(right_dists).tolist()
    left = left_dists[left_order].tolist()
    right = right_dists[right_order].tolist()
    frontier = [(left[0] + right[0], 0, 0)]
    while frontier and depth > 0:
        _, i, j = heapq.heappop(frontier)
        cell = left_order[i] * len(right) + right_order[j]
        if size := int(cell_sizes[cell]):
            depth -= size
            yield cell
        if j + 1 < len(right):
            heapq.heappush(frontier, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(frontier, (left[i + 1] + right[0], i + 1, 0))


def _group_cells_by_block(
    cells: np.ndarray, offsets: np.ndarray, block_rows: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids of the blocks that these cells span, and the cells in each block."""
    first_blocks = offsets[cells] // block_rows
    blocks_per_cell = (offsets[cells + 1] - 1) // block_rows - first_blocks + 1
    blocks = ranges(first_blocks, blocks_per_cell)
    order = np.argsort(blocks)
    block_ids, counts = np.unique(blocks, return_counts=True)
    return block_ids, to_list_array(
        np.repeat(cells, blocks_per_cell)[order], lengths_to_offsets(counts)
    )


def _rerank(
    entries: pa.Table | pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's `k` nearest neighbours among its `candidates`, which are row indices into `entries`."""
    ids = entries["vec_id"].to_numpy()
    vectors = as_matrix(entries["vector"], queries.shape[1]).astype(np.float64)
    match_query_ids = [np.zeros(0, np.int64)]
    match_rows = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for query_id, query, rows in zip(query_ids, queries, candidates):
        rows = rows[ids[rows] != query_id]
        diffs = vectors[rows]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        kth_distance = (
            np.partition(distances, k - 1)[k - 1] if len(rows) > k else np.inf
        )
        top_k = np.flatnonzero(distances <= kth_distance)
        top_k = top_k[np.lexsort((ids[rows[top_k]], distances[top_k]))[:k]]
        match_query_ids.append(np.full(len(top_k), query_id))
        match_rows.append(rows[top_k])
        scores.append(distances[top_k])
    match_query_ids, match_rows, scores = map(
        np.concatenate, (match_query_ids, match_rows, scores)
    )
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": ids[match_rows],
            "score": scores,
            "cell": entries["cell"].take(match_rows),
        }
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], ["score", "vec_id"], k)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each vector's squared norm as it does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float64), 2, axis=-1)


def _subvector_distances(vector: np.ndarray, codebooks: Codebooks) -> list[np.ndarray]:
    return list(map(_squared_distances, _split_subvectors(vector), codebooks))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) * len(centroids) // BLOCK_VALUES + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _k_means(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` centroids with Lloyd's algorithm, initialised from the first distinct rows.

    An empty sample yields a single centroid at the origin.
    """
    if len(sample) == 0 or sample.shape[1] == 0:
        return np.zeros((1, sample.shape[1]))
    centroids = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_centroids]
    ]
    for _ in range(LLOYD_STEPS):
        assignments = _nearest_centroids(sample, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in sample.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
