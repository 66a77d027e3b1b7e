"""Iterative graph processing on edge list DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.skew import SaltingPlan, lookup_join
from reelhouse.session import (
    CODEGEN_REUSE_SETTINGS,
    ROWS_PER_PARTITION,
    partitions_for_row_count,
    run_concurrently,
    with_settings,
)
from reelhouse.workspace import materialize


@dataclass(frozen=True)
class Adjacency:
    """Edges partitioned and sorted by source node, with hot nodes salted across partitions.

    An iterative job repeatedly joins new node values to the edges. These joins shuffle only the values, never the
    edges. The edges are cached with their lineage, so partitions lost with an executor are recomputed.
    """

    edges: DataFrame
    spread: SaltingPlan
    partitions: int

    @classmethod
    def of(
        cls, edges: DataFrame, source: str, target: str, partitions: int
    ) -> Adjacency:
        salting_plan = SaltingPlan.measure(edges, [source])
        partitioned_edges = (
            salting_plan.split(edges, target)
            .repartition(partitions, *salting_plan.join_key)
            .sortWithinPartitions(*salting_plan.join_key)
            .persist()
        )
        # The planner uses a cached table's partitioning only after the cache is materialized.
        partitioned_edges.count()
        return cls(partitioned_edges, salting_plan, partitions)

    def arrange(self, edges: DataFrame, target: str) -> DataFrame:
        """Co-partition `edges` with the cached edges, so sums by source are already partitioned for `carrying`."""
        return self.spread.split(edges, target).repartition(
            self.partitions, *self.spread.join_key
        )

    def carrying(self, node_values: DataFrame) -> DataFrame:
        """Inner join the edges to `node_values` on the source node."""
        # If the values had more partitions than the edges, Spark would shuffle the edges to match.
        node_values = self.spread.replicate(node_values).repartition(
            self.partitions, *self.spread.join_key
        )
        return self.edges.join(node_values.hint("merge"), self.spread.join_key)


@contextmanager
def both_directions(
    edges: DataFrame,
    one: str,
    other: str,
    edges_per_partition: int = ROWS_PER_PARTITION,
) -> Iterator[tuple[Adjacency, Adjacency]]:
    """Yield a bipartite graph's forward (`one` to `other`) and reverse adjacencies, cached until the context exits."""
    spark = edges.sparkSession
    partitions = partitions_for_row_count(spark, edges.count(), edges_per_partition)
    directions = [(one, other), (other, one)]
    forward, reverse = run_concurrently(
        spark, [partial(Adjacency.of, edges, *cols, partitions) for cols in directions]
    )
    try:
        with with_settings(spark, CODEGEN_REUSE_SETTINGS):
            yield forward, reverse
    finally:
        forward.edges.unpersist()
        reverse.edges.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its component's root (the minimum node id) as its `parent`.

    `edges` has the integer columns `node` and `parent`, with `parent` < `node`. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The number of iterations is roughly logarithmic in the length of the longest path.
    """
    edges = materialize(edges.select("node", "parent").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < centre AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_neighbours = symmetric_edges.groupBy("centre").agg(
        F.least(F.min("neighbour"), "centre").alias("least")
    )
    joined = lookup_join(
        symmetric_edges.filter("neighbour > centre"),
        min_neighbours,
        "centre",
        spread_by="neighbour",
    )
    return joined.selectExpr("neighbour AS node", "least AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = lookup_join(edges, min_parents, "node", spread_by="parent")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()
