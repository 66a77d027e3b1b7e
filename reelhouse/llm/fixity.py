"""Audit web archive replicas using Merkle trees.

Records are hashed without a shuffle. The hashes are combined in offset order into byte ranges, then into files,
shelves (hash buckets of files) and one root per replica. Ranges have a fixed size and shelves are derived from file
names, so a missing record or file changes only its ancestor nodes. An audit compares the roots and descends only into
nodes that differ between replicas.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.frames import materialise_frame
from reelhouse.operators.skew import lookup_join

# A node at depth `d` is keyed by the first `d` of these columns.
_TREE_PATH_COLUMNS = ["shelf", "file", "range", "offset"]
FINDINGS_SCHEMA = "replica string, file string, offset long, length long, finding string, repair_from string"


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica. `levels` holds the nodes from roots to leaves, each with `replica` and `digest`."""

    replicas: list[str]
    levels: list[DataFrame]

    def roots(self) -> dict[str, str | None]:
        """Return each replica's SHA-256 root hash, or None if the replica has no records."""
        return dict.fromkeys(self.replicas) | dict(
            self.levels[0].select("replica", "digest").collect()
        )


def build_merkle_forest(
    replicas: Mapping[str, DataFrame], range_bytes: int = 1 << 20, shelves: int = 1024
) -> MerkleForest:
    """Build a Merkle tree for each named replica from its `warc.read_records` output.

    Only hashes are shuffled, never record contents. A node's fan-out is bounded by the records in a range, the ranges
    in a file or the files in a shelf. Duplicate rows count once. Rows with a null `file`, `offset` or `stored` cannot
    be added to the tree and are ignored, as are extra columns.
    """
    if not replicas:
        raise ValueError("there must be at least one replica")
    leaf_dfs = (
        records.dropna(subset=["file", "offset", "stored"]).select(
            F.lit(name).alias("replica"),
            F.pmod(F.xxhash64("file"), shelves).alias("shelf"),
            "file",
            F.expr(f"offset DIV {range_bytes}").alias("range"),
            "offset",
            F.sha2("stored", 256).alias("digest"),
            F.length("stored").cast("long").alias("length"),
            F.col("record").isNotNull().alias("intact"),
        )
        for name, records in replicas.items()
    )
    levels = [materialise_frame(reduce(DataFrame.union, leaf_dfs), "leaves")]
    for depth in reversed(range(len(_TREE_PATH_COLUMNS))):
        # Each level uses a different child field name, which provides domain separation between the levels' hashes.
        children = F.to_json(
            F.sort_array(F.collect_set(F.struct(_TREE_PATH_COLUMNS[depth], "digest")))
        )
        nodes = (
            levels[0]
            .groupBy("replica", *_TREE_PATH_COLUMNS[:depth])
            .agg(F.sha2(children, 256).alias("digest"))
        )
        levels.insert(0, materialise_frame(nodes, "nodes"))
    return MerkleForest(list(replicas), levels)


def find_mismatched_nodes(forest: MerkleForest) -> list[DataFrame]:
    """Return the nodes that differ between replicas per level, from shelves to records, or `[]` if the roots match."""
    if len(set(forest.roots().values())) == 1:
        return []
    mismatches: list[DataFrame] = []
    for depth, nodes in enumerate(forest.levels[1:], 1):
        if mismatches:
            parent_keys = _TREE_PATH_COLUMNS[: depth - 1]
            nodes = lookup_join(
                nodes,
                mismatches[-1].select(*parent_keys),
                parent_keys,
                "left_semi",
                spread_by=_TREE_PATH_COLUMNS[depth - 1],
            )
        replica_node = F.struct(
            *(name for name in nodes.columns if name not in _TREE_PATH_COLUMNS)
        )
        grouped_nodes = nodes.groupBy(*_TREE_PATH_COLUMNS[:depth]).agg(
            F.collect_set(replica_node).alias("copies")
        )
        mismatch_condition = f"size(copies) < {len(forest.replicas)} OR size(array_distinct(copies.digest)) > 1"
        mismatches.append(
            materialise_frame(grouped_nodes.filter(mismatch_condition), "disputed")
        )
    return mismatches


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Return one `FINDINGS_SCHEMA` row for each copy of a record that differs from the reference copy.

    The reference is the intact copy held by the most replicas, with ties broken by replica order. `repair_from` names
    the replica that holds it and is null if no copy is intact. `finding` is "damaged" if the bytes cannot be
    decompressed, "altered" if the record is intact but different, and "missing" if no record starts at that offset.
    Corruption that is identical in all replicas causes no mismatch and is not reported.
    """
    mismatches = find_mismatched_nodes(forest)
    if not mismatches:
        return forest.levels[0].sparkSession.createDataFrame([], FINDINGS_SCHEMA)
    vote_count = "size(filter(copies, other -> other.digest = copy.digest))"
    ranked_copies = f"""transform(filter(copies, copy -> copy.intact),
                           copy -> struct(-{vote_count} AS votes, array_position(replicas, copy.replica) AS place, copy))"""
    return (
        mismatches[-1]
        .withColumn("replicas", F.array(*map(F.lit, forest.replicas)))
        .selectExpr(
            "file",
            "offset",
            "copies",
            f"array_min({ranked_copies}).copy AS good",
            "explode(replicas) AS name",
        )
        .selectExpr(
            "*", "explode_outer(filter(copies, copy -> copy.replica = name)) AS own"
        )
        .filter("own.digest IS DISTINCT FROM good.digest")
        .selectExpr(
            "name AS replica",
            "file",
            "offset",
            "coalesce(good.length, own.length) AS length",
            "CASE WHEN own IS NULL THEN 'missing' WHEN own.intact THEN 'altered' ELSE 'damaged' END AS finding",
            "good.replica AS repair_from",
        )
    )
