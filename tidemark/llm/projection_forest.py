"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and those close to the plane go to both
children (Liu, Moore, Gray and Yang, 2004). Vectors are compared only within leaves. The planes are
generated from a fixed seed, so trees are never stored and any task can route any vector.

Exact duplicates are first collapsed into one weighted vector, and oversized leaves are compared in
tiles. A pair is counted only in the first leaf it shares, so link counts are exact even though a
task emits only a count and one spanning edge per vector. Pairs in the dense core of an oversized
leaf are linked by the triangle inequality and excluded from the tile comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import HASH_MULTIPLIER, to_list_array
from tidemark.llm.cliques import find_cliques
from tidemark.llm.links import spanning_edges
from tidemark.llm.tasks import Columns, arrow_schema, to_record_batch, map_batches
from tidemark.llm.vectors import (
    to_matrix,
    count_by_dimension,
    is_valid_embedding,
    normalize_rows,
    rowwise_dot,
)
from tidemark.operators.graph import find_connected_components
from tidemark.operators.joins import join_salted, join_summary
from tidemark.sources.scratch import materialize

_PLANES = 1024
_MIN_DEPTH = 3
_ROWS_PER_BATCH = 512
_EDGE_SCHEMA = "source bigint, target bigint, links bigint"


@dataclass(frozen=True)
class Forest:
    """Spill trees of equal ``depth``; ``spill`` is the fraction of vectors sent to both children."""

    dimension: int
    trees: int
    depth: int
    spill: float

    @classmethod
    def for_recall(
        cls,
        dimension: int,
        leaves: float,
        spill: float,
        threshold: float,
        miss_chance: float,
    ) -> "Forest":
        """Size the forest for a false negative rate of ``miss_chance`` at cosine ``threshold``."""
        depth = max(_MIN_DEPTH, math.ceil(math.log(max(leaves, 1), 2 / (1 + spill))))
        # The midpoint and half-difference of a pair's projections are independent and normal.
        # A node separates the pair if the half-difference exceeds |midpoint| plus the margin.
        normal = NormalDist()
        midpoints = [normal.inv_cdf(0.5 + (step + 0.5) / 2000) for step in range(1000)]
        midpoint_var, half_diff_var = (
            (1 + sign * threshold) / 2 + 1e-12 for sign in (1, -1)
        )
        z_scores = (
            _spill_margin(spill) + np.multiply(midpoints, midpoint_var**0.5)
        ) / half_diff_var**0.5
        tree_recall = (1 - np.mean([2 * normal.cdf(-z) for z in z_scores])) ** depth
        num_trees = math.ceil(
            math.log(miss_chance) / math.log(max(1 - tree_recall, miss_chance))
        )
        return cls(dimension, num_trees, depth, spill)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through all trees; return row indices and leaf ids, ordered by row."""
        rows, leaves = [], []
        for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
            batch_size = min(_ROWS_PER_BATCH, len(unit_vectors) - start)
            row_idx = np.repeat(np.arange(start, start + batch_size), self.trees)
            # With roots numbered from ``trees``, children 2n and 2n + 1 are unique in the forest.
            node_ids = np.tile(np.arange(self.trees, 2 * self.trees), batch_size)
            for _ in range(self.depth):
                planes = self._planes[
                    (node_ids.astype(np.uint64) * HASH_MULTIPLIER >> 32) % _PLANES
                ]
                projections = rowwise_dot(unit_vectors[row_idx], planes)
                margin = _spill_margin(self.spill)
                parent_idx, side = np.nonzero(
                    np.column_stack([projections < margin, projections >= -margin])
                )
                row_idx = row_idx[parent_idx]
                node_ids = 2 * node_ids[parent_idx] + side
            rows.append(row_idx)
            leaves.append(node_ids)
        return np.concatenate(rows), np.concatenate(leaves)

    @cached_property
    def _planes(self) -> np.ndarray:
        return np.random.default_rng(0).standard_normal((_PLANES, self.dimension))


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    leaf_size: int = 512,
    spill: float = 0.1,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Cluster ``embedding`` vectors by linking pairs with cosine similarity >= ``threshold``.

    Returns for each row: ``vec_id``; ``n_links``, the number of other rows directly linked to it;
    ``component_id``, the minimum id in its connected component; and ``kept``, whether ``vec_id``
    equals ``component_id``.

    Every link is verified in double precision. A pair exactly at the threshold is missed with
    probability about ``miss_chance`` at any corpus size, and closer pairs far less often. Duplicate
    rows link to each other. A row has no links if its id is null, or if its vector is null, zero or
    non-finite. Each embedding dimension gets its own forest. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding")
    digest = F.when(is_valid_embedding(), F.unhex(F.sha2(F.to_json("embedding"), 256)))
    hashed = vectors.withColumn("digest", digest)
    distinct = materialize(
        hashed.where(is_valid_embedding())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edge_dfs = [vectors.sparkSession.createDataFrame([], _EDGE_SCHEMA).limit(0)]
    for dimension, count in count_by_dimension(vectors).items():
        forest = Forest.for_recall(
            dimension, count / leaf_size, spill, threshold, miss_chance
        )
        nodes = distinct.where(F.size("embedding") == dimension)
        edge_dfs.append(_compare_in_leaves(nodes, forest, threshold, 2 * leaf_size))
    edges = materialize(reduce(DataFrame.union, edge_dfs))

    link_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = distinct.join(link_counts, "node", "left").join(
        find_connected_components(edges), "node", "left"
    )
    linked = linked.select(
        "digest",
        "least_id",
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component_ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    assignments = join_summary(linked, component_ids, ["root"])
    valid_rows = hashed.where(is_valid_embedding())
    valid_rows = join_salted(
        valid_rows, assignments, ["digest"], distinct, F.col("vec_id")
    )
    invalid_rows = vectors.where(~is_valid_embedding()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return (
        valid_rows.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _compare_in_leaves(
    distinct: DataFrame, forest: Forest, threshold: float, block_size: int
) -> DataFrame:
    schema = arrow_schema(_EDGE_SCHEMA)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_idx, leaf_ids = forest.leaves(
                normalize_rows(to_matrix(batch["embedding"]))[0]
            )
            yield [*batch.columns, to_list_array(leaf_ids, np.bincount(row_idx))]

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        leaf_id, low_block, high_block = (part.as_py() for part in key)
        edges = _find_tile_edges(
            tile, leaf_id, low_block != high_block, forest, threshold
        )
        return pa.Table.from_batches([to_record_batch(edges, schema)])

    nodes = distinct.select("node", "copies", "embedding")
    routed_schema = f"{nodes.schema.toDDL()}, leaves array<bigint>"
    nodes = materialize(map_batches(nodes, assign_leaves, routed_schema))
    cliques = find_cliques(nodes, threshold, block_size)
    assignments = nodes.join(cliques.drop("links"), "node", "left")
    tiles = leaf_tiles(
        assignments.withColumn("leaf", F.explode("leaves")).drop("leaves"), block_size
    )
    tile_edges = tiles.groupBy("leaf", "low", "high").applyInArrow(
        compare_tile, _EDGE_SCHEMA
    )
    return tile_edges.union(cliques.select("node", "clique", "links"))


def leaf_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Replicate (``node``, ``leaf``, ``clique``) rows into tiles: block pairs (``low``, ``high``).

    The largest clique of an oversized leaf is assigned the last blocks, which are not paired with
    each other. Every other pair of rows in a leaf shares a tile.
    """
    clique_by_size = F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    sizes = assignments.groupBy("leaf", "clique").count().groupBy("leaf")
    sizes = sizes.agg(F.sum("count").alias("size"), F.max(clique_by_size).alias("main"))
    main_size = F.coalesce("main.count", F.lit(0))
    layouts = sizes.where(F.col("size") > block_size).select(
        "leaf",
        F.col("main.clique").alias("main_clique"),
        F.ceil(main_size / block_size).alias("main_blocks"),
        F.ceil((F.col("size") - main_size) / block_size).alias("other_blocks"),
    )
    in_main = F.coalesce(F.col("clique") == F.col("main_clique"), F.lit(False))
    main_blocks = F.coalesce("main_blocks", F.lit(0))
    other_blocks = F.coalesce("other_blocks", F.lit(1))
    node_hash = F.xxhash64("node")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    num_tiles = F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks)
    return (
        assignments.join(materialize(layouts), "leaf", "left")
        .withColumn(
            "partner",
            F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))),
        )
        .select(*assignments.columns, "partner", block.alias("block"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
    )


def _find_tile_edges(
    tile: pa.Table, leaf_id: int, across_blocks: bool, forest: Forest, threshold: float
) -> Columns:
    """Return each newly linked node, a node in the same component, and its count of new links."""
    unit_vectors, _ = normalize_rows(to_matrix(tile["embedding"]))
    node_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    clique_ids = pc.coalesce(tile["clique"], tile["node"]).to_numpy()
    adjacency &= clique_ids[:, None] != clique_ids
    if across_blocks:
        adjacency &= block_ids[:, None] != block_ids
    linked_idx = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    if not len(linked_idx):
        return [[], [], []]

    adjacency = adjacency[np.ix_(linked_idx, linked_idx)]
    row_idx, leaf_ids = forest.leaves(unit_vectors[linked_idx])
    is_earlier = leaf_ids < leaf_id
    row_idx = row_idx[is_earlier]
    col_idx = np.unique(leaf_ids[is_earlier], return_inverse=True)[1]
    for start in range(0, col_idx.max(initial=-1) + 1, _ROWS_PER_BATCH):
        in_batch = (start <= col_idx) & (col_idx < start + _ROWS_PER_BATCH)
        is_member = np.zeros(
            (len(linked_idx), col_idx[in_batch].max() - start + 1), np.float32
        )
        is_member[row_idx[in_batch], col_idx[in_batch] - start] = 1
        adjacency &= is_member @ is_member.T == 0

    left, right = np.nonzero(adjacency)
    weights = copies[linked_idx]
    targets = node_ids[linked_idx]
    link_counts = np.bincount(
        np.append(left, right), weights[np.append(right, left)], len(linked_idx)
    )
    member_idx, root_idx = spanning_edges(len(linked_idx), left, right)
    targets[member_idx] = node_ids[linked_idx[root_idx]]
    return [
        values[link_counts > 0]
        for values in (node_ids[linked_idx], targets, link_counts.astype(np.int64))
    ]


def _spill_margin(spill: float) -> float:
    """Return the margin for ``spill``; a unit vector's Gaussian projection is standard normal."""
    return NormalDist().inv_cdf(0.5 + spill / 2)
