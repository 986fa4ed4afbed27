"""Reachability and connected components over a ``(source, target)`` edge list.

Both iterate until convergence, with no limit on path length. Each iteration is materialized to
shared storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_summary
from tidemark.sources.scratch import materialize

HOPS_PER_STEP = 3


def find_nearest_targets(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the shortest directed path from every node to any ``node`` in ``targets_df``.

    Returns ``node``, ``hops`` and ``goal`` (the smallest target at that distance) for each node
    that has a path. A single multi-source BFS runs backwards from all targets, so its state is one
    row per visited node regardless of the number of targets and paths. Each iteration covers
    several hops, which reuse one shuffle of the edges.
    """
    edges_df = edges_df.where(F.col("source") != F.col("target")).distinct()
    edges_df = materialize(edges_df.withColumnRenamed("target", "node"))
    initial_path = F.struct(
        F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("goal")
    )
    visited_df = frontier_df = targets_df.select("node", initial_path.alias("path"))
    for distance in count(HOPS_PER_STEP, HOPS_PER_STEP):
        for _ in range(HOPS_PER_STEP):
            frontier_df = _extend_paths(edges_df, frontier_df)
            visited_df = visited_df.union(frontier_df)
        visited_df = materialize(
            visited_df.groupBy("node").agg(F.min("path").alias("path"))
        )
        frontier_df = visited_df.where(F.col("path.hops") == distance)
        if frontier_df.isEmpty():
            return visited_df.select("node", "path.*")


def find_connected_components(df: DataFrame) -> DataFrame:
    """Map nodes to the smallest node in their connected component, treating edges as undirected.

    Returns ``node`` and ``root`` for every non-root node that has an edge. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). These never increase the edge count, and roughly halve a chain per iteration.
    """
    edges_df = materialize(
        df.where(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .distinct()
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if edges_df.where("moved").isEmpty():
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )


def _extend_paths(edges_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Extend paths one hop backwards, keeping the shortest for each predecessor node."""
    new_path = F.col("path").withField("hops", F.col("path.hops") + 1)
    candidates_df = join_summary(edges_df, paths_df, ["node"])
    return candidates_df.groupBy(F.col("source").alias("node")).agg(
        F.min(new_path).alias("path")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_summary(edges_df, min_neighbours_df, ["low"], "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    is_not_min = F.col("low") != F.col("least")
    return (
        join_summary(edges_df, min_neighbours_df, ["high"])
        .select(
            F.when(is_not_min, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | is_not_min).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
