"""Detect large cliques of near-duplicate vectors without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of
each other. The dense core of an oversized leaf thus costs one comparison per vector, not per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_list_array
from tidemark.llm.tasks import Columns, map_batches
from tidemark.llm.vectors import to_matrix, normalize_rows
from tidemark.operators.joins import join_summary
from tidemark.sources.scratch import materialize

_CLIQUE_SCHEMA = "node bigint, clique bigint, links bigint"
_ROUNDING_TOLERANCE = 1e-9


def find_cliques(nodes: DataFrame, threshold: float, crowd: int) -> DataFrame:
    """Find sets of vectors whose pairwise cosine similarity is at least ``threshold``.

    ``nodes`` has ``node``, ``copies``, ``embedding`` and ``leaves``. Each vector is compared with
    the centroid of its largest leaf, if that leaf has more than ``crowd`` vectors. Returns
    ``node``, ``clique`` (the clique's minimum node id) and ``links`` (the total ``copies`` of the
    clique's other nodes).
    """
    node_leaves = nodes.select("node", F.explode("leaves").alias("leaf"))
    large_leaves = materialize(
        node_leaves.groupBy("leaf").count().where(F.col("count") > crowd)
    )
    if large_leaves.isEmpty():
        return nodes.sparkSession.createDataFrame([], _CLIQUE_SCHEMA).limit(0)
    largest_leaf = F.max(F.struct("count", "leaf"))["leaf"].alias("home")
    assignments = (
        node_leaves.join(large_leaves, "leaf").groupBy("node").agg(largest_leaf)
    )
    candidates = nodes.join(assignments, "node").select(
        "node", "copies", "home", "embedding"
    )
    schema = "node bigint, copies bigint, home bigint, direction array<double>"
    candidates = materialize(map_batches(candidates, _normalize_embeddings, schema))

    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    is_in_core = _dot("direction", "centre") > min_cosine * F.sqrt(
        _dot("centre", "centre")
    )
    core = candidates.join(_compute_centroids(candidates), "home").where(is_in_core)
    core = materialize(core.select("node", "copies", "home"))
    totals = core.groupBy("home").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return materialize(
        join_summary(core, totals, ["home"]).select("node", "clique", link_count)
    )


def _normalize_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        unit_vectors, _ = normalize_rows(to_matrix(batch["embedding"]))
        list_array = to_list_array(unit_vectors.ravel(), np.full(*unit_vectors.shape))
        yield [*batch.drop_columns("embedding").columns, list_array]


def _compute_centroids(candidates: DataFrame) -> DataFrame:
    """Sum the unit vectors of each ``home`` leaf into an unnormalized centroid.

    Floating-point sums can vary, so the result is materialized to give all readers the same value.
    """
    components = candidates.select(
        "home", F.posexplode("direction").alias("axis", "part")
    )
    sums = components.groupBy("home", "axis").agg(F.sum("part").alias("total"))
    sorted_by_axis = F.sort_array(F.collect_list(F.struct("axis", "total")))
    return materialize(
        sums.groupBy("home").agg(sorted_by_axis["total"].alias("centre"))
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
