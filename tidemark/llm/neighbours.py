"""Approximate nearest neighbours by inner product, with an IVF index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
split into equal-sized shards, so a skewed list spans many shards. A query is routed once to each
shard that holds part of a list it probes, and a task scans one shard for a bounded query block.

The number of lists to probe is calibrated: a sample of queries is answered by brute force over all
rows, and the probe count is set to reach the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_list_array, enumerate_items, sizes_to_offsets
from tidemark.llm.dimension_scan import VectorBlocks, Scan
from tidemark.llm.fitting import fit_spherical_kmeans
from tidemark.llm.tasks import Columns, arrow_schema, to_record_batch, map_batches
from tidemark.llm.vectors import (
    to_matrix,
    count_by_dimension,
    is_valid_embedding,
    normalize_rows,
)
from tidemark.sources.scratch import materialize

SAMPLE_ROWS = 32_768
CALIBRATION_QUERIES = 256
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 512

_SAMPLE_ROWS_PER_LIST = 8
_ROWS_PER_BATCH = 256
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class IVFIndex:
    """All valid vectors as ``rows`` with their ``list`` id, plus each list's centroid and size."""

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the lowest id, and a query
    gets fewer than ``k`` rows only if there are fewer candidates. Rows are deduplicated, and those
    with a null id or a null, zero or non-finite vector are dropped. Each embedding dimension has
    its own index, and a query is matched only against vectors of the same dimension.
    """
    results = []
    for dimension, count in count_by_dimension(vectors).items():
        index = build_index(vectors, shape=(dimension, count))
        results.append(
            search(index, queries, k, probes_for_recall(index, queries, k, recall))
        )
    if not results:
        return vectors.sparkSession.createDataFrame([], _RANKED_SCHEMA)
    # A query id that appears with several embedding dimensions still gets a single ranking.
    return (
        _best(reduce(DataFrame.union, results), k) if len(results) > 1 else results[0]
    )


def build_index(
    vectors: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    shape: tuple[int, int] | None = None,
) -> IVFIndex | None:
    """Fit centroids to at most ``sample_rows`` vectors, then assign every vector to a list.

    Returns None if there are no valid vectors. If the embedding dimensions are mixed, ``shape``
    must specify the dimension to index and its vector count.
    """
    shapes = [shape] if shape else list(count_by_dimension(vectors).items())
    if not shapes:
        return None
    if len(shapes) > 1:
        raise ValueError(
            "An index holds vectors of one length. Choose it with 'shape'."
        )
    dimension, count = shapes[0]
    df = _select_valid_vectors(vectors, dimension)
    sample, _ = normalize_rows(to_matrix(_sample_vectors(df, sample_rows)["embedding"]))
    num_lists = max(1, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    centroids = fit_spherical_kmeans(sample, num_lists)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            yield [
                *batch.columns,
                (to_matrix(batch["embedding"]) @ centroids.T).argmax(axis=1),
            ]

    df = materialize(map_batches(df, assign_lists, f"{df.schema.toDDL()}, list int"))
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in df.groupBy("list").count().collect():
        sizes[list_id] = size
    return IVFIndex(df, centroids, sizes)


def probes_for_recall(
    index: IVFIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_rows: int = CALIBRATION_QUERIES,
) -> int:
    """Return the number of lists to probe to reach ``recall`` on a sample of the queries."""
    sample = _sample_vectors(
        _select_valid_vectors(queries, index.centroids.shape[1]), sample_rows
    )
    if not sample.num_rows:
        return 1
    ids = sample["vec_id"].to_numpy()
    vectors = to_matrix(sample["embedding"])

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scores, list_ids = np.empty((len(ids), 0)), np.empty((len(ids), 0), np.int32)
        for batch in _split_batches(batches):
            products = vectors @ to_matrix(batch["embedding"]).T
            products[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, products])
            list_ids = np.hstack(
                [list_ids, np.broadcast_to(batch["list"].to_numpy(), products.shape)]
            )
            top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            scores, list_ids = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (scores, list_ids)
            )
        is_hit = scores > -np.inf
        yield [np.nonzero(is_hit)[0], list_ids[is_hit], scores[is_hit]]

    hits = map_batches(
        index.rows, search_brute_force, "trial int, list int, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "list")
    )
    ground_truth = hits.withColumn("rank", rank).where(F.col("rank") <= k).collect()
    probe_ranks = np.argsort(_probe_order(vectors, index.centroids), axis=1)
    probes_needed = [probe_ranks[row.trial, row.list] + 1 for row in ground_truth]
    return int(np.quantile(probes_needed or [1], recall, method="higher"))


def search(
    index: IVFIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Scan each query's ``num_probes`` nearest lists, or more if they hold too few candidates."""
    centroids, sizes = index.centroids, index.sizes
    offsets = sizes_to_offsets(sizes)
    shard_rows = math.ceil(offsets[-1] / math.ceil(offsets[-1] / shard_rows))
    position_in_list = F.pmod(F.xxhash64("vec_id"), F.lit(sizes)[F.col("list")])
    shard = F.floor((F.lit(offsets)[F.col("list")] + position_in_list) / shard_rows)
    sharded_vectors = index.rows.withColumn("shard", shard)
    first_shard = offsets[:-1] // shard_rows
    last_shard = (offsets[1:] - 1) // shard_rows

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            order = _probe_order(to_matrix(batch["embedding"]), centroids)
            needs_candidates = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            should_probe = needs_candidates | (np.arange(len(sizes)) < num_probes)
            query_idx, probe_rank = np.nonzero(should_probe & (sizes[order] > 0))
            list_ids = order[query_idx, probe_rank]
            probe_idx, shard_offset = enumerate_items(
                last_shard[list_ids] - first_shard[list_ids] + 1
            )
            route_keys = (first_shard[list_ids][probe_idx] + shard_offset) * len(
                batch
            ) + query_idx[probe_idx]
            unique_keys, list_counts = np.unique(route_keys, return_counts=True)
            lists = to_list_array(
                list_ids[probe_idx][np.argsort(route_keys)], list_counts
            )
            yield [
                *batch.take(unique_keys % len(batch)).columns,
                unique_keys // len(batch),
                lists,
            ]

    valid_queries = _select_valid_vectors(queries, centroids.shape[1])
    routed_schema = f"{valid_queries.schema.toDDL()}, shard bigint, lists array<int>"
    routed_queries = materialize(
        map_batches(valid_queries, route_queries, routed_schema)
    )
    block_counts = materialize(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).alias("n")
        )
    )
    query_block = F.pmod(F.xxhash64("vec_id"), "n")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    query_groups, candidate_groups = (
        df.join(block_counts, "shard")
        .withColumn("block", block)
        .drop("n")
        .groupBy("shard", "block")
        for df, block in ((routed_queries, query_block), (sharded_vectors, all_blocks))
    )

    gaussian_matrix = np.random.default_rng(0).standard_normal(
        (centroids.shape[1],) * 2
    )
    rotation = np.linalg.qr(gaussian_matrix).Q
    schema = arrow_schema(_HITS_SCHEMA)

    def scan_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return schema.empty_table()
        hits = _scan_shard(query_table, candidate_table, rotation, k)
        return pa.Table.from_batches([to_record_batch(hits, schema)])

    return _best(
        query_groups.cogroup(candidate_groups).applyInArrow(scan_group, _HITS_SCHEMA), k
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _scan_shard(
    query_table: pa.Table, candidate_table: pa.Table, rotation: np.ndarray, k: int
) -> Columns:
    queries, candidates = (
        VectorBlocks(
            table["vec_id"].to_numpy(), to_matrix(table["embedding"]), rotation
        )
        for table in (query_table, candidate_table)
    )
    probes = query_table["lists"].combine_chunks()
    assignments = candidate_table["list"].to_numpy()
    query_idx = probes.value_parent_indices().to_numpy()
    probes = probes.flatten().to_numpy()
    scan = Scan(queries, candidates, k)
    for list_id in np.unique(probes):
        candidate_idx = np.flatnonzero(assignments == list_id)
        for start in range(0, len(candidate_idx), _ROWS_PER_BATCH):
            scan.visit(
                query_idx[probes == list_id],
                candidate_idx[start : start + _ROWS_PER_BATCH],
            )
    hits = scan.hits()
    return [queries.ids[hits.query], candidates.ids[hits.candidate], hits.score]


def _select_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        vectors.select("vec_id", "embedding")
        .where(is_valid_embedding(dimension))
        .distinct()
    )


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64(F.lit("sample"), "vec_id")).limit(max_rows).toArrow()
    )


def _probe_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ centroids.T), axis=1)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)
