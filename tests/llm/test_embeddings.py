"""Tests comparing nearest-neighbour search and near-duplicate clustering with brute force."""

import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tidemark.llm import neighbours, queries
from tidemark.llm.cliques import find_cliques
from tidemark.llm.dimension_scan import VectorBlocks, Scan
from tidemark.llm.fitting import normalize_rows
from tidemark.llm.projection_forest import Forest, cluster_embeddings, leaf_tiles
from tidemark.llm.tables import read_corpus_table

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [1.0],
]


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def validate_and_compute_recall(rows, vectors: np.ndarray, k: int) -> float:
    """Validate result ranks and scores and return recall@k. Every 20th vector is a query."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        top_k = sorted(row for row in rows if row.query_id == query_id)
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            scores[[row.vec_id for row in top_k]]
        )
        expected_ids = np.argsort(-scores.round(9), stable=True)[:k]
        hits += len({row.vec_id for row in top_k} & set(expected_ids))
    return hits / len(rows)


def test_search_query_meets_recall_target(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, sample_dir).collect(), vectors, 20
        )
        > 0.93
    )


def test_clustered_data_needs_few_probes_and_skewed_list_spans_shards(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 40))
    vectors = centroids[rng.integers(30, size=1500)] + rng.normal(0, 0.3, (1500, 40))
    vectors *= rng.uniform(0.7, 1.4, (1500, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(df)
    query_df = df.where("vec_id % 20 = 0")
    probes = neighbours.probes_for_recall(index, query_df, k=10, recall=0.97)
    results = neighbours.search(
        index, query_df, 10, probes, shard_rows=100, block_rows=8
    ).collect()
    assert probes < len(index.centroids) / 3
    assert validate_and_compute_recall(results, vectors, 10) > 0.93


def test_early_candidate_pruning_keeps_high_recall():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 96)) * np.linspace(0.1, 2, 96)
    rotation = np.linalg.qr(rng.normal(size=(96, 96))).Q
    candidates = VectorBlocks(np.arange(2900), vectors[100:], rotation)
    scan = Scan(
        VectorBlocks(-1 - np.arange(100), vectors[:100], rotation), candidates, 5
    )
    for batch in np.array_split(np.arange(2900), 12):
        scan.visit(np.arange(100), batch)
    expected = np.argsort(-vectors[:100] @ vectors[100:].T, axis=1)[:, :5]
    actual = scan.hits().candidate.reshape(100, 5)
    assert (
        np.mean([np.isin(exact, approx) for exact, approx in zip(expected, actual)])
        > 0.99
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [*valid, *enumerate(INVALID_EMBEDDINGS, 10), (None, [9.0, 9.0])]
    df = add_conflicting_columns(embeddings(spark, rows), "list", "score", "shard")
    result = neighbours.nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(result.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert neighbours.nearest_neighbours(df, df.limit(0)).collect() == []
    empty_result = neighbours.nearest_neighbours(df.limit(0), df)
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()


def test_clusters_and_degrees_match_brute_force_in_oversized_leaves(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + rng.normal(0, 0.3, (120, 16))
    random_walk = np.cumsum(rng.normal(0, 0.3, (40, 16)), axis=0)
    duplicates = [*[cluster[0]] * 30, *(3 * random_walk[:5])]
    vectors = np.vstack([cluster, random_walk, rng.normal(size=(100, 16)), duplicates])
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert sorted(cluster_embeddings(df, leaf_size=32, miss_chance=1e-6).collect()) == [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_dense_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centroids = normalize_rows(rng.normal(size=(2, 16)))
    noise = rng.normal(size=(400, 16)) * rng.choice([0.01, 0.05, 0.1], (400, 1))
    dense = centroids[rng.integers(2, size=400)] + noise
    vectors = np.vstack([dense, dense[:40], rng.normal(size=(60, 16))])
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert sorted(cluster_embeddings(df, leaf_size=32, miss_chance=1e-7).collect()) == [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_clique_members_are_compared_only_with_non_members_in_same_leaf(spark):
    rng = np.random.default_rng(6)
    vectors = np.vstack([1 + rng.normal(0, 0.05, (500, 8)), rng.normal(size=(5, 8))])
    rows = [(node, 2, vector, [7]) for node, vector in enumerate(vectors.tolist())]
    schema = "node bigint, copies bigint, embedding array<double>, leaves array<bigint>"
    members = spark.createDataFrame(rows, schema).coalesce(2)
    cliques = find_cliques(members, threshold=0.9, crowd=10)
    assert sorted(cliques.collect()) == [(node, 0, 998) for node in range(500)]
    assignments = members.join(cliques, "node", "left").selectExpr(
        "node", "clique", "7 AS leaf"
    )
    assert leaf_tiles(assignments, block_size=10).count() == 500 + 5 * 51


def test_forest_miss_rate_at_similarity_threshold_is_close_to_target():
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    forest = Forest.for_recall(
        64, leaves=5000, spill=0.1, threshold=0.9, miss_chance=0.05
    )
    assignments = [
        set(zip(*forest.leaves(x))) for x in (base, 0.9 * base + 0.19**0.5 * orthogonal)
    ]
    assert 0.93 < len({row for row, _ in assignments[0] & assignments[1]}) / 2000 < 0.99


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_clustered(spark):
    valid = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [0.0, 1e-300])]
    rows = [*valid, *enumerate(INVALID_EMBEDDINGS, 10), (None, [1.0, 0.0])]
    df = add_conflicting_columns(embeddings(spark, rows), "digest", "kept", "node")
    assert cluster_embeddings(df).orderBy("vec_id").collect() == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 17))),
    ]
    assert cluster_embeddings(df.limit(0)).collect() == []


def mixed_dimension_embeddings(spark):
    vectors_2d = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]]
    vectors_3d = [[1.0, 0.0, 0.0], [1.0, 0.0, 0.0], [3.0, 0.1, 0.0], [0.0, 0.0, 1.0]]
    return embeddings(spark, [*enumerate(vectors_2d), *enumerate(vectors_3d, 10)])


def test_query_with_minority_dimension_finds_neighbours_of_same_dimension(spark):
    df = mixed_dimension_embeddings(spark)
    results = neighbours.nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), k=2
    ).collect()
    assert sorted(results) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 0.0),
        (10, 1, 12, 3.0),
        (10, 2, 11, 1.0),
    ]


def test_duplicates_with_minority_dimension_are_clustered(spark):
    assert sorted(cluster_embeddings(mixed_dimension_embeddings(spark)).collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((vec_id, 0, vec_id, True) for vec_id in (2, 3, 4)),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 0, 13, True),
    ]
