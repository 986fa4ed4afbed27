"""Test the generic operators against brute-force results, with groups and ties across partitions."""

import statistics
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tidemark.operators.graph import find_connected_components, find_nearest_targets
from tidemark.operators.joins import join_as_of, join_salted
from tidemark.operators.key_tests import KeyConstraints
from tidemark.operators.latest import latest_per_key
from tidemark.operators.order_statistics import exact_median, average_ranks
from tidemark.operators.packing import with_chunk_number
from tidemark.operators.ranges import (
    RANGE_ID_COLUMN,
    with_range_id,
    with_running_totals,
)
from tidemark.operators.ranking import with_rank
from tidemark.operators.versions import collapse_to_versions

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_SCHEMA = "id int, grp string, value double"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows: most belong to one group, and about half share the same value."""
    rng = Random(5)
    return [
        (
            row_id,
            rng.choices(["hot", "a", "b", None], [20, 1, 1, 2])[0],
            rng.choice([1.0, 1.0, 1.0, None, -2.0, rng.randint(-5, 9) / 2]),
        )
        for row_id in range(400)
    ]


def get_group_values(rows, group):
    return [value for _, grp, value in rows if grp == group and value is not None]


@pytest.mark.parametrize("within", [[], ["grp"]])
def test_rank_counts_strictly_lower_rows(spark, skewed, within):
    def build_expected_row(row):
        values = [other[2] for other in skewed if not within or other[1] == row[1]]
        lower_values = [
            x for x in values if x is not None and (row[2] is None or x < row[2])
        ]
        return (*row, 1 + len(lower_values), len(values))

    df = spark.createDataFrame(skewed, SKEWED_SCHEMA)
    ranked_df = with_rank(
        df, [df.value], rank="r", count="n", within=within, spread_by=["id"]
    )
    assert_same_rows(ranked_df, map(build_expected_row, skewed))


def test_skewed_ties_are_split_across_ranges(spark, skewed):
    ranges_df = with_range_id(
        spark.createDataFrame(skewed, SKEWED_SCHEMA), "grp", "value", "id"
    )
    assert (
        max(
            row["count"] for row in ranges_df.groupBy(RANGE_ID_COLUMN).count().collect()
        )
        < len(skewed) / 5
    )


def test_running_totals_carry_across_partition_boundaries(spark, skewed):
    def build_expected_row(row):
        row_id, group, value = row
        running_values = get_group_values(skewed[row_id:], group)
        all_values = get_group_values(skewed, group)
        return (
            *row,
            value,
            sum(running_values, 0.0),
            min(running_values, default=None),
            sum(all_values),
        )

    df = spark.createDataFrame(skewed, SKEWED_SCHEMA).withColumn("low", F.col("value"))
    totals_df = with_running_totals(
        df, [F.desc("id")], sums=["value"], minima=["low"], within=["grp"]
    )
    assert_same_rows(totals_df, map(build_expected_row, skewed))


def test_median_of_odd_and_even_sized_groups(spark, skewed):
    rows = [
        *skewed,
        (0, "pair", 1.0),
        (0, "pair", 4.0),
        (0, "single", 3.0),
        (0, "none", None),
    ]
    groups = ["hot", "a", "b", None, "pair", "single"]
    medians_df = exact_median(
        spark.createDataFrame(rows, SKEWED_SCHEMA), "value", ["grp"], "median"
    )
    assert_same_rows(
        medians_df,
        [(grp, statistics.median(get_group_values(rows, grp))) for grp in groups],
    )


def test_tied_values_get_average_rank(spark):
    df = spark.createDataFrame([(5,), (1,), (5,), (None,), (9,)], "value int")
    assert_same_rows(
        average_ranks(df, "value", [], "rank"), [(1, 1.0, 1), (5, 2.5, 2), (9, 4.0, 1)]
    )


def test_salted_join_distributes_skewed_key_evenly(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "'mine' AS _salt"
    )
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("copies"))
    joined_df = join_salted(df, key_counts_df, ["key"], key_counts_df, F.col("id"))
    assert sorted(joined_df.collect()) == sorted(
        df.join(key_counts_df, "key").collect()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


def test_latest_per_key_keeps_entire_row_and_treats_null_time_as_oldest(spark):
    df = spark.createDataFrame(
        [
            (1, 5, 1, "older"),
            (1, 5, 2, None),
            (1, None, 9, "undated"),
            (2, None, 1, "only"),
        ],
        "key int, time int, id int, name string",
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"], rows=F.count("*"))
    assert_same_rows(latest_df, [(1, 5, 2, None, 3), (2, None, 1, "only", 1)])


def test_versions_are_merged_across_partition_boundaries(spark):
    rng = Random(3)
    names_by_key = {
        1: ["a"] * 120 + [rng.choice(["a", "a", "", None]) for _ in range(100)],
        2: [None],
        3: ["a", "b", "a"],
    }
    expected = []
    for key, names in names_by_key.items():
        start = 0
        for version, (name, run) in enumerate(groupby(names), 1):
            end = start + len(list(run))
            valid_to = end if end < len(names) else None
            expected.append((key, version, name, start, valid_to, end - start))
            start = end

    observations = [
        (key, *entry)
        for key, names in names_by_key.items()
        for entry in enumerate(names)
    ]
    df = spark.createDataFrame(observations, "key int, time int, name string")
    assert_same_rows(collapse_to_versions(df, "key", "time", ["name"]), expected)


@pytest.mark.parametrize(
    ("forward", "found"),
    [(False, [None, 2, 2, 8, None]), (True, [2, 2, 8, None, None])],
)
def test_join_as_of_matches_nearest_date_per_key(spark, forward, found):
    left_rows = [(1, 1), (1, 2), (1, 7), (1, 9), (2, 5)]
    left_df = spark.createDataFrame(left_rows, "key int, day int")
    lookup_df = spark.createDataFrame([(1, 2), (1, 8), (3, 5)], "key int, known int")
    joined_df = join_as_of(
        left_df, lookup_df, "key", F.col("day"), F.col("known"), forward=forward
    )
    assert_same_rows(joined_df, [(*row, match) for row, match in zip(left_rows, found)])


def test_blockwise_packing_matches_sequential_packing(spark):
    rng, capacity = Random(2), 20
    items = [
        (n, part, rng.choice([0, 1, 7, 10, 20, 33]))
        for n in range(60)
        for part in (0, 1)
    ]
    chunks = [[]]
    for item in items:
        if sum(width for _, _, width in [*chunks[-1], item]) > capacity:
            chunks.append([])
        chunks[-1].append(item)

    df = spark.createDataFrame(items, "position bigint, part int, width int")
    expected = [
        (*item, chunk_number)
        for chunk_number, chunk in enumerate(chunks, 1)
        for item in chunk
    ]
    assert_same_rows(with_chunk_number(df, capacity, positions_per_block=7), expected)


def test_nearest_target_prefers_fewest_hops_then_smallest_target(spark):
    edges = ["aY", "aX", "bY", "ba", "cb", "dc", "cd", "dd", "Xe", "XY", "fg", "gf"]
    nearest_df = find_nearest_targets(
        spark.createDataFrame(map(tuple, edges), "source string, target string"),
        spark.createDataFrame([("X",), ("Y",), ("Y",)], "node string"),
    )
    expected = ["X0X", "Y0Y", "a1X", "b1Y", "c2Y", "d3Y"]
    assert_same_rows(
        nearest_df, [(node, int(hops), target) for node, hops, target in expected]
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(250, neighbor) for neighbor in range(200, 300)],
        *[(400, 401), (401, 402), (402, 400), (500, 500), (None, 7)],
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    nodes_by_root = {0: range(1, 100), 200: range(201, 300), 400: (401, 402)}
    assert_same_rows(
        components_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


def test_key_constraints_count_null_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [(1, 1)] * 3 + [(2, None)] * 2 + [(3, 1)], "a int, b int"
    )
    constraints = KeyConstraints("model", {"a": "a", "b": "b"})
    assert_same_rows(
        constraints.run(df).drop("model"),
        [
            ("a_not_null", 6, 0, True),
            ("b_not_null", 6, 2, False),
            ("a_b_unique", 6, 2, False),
        ],
    )
    assert constraints.failing_rows(df, "a_b_unique").count() == 5
    assert constraints.failing_rows(df, "b_not_null").first().row == '{"a":2,"b":null}'
