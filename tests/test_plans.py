"""Test the physical plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.plans.dashboard import queries as dashboard
from tidemark.plans.gold.fact import build_daily_fact
from tidemark.plans.staging import queries as staging
from tidemark.sources.scratch import materialize
from tidemark.sources.splits import repartition_small_scan
from tidemark.sources.tables import read_history

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_fact_aggregates_before_shuffle_without_forced_broadcast(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_daily_fact(read_history(spark, sample_dir)))
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"] * 3
    assert len(re.findall(r"functions=\[partial_", plan)) == 2
    assert plan.count("Window [") == 1


def test_all_models_are_staged_in_one_scan_and_one_parse(spark, sample_dir, plan_of):
    plan = plan_of(staging.staging_null_rates(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("StructField(data,") == 1
    assert "Python" not in plan


def test_subnet_page_pushes_filter_down_to_every_scan(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.subnet_page_history(spark, sample_dir, 12), "formatted")
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 3
    assert all("EqualTo(netuid,12)" in filters for filters in pushed_filters)


def test_dashboard_kpis_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.dashboard_kpis(spark, sample_dir), "formatted")
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        *("record_id", "netuid", "snapshot_at", "alpha_price_tao", "market_cap_tao"),
        *("flow_at", "net_flow_tao"),
    }


def test_top_anomalies_avoid_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.dashboard_flow_anomalies(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("rows", "files_per_core", "is_spread"),
    [(10, 0, True), (40_000, 0, True), (40_000, 1, False)],
)
def test_scan_with_few_splits_is_repartitioned_at_any_size(
    spark, rows, files_per_core, is_spread
):
    cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(rows, numPartitions=files_per_core * cores or 1)
    scan_df = materialize(
        ids_df.withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    )
    assert (repartition_small_scan(scan_df, "id") is not scan_df) == (
        is_spread and cores > 1
    )
