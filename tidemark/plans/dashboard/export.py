"""Export the dashboard datasets from a single version of the gold tables."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.dashboard import datasets
from tidemark.plans.gold.build import DAILY, LATEST
from tidemark.sources.store import Table, TableStore

KPIS = Table("kpis")
SCREENER = Table("screener", sort_by=("position",))
MOVERS = Table("movers")
EMISSION_TREND = Table("emission_trend", sort_by=("as_of_date", "netuid"))
# Sorted by subnet so that page lookups can prune row groups using min/max statistics.
PAGE_HEADERS = Table("latest", sort_by=("netuid",))
PAGE_HISTORIES = Table("history", sort_by=("netuid", "as_of_date"))
MANIFEST = Table("manifest")

INDEX_DATASETS = (KPIS, SCREENER, MOVERS, EMISSION_TREND)
SUBNET_DATASETS = (PAGE_HEADERS, PAGE_HISTORIES)


def export_dashboard(
    spark: SparkSession, gold_root: str, output_root: str, today: dt.date
) -> TableStore:
    """Write all six datasets and their manifest, replacing the previous export in one commit."""
    gold = TableStore(spark, gold_root)
    daily = gold.read(DAILY)
    latest = gold.read(LATEST)
    store = TableStore.blank(spark, output_root)
    store.replace_all(
        {
            KPIS: datasets.kpis(latest),
            SCREENER: datasets.screener(latest),
            MOVERS: datasets.find_flow_anomalies(latest),
            EMISSION_TREND: datasets.emission_trend(daily, latest, today),
            PAGE_HEADERS: latest,
            PAGE_HISTORIES: daily,
        }
    )
    store.publish(
        MANIFEST, _manifest(store), gold_version=gold.version, today=today.isoformat()
    )
    return store


def read_subnet_page(
    spark: SparkSession, output_root: str, netuid: int
) -> tuple[DataFrame, DataFrame]:
    """Read one subnet's header row and history from the latest export."""
    store = TableStore(spark, output_root)
    predicate = datasets.subnet_filter(netuid)
    return store.read(PAGE_HEADERS).where(predicate), store.read(PAGE_HISTORIES).where(
        predicate
    )


def _manifest(store: TableStore) -> DataFrame:
    """Build the export manifest: row count and date range per page and dataset."""
    subnet_page = F.format_string("subnets/%s", "netuid").alias("page")
    entries = []
    for table in INDEX_DATASETS:
        df = store.read(table)
        entries.append(
            df.agg(F.lit("index").alias("page"), *_manifest_columns(table, df))
        )
    for table in SUBNET_DATASETS:
        df = store.read(table)
        subnet_stats = df.groupBy("netuid").agg(*_manifest_columns(table, df))
        entries.append(subnet_stats.select(subnet_page, "*").drop("netuid"))
    return reduce(DataFrame.unionByName, entries)


def _manifest_columns(table: Table, df: DataFrame) -> list[Column]:
    date = (
        F.col("as_of_date") if "as_of_date" in df.columns else F.lit(None).cast("date")
    )
    return [
        F.lit(table.name).alias("dataset"),
        F.count("*").alias("row_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    ]
