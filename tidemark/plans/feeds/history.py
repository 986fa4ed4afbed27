"""Incrementally merge new bronze files into the feed history tables.

Merges only append newly staged rows. Each row's ``object_key`` and ``position`` break timestamp
ties; ``object_key`` is null for rows from the initial load.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.gold.rollups import day_of
from tidemark.plans.staging import models
from tidemark.plans.staging.merging import (
    MERGED_FILES,
    with_earliest_load_order,
    find_unmerged_files,
)
from tidemark.plans.staging.stage import (
    StagedBronze,
    first_deliveries,
    matches_model_endpoints,
    stage_once,
)
from tidemark.session import run_concurrently
from tidemark.settings import RAO_PER_TAO
from tidemark.sources.scratch import scratch_scope
from tidemark.sources.store import Table, TableStore
from tidemark.sources.tables import read_tables

_BY_MONTH = {"month": "trunc(cast(fetched_at AS date), 'month')"}

YIELDS = Table("validator_yields", _BY_MONTH)
STANDINGS = Table("dereg_standings", _BY_MONTH)
# Not partitioned by time, because duplicates of a transfer can have different timestamps.
TRANSFERS = Table("transfers", combine=first_deliveries)


class Feeds(NamedTuple):
    """One typed DataFrame per feed."""

    yields: DataFrame
    standings: DataFrame
    transfers: DataFrame


_TABLES = (YIELDS, STANDINGS, TRANSFERS)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the initial feed history, deduplicated and aligned with the staged schema."""
    yields, standings, transfers = (
        df.distinct()
        for df in read_tables(spark, data_dir, *[table.name for table in _TABLES])
    )
    metadata_defaults = {
        "fetched_at": F.lit(None).cast("timestamp_ntz"),
        "deliveries": F.lit(0),
    }
    transfers = with_earliest_load_order(transfers, "transfer_id").withColumns(
        metadata_defaults
    )
    return Feeds(
        with_earliest_load_order(yields), with_earliest_load_order(standings), transfers
    )


def initialize_feed_tables(feeds: Feeds, root: str) -> TableStore:
    """Create the three merge target tables from the result of :func:`read_feeds`."""
    store = TableStore.blank(feeds.yields.sparkSession, root)
    run_concurrently(
        store.spark, *[partial(store.append, *args) for args in zip(_TABLES, feeds)]
    )
    store.commit()
    return store


@scratch_scope()
def merge_feeds(bronze: DataFrame, root: str) -> TableStore:
    """Merge unprocessed feed files and mark them as merged in a single commit.

    Yields and standings with a null ``fetched_at`` are dropped; the rest are not deduplicated.
    Transfers are deduplicated regardless of merge order, keeping the row from the initial load
    if there is one and the earliest delivery otherwise.
    """
    store = TableStore(bronze.sparkSession, root)
    if TRANSFERS not in store:
        raise ValueError(f"No history of the feeds was started under {root}")
    new_files = find_unmerged_files(
        bronze.where(matches_model_endpoints(models.FEED_MODELS)), store
    )
    if new_files.select("object_key").isEmpty():
        return store
    staged = stage_once(new_files, models.FEED_MODELS)
    run_concurrently(
        store.spark,
        *[
            partial(store.append, *args)
            for args in zip(_TABLES, get_staged_feeds(staged))
        ],
        lambda: staged.set_unreadable_aside(store),
        lambda: store.append(MERGED_FILES, new_files.select("object_key")),
    )
    store.commit()
    return store


def get_staged_feeds(staged: StagedBronze) -> Feeds:
    """Return the staged feeds with the same schemas as :func:`read_feeds`.

    Yields and standings with a null ``fetched_at`` are dropped.
    """
    yields, standings = (
        staged.records(model)
        .where(F.col("fetched_at").isNotNull())
        .withColumn("record_id", F.lit(None).cast("bigint"))
        for model in (models.YIELDS, models.STANDINGS)
    )
    transfers = staged.records(models.TRANSFERS).withColumn("deliveries", F.lit(1))
    return Feeds(yields, standings, transfers)


def compute_daily_totals(store: TableStore) -> DataFrame:
    """Return the row count, staged row count and sum of the main measure per table and date."""
    measures = [
        (YIELDS, "fetched_at", F.col("apy")),
        (STANDINGS, "fetched_at", F.col("standing")),
        (TRANSFERS, "transferred_at", F.col("amount_rao") / RAO_PER_TAO),
    ]
    totals = [
        store.read(table)
        .groupBy(F.lit(table.name).alias("table_name"), day_of(timestamp_col))
        .agg(
            F.count("*").alias("row_count"),
            F.count("object_key").alias("new_rows"),
            F.sum(measure).alias("total"),
        )
        for table, timestamp_col, measure in measures
    ]
    return reduce(DataFrame.union, totals)
