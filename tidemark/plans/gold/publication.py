"""Publish gold to fixed paths for dashboards and other readers that do not use the table store::

    <output_dir>/daily/part-*.parquet
    <output_dir>/latest/part-*.parquet

Each table is written in full under ``_drafts`` and then renamed into place, so readers never see a
partial write. The previous version is kept under ``_superseded`` for rollback. On a file system
without atomic renames, readers should pause while publishing is in progress.
"""

import hashlib
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.gold.build import DAILY, LATEST
from tidemark.session import run_concurrently
from tidemark.sources import files
from tidemark.sources.splits import get_scan_size_bytes
from tidemark.sources.store import Table, TableStore

# Maximum on-disk size of the fact data sorted by a single task.
MAX_PIECE_BYTES = 64 << 20
# Bytes of the latest table per hash bucket when counting distinct subnets.
SHARE_BYTES = 1 << 20

_TOTALS = {
    "total_mcap_tao": (F.sum, "market_cap_tao"),
    "total_net_flow_tao": (F.sum, "net_flow_tao"),
    "total_emission_share": (F.sum, "emission_share"),
    "total_rank": (F.sum, "dereg_risk_rank"),
    "min_price_7d_pct": (F.min, "price_7d_pct"),
    "max_flow_zscore": (F.max, "flow_zscore"),
}


def publish_at_fixed_paths(
    spark: SparkSession, gold_root: str, output_dir: str
) -> None:
    """Publish the latest gold version, sorted by date and subnet. Up-to-date tables are skipped."""
    gold = TableStore(spark, gold_root)
    temp_dir = files.UniqueFolder(
        spark, f"{output_dir}/_drafts", f"version{gold.version}"
    )

    def get_marker_path(table: Table) -> str:
        return f"{table.name}/_from_{hashlib.sha256(repr(gold.paths(table)).encode()).hexdigest()}"

    def write_to_temp_dir(table: Table) -> None:
        sorted_df = (
            _sort_fact(gold) if table is DAILY else gold.read(table).orderBy(*_order())
        )
        sorted_df.write.parquet(f"{temp_dir.path}/{table.name}")
        files.create_text(
            spark, f"{temp_dir.path}/{get_marker_path(table)}", f"{gold.version}\n"
        )

    stale_tables = [
        table
        for table in (DAILY, LATEST)
        if not files.exists(spark, f"{output_dir}/{get_marker_path(table)}")
    ]
    try:
        run_concurrently(
            spark, *[partial(write_to_temp_dir, table) for table in stale_tables]
        )
        for table in stale_tables:
            path = f"{output_dir}/{table.name}"
            if files.exists(spark, path):
                files.rename(
                    spark,
                    path,
                    f"{output_dir}/_superseded/by-{temp_dir.name}/{table.name}",
                )
            files.rename(spark, f"{temp_dir.path}/{table.name}", path)
    finally:
        temp_dir.remove()


def compute_published_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published Parquet files directly and compute totals per table and date."""
    daily, latest = (
        spark.read.parquet(f"{output_dir}/{table.name}").withColumn(
            "table_name", F.lit(table.name)
        )
        for table in (DAILY, LATEST)
    )
    combined = daily.unionByName(latest, allowMissingColumns=True)
    group_keys = ["table_name", "as_of_date"]
    # A distinct count would shuffle partial sums for every row; collect_set shuffles only netuids.
    # The number of hash buckets scales with the number of subnets to keep the sets small.
    bucket = F.pmod(F.hash("netuid"), 1 + get_scan_size_bytes(latest) // SHARE_BYTES)
    bucket_totals = combined.groupBy(*group_keys, bucket).agg(
        F.count("*").alias("row_count"),
        F.size(F.collect_set("netuid")).alias("subnets"),
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in _TOTALS.items()],
    )
    return bucket_totals.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("subnets").alias("subnets"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in _TOTALS.items()],
    )


def _order() -> list[Column]:
    return [F.asc_nulls_last("as_of_date"), F.asc("netuid")]


def _sort_fact(gold: TableStore) -> DataFrame:
    """Sort the fact table, using its existing weekly partitioning to avoid a global shuffle."""
    partitions_by_week = defaultdict(set)
    for partition in gold.partitions(DAILY):
        partitions_by_week[partition[0]].add(partition)
    chunks = [
        chunk
        for week_start in sorted(partitions_by_week, key=_week_sort_key)
        for chunk in _split_week(
            gold.read(DAILY, partitions_by_week[week_start]), week_start
        )
    ]
    # Starting from an empty scan also stops Spark from merging the single-partition inputs into one.
    return reduce(DataFrame.union, chunks, gold.read(DAILY, ())).sortWithinPartitions(
        *_order()
    )


def _week_sort_key(week_start: str) -> tuple[float, str]:
    """Return a key that sorts weekly partitions by date, with the null-date partition last."""
    return (
        int(week_start[: -len("-MM-DD")]) if "-" in week_start else float("inf")
    ), week_start


def _split_week(week: DataFrame, week_start: str) -> list[DataFrame]:
    """Split a week into date ranges that each fit one task. Shuffle only if a day is too large."""
    days_per_chunk = 7 * MAX_PIECE_BYTES // max(get_scan_size_bytes(week), 1)
    if days_per_chunk >= 7:
        return [week.coalesce(1)]
    if days_per_chunk == 0 or "-" not in week_start:
        return [week.repartitionByRange(*_order())]
    date = F.col("as_of_date")
    start = F.lit(week_start).cast("date")
    predicates = (
        date.between(start + offset, start + (offset + days_per_chunk - 1))
        for offset in range(0, 7, days_per_chunk)
    )
    return [week.where(predicate).coalesce(1) for predicate in predicates]
