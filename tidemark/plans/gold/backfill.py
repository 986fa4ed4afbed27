"""Date-range backfills, late-data restatements and point-in-time versions of the latest table."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import midnight
from tidemark.plans.gold.build import (
    DAILY,
    DAILY_TESTS,
    LATEST,
    validate_and_commit,
    refresh_latest,
)
from tidemark.plans.gold.fact import (
    lookback_start_date,
    build_daily_fact,
    build_latest_fact,
    collect_subnet_dates,
    with_dereg_rank,
)
from tidemark.plans.gold.incremental import is_incremental
from tidemark.plans.gold.rollups import PRICE, SUBNET_DAY_KEY, day_of
from tidemark.settings import DEFAULT_METRICS, MetricSettings
from tidemark.sources.scratch import materialize, scratch_scope
from tidemark.sources.store import Table, TableStore, filter_weekly_partitions
from tidemark.sources.tables import STORED_LOAD_ORDER, History

LATEST_VERSIONS = Table("latest_versions", {"day": "known_on"}, ("netuid",))


@scratch_scope()
def rebuild_range(
    history: History,
    gold_root: str,
    start_date: dt.date,
    end_date: dt.date,
    settings: MetricSettings = DEFAULT_METRICS,
) -> TableStore:
    """Backfill the daily fact from ``start_date`` to ``end_date``, inclusive, in one commit.

    The result matches a full build, but only the range and its lookback rows are aggregated.
    Weekly partitions outside the range are neither rewritten nor revalidated.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}"
        )
    gold = TableStore(history.pools.sparkSession, gold_root)
    if is_incremental(gold):
        raise ValueError(
            "The next merge would undo a backfill; start this gold anew instead"
        )

    records = select_backfill_records(
        history, start_date, end_date, settings.context_rows
    )
    in_range = F.col("as_of_date").between(start_date, end_date)
    weeks = filter_weekly_partitions(gold.partitions(DAILY), start_date, end_date)
    out_of_range = gold.read(DAILY, weeks).where(~in_range)
    gold.replace(
        DAILY,
        build_daily_fact(records, settings).where(in_range).union(out_of_range),
        weeks,
    )

    written = gold.read(
        DAILY, filter_weekly_partitions(gold.partitions(DAILY), start_date, end_date)
    )
    if LATEST in gold:
        latest = gold.read(LATEST).select(*written.columns)
        candidates = written.union(latest.where(~in_range.eqNullSafe(True)))
        # Read the full history only for subnets whose latest rows the backfill removed.
        missing_subnets = latest.select("netuid").join(
            candidates, "netuid", "left_anti"
        )
        if not missing_subnets.isEmpty():
            candidates = candidates.union(
                gold.read(DAILY).join(missing_subnets, "netuid", "left_semi")
            )
        refresh_latest(gold, candidates)
    validate_and_commit(gold, {DAILY_TESTS: written})
    return gold


def select_backfill_records(
    history: History, start_date: dt.date, end_date: dt.date, rows: int
) -> History:
    """Filter pools and flows to a date range plus a lookback of ``rows`` daily closes per subnet.

    Windows are row-based, so date gaps extend the lookback. Finding its start only requires
    ``netuid`` and ``snapshot_at``.
    """
    upper_bound = midnight(F.date_add(F.lit(end_date), 1))
    days = history.pools.where(F.col("snapshot_at") < upper_bound).select(
        "netuid", day_of("snapshot_at")
    )
    lookback_start = lookback_start_date(F.col("dates"), F.lit(start_date), rows).alias(
        "start"
    )
    gapless_start = start_date - dt.timedelta(days=rows)
    lookbacks = collect_subnet_dates(days).select("netuid", lookback_start)
    extended_lookbacks = materialize(lookbacks.where(F.col("start") < gapless_start))
    earliest_start = extended_lookbacks.agg(F.min("start")).first()[0] or gapless_start

    def filter_records(records: DataFrame, event_time: Column) -> DataFrame:
        lower_bound, cutoff = (
            midnight(F.lit(day)) for day in (earliest_start, gapless_start)
        )
        older = records.where((event_time >= lower_bound) & (event_time < cutoff)).join(
            extended_lookbacks, "netuid"
        )
        extra_records = older.where(event_time >= midnight(F.col("start"))).drop(
            "start"
        )
        return records.where(
            (event_time >= cutoff) & (event_time < upper_bound)
        ).unionByName(extra_records)

    pools = filter_records(history.pools, F.col("snapshot_at"))
    return replace(
        history, pools=pools, flows=filter_records(history.flows, F.col("flow_at"))
    )


def find_restatements(pools: DataFrame, flows: DataFrame) -> DataFrame:
    """Return subnet days added or affected by late-arriving records, with initial and final values.

    A record is late if its fetch date is after its event date.
    """
    close = F.struct("snapshot_at", *STORED_LOAD_ORDER, PRICE)
    is_late_snapshot = _is_late("snapshot_at")
    is_late_flow = _is_late("flow_at")
    pool_days = pools.groupBy("netuid", day_of("snapshot_at")).agg(
        F.bool_and(is_late_snapshot).alias("added"),
        F.count_if(is_late_snapshot).alias("late_snapshots"),
        F.max(F.when(~is_late_snapshot, close))[PRICE].alias("first_price"),
        F.max(close)[PRICE].alias("final_price"),
        F.max(F.when(is_late_snapshot, F.col("fetched_at"))).alias(
            "snapshots_settled_at"
        ),
    )
    flow_days = flows.groupBy("netuid", day_of("flow_at")).agg(
        F.count_if(is_late_flow).alias("late_flows"),
        F.sum(F.when(~is_late_flow, F.col("net_flow_tao"))).alias("first_net_flow_tao"),
        F.sum("net_flow_tao").alias("final_net_flow_tao"),
        F.max(F.when(is_late_flow, F.col("fetched_at"))).alias("flows_settled_at"),
    )
    return (
        pool_days.join(flow_days, SUBNET_DAY_KEY, "left")
        .select(
            *SUBNET_DAY_KEY,
            "added",
            "late_snapshots",
            F.zeroifnull("late_flows").alias("late_flows"),
            "first_price",
            "final_price",
            "first_net_flow_tao",
            "final_net_flow_tao",
            F.greatest("snapshots_settled_at", "flows_settled_at").alias("settled_at"),
        )
        .where(F.col("settled_at").isNotNull())
    )


def store_latest_versions(
    history: History,
    root: str,
    known_on: Iterable[dt.date],
    settings: MetricSettings = DEFAULT_METRICS,
) -> None:
    """Store a version of the latest table as of the start of each ``known_on`` day.

    Each version uses only records fetched before that day. Existing versions are never overwritten.
    """
    store = TableStore(history.pools.sparkSession, root)
    new_days = sorted(set(known_on) - _stored_days(store))
    if not new_days:
        return
    versions = [
        build_latest_fact(
            history.where(F.col("fetched_at") < midnight(F.lit(day))), settings
        ).select(F.lit(day).alias("known_on"), "*")
        for day in new_days
    ]
    ranked = with_dereg_rank(reduce(DataFrame.union, versions), within=["known_on"])
    store.append(LATEST_VERSIONS, ranked)
    store.commit(
        known_on=sorted(day.isoformat() for day in [*_stored_days(store), *new_days])
    )


def read_latest_as_of(spark: SparkSession, root: str, as_of_date: dt.date) -> DataFrame:
    """Read the most recent version of the latest table dated on or before ``as_of_date``."""
    store = TableStore(spark, root)
    version_days = [day for day in _stored_days(store) if day <= as_of_date]
    if not version_days:
        raise LookupError(f"No version of the latest table is as old as {as_of_date}")
    return store.read(LATEST_VERSIONS, [(max(version_days).isoformat(),)])


def _stored_days(store: TableStore) -> set[dt.date]:
    return set(map(dt.date.fromisoformat, store.notes.get("known_on", [])))


def _is_late(time_column: str) -> Column:
    return F.col("fetched_at").cast("date") > F.col(time_column).cast("date")
