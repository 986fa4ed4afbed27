"""Streaming jobs for daily flow totals and flow alerts, which late records may revise."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metrics import zscore
from tidemark.functions.wording import flow_direction
from tidemark.plans.gold.fact import lookback_start_date
from tidemark.plans.gold.rollups import FLOW_COLUMNS, flow_sums
from tidemark.session import run_concurrently
from tidemark.settings import (
    DEFAULT_METRICS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    MetricSettings,
)
from tidemark.sources.scratch import materialize
from tidemark.sources.store import (
    Table,
    TableStore,
    weekly_table,
    filter_weekly_partitions,
)
from tidemark.streaming.job import StreamJob

_FLOW_DAY_KEYS = ["netuid", "flow_date"]
_MAX_RECENT_DATES = 100


def _combine_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_FLOW_DAY_KEYS).agg(
        *flow_sums(),
        F.sum("records").alias("records"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def _combine_net_flows(days: DataFrame) -> DataFrame:
    return days.groupBy(*_FLOW_DAY_KEYS).agg(
        F.sum("net_flow_tao").alias("net_flow_tao")
    )


def _combine_recent_dates(subnets: DataFrame) -> DataFrame:
    """Keep each subnet's most recent dates, sorted, replacing older ones with one sentinel date."""
    dates = F.sort_array(F.array_distinct(F.flatten(F.collect_list("dates"))))
    recent_dates = F.slice(dates, -_MAX_RECENT_DATES, _MAX_RECENT_DATES)
    sentinel = F.to_date(F.lit("1600-01-01"))
    truncated = F.when(
        F.size(dates) > _MAX_RECENT_DATES, F.array_prepend(recent_dates, sentinel)
    )
    return subnets.groupBy("netuid").agg(truncated.otherwise(dates).alias("dates"))


FLOW_TOTALS = weekly_table(
    "flow_totals", "flow_date", "netuid", combine=_combine_totals
)
COUNTED_RECORDS = weekly_table("counted_records", "flow_date")
NET_FLOWS = weekly_table("net_flows", "flow_date", "netuid", combine=_combine_net_flows)
RECENT_DATES = Table("recent_dates", combine=_combine_recent_dates)
FLOW_ALERTS = weekly_table("flow_alerts", "flow_date", "netuid")


def daily_totals_job(flows: DataFrame) -> StreamJob:
    """Build a job that maintains ``FLOW_TOTALS``, deduplicating redelivered records.

    Duplicates share the original's date, so the id lookup reads only the batch's weekly partitions.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        deduped = materialize(batch.distinct())
        if COUNTED_RECORDS in store:
            seen_ids = store.read(
                COUNTED_RECORDS, COUNTED_RECORDS.partitions_of(deduped)
            )
            deduped = materialize(deduped.join(seen_ids, "record_id", "left_anti"))
        run_concurrently(
            store.spark,
            lambda: store.append(
                COUNTED_RECORDS, deduped.select("record_id", "flow_date")
            ),
            lambda: store.append(FLOW_TOTALS, deduped.withColumn("records", F.lit(1))),
        )

    records = _with_flow_date(flows).select(
        "record_id",
        *_FLOW_DAY_KEYS,
        *FLOW_COLUMNS,
        F.col("fetched_at").alias("last_fetched_at"),
    )
    return StreamJob(records, process_batch)


def flow_alert_job(
    flows: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    settings: MetricSettings = DEFAULT_METRICS,
) -> StreamJob:
    """Build a job that maintains ``FLOW_ALERTS``: days currently breaching the z-score threshold.

    A late record changes its own day's net flow and the baseline of later days. Alerts are therefore
    recomputed for each subnet from its earliest date in the batch, which also retracts those that
    no longer apply. ``RECENT_DATES`` determines which weekly partitions the lookback must read.
    """

    def compute_alerts(days: DataFrame) -> DataFrame:
        window = Window.partitionBy("netuid").orderBy("flow_date")
        net_flow = F.col("net_flow_tao")
        return days.withColumns(
            {
                "flow_zscore": zscore(
                    net_flow, window.rowsBetween(-settings.zscore_window, -1)
                ),
                "direction": flow_direction(net_flow),
            }
        ).where(F.abs("flow_zscore") >= thresholds.flow_z)

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        batch_dates = batch.groupBy("netuid").agg(
            F.collect_set("flow_date").alias("dates")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(NET_FLOWS, batch),
            lambda: store.append(RECENT_DATES, batch_dates),
        )
        if FLOW_ALERTS not in store:
            store.replace(FLOW_ALERTS, compute_alerts(store.read(NET_FLOWS)))
            return

        start = lookback_start_date(
            F.col("dates"), F.col("since"), settings.zscore_window
        )
        affected_subnets = batch_dates.select(
            "netuid", F.array_min("dates").alias("since")
        )
        subnet_dates = affected_subnets.join(store.read(RECENT_DATES), "netuid")
        ranges = materialize(
            subnet_dates.select("netuid", "since", start.alias("start"))
        )
        earliest_start = ranges.agg(F.min("start")).first()[0] or dt.date.max
        weeks = filter_weekly_partitions(
            store.partitions(NET_FLOWS), earliest_start, dt.date.max
        )
        history = (
            store.read(NET_FLOWS, weeks)
            .join(ranges, "netuid")
            .where("flow_date >= start")
        )
        current, outdated = (
            alerts.where("flow_date >= since").drop("since", "start")
            for alerts in (
                compute_alerts(history),
                store.read(FLOW_ALERTS, weeks).join(ranges, "netuid"),
            )
        )
        current = materialize(current)
        if partitions := FLOW_ALERTS.partitions_of(current.union(outdated)):
            store.replace_keys(
                FLOW_ALERTS, current, outdated.select(*_FLOW_DAY_KEYS), partitions
            )

    return StreamJob(
        _with_flow_date(flows).select(*_FLOW_DAY_KEYS, "net_flow_tao"), process_batch
    )


def _with_flow_date(flows: DataFrame) -> DataFrame:
    return flows.withColumn("flow_date", F.col("flow_at").cast("date"))
