"""Daily pipeline orchestration: ingest, gold build, alerts and dashboard export."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.alerts.outbox import raise_alerts, write_digest
from tidemark.plans.alerts.rules import fired_rule_names
from tidemark.plans.dashboard.export import export_dashboard
from tidemark.plans.gold.build import DAILY, LATEST, build_gold_from_files
from tidemark.plans.ingest.sweep import run_sweep
from tidemark.plans.staging.models import GOLD_ENDPOINTS
from tidemark.settings import (
    DEFAULT_METRICS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    MetricSettings,
)
from tidemark.sources.bronze import read_bronze, upsert_bronze_files
from tidemark.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunReport:
    """The result of a daily pipeline run.

    Attributes:
        failed_fetches: the number of endpoint fetches that produced no bronze file.
        gold: the published gold tables, with the results of their data tests.
        alert_error: the alert stage's error message, or None if it succeeded.
    """

    failed_fetches: int
    gold: TableStore
    alert_error: str | None


def run_daily_pipeline(
    runs: DataFrame,
    endpoints: DataFrame,
    responses: DataFrame,
    lake_root: str,
    *,
    earlier_bronze: DataFrame | None = None,
    archive_root: str | None = None,
    today: dt.date | None = None,
    settings: MetricSettings = DEFAULT_METRICS,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DailyRunReport:
    """Ingest API responses, rebuild gold from all bronze, raise alerts and refresh the dashboard.

    Every stage is safe to rerun, so an interrupted run can simply be restarted. A failure in the
    alert stage is reported, but doesn't block the dashboard export or fail the run.

    Args:
        runs: the ingest runs and their start times.
        endpoints: the endpoint registry.
        responses: the API call log.
        lake_root: the parent directory of ``bronze``, ``gold``, ``outbox`` and ``dashboard``.
        earlier_bronze: files stored outside the lake; a lake file overrides one with the same key.
        archive_root: the archive of compacted months, which is read instead of their source JSON.
        today: the end date of the dashboard trend; defaults to the date of the latest run.
        settings: the metric parameters.
        thresholds: the alert rule thresholds.
    """
    spark = runs.sparkSession
    bronze_root = f"{lake_root}/bronze"
    outbox_root = f"{lake_root}/outbox"
    ingest_result = run_sweep(runs, endpoints, responses, bronze_root)

    if earlier_bronze is None:
        bronze = read_bronze(spark, bronze_root, GOLD_ENDPOINTS)
    else:
        bronze = upsert_bronze_files(earlier_bronze, bronze_root)
    gold = build_gold_from_files(
        bronze, f"{lake_root}/gold", settings, archive_root=archive_root
    )

    alert_error = None
    try:
        write_digest(
            raise_alerts(spark, gold.root, outbox_root, thresholds), outbox_root
        )
    except Exception as error:
        log.exception("The alert stage failed")
        alert_error = str(error)

    today = (
        today or runs.agg(F.max("started_at").cast("date")).first()[0] or dt.date.max
    )
    export_dashboard(spark, gold.root, f"{lake_root}/dashboard", today)
    return DailyRunReport(ingest_result.failures, gold, alert_error)


def summarize_subnets(
    gold: TableStore, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each subnet's latest metrics, daily row count and triggered alert rules."""
    history_counts = (
        gold.read(DAILY).groupBy("netuid").agg(F.count("*").alias("history_rows"))
    )
    return (
        gold.read(LATEST)
        .join(history_counts, "netuid")
        .select(
            "netuid",
            "as_of_date",
            "subnet_name",
            "alpha_price_tao",
            "price_7d_pct",
            "price_30d_pct",
            "net_flow_tao",
            "flow_zscore",
            "absorption_ratio",
            "dereg_risk_rank",
            "history_rows",
            fired_rule_names(thresholds).alias("rules"),
        )
    )
