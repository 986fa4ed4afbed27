"""Alert jobs and replays over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.alerts import outbox, repeats, replay, yields
from tidemark.plans.alerts.rules import build_alert_messages
from tidemark.plans.gold.build import publish_gold
from tidemark.plans.gold.fact import build_ranked_latest, load_price_metrics
from tidemark.settings import DEFAULT_THRESHOLDS, AlertThresholds
from tidemark.sources.scratch import new_workspace_path
from tidemark.sources.tables import read_history, read_table, read_tables


def alert_check(
    spark: SparkSession, data_dir: str, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish the gold tables, run the alert job on them, and return one message per alert."""
    workspace = new_workspace_path(spark, "alerts")
    gold_store = publish_gold(read_history(spark, data_dir), f"{workspace}/gold")
    return outbox.raise_alerts(
        spark, gold_store.root, f"{workspace}/outbox", thresholds
    )


def alert_digest(
    spark: SparkSession, data_dir: str, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Pack the alert messages into chunks that fit a chat message, and write them to an outbox."""
    alerts_df = build_alert_messages(
        build_ranked_latest(read_history(spark, data_dir)), thresholds
    )
    return outbox.write_digest(alerts_df, new_workspace_path(spark, "outbox"))


def alert_history(
    spark: SparkSession, data_dir: str, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Replay the three alert rules over the full daily history."""
    return replay.replay_alerts(load_price_metrics(spark, data_dir), thresholds)


def alert_episodes(
    spark: SparkSession, data_dir: str, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge alerts that fire on consecutive days into episodes, so users are notified only once."""
    return replay.build_alert_episodes(load_price_metrics(spark, data_dir), thresholds)


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each threshold fires and the subsequent price returns."""
    return replay.backtest_thresholds(load_price_metrics(spark, data_dir))


def alert_repeat_effects(
    spark: SparkSession, data_dir: str, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the flow alerts caused or masked by duplicate records."""
    pools_df, flows_df = read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    return repeats.find_alerts_affected_by_duplicates(pools_df, flows_df, thresholds)


def subnet_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validator yields per subnet and day."""
    return yields.build_yield_history(read_table(spark, data_dir, "validator_yields"))


def alert_yield_trap(
    spark: SparkSession, data_dir: str, min_apy: float = yields.HIGH_APY
) -> DataFrame:
    """Find validators that advertise a high APY on a subnet whose token price is falling."""
    yields_df, pools_df = read_tables(
        spark, data_dir, "validator_yields", "pool_snapshots"
    )
    return yields.find_yield_traps(yields_df, pools_df, min_apy)
