"""Replay alert rules over historical data to measure their frequency and predictive value.

Inputs are rows of the daily fact table, which must include the price and metric columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.order_statistics import exact_median
from tidemark.plans.alerts.rules import evaluate_rules, build_standard_rules
from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import PRICE, SUBNET_DAY_KEY
from tidemark.settings import DEFAULT_THRESHOLDS, WEEK_ROWS, AlertThresholds
from tidemark.sources.scratch import materialize

# Candidate thresholds to backtest for each rule.
BACKTEST_THRESHOLDS = {
    "flow_in": (2.0, 2.5, 3.0),
    "flow_out": (-2.0, -2.5, -3.0),
    "price_drop": (-0.1, -0.15, -0.2),
}


def replay_alerts(
    daily_df: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per date, rule and subnet that would have fired, with the evaluated value."""
    return _evaluate_historical_rules(daily_df, thresholds).select(
        "as_of_date", "rule", "netuid", "value"
    )


def build_alert_episodes(
    daily_df: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge an alert that fires on consecutive dates into one episode with its worst value.

    An episode is open if it includes the subnet's latest row.
    """
    alert_keys = ["rule", "netuid"]
    # Gaps and islands: date minus row number is constant across consecutive dates.
    episode_id = F.date_sub(
        "as_of_date",
        F.row_number().over(Window.partitionBy(*alert_keys).orderBy("as_of_date")),
    )
    worst_value = F.when(F.col("rule") == "flow_z", F.max(F.abs("value"))).otherwise(
        F.min("value")
    )
    return (
        _evaluate_historical_rules(daily_df, thresholds)
        .withColumn("episode", episode_id)
        .groupBy(*alert_keys, "episode")
        .agg(
            F.min("as_of_date").alias("start_date"),
            F.max("as_of_date").alias("end_date"),
            F.count("*").alias("days"),
            worst_value.alias("worst_value"),
            F.bool_or("is_latest").alias("is_open"),
        )
        .drop("episode")
    )


def backtest_thresholds(daily_df: DataFrame) -> DataFrame:
    """Count alerts and summarize forward returns for each threshold in ``BACKTEST_THRESHOLDS``.

    An alert's outcome is the subnet's weekly return seven rows later.
    """
    group_cols = ["rule", "threshold"]
    outcome = F.col("outcome")
    rule, threshold = map(F.col, group_cols)
    rule_fires = (
        F.when(rule == "flow_in", F.col("flow_zscore") >= threshold)
        .when(rule == "flow_out", F.col("flow_zscore") <= threshold)
        .otherwise(F.col("price_7d_pct") <= threshold)
    )
    alerts_df = materialize(
        daily_df.withColumn(
            "outcome", F.lead("price_7d_pct", WEEK_ROWS).over(subnet_date_window())
        )
        .select("*", _explode_backtest_thresholds())
        .where(rule_fires)
        .select(*group_cols, "netuid", outcome)
    )
    counts_df = alerts_df.groupBy(*group_cols).agg(
        F.count("*").alias("alerts"),
        F.count_distinct("netuid").alias("subnets"),
        F.count(outcome).alias("scored"),
        F.avg((outcome < 0).cast("double")).alias("share_falling"),
    )
    medians_df = exact_median(alerts_df, "outcome", group_cols, "median_outcome")
    return (
        daily_df.sparkSession.range(1)
        .select(_explode_backtest_thresholds())
        .join(counts_df, group_cols, "left")
        .join(medians_df, group_cols, "left")
        .fillna(0, ["alerts", "subnets", "scored"])
        .select(
            *group_cols,
            "alerts",
            "subnets",
            "scored",
            "median_outcome",
            "share_falling"
        )
    )


def _explode_backtest_thresholds() -> Column:
    rule_thresholds = [
        F.struct(F.lit(rule).alias("rule"), F.lit(threshold).alias("threshold"))
        for rule, thresholds in BACKTEST_THRESHOLDS.items()
        for threshold in thresholds
    ]
    return F.inline(F.array(*rule_thresholds))


def _evaluate_historical_rules(
    daily_df: DataFrame, thresholds: AlertThresholds
) -> DataFrame:
    is_latest = (
        F.lead("as_of_date").over(subnet_date_window()).isNull().alias("is_latest")
    )
    metrics_df = materialize(
        daily_df.select(
            *SUBNET_DAY_KEY, PRICE, "price_7d_pct", "flow_zscore", is_latest
        )
    )
    return evaluate_rules(
        _with_top_dereg_ranks(metrics_df, thresholds.dereg_within),
        build_standard_rules(thresholds),
    )


def _with_top_dereg_ranks(daily_df: DataFrame, max_rank: int) -> DataFrame:
    """Add the per-date ``dereg_risk_rank`` for ranks up to ``max_rank``, and null otherwise.

    Only each date's lowest prices can qualify. Spark applies this top-k limit in every task before
    the shuffle, which avoids a full sort per date. A join then recovers all tied rows.
    """
    price_window = Window.partitionBy("as_of_date").orderBy(F.asc_nulls_last(PRICE))
    # Wrap the price in a struct to make the join key null-safe.
    daily_df = daily_df.withColumn("price_key", F.struct(PRICE))
    top_ranks_df = (
        daily_df.withColumn("place", F.row_number().over(price_window))
        .where(F.col("place") <= max_rank)
        .groupBy("as_of_date", "price_key")
        .agg(F.min("place").alias("dereg_risk_rank"))
    )
    # Safe to broadcast: at most ``max_rank`` rows per date, regardless of the number of subnets.
    return daily_df.join(F.broadcast(top_ranks_df), ["as_of_date", "price_key"], "left")
