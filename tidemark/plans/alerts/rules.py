"""The three standard alert rules and their message formatting."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.wording import (
    flow_direction,
    grouped_whole,
    signed_tenths,
    subnet_message,
)
from tidemark.operators.ranking import with_rank
from tidemark.settings import DEFAULT_THRESHOLDS, AlertThresholds


@dataclass(frozen=True)
class Rule:
    """An alert rule evaluated against each row of a gold table.

    Attributes:
        name: the rule identifier reported with each alert.
        value: the metric column being evaluated.
        fires: the trigger condition; null is treated as false.
        urgency: the ascending sort key for this rule's alerts.
        wording: the rule-specific text of the alert message.
    """

    name: str
    value: Column
    fires: Column
    urgency: Column
    wording: Column


def build_standard_rules(
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> list[Rule]:
    """Return the standard alert rules in reporting order."""
    zscore = F.col("flow_zscore")
    flow = F.col("net_flow_tao")
    weekly_return = F.col("price_7d_pct")
    rank = F.col("dereg_risk_rank")
    return [
        Rule(
            name="flow_z",
            value=zscore,
            fires=F.abs(zscore) >= thresholds.flow_z,
            urgency=-F.abs(zscore),
            wording=F.format_string(
                "flow z-score %s (%s %s TAO)",
                signed_tenths(zscore),
                flow_direction(flow),
                grouped_whole(flow),
            ),
        ),
        Rule(
            name="price_drop",
            value=weekly_return,
            fires=weekly_return <= thresholds.price_drop,
            urgency=weekly_return,
            wording=F.format_string(
                "alpha/TAO %s%% over 7d", signed_tenths(weekly_return * 100)
            ),
        ),
        Rule(
            name="dereg_risk",
            value=rank.cast("double"),
            fires=rank <= thresholds.dereg_within,
            urgency=rank.cast("double"),
            wording=F.format_string(
                "dereg risk rank #%s (proxy — lowest alpha price)", rank
            ),
        ),
    ]


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in one pass, returning one row per input row and triggered rule.

    Adds ``rule_order``, ``rule`` and ``value``.
    """
    fired_indexes = F.array(
        *[F.when(rule.fires, index) for index, rule in enumerate(rules)]
    )
    return (
        df.withColumn("rule_order", F.explode(fired_indexes))
        .where(F.col("rule_order").isNotNull())
        .withColumn("rule", _select_by_rule(F.lit(rule.name) for rule in rules))
        .withColumn("value", _select_by_rule(rule.value for rule in rules))
    )


def build_alert_messages(
    latest: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one message per alert from the latest table, ranked by rule and then by urgency."""
    rules = build_standard_rules(thresholds)
    message = subnet_message(_select_by_rule(rule.wording for rule in rules))
    sort_columns = ["rule_order", "urgency", "netuid"]
    alerts = (
        evaluate_rules(latest, rules)
        .withColumn("urgency", _select_by_rule(rule.urgency for rule in rules))
        .select(*sort_columns, "rule", "value", message.alias("message"))
    )
    ranked = with_rank(
        alerts, [F.col(column) for column in sort_columns], rank="position"
    )
    return ranked.select("position", "rule", "netuid", "value", "message")


def fired_rule_names(thresholds: AlertThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the comma-separated names of the rules a row triggers, or an empty string."""
    return F.concat_ws(
        ",",
        *[F.when(rule.fires, rule.name) for rule in build_standard_rules(thresholds)]
    )


def _select_by_rule(exprs: Iterable[Column]) -> Column:
    """Given one expression per rule, select the one that matches the row's ``rule_order``."""
    rule_order = F.col("rule_order")
    return F.coalesce(
        *[F.when(rule_order == index, expr) for index, expr in enumerate(exprs)]
    )
