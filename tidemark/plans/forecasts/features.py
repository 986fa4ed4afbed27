"""Feature table with point-in-time features and forward-looking labels per subnet and day."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import price_return
from tidemark.plans.gold.fact import subnet_date_window
from tidemark.plans.gold.rollups import PRICE, SUBNET_DAY_KEY
from tidemark.settings import DEFAULT_THRESHOLDS, WEEK_ROWS
from tidemark.sources.store import Table, TableStore

FEATURE_TABLE = Table("features")

LAGGED_SERIES = ("return", "flow", "absorption")
LAGS = (0, 1, 2, 7)
FEATURES = (
    "flow_zscore",
    "price_7d_pct",
    *[f"{series}_lag{lag}" for series in LAGGED_SERIES for lag in LAGS],
)


def daily_return() -> Column:
    """Return the relative price change since the subnet's previous daily row."""
    return price_return(F.col(PRICE), F.lag(PRICE).over(subnet_date_window()))


def build_lag_features(
    daily_fact: DataFrame, drop_threshold: float = DEFAULT_THRESHOLDS.price_drop
) -> DataFrame:
    """Compute ``FEATURES`` and three week-ahead target columns for each daily fact row.

    ``target_date`` is the date seven rows ahead and ``target_return`` the return up to that date.
    ``dropped`` is true if that row's weekly return is at or below ``drop_threshold``.
    """
    window = subnet_date_window()
    series_cols = {
        "return": daily_return(),
        "flow": F.col("net_flow_tao"),
        "absorption": F.col("absorption_ratio"),
    }

    def lag_feature(series: str, lag: int) -> Column:
        lagged = F.lag(series, lag).over(window) if lag else F.col(series)
        return lagged.alias(f"{series}_lag{lag}")

    def lead_one_week(column: str) -> Column:
        return F.lead(column, WEEK_ROWS).over(window)

    return daily_fact.withColumns(series_cols).select(
        *SUBNET_DAY_KEY,
        "flow_zscore",
        "price_7d_pct",
        *[lag_feature(series, lag) for series in LAGGED_SERIES for lag in LAGS],
        lead_one_week("as_of_date").alias("target_date"),
        price_return(lead_one_week(PRICE), F.col(PRICE)).alias("target_return"),
        (lead_one_week("price_7d_pct") <= drop_threshold).alias("dropped"),
    )


def publish_features(daily_fact: DataFrame, root: str) -> DataFrame:
    """Write the feature table under ``root`` and return the materialized table."""
    return TableStore(daily_fact.sparkSession, root).publish(
        FEATURE_TABLE, build_lag_features(daily_fact)
    )


def filter_labeled_before(features: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Keep rows whose label was known before ``cutoff_date``, to avoid look-ahead bias."""
    return features.where(F.col("target_date") < cutoff_date)
