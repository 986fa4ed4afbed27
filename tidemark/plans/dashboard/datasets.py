"""The six dashboard datasets, derived from the two gold tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.wording import subnet_code
from tidemark.operators.ranking import with_rank
from tidemark.plans.gold.fact import subnet_date_window

ANOMALY_MIN_ZSCORE = 2
ANOMALY_COUNT = 15
TREND_SUBNETS = 8
TREND_DAYS = 90

SCREENER_COLUMNS = (
    "alpha_price_tao",
    "price_7d_pct",
    "price_30d_pct",
    "emission_share",
    "net_flow_tao",
    "flow_zscore",
    "absorption_ratio",
    "root_prop",
    "tao_reserve",
    "dereg_risk_rank",
)
CHART_COLUMNS = (
    "alpha_price_tao",
    "net_flow_tao",
    "flow_zscore",
    "absorption_ratio",
    "emission_share",
    "root_prop",
    "tao_reserve",
    "fear_greed",
)


def kpis(latest: DataFrame) -> DataFrame:
    """Aggregate the KPIs into one row, using each subnet's own latest date."""
    return latest.agg(
        F.count("*").alias("subnets"),
        F.sum("market_cap_tao").alias("total_mcap_tao"),
        F.sum("net_flow_tao").alias("net_flow_today"),
        F.count_if(F.col("absorption_ratio") > 1).alias("absorbing"),
    )


def screener(latest: DataFrame) -> DataFrame:
    """Return every subnet's latest metrics, ranked by descending emission share."""
    metrics = latest.select("netuid", _display_name(), *SCREENER_COLUMNS)
    ranked = with_rank(
        metrics, [-F.col("emission_share"), F.col("netuid")], rank="position"
    )
    return ranked.select("position", *metrics.columns)


def find_flow_anomalies(
    latest: DataFrame,
    min_zscore: float = ANOMALY_MIN_ZSCORE,
    top_n: int = ANOMALY_COUNT,
) -> DataFrame:
    """Return the ``top_n`` subnets by latest absolute flow z-score, at or above ``min_zscore``."""
    abs_zscore = F.abs("flow_zscore")
    sort_columns = [abs_zscore.desc(), F.col("netuid")]
    anomalies = (
        latest.where(abs_zscore >= min_zscore).orderBy(*sort_columns).limit(top_n)
    )
    position = (
        F.row_number()
        .over(Window.orderBy(*sort_columns))
        .cast("bigint")
        .alias("position")
    )
    return anomalies.select(
        position, "netuid", _display_name(), "flow_zscore", "net_flow_tao"
    )


def emission_trend(daily: DataFrame, latest: DataFrame, today: dt.date) -> DataFrame:
    """Return the top subnets' latest emission share, repeated for each of their recent dates.

    Only ``netuid`` and ``as_of_date`` are read from ``daily``, which may contain duplicates.
    """
    name = F.coalesce("subnet_name", F.lit(""))
    top_subnets = (
        latest.orderBy(F.desc_nulls_last("emission_share"), "netuid")
        .limit(TREND_SUBNETS)
        .withColumn("subnet", F.concat_ws(" ", subnet_code(F.col("netuid")), name))
        .select("netuid", "subnet", "emission_share")
    )
    return (
        daily.select("netuid", "as_of_date")
        .where(F.col("as_of_date") >= today - dt.timedelta(days=TREND_DAYS))
        .join(F.broadcast(top_subnets), "netuid")
        .distinct()
    )


def build_chart_history(daily: DataFrame) -> DataFrame:
    """Return the time series for the subnet page charts, numbered by date within each subnet."""
    position = (
        F.row_number().over(subnet_date_window()).cast("bigint").alias("position")
    )
    return daily.select("netuid", position, "as_of_date", *CHART_COLUMNS)


def subnet_filter(netuid: int) -> Column:
    """Return the filter for one subnet's page. The id comes from a URL, so its type is checked."""
    if isinstance(netuid, bool) or not isinstance(netuid, int):
        raise TypeError(f"netuid must be an integer, got {netuid!r}")
    return F.col("netuid") == netuid


def _display_name() -> Column:
    return F.coalesce("subnet_name", subnet_code(F.col("netuid"))).alias("subnet")
