"""The metric layer: returns, flow z-score, absorption and deregistration risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.metrics import absorption_ratio, relative_change, zscore
from tidemark.operators.latest import latest_per_key
from tidemark.operators.ranking import with_rank
from tidemark.plans.gold.rollups import (
    ATTRIBUTE_COLUMNS,
    FLOW_COLUMNS,
    POOL_COLUMNS,
    PRICE,
    SUBNET_DAY_KEY,
    flatten_daily_closes,
    combine_days,
    build_daily_partials,
    latest_fetched_records,
)
from tidemark.settings import DEFAULT_METRICS, MONTH_ROWS, WEEK_ROWS, MetricSettings
from tidemark.sources.tables import History, read_tables

METRIC_COLUMNS = ("price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio")


def subnet_date_window() -> WindowSpec:
    """Return a window partitioned by subnet and ordered by date, nulls last."""
    return Window.partitionBy("netuid").orderBy(F.asc_nulls_last("as_of_date"))


def lookback_start_date(dates: Column, since: Column, lookback_rows: int) -> Column:
    """Return the date ``lookback_rows`` rows before ``since`` in a subnet's sorted ``dates``.

    With fewer prior dates, fall back to the earliest one, or to ``since`` if there are none.
    """
    prior_dates = F.filter(dates, lambda date: date < since)
    return F.coalesce(
        F.try_element_at(prior_dates, F.lit(-lookback_rows)),
        F.get(prior_dates, 0),
        since,
    )


def collect_subnet_dates(days: DataFrame) -> DataFrame:
    """Collect each subnet's ``dates`` into a sorted array, bounded at one element per day."""
    return days.groupBy("netuid").agg(
        F.sort_array(F.collect_set("as_of_date")).alias("dates")
    )


def with_metrics(
    days: DataFrame, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Add weekly and monthly returns, the flow z-score and the absorption ratio to subnet days.

    Windows are row-based, so missing days extend the period they cover. The z-score baseline
    excludes the current row so that a spike does not bias its own baseline.
    """
    date_window = subnet_date_window()
    baseline_window = date_window.rowsBetween(-settings.zscore_window, -1)
    price = F.col(PRICE)
    return days.withColumns(
        {
            "price_7d_pct": relative_change(
                price, F.lag(price, WEEK_ROWS).over(date_window)
            ),
            "price_30d_pct": relative_change(
                price, F.lag(price, MONTH_ROWS).over(date_window)
            ),
            "flow_zscore": zscore(F.col("net_flow_tao"), baseline_window),
            "absorption_ratio": absorption_ratio(settings),
            "day_number": F.row_number().over(date_window),
        }
    )


def with_attributes(metrics: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build fact rows by joining :func:`with_metrics` output to one attribute row per subnet.

    The latest attributes apply to every date, so the weekly emission share change is 0 wherever
    there is a row a week earlier. See ``plans.market.attributes`` for the time-varying version.
    """
    share_change = weekly_share_change(
        F.col("emission_share"), F.col("day_number") > WEEK_ROWS
    )
    return metrics.join(
        attributes.select("netuid", *ATTRIBUTE_COLUMNS), "netuid", "left"
    ).select(
        *SUBNET_DAY_KEY,
        *ATTRIBUTE_COLUMNS,
        *POOL_COLUMNS,
        *FLOW_COLUMNS,
        *METRIC_COLUMNS,
        share_change.alias("emission_share_7d_delta"),
    )


def weekly_share_change(share: Column, has_prior_week: Column) -> Column:
    """Return the weekly change of an emission share that is constant across a subnet's dates."""
    return F.when(has_prior_week, share - share)


def build_daily_fact(
    history: History, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build the daily fact table: one row per subnet and day with a pool snapshot."""
    return with_attributes(
        with_metrics(_build_subnet_days(history), settings),
        _get_latest_attributes(history),
    )


def build_latest_fact(
    history: History, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build each subnet's latest fact row, computing metrics over only the required lookback."""
    recency_window = Window.partitionBy("netuid").orderBy(
        F.desc_nulls_last("as_of_date")
    )
    recent_days = (
        _build_subnet_days(history)
        .withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") <= 1 + settings.context_rows)
    )
    latest = with_metrics(recent_days, settings).where(F.col("age") == 1)
    return with_attributes(latest, _get_latest_attributes(history))


def build_ranked_latest(
    history: History, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build the latest table directly from records, without building the full fact table."""
    return with_dereg_rank(build_latest_fact(history, settings))


def build_price_metrics(
    pools: DataFrame, flows: DataFrame, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Build only the daily fact columns that rules and models use: price, net flow and metrics."""
    days = flatten_daily_closes(
        combine_days(build_daily_partials(pools, flows, [PRICE]))
    )
    return with_metrics(days, settings).select(
        *SUBNET_DAY_KEY, PRICE, "net_flow_tao", *METRIC_COLUMNS
    )


def load_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`build_price_metrics` to the stored history in ``data_dir``."""
    return build_price_metrics(
        *read_tables(spark, data_dir, "pool_snapshots", "flow_records")
    )


def get_latest_rows(daily: DataFrame) -> DataFrame:
    """Return the latest daily fact row for each subnet, including those that stopped reporting."""
    return latest_per_key(daily, ["netuid"], ["as_of_date"])


def with_dereg_rank(subnets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``dereg_risk_rank`` and ``active_subnets``, optionally partitioned by ``within``.

    The lowest-priced subnet has the highest deregistration risk and gets rank 1. Equal prices
    share a rank, and null prices tie for last.
    """
    return with_rank(
        subnets,
        [F.col(PRICE)],
        rank="dereg_risk_rank",
        count="active_subnets",
        within=within,
        spread_by=["netuid"],
    )


def _build_subnet_days(history: History) -> DataFrame:
    partials = build_daily_partials(
        history.pools, history.flows, load_order=history.load_order
    )
    return flatten_daily_closes(combine_days(partials))


def _get_latest_attributes(history: History) -> DataFrame:
    return latest_fetched_records(
        history.attributes, *ATTRIBUTE_COLUMNS, load_order=history.load_order
    )
