"""Formulas for the metric layer. Each returns null for a null operand or a zero divisor."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tidemark.settings import DEFAULT_METRICS, MetricSettings


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change from ``previous`` to ``current`` as a fraction of ``previous``."""
    return F.try_divide(current, previous) - 1


def price_return(current: Column, previous: Column) -> Column:
    """Like :func:`relative_change`, but null unless both prices are positive."""
    return F.when((current > 0) & (previous > 0), relative_change(current, previous))


def zscore(value: Column, baseline: WindowSpec) -> Column:
    """Return the z-score of ``value`` over the baseline window, using sample standard deviation."""
    deviation = value - F.avg(value).over(baseline)
    return F.try_divide(deviation, F.stddev_samp(value).over(baseline))


def absorption_ratio(settings: MetricSettings = DEFAULT_METRICS) -> Column:
    """Return the ratio of daily ``net_flow_tao`` to the value of the alpha emitted that day.

    Above 1, inflows cover all emissions even if sold immediately; below 0, there is a net outflow.
    """
    emitted_value = F.col("alpha_price_tao") * settings.alpha_emission_per_day
    return F.try_divide(F.col("net_flow_tao"), emitted_value)
