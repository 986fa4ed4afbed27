"""Formatting helpers for subnet labels and numbers in user-facing messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def subnet_code(netuid: Column) -> Column:
    """Return a subnet's short label, e.g. ``SN64``."""
    return F.concat(F.lit("SN"), netuid.cast("string"))


def subnet_display_name() -> Column:
    """Return ``subnet_name``, or a placeholder if it is null or empty."""
    return F.coalesce(F.nullif(F.col("subnet_name"), F.lit("")), F.lit("unnamed"))


def subnet_message(message: Column) -> Column:
    """Prefix a message with the row's subnet label and name."""
    return F.format_string(
        "**%s** (%s): %s", subnet_code(F.col("netuid")), subnet_display_name(), message
    )


def flow_direction(net_flow: Column) -> Column:
    """Return the direction label for a net flow. Outflows are uppercase for emphasis."""
    return F.when(net_flow < 0, "OUTFLOW").otherwise("inflow")


def signed_tenths(number: Column) -> Column:
    """Format a number with an explicit sign and one decimal place, rounding half to even."""
    return F.call_function("format_number", number, F.lit("+0.0;-0.0"))


def grouped_whole(number: Column) -> Column:
    """Format a number with thousands separators and no decimals; -0.3 becomes ``-0``."""
    return F.concat(
        F.when(number < 0, "-").otherwise(""), F.format_number(F.abs(number), 0)
    )
