"""Arithmetic and formatting for ``timestamp_ntz`` columns.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: Column) -> Column:
    """Return the timestamp at the start of a date."""
    return day.cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    start_of_day = midnight(timestamp.cast("date"))
    return start_of_day + (timestamp - start_of_day).cast("interval hour")


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = elapsed.cast("bigint")
    fraction = elapsed - whole_seconds.cast("interval second")
    return whole_seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return (
        F.lit("1970-01-01").cast("timestamp_ntz")
        + F.expr("INTERVAL 1 MICROSECOND") * micros
    )


def iso_utc(timestamp: Column) -> Column:
    """Format a UTC timestamp as ISO 8601 with an offset, e.g. ``2026-06-16T05:23:07.5+00:00``."""
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("+00:00"))


def compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp at second precision without separators, e.g. ``20260616T052307``."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "T")
