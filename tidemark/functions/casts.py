"""Safe casts from strings: invalid values return null instead of raising an error.

Spark's ``try_cast`` is too permissive for API data. It accepts ``0.5d`` and ``NaN`` as doubles and
``2026`` as a timestamp, so each cast here also validates the input format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.sharing import evaluate_once

# Letters in the type suffixes and hexadecimal literals that Java parses as doubles.
_JAVA_NUMBER_LETTER = "[dDfFxX]"
_ISO_TIME = (
    r"\A\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?"
    r"(?=(?:Z|[+-]\d{2}(?::?\d{2})?)?\z)"
)

# Accepted boolean strings, matched against the lowercased input.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")


def read_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing padding and scientific notation."""
    number = text.try_cast("double")
    return F.when(
        ~text.rlike(_JAVA_NUMBER_LETTER) & (F.abs(number) < float("inf")), number
    )


def read_integer(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, rounding half away from zero."""

    def round_to_bigint(number: Column) -> Column:
        # Check for zero on the double, since a decimal cast expands every digit of 1e-999999999.
        rounded = text.try_cast("decimal(20,0)").try_cast("bigint")
        return F.when(number == 0, 0).when(number.isNotNull(), rounded)

    # The lambda also excludes a projection with many casts from whole-stage code generation, where
    # it would become a single method too large for the JVM to compile.
    return F.coalesce(
        text.try_cast("bigint"), evaluate_once(read_number(text), round_to_bigint)
    )


def read_time(text: Column) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any time zone suffix."""
    return F.regexp_substr(text, F.lit(_ISO_TIME)).try_cast("timestamp_ntz")


def read_flag(text: Column) -> Column:
    """Parse common true/false strings as a boolean, ignoring case."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*TRUE_STRINGS), True).when(
        lowercased.isin(*FALSE_STRINGS), False
    )
