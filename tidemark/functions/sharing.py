"""Reuse an expensive column expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, avoiding Spark's per-reference evaluation inside conditionals."""
    return F.transform(F.array(value), func)[0]
