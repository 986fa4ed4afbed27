"""Exact medians and average ranks for groups of any size.

Rows are first aggregated to value counts, so only distinct values are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranges import with_running_totals


def exact_median(
    df: DataFrame, value_col: str, within: Sequence[str], output_col: str
) -> DataFrame:
    """Return each group's median of non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all of a group's values in the memory of one task.
    """
    midpoint = F.col("count_in_all") / 2
    spans_midpoint = midpoint.between(
        F.col("count_so_far") - F.col("count"), F.col("count_so_far")
    )
    middle_values_df = _cumulative_value_counts(df, value_col, within).where(
        spans_midpoint
    )
    return middle_values_df.groupBy(*within).agg(F.avg(value_col).alias(output_col))


def average_ranks(
    df: DataFrame, value_col: str, within: Sequence[str], output_col: str
) -> DataFrame:
    """Return the 1-based average rank and count (``copies``) per group and non-null value."""
    value_count = F.col("count")
    rank_cols = (F.col("count_so_far") - (value_count - 1) / 2).alias(
        output_col
    ), value_count.alias("copies")
    return _cumulative_value_counts(df, value_col, within).select(
        *within, value_col, *rank_cols
    )


def _cumulative_value_counts(
    df: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    counts_df = (
        df.where(F.col(value_col).isNotNull()).groupBy(*within, value_col).count()
    )
    return with_running_totals(counts_df, [value_col], sums=["count"], within=within)
