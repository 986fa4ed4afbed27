"""Range partitioning helpers for ordered operations on groups of any size.

A window function sends a whole group to one task. The operators built on this module instead
range-partition rows by group and sort order into partitions of roughly equal size. The rows of one
group in one partition form a *segment* (``piece`` in column names): a small group is one segment,
while a skewed group spans many. Windows run within segments, and one summary row per segment
propagates the result across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.scratch import materialize

RANGE_ID_COLUMN = "_range"


def with_range_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and add ``RANGE_ID_COLUMN``, which is non-decreasing along ``order_by``.

    Spark resamples the partition boundaries on each evaluation. Materialize the result, or the
    DataFrame derived from it, before using it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def join_partition_summaries(
    df: DataFrame, summaries_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Join each row to its segment's summary, using null-safe equality on the join keys."""
    join_keys = [RANGE_ID_COLUMN, *within]
    summaries_df = summaries_df.withColumnsRenamed(
        {name: f"_of{name}" for name in join_keys}
    )
    if not within:
        # Safe to broadcast: without groups there is one row per shuffle partition at any data size.
        summaries_df = F.broadcast(summaries_df)
    return df.join(
        summaries_df,
        [F.col(name).eqNullSafe(F.col(f"_of{name}")) for name in join_keys],
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    sums: Sequence[str],
    minima: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates along ``order_by``, including the current row, per ``within`` group.

    Each column in ``sums`` adds a running sum ``<name>_so_far`` and a group total ``<name>_in_all``,
    treating nulls as 0. Each column in ``minima`` adds a running minimum ``<name>_so_far``. Rows
    tied on ``order_by`` are ordered arbitrarily and stay in one task, so add tiebreaker columns.
    """
    segment_window = Window.partitionBy(RANGE_ID_COLUMN, *within).orderBy(*order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = F.struct(
        *[
            F.coalesce(F.sum(name).over(running_window), F.lit(0)).alias(name)
            for name in sums
        ],
        *[F.min(name).over(running_window).alias(name) for name in minima],
    )
    partitioned_df = materialize(
        with_range_id(df, *within, *order_by).withColumns(
            {
                "_local": running_aggs,
                "_ends_piece": F.lead(RANGE_ID_COLUMN).over(segment_window).isNull(),
            }
        )
    )

    local_aggs = F.col("_local")
    group_window = Window.partitionBy(*within).orderBy(RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_aggs = F.struct(
        *[
            F.coalesce(F.sum(local_aggs[name]).over(preceding_window), F.lit(0)).alias(
                name
            )
            for name in sums
        ],
        *[
            F.min(local_aggs[name]).over(preceding_window).alias(name)
            for name in minima
        ],
    )
    summaries_df = partitioned_df.where("_ends_piece").select(
        RANGE_ID_COLUMN,
        *within,
        preceding_aggs.alias("_carried"),
        *[
            F.sum(local_aggs[name]).over(full_window).alias(f"{name}_in_all")
            for name in sums
        ],
    )
    carried_aggs = F.col("_carried")
    return join_partition_summaries(partitioned_df, summaries_df, within).select(
        *df.columns,
        *[
            (carried_aggs[name] + local_aggs[name]).alias(f"{name}_so_far")
            for name in sums
        ],
        *[
            F.least(carried_aggs[name], local_aggs[name]).alias(f"{name}_so_far")
            for name in minima
        ],
        *[f"{name}_in_all" for name in sums],
    )
