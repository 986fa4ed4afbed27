"""Exact distributed ranking that avoids sending a whole group, or all tied rows, to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranges import (
    RANGE_ID_COLUMN,
    join_partition_summaries,
    with_range_id,
)
from tidemark.sources.scratch import materialize


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    rank: str,
    count: str | None = None,
    within: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add SQL's ``rank()``: 1 plus the number of rows that sort strictly earlier.

    Args:
        df: the rows to rank.
        order_by: sort expressions, ascending with nulls last. If their combination is unique,
            the ranks have no gaps.
        rank: name of the rank column.
        count: name of an optional column for the group's row count.
        within: grouping columns. Each group is ranked separately.
        spread_by: extra partitioning columns that distribute tied rows across tasks.
    """
    sort_keys = {f"_order{index}": expr for index, expr in enumerate(order_by)}
    ranked_df = materialize(
        _rank_within_partitions(
            df.withColumns(sort_keys), list(sort_keys), within, spread_by
        )
    )
    offsets_df = _compute_partition_offsets(ranked_df, within)
    local_rank = F.col("_rank")
    global_rank = F.when(local_rank == 1, F.col("_first_rank")).otherwise(
        F.col("_rows_before") + local_rank
    )
    rank_cols = [
        global_rank.alias(rank),
        *([F.col("_rows").alias(count)] if count else []),
    ]
    return join_partition_summaries(ranked_df, offsets_df, within).select(
        *df.columns, *rank_cols
    )


def _rank_within_partitions(
    df: DataFrame,
    sort_cols: Sequence[str],
    within: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Rank rows per segment (one group in one partition), and add a summary to its last row."""
    order_by = [F.asc_nulls_last(name) for name in sort_cols]
    segment_window = Window.partitionBy(RANGE_ID_COLUMN, *within).orderBy(*order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary = F.struct(
        F.row_number().over(segment_window).cast("bigint").alias("size"),
        F.struct(
            *[F.first(name).over(running_window).alias(name) for name in sort_cols]
        ).alias("first"),
        F.struct(*sort_cols).alias("last"),
    )
    return with_range_id(df, *within, *order_by, *spread_by).select(
        *[name for name in df.columns if name not in sort_cols],
        RANGE_ID_COLUMN,
        F.rank().over(segment_window).alias("_rank"),
        F.when(F.lead(RANGE_ID_COLUMN).over(segment_window).isNull(), summary).alias(
            "_piece"
        ),
    )


def _compute_partition_offsets(
    ranked_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Compute each segment's row offset and the global rank of its first value.

    These windows process one row per segment, so at most one per shuffle partition in each group.
    """
    group_window = Window.partitionBy(*within).orderBy(RANGE_ID_COLUMN)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_size = F.col("_piece.size")
    segments_df = ranked_df.where(F.col("_piece").isNotNull()).withColumns(
        {
            "_rows": F.sum(segment_size).over(full_window),
            "_rows_before": F.sum(segment_size).over(group_window) - segment_size,
            "_tied": F.lag("_piece.last")
            .over(group_window)
            .eqNullSafe(F.col("_piece.first")),
        }
    )
    # A tie that spans partition boundaries keeps the rank from the segment where it starts.
    last_value_is_new = (F.col("_rank") > 1) | ~F.col("_tied")
    last_rank = F.when(last_value_is_new, F.col("_rows_before") + F.col("_rank"))
    tie_rank = F.max(last_rank).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return segments_df.select(
        RANGE_ID_COLUMN,
        *within,
        "_rows",
        "_rows_before",
        F.when(F.col("_tied"), tie_rank)
        .otherwise(F.col("_rows_before") + 1)
        .alias("_first_rank"),
    )
