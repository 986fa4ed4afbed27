"""Build slowly changing dimension (SCD Type 2) versions from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranges import RANGE_ID_COLUMN, with_range_id
from tidemark.sources.scratch import materialize


def collapse_to_versions(
    df: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's consecutive observations with equal ``tracked_cols`` values into versions.

    The input must be unique by key and time. Comparisons are null-safe, and reverting to earlier
    values starts a new version. The result has the key, ``version`` (1-based), the tracked columns,
    ``valid_from``, ``valid_to`` (null for the current version) and ``observations``.

    Runs of equal values are found within range partitions and then merged across boundaries, so a
    key may have any number of observations and versions.
    """
    runs_df = materialize(
        _collapse_runs_within_partitions(df, key_col, time_col, tracked_cols)
    )
    return (
        runs_df.join(
            _compute_partition_boundaries(runs_df, key_col), [RANGE_ID_COLUMN, key_col]
        )
        .groupBy(
            key_col, (F.col("versions_before") + F.col("run")).alias("version"), "state"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_piece_from"), "valid_from").alias(
                "valid_to"
            ),
            F.sum("observations").alias("observations"),
        )
        .select(key_col, "version", "state.*", "valid_from", "valid_to", "observations")
    )


def _collapse_runs_within_partitions(
    df: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each segment (one key in one partition) into runs of equal state.

    A segment's last run has a null ``valid_to`` at this stage.
    """
    states_df = df.select(
        key_col,
        F.col(time_col).alias("valid_from"),
        F.struct(*tracked_cols).alias("state"),
    )
    segment_window = Window.partitionBy(key_col, RANGE_ID_COLUMN).orderBy("valid_from")
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts_df = (
        with_range_id(states_df, key_col, "valid_from")
        .withColumns(
            {
                "place": F.row_number().over(segment_window),
                "piece_size": F.count("*").over(full_window),
                "unchanged": F.lag("state")
                .over(segment_window)
                .eqNullSafe(F.col("state")),
            }
        )
        .where(~F.col("unchanged"))
    )
    next_run_start = F.coalesce(
        F.lead("place").over(segment_window), F.col("piece_size") + 1
    )
    return run_starts_df.select(
        RANGE_ID_COLUMN,
        key_col,
        "state",
        "valid_from",
        F.lead("valid_from").over(segment_window).alias("valid_to"),
        F.row_number().over(segment_window).alias("run"),
        (next_run_start - F.col("place")).alias("observations"),
    )


def _compute_partition_boundaries(runs_df: DataFrame, key_col: str) -> DataFrame:
    """Compute each segment's version offset and the start time of the next segment."""
    segments_df = runs_df.groupBy(RANGE_ID_COLUMN, key_col).agg(
        F.count("*").alias("runs"),
        F.min("valid_from").alias("piece_from"),
        F.min_by("state", "run").alias("first_state"),
        F.max_by("state", "run").alias("last_state"),
    )
    key_window = Window.partitionBy(key_col).orderBy(RANGE_ID_COLUMN)
    is_continuation = (
        F.lag("last_state").over(key_window).eqNullSafe(F.col("first_state"))
    )
    return segments_df.withColumn(
        "new_versions", F.col("runs") - is_continuation.cast("int")
    ).select(
        RANGE_ID_COLUMN,
        key_col,
        (F.sum("new_versions").over(key_window) - F.col("runs")).alias(
            "versions_before"
        ),
        F.lead("piece_from").over(key_window).alias("next_piece_from"),
    )
