"""Skew-aware joins and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it holds more than 1 / SKEW_SHARES of all rows. There are therefore fewer than
# SKEW_SHARES hot keys at any data size, so the list of them is safe to broadcast.
SKEW_SHARES = 10_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per join key.

    Adaptive query execution broadcasts the summary if it is small, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which an aggregate
    on the join keys does not, so the summary is rebalanced first.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)


def join_salted(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    counts_df: DataFrame,
    salt_by: Column,
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row per join key, salting the hot keys.

    ``counts_df`` holds each key's row count in ``df`` as ``copies``. A hot key's rows are hashed on
    ``salt_by`` into buckets of about 1 / ``SKEW_SHARES`` of all rows, and its summary row is
    replicated to every bucket.
    """
    buckets_col, salt_col = "_parts", "_salt"
    while {buckets_col, salt_col} & {
        name.lower() for name in df.columns + summary_df.columns
    }:
        buckets_col, salt_col = f"_{buckets_col}", f"_{salt_col}"
    bucket_size = 1 + (counts_df.agg(F.sum("copies")).first()[0] or 0) // SKEW_SHARES
    hot_keys_df = counts_df.select(
        *join_keys, F.ceil(F.col("copies") / bucket_size).alias(buckets_col)
    ).where(F.col(buckets_col) > 1)
    num_buckets = F.coalesce(buckets_col, F.lit(1))
    row_salt = F.pmod(F.xxhash64(salt_by), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left_df, right_df = (
        side_df.join(F.broadcast(hot_keys_df), list(join_keys), "left")
        .withColumn(salt_col, salt)
        .drop(buckets_col)
        for side_df, salt in ((df, row_salt), (summary_df, all_salts))
    )
    return left_df.join(right_df, [*join_keys, salt_col]).drop(salt_col)


def join_as_of(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_date: Column,
    lookup_date: Column,
    *,
    forward: bool = False,
) -> DataFrame:
    """Left-join each row to the latest ``lookup_df`` row for its key on or before its date.

    With ``forward``, match the earliest row on or after the date instead. Both sides are unioned
    into one timeline per key, which avoids a many-to-many join. Aggregate them to daily grain first
    so the number of days bounds each timeline. ``lookup_df`` must be unique by key and date.
    """
    lookup_values = F.struct(*[name for name in lookup_df.columns if name != join_key])
    timeline_df = df.withColumn("_date", row_date).unionByName(
        lookup_df.select(
            join_key, lookup_date.alias("_date"), lookup_values.alias("_found")
        ),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_found").isNull()
    running_window = (
        Window.partitionBy(join_key)
        .orderBy(F.desc("_date") if forward else F.asc("_date"), is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_match", F.last("_found", ignorenulls=True).over(running_window)
        )
        .where(is_left_row)
        .select(*df.columns, "_match.*")
    )
