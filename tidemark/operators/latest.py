"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    Spark can't prune columns inside the row struct, so select only the needed columns first.
    ``aggregates`` are computed over all rows of the key in the same pass.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*key_cols)
        .agg(latest_row, *agg_exprs)
        .select(*key_cols, "_winner.*", *aggregates)
    )
