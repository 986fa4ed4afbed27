"""Shared helpers for jobs that merge bronze files into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.scratch import materialize
from tidemark.sources.store import Table, TableStore

MERGED_FILES = Table("merged_files")


def find_unmerged_files(bronze: DataFrame, store: TableStore) -> DataFrame:
    """Return files whose key is not in ``MERGED_FILES``, reading only their date partitions."""
    if MERGED_FILES not in store:
        return bronze
    keys = bronze.select("object_key", "dt")
    new_keys = materialize(
        keys.join(store.read(MERGED_FILES), "object_key", "left_anti")
    )
    dates = [row.dt for row in new_keys.select("dt").distinct().collect()]
    return bronze.where(F.col("dt").isin(dates)).join(
        new_keys, "object_key", "left_semi"
    )


def with_earliest_load_order(
    stored: DataFrame, order_column: str = "record_id"
) -> DataFrame:
    """Add load order columns to stored rows. A null ``object_key`` sorts before staged rows."""
    null_key = F.lit(None).cast("string")
    return stored.withColumns({"object_key": null_key, "position": F.col(order_column)})
