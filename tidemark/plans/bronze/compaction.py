"""Monthly job that losslessly compacts old bronze JSON into Parquet, one row per record."""

import datetime as dt
import logging
import operator
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import read_time
from tidemark.functions.json_values import to_lossless_json, unescape_numbers
from tidemark.plans.staging.models import GOLD_MODELS, StagingModel
from tidemark.plans.staging.stage import (
    StagedBronze,
    matches_model_endpoints,
    get_record_type,
    parse_bronze_files,
    parse_records,
)
from tidemark.session import run_concurrently
from tidemark.sources.envelopes import with_envelope, preserve_number_precision
from tidemark.sources.scratch import materialize, scratch_scope
from tidemark.sources.store import Partition, Table, TableStore

log = logging.getLogger(__name__)

_BY_ENDPOINT_AND_MONTH = {"endpoint": "endpoint_name", "month": "trunc(dt, 'month')"}
_ENDPOINT_DAY_KEY = ["endpoint_name", "dt"]

# Each task reads files from a single month, so it can write its records without a shuffle.
ARCHIVE = Table("records", _BY_ENDPOINT_AND_MONTH, shuffle="none")
UNUSABLE_FILES = Table("unusable_files", _BY_ENDPOINT_AND_MONTH)
DAY_COUNTS = Table("day_counts", _BY_ENDPOINT_AND_MONTH)


class CompactionError(RuntimeError):
    """Raised when the archive's record count doesn't match that of its source files."""


def compact_bronze(
    bronze: DataFrame, archive_root: str, cutoff_month: dt.date
) -> TableStore:
    """Archive all bronze files from months before ``cutoff_month``, retaining the source files.

    Each month is reconciled with its source and committed separately, so a restart reprocesses only
    unfinished months. A month is also reprocessed if new files have landed since it was archived.
    """
    store = TableStore(bronze.sparkSession, archive_root)
    eligible_files = bronze.where(F.col("dt") < cutoff_month.replace(day=1))
    for month, file_counts in sorted(
        _find_pending_months(eligible_files, store).items()
    ):
        files = eligible_files.where(
            _month_predicate([month]) & F.col("endpoint_name").isin(*file_counts)
        )
        _archive_partitions(
            store, files, {(endpoint, month) for endpoint in file_counts}
        )
        store.commit(**{month: store.notes.get(month, {}) | file_counts})
        log.info("Archived %d files of %s", sum(file_counts.values()), month)
    if ARCHIVE not in store:
        _archive_partitions(store, eligible_files, set())
        store.commit()
    return store


def stage_with_archive(
    bronze: DataFrame, archive_root: str, models: Sequence[StagingModel] = GOLD_MODELS
) -> StagedBronze:
    """Stage all of ``bronze``, reading compacted months from the archive.

    Source files for those months are listed but never opened. A month with late-arriving files
    falls back to JSON, so the result is always equivalent to staging every file.
    """
    store = TableStore(bronze.sparkSession, archive_root)
    partitions = store.partitions(DAY_COUNTS)
    fresh_months = {month for _, month in partitions} - _find_pending_months(
        bronze, store
    ).keys()
    fresh_partitions = {
        (endpoint, month) for endpoint, month in partitions if month in fresh_months
    }
    files = bronze.where(~_month_predicate(fresh_months)).unionByName(
        store.read(UNUSABLE_FILES, fresh_partitions)
    )
    records = store.read(ARCHIVE, fresh_partitions).where(
        matches_model_endpoints(models)
    )
    parsed_columns = {
        "record": F.try_variant_get(
            F.parse_json("record"), "$", get_record_type(models)
        ),
        "fetched_at": read_time(F.col("fetched_at")),
        "unreadable_body": F.lit(None).cast("string"),
    }
    archived_records = parse_records(records.withColumns(parsed_columns), models)
    return StagedBronze(
        materialize(parse_bronze_files(files, models).unionByName(archived_records))
    )


def _month_predicate(months: Collection[str]) -> Column:
    """Return a predicate on ``dt`` that can be pushed down to prune files and row groups."""
    month_starts = [F.to_date(F.lit(month)) for month in sorted(months)]
    conditions = [
        F.col("dt").between(start, F.last_day(start)) for start in month_starts
    ]
    return reduce(operator.or_, conditions, F.lit(False))


def _find_pending_months(
    files: DataFrame, store: TableStore
) -> dict[str, dict[str, int]]:
    """Return file counts by month and endpoint where they exceed the archived count."""
    pending: dict[str, dict[str, int]] = defaultdict(dict)
    partition_counts = files.groupBy(*ARCHIVE.partition_columns().values()).count()
    for endpoint, month, count in partition_counts.collect():
        if count > store.notes.get(month, {}).get(endpoint, 0):
            pending[month][endpoint] = count
    return pending


def _archive_partitions(
    store: TableStore, files: DataFrame, partitions: set[Partition]
) -> None:
    """Overwrite the records, unusable files and counts of ``partitions``, then verify counts."""
    with scratch_scope():
        source, _ = run_concurrently(
            store.spark,
            lambda: materialize(_with_element_counts(files)),
            lambda: store.replace(ARCHIVE, _archive_rows(files), partitions),
        )
        store.replace_all(
            {
                UNUSABLE_FILES: source.where(F.col("elements").isNull()).drop(
                    "elements"
                ),
                DAY_COUNTS: _compute_day_counts(
                    source, store.read(ARCHIVE, partitions)
                ),
            },
            partitions,
        )
    mismatched_days = store.read(DAY_COUNTS, partitions).where(
        "records != source_records"
    )
    if (day := mismatched_days.first()) is not None:
        raise CompactionError(f"The archive differs from its source: {day}")


def _with_element_counts(files: DataFrame) -> DataFrame:
    element_count = F.array_size("envelope.data")
    return with_envelope(files).select(
        "object_key",
        *_ENDPOINT_DAY_KEY,
        "landed_at",
        element_count.alias("elements"),
        F.when(element_count.isNull(), F.col("body")).alias("body"),
    )


def _archive_rows(files: DataFrame) -> DataFrame:
    return (
        with_envelope(preserve_number_precision(files))
        .select(
            "object_key",
            *_ENDPOINT_DAY_KEY,
            "landed_at",
            unescape_numbers(F.col("envelope.fetched_at")).alias("fetched_at"),
            unescape_numbers(F.col("envelope.endpoint")).alias("path"),
            unescape_numbers(F.col("envelope.run_id")).alias("run_id"),
            to_lossless_json(F.col("envelope.row_count")).alias("row_count"),
            F.posexplode_outer("envelope.data").alias("position", "record"),
        )
        .where(F.col("position").isNotNull())
        .withColumn("position", F.col("position").cast("bigint"))
        .withColumn("record", to_lossless_json(F.col("record")))
    )


def _compute_day_counts(source: DataFrame, archive: DataFrame) -> DataFrame:
    """Count source files, source records and archived records per endpoint and day."""
    element_count = F.col("elements")
    source_counts = source.groupBy(*_ENDPOINT_DAY_KEY).agg(
        F.count("*").alias("files"),
        F.count_if(element_count.isNull()).alias("unusable_files"),
        F.count_if(element_count == 0).alias("empty_files"),
        F.sum(element_count).alias("source_records"),
    )
    archive_counts = archive.groupBy(*_ENDPOINT_DAY_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("record").startswith("{")).alias("object_records"),
    )
    return source_counts.join(archive_counts, _ENDPOINT_DAY_KEY, "full").fillna(0)
