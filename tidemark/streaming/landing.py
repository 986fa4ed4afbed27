"""Streaming ingestion into bronze: pages are buffered until their fetch is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.ingest.pages import FETCH, join_fetches, page_outcomes
from tidemark.plans.ingest.sweep import land, select_targets, walk_fetches
from tidemark.session import run_concurrently
from tidemark.sources.landing import withdraw_files
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Table, TableStore
from tidemark.streaming.job import StreamJob

_RUN_DATE_PARTITIONING = {"day": "cast(started_at AS date)"}
_IS_SETTLED = "landed AND is_fully_logged"

FETCHES = Table("fetches", _RUN_DATE_PARTITIONING)
BUFFERED_CALLS = Table("held_calls", _RUN_DATE_PARTITIONING)


def landing_job(
    responses: DataFrame, runs: DataFrame, endpoints: DataFrame, bronze_root: str
) -> StreamJob:
    """Build a job that writes complete fetches to bronze and tracks fetch state in ``FETCHES``.

    ``runs`` and ``endpoints`` are static while the job runs; API calls from other runs are ignored.

    A landed fetch's calls are evicted from the buffer, unless an earlier attempt at one of its pages
    is still outstanding. In the rare case that the earlier attempt also got a response, it takes
    precedence: the envelope is rewritten, or removed if the fetch is now incomplete.
    """
    targets = select_targets(runs, endpoints)
    # If new calls change the pagination result, the last page differs or the call count drops.
    signature = F.concat_ws("/", "last_page", "calls")
    landed = F.col("landed")
    written_signature = F.col("written_walk")

    def process_batch(store: TableStore, calls: DataFrame) -> None:
        affected, partitions = (
            targets.join(calls.select(*FETCH).distinct(), FETCH),
            None,
        )
        if FETCHES in store:
            partitions = FETCHES.partitions_of(affected)
            affected = materialize(
                _filter_pending_targets(affected, store.read(FETCHES, partitions))
            )
            buffered_calls = store.read(BUFFERED_CALLS, partitions).select(
                *calls.columns
            )
            calls = materialize(
                join_fetches(calls.union(buffered_calls), affected, "left_semi")
            )
        else:
            affected = affected.withColumn("written_walk", F.lit(None).cast("string"))

        pages = materialize(page_outcomes(calls))
        fetches = materialize(walk_fetches(affected, pages))
        to_write = fetches.where(landed & ~signature.eqNullSafe(written_signature))
        to_remove = fetches.where(~landed & written_signature.isNotNull())
        states = fetches.withColumn("written_walk", F.when(landed, signature))
        pending_fetches = fetches.where(~F.expr(_IS_SETTLED)).select(
            *FETCH, "started_at"
        )
        keys = fetches.select(*FETCH)
        pending_calls = join_fetches(calls, pending_fetches, "inner")
        run_concurrently(
            store.spark,
            lambda: land(
                to_write, calls, bronze_root, replaces=written_signature.isNotNull()
            ),
            lambda: withdraw_files(to_remove, bronze_root),
            lambda: store.replace_keys(FETCHES, states, keys, partitions),
            lambda: store.replace_keys(BUFFERED_CALLS, pending_calls, keys, partitions),
        )

    return StreamJob(responses, process_batch)


def read_landed_fetches(store: TableStore) -> DataFrame:
    """Return landed fetches with their page count, row count, object key and completion time."""
    page_count = F.col("last_page").cast("bigint").alias("pages")
    landed = store.read(FETCHES).where("landed")
    return landed.select(*FETCH, page_count, "row_count", "object_key", "completed_at")


def _filter_pending_targets(targets: DataFrame, stored_fetches: DataFrame) -> DataFrame:
    """Return targets that may still change, with their file's pagination signature, if any."""
    states = stored_fetches.select(
        *FETCH, "written_walk", F.expr(_IS_SETTLED).alias("is_settled")
    )
    return (
        targets.join(states, FETCH, "left")
        .where("is_settled IS NOT TRUE")
        .drop("is_settled")
    )
