"""Incremental gold updates from new bronze files, with the same result as a full rebuild.

The fact table cannot be updated on its own because it lacks close timestamps and the flows of days
without a snapshot. Three state tables are therefore stored with it: the daily aggregates, each
subnet's latest attributes, and the keys of the merged files. All are committed atomically with the
fact table, so an interrupted job never skips or double-counts a file.

The fact table is partitioned by week and subnet bucket, and a merge rewrites only the partitions
that contain changed rows.
"""

import datetime as dt
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.plans.gold.build import (
    DAILY,
    DAILY_TESTS,
    LATEST,
    validate_and_commit,
    refresh_latest,
)
from tidemark.plans.gold.fact import (
    lookback_start_date,
    collect_subnet_dates,
    weekly_share_change,
    with_attributes,
    with_metrics,
)
from tidemark.plans.gold.rollups import (
    ATTRIBUTE_COLUMNS,
    SUBNET_DAY_KEY,
    flatten_daily_closes,
    combine_days,
    build_daily_partials,
)
from tidemark.plans.staging.merging import (
    MERGED_FILES,
    with_earliest_load_order,
    find_unmerged_files,
)
from tidemark.plans.staging.stage import STAGED_LOAD_ORDER, stage_once
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULT_METRICS, WEEK_ROWS, MetricSettings
from tidemark.sources.scratch import materialize, scratch_scope
from tidemark.sources.store import (
    Partition,
    Table,
    TableStore,
    weekly_table,
    filter_weekly_partitions,
)
from tidemark.sources.tables import History

SUBNET_DAYS = weekly_table("subnet_days", "as_of_date", "netuid", combine=combine_days)
ATTRIBUTES = Table("attributes")
BUCKETS = 4

_ATTRIBUTE_ORDER = ("fetched_at", *STAGED_LOAD_ORDER)


def initialize_gold(
    history: History,
    gold_root: str,
    settings: MetricSettings = DEFAULT_METRICS,
    buckets: int = BUCKETS,
) -> TableStore:
    """Publish gold from the stored history, along with the state that :func:`merge_bronze` needs.

    Choose ``buckets`` so that each bucket gets a reasonably sized file per week.
    """
    gold = TableStore.blank(history.pools.sparkSession, gold_root)
    pools = with_earliest_load_order(history.pools)
    attributes = with_earliest_load_order(history.attributes)
    days = combine_days(_build_daily_partials(replace(history, pools=pools)))
    gold.replace_all(
        {SUBNET_DAYS: days, ATTRIBUTES: _get_latest_attributes(attributes)}
    )
    fact = _build_fact(gold.read(SUBNET_DAYS), gold.read(ATTRIBUTES), settings)
    gold.replace(_bucketed_fact(buckets), fact)
    refresh_latest(gold, gold.read(DAILY))
    validate_and_commit(gold, settings=asdict(settings), buckets=buckets)
    return gold


def is_incremental(gold: TableStore) -> bool:
    """Return whether gold was published by :func:`initialize_gold`."""
    return SUBNET_DAYS in gold


def merge_bronze(bronze: DataFrame, gold_root: str) -> TableStore:
    """Merge unprocessed ``bronze`` files into a gold store created by :func:`initialize_gold`.

    Only the contents of new files are read. Each subnet is recomputed from its earliest changed
    date, and only rewritten partitions are validated. Without new files, nothing is committed.
    """
    gold = TableStore(bronze.sparkSession, gold_root)
    if not is_incremental(gold):
        raise ValueError(f"The gold under {gold_root} was not started for merges")
    old_attributes = gold.read(ATTRIBUTES)
    with scratch_scope():
        new_files = find_unmerged_files(bronze, gold)
        if new_files.select("object_key").isEmpty():
            return gold
        staged = stage_once(new_files, apart=True)
        history = staged.history()
        partials = _build_daily_partials(history)
        all_attributes = _get_latest_attributes(history.attributes).unionByName(
            old_attributes
        )
        run_concurrently(
            gold.spark,
            lambda: gold.append(SUBNET_DAYS, partials),
            lambda: gold.replace(ATTRIBUTES, _get_latest_attributes(all_attributes)),
            lambda: staged.set_unreadable_aside(gold),
            lambda: gold.append(MERGED_FILES, new_files.select("object_key")),
        )
        changes = _find_changed_subnets(
            gold, gold.read_added(SUBNET_DAYS), old_attributes
        )
        changed_partitions = _refresh_subnets(gold, changes)
        validate_and_commit(gold, {DAILY_TESTS: gold.read(DAILY, changed_partitions)})
    return gold


def read_daily_with_new_flag(before: TableStore, after: TableStore) -> DataFrame:
    """Read the daily fact from ``after``, flagging keys with no match in ``before`` as ``is_new``.

    Only weeks whose daily aggregates changed are compared, since no others can contain new rows.
    """
    changed_weeks = {
        week
        for week in after.partitions(SUBNET_DAYS)
        if after.paths(SUBNET_DAYS, [week]) != before.paths(SUBNET_DAYS, [week])
    }
    candidate_partitions = {
        partition
        for partition in after.partitions(DAILY)
        if partition[:1] in changed_weeks
    }
    old_keys = before.read(DAILY, candidate_partitions).select(
        *SUBNET_DAY_KEY, F.lit(False).alias("is_new")
    )
    flagged = (
        after.read(DAILY, candidate_partitions)
        .join(old_keys, SUBNET_DAY_KEY, "left")
        .fillna({"is_new": True})
    )
    remaining = after.read(DAILY, after.partitions(DAILY) - candidate_partitions)
    # Null keys never match in the join, so flag them as new here too.
    return flagged.union(remaining.withColumn("is_new", F.col("netuid").isNull()))


def _bucketed_fact(buckets: int) -> Table:
    partition_spec = {**DAILY.partition_by, "bucket": f"pmod(netuid, {buckets})"}
    return replace(DAILY, partition_by=partition_spec, shuffle="folder")


def _build_daily_partials(history: History) -> DataFrame:
    dated_pools = history.pools.where(F.col("snapshot_at").isNotNull())
    return build_daily_partials(
        dated_pools, history.flows, load_order=STAGED_LOAD_ORDER
    )


def _get_latest_attributes(attributes: DataFrame) -> DataFrame:
    projected = attributes.select("netuid", *_ATTRIBUTE_ORDER, *ATTRIBUTE_COLUMNS)
    return latest_per_key(projected, ["netuid"], _ATTRIBUTE_ORDER)


def _build_fact(
    days: DataFrame, attributes: DataFrame, settings: MetricSettings
) -> DataFrame:
    return with_attributes(
        with_metrics(flatten_daily_closes(days), settings), attributes
    )


def _find_changed_subnets(
    gold: TableStore, partials: DataFrame, old_attributes: DataFrame
) -> DataFrame:
    """Return subnets with new partial aggregates or attributes, with their existing fact ``dates``.

    ``since`` is the earliest date with a new partial, if any, and ``start`` is its lookback start.
    ``labels`` holds the new attributes, if any.
    """
    attributes = gold.read(ATTRIBUTES)
    join_columns = ["netuid", *ATTRIBUTE_COLUMNS]
    join_conditions = [
        attributes[name].eqNullSafe(old_attributes[name]) for name in join_columns
    ]
    new_attributes = attributes.join(old_attributes, join_conditions, "left_anti")
    data_changes = partials.groupBy("netuid").agg(F.min("as_of_date").alias("since"))
    attribute_changes = new_attributes.select(
        "netuid", F.struct(*ATTRIBUTE_COLUMNS).alias("labels")
    )
    changes = data_changes.join(attribute_changes, "netuid", "full")
    lookback_rows = MetricSettings(**gold.notes["settings"]).context_rows
    changes_with_dates = changes.join(
        collect_subnet_dates(gold.read(DAILY)), "netuid", "left"
    )
    lookback_start = lookback_start_date(F.col("dates"), F.col("since"), lookback_rows)
    return materialize(changes_with_dates.withColumn("start", lookback_start))


def _refresh_subnets(gold: TableStore, changes: DataFrame) -> set[Partition]:
    """Upsert the changed fact rows, refresh the latest table, and return the partitions written."""
    fact = _bucketed_fact(gold.notes["buckets"])
    attributes = gold.read(ATTRIBUTES)
    date = F.col("as_of_date")
    earliest_start = changes.agg(F.min("start")).first()[0] or dt.date.max
    weeks = filter_weekly_partitions(
        gold.partitions(SUBNET_DAYS), earliest_start, dt.date.max
    )
    partials = gold.read(replace(SUBNET_DAYS, combine=None), weeks)
    lookbacks = changes.select("netuid", "start", "since")
    required_partials = partials.join(lookbacks, "netuid").where(date >= F.col("start"))
    # Each subnet day has at most one stored partial per directory, so the aggregation can share
    # a shuffle with the window functions.
    days = combine_days(required_partials.repartition("netuid"))
    recomputed = _build_fact(days, attributes, MetricSettings(**gold.notes["settings"]))
    upserts = recomputed.join(lookbacks, "netuid").where(date >= F.col("since"))
    upserts = materialize(upserts.select(*recomputed.columns))

    # New attributes apply to all of a subnet's dates, which requires a join but no window.
    exploded_date = F.explode("dates").alias("as_of_date")
    attribute_update_keys = changes.where(F.col("labels").isNotNull()).select(
        "netuid", exploded_date
    )
    changed_partitions = fact.partitions_of(
        attribute_update_keys.union(upserts.select(*attribute_update_keys.columns))
    )
    if not changed_partitions:
        return changed_partitions
    second_week_start = F.get("dates", WEEK_ROWS).alias("second_week")
    subnet_changes = materialize(
        changes.select("netuid", "since", "labels", second_week_start)
    )
    # Retained rows are already partitioned on disk, so only the upserts need a shuffle.
    rebalanced = upserts.withColumns(fact.partition_columns()).hint(
        "rebalance", *fact.partition_by
    )
    retained = _carry_over_rows(gold.read(fact, changed_partitions), subnet_changes)
    gold.replace(
        replace(fact, shuffle="none"),
        rebalanced.select(*retained.columns).union(retained),
        changed_partitions,
    )

    # A merge never deletes days, so a subnet's latest row is an upsert or its previous latest row.
    latest = gold.read(LATEST).select(*upserts.columns)
    is_rewritten = fact.holds(changed_partitions)
    retained_latest = _carry_over_rows(
        latest.where(is_rewritten), subnet_changes
    ).union(latest.where(~is_rewritten))
    refresh_latest(gold, upserts.union(retained_latest))
    return changed_partitions


def _carry_over_rows(existing: DataFrame, subnet_changes: DataFrame) -> DataFrame:
    """Return the fact rows before each subnet's first change, with any new attributes applied."""
    date, since = F.col("as_of_date"), F.col("since")
    joined = existing.join(subnet_changes, "netuid", "left")

    new_attributes = {name: F.col(f"labels.{name}") for name in ATTRIBUTE_COLUMNS}
    share_change = weekly_share_change(
        new_attributes["emission_share"], date >= F.col("second_week")
    )
    updated_columns = {
        name: F.when(F.col("labels").isNotNull(), value).otherwise(F.col(name))
        for name, value in {
            **new_attributes,
            "emission_share_7d_delta": share_change,
        }.items()
    }
    return (
        joined.where(since.isNull() | (date < since))
        .withColumns(updated_columns)
        .select(*existing.columns)
    )
