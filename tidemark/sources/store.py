"""Versioned table store with atomic multi-table commits, so readers never see partial results.

Spark's overwrite mode deletes before it writes and covers only one table. Here, each write goes to
a new directory, and a commit adds a small manifest listing the active directories::

    <root>/versions/0000000002.json
    <root>/<table>/<write id>/week=2026-04-06/part-*.parquet

A job that stops before committing has no visible effect. Old versions remain readable; cleanup of
old directories must preserve all manifests. A store supports only one writing job at a time.
"""

import datetime as dt
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import run_concurrently
from tidemark.sources import files

Partition = tuple[str, ...]

MAX_FOLDERS_PER_TIER = 7

_NULL_PARTITION_VALUE = "none"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """Name and layout of a published table.

    Attributes:
        name: the table's directory name in the store.
        partition_by: name and SQL expression of each partition column.
        sort_by: sort columns; for a partitioned table, the sort order within each file.
        file_format: a Spark data source name.
        shuffle: write distribution mode for a partitioned table. ``folder`` rebalances, splitting
            large partitions across tasks and writing small ones as one file. ``range`` does the
            same and also preserves ``sort_by`` across a partition's files, but needs a sampling
            pass. ``combine`` reuses that aggregation's partitioning, which avoids a shuffle but
            writes one file per task and partition. If the aggregation groups by ``partition_by``
            followed by ``sort_by`` and returns all those columns, the extra sort is skipped too.
        combine: for a merge-on-read table, reduces rows with the table's schema to one per key.
            It is reapplied to arbitrary subsets of rows, so it must be associative and commutative.
    """

    name: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    shuffle: Literal["folder", "range", "combine", "none"] = "folder"
    combine: Callable[[DataFrame], DataFrame] | None = None

    def partition_columns(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by name."""
        return {
            name: F.coalesce(
                F.expr(expression).cast("string"), F.lit(_NULL_PARTITION_VALUE)
            )
            for name, expression in self.partition_by.items()
        }

    def levels_in(self, df: DataFrame) -> list[str]:
        """Return the names of the partition columns that ``combine`` added to ``df``."""
        partition_cols = self.partition_by if self.shuffle == "combine" else ()
        return [name for name in partition_cols if name in df.columns]

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions in ``df``. Only one row per partition is collected."""
        partitions_df = df.select(*self.partition_columns().values()).distinct()
        return {tuple(row) for row in partitions_df.collect()}

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows in any of ``partitions``."""
        partition_key = F.concat_ws("/", *self.partition_columns().values())
        return partition_key.isin(["/".join(partition) for partition in partitions])


def weekly_table(name: str, time_column: str, *sort_by: str, **options: Any) -> Table:
    """Define a table partitioned by week and sorted by ``time_column``, then ``sort_by``.

    Records arrive up to two weeks late, so an update touches about as much data as it would with
    daily partitions, in far fewer files.
    """
    week_expr = f"trunc(cast({time_column} AS date), 'week')"
    return Table(name, {"week": week_expr}, (time_column, *sort_by), **options)


def filter_weekly_partitions(
    weeks: Collection[Partition], start_date: dt.date, end_date: dt.date
) -> set[Partition]:
    """Return the weekly partitions that overlap ``start_date`` to ``end_date``, inclusive."""
    week_start = start_date - dt.timedelta(days=start_date.weekday())
    non_null_weeks = (week for week in weeks if week[0] != _NULL_PARTITION_VALUE)
    return {
        week
        for week in non_null_weeks
        if week_start <= dt.date.fromisoformat(week[0]) <= end_date
    }


class TableStore:
    """A snapshot of the tables under ``root`` at a given version, by default the latest.

    Writes are visible to this instance immediately, and to other readers after :meth:`commit`.

    Attributes:
        version: the version number; 0 for a store with no commits.
        notes: small metadata values committed with the tables.
        written: directories written by this instance, mapped to their relative leaf paths.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version = self._newest_version() if version is None else version
        manifest = (
            json.loads(files.read_text(spark, self._manifest(version)))
            if version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.written: dict[files.UniqueFolder, list[str]] = {}
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @classmethod
    def blank(cls, spark: SparkSession, root: str) -> "TableStore":
        """Open a store for a full overwrite: the next version inherits no tables or notes."""
        store = cls(spark, root)
        store.notes, store._tables = {}, {}
        return store

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def partitions(self, table: Table) -> set[Partition]:
        """Return a table's non-empty partitions."""
        return {tuple(partition) for partition in self._folders(table).values()}

    def paths(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """List the data directories of a table or the given partitions, sorted by partition."""
        return [f"{self.root}/{path}" for path in self._folders(table, partitions)]

    def paths_in_use(self) -> set[str]:
        """Return the active data directories of all tables."""
        tables = self._tables.values()
        return {f"{self.root}/{path}" for table in tables for path in table["folders"]}

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions, merging any appended changes."""
        if table not in self:
            raise FileNotFoundError(
                f"No table '{table.name}' is published under {self.root}"
            )
        return _drop_partition_columns(
            table, self._read(table, self._folders(table, partitions))
        )

    def read_added(self, table: Table) -> DataFrame:
        """Read only the rows this instance added to a table, even if it has since compacted them."""
        leaf_dirs = {
            f"{table.name}/{write_dir.name}/{leaf}": (leaf,)
            for write_dir, leaves in self.written.items()
            if write_dir.path.startswith(f"{self.root}/{table.name}/tier0-")
            for leaf in leaves
        }
        return _drop_partition_columns(table, self._read(table, leaf_dirs))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite a table, or only the given partitions, with ``df``."""
        retained_dirs = {
            path: partition
            for path, partition in self._folders(table).items()
            if partitions is not None and tuple(partition) not in partitions
        }
        leaf_dirs = retained_dirs | self._write(table, df)
        schema = _drop_partition_columns(table, df).schema
        self._tables[table.name] = {"schema": schema.jsonValue(), "folders": leaf_dirs}

    def replace_all(
        self,
        dfs_by_table: Mapping[Table, DataFrame],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite independent tables concurrently."""
        run_concurrently(
            self.spark,
            *[
                partial(self.replace, table, df, partitions)
                for table, df in dfs_by_table.items()
            ],
        )

    def replace_keys(
        self,
        table: Table,
        df: DataFrame,
        keys_df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Delete rows matching ``keys_df`` and insert ``df``, optionally only in ``partitions``."""
        if partitions is not None:
            df = df.where(table.holds(partitions))
        if table in self:
            unmatched_df = self.read(table, partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            df = df.unionByName(unmatched_df)
        self.replace(table, df, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, or upsert it if the table defines ``combine``, writing only the new rows.

        When a partition has too many directories in a tier, they are compacted into one in the next
        tier. This keeps write amplification logarithmic and limits the directories opened per read.
        """
        self.replace(table, table.combine(df) if table.combine else df, partitions=())
        while dirs_to_compact := self._crowded_folders(table):
            tier = _parse_tier(next(iter(dirs_to_compact)))
            compacted_dirs = self._write(
                table, self._read(table, dirs_to_compact), tier + 1
            )
            retained_dirs = dict(self._folders(table).items() - dirs_to_compact.items())
            self._tables[table.name]["folders"] = retained_dirs | compacted_dirs

    def drop(self, table: Table) -> None:
        """Drop a table from the next version without deleting its files."""
        self._tables.pop(table.name, None)

    def commit(self, **notes: Any) -> None:
        """Commit all writes as the next version; fails if another job has already committed it."""
        self.notes |= notes
        manifest = json.dumps({"notes": self.notes, "tables": self._tables})
        files.create_text(self.spark, self._manifest(self.version + 1), manifest)
        self.version += 1

    def publish(self, table: Table, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite one table, commit, and read it back."""
        self.replace(table, df)
        self.commit(**notes)
        return self.read(table)

    def obsolete_folders(self, keep_versions: int = 1) -> list[str]:
        """List the write directories not referenced by the last ``keep_versions`` versions.

        These are safe to delete while no job is writing to the store.
        """
        min_version = max(self.version - keep_versions + 1, 1)
        retained_snapshots = [
            TableStore(self.spark, self.root, version)
            for version in range(min_version, self.version)
        ]
        referenced_dirs = {
            tuple(path.split("/")[:2])
            for store in (*retained_snapshots, self)
            for table in store._tables.values()
            for path in table["folders"]
        }
        return [
            f"{self.root}/{name}/{write_id}"
            for name in sorted(self._tables)
            for write_id in files.list_names(self.spark, f"{self.root}/{name}")
            if (name, write_id) not in referenced_dirs
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; streams write too many manifests to list."""

        def is_manifest_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=is_manifest_missing,
            )
            - 1
        )

    def _manifest(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> dict[str, Partition]:
        leaf_dirs = self._tables[table.name]["folders"] if table in self else {}
        sorted_entries = sorted(
            (tuple(partition), path) for path, partition in leaf_dirs.items()
        )
        return {
            path: partition
            for partition, path in sorted_entries
            if partitions is None or partition in partitions
        }

    def _crowded_folders(self, table: Table) -> dict[str, Partition]:
        """Return the directories to compact in the lowest tier where a partition exceeds the limit."""
        groups: dict[tuple[int, Partition], list[str]] = defaultdict(list)
        for path, partition in self._folders(table).items():
            groups[_parse_tier(path), partition].append(path)
        keys_over_limit = sorted(
            key for key in groups if len(groups[key]) > MAX_FOLDERS_PER_TIER
        )
        lowest_tier_keys = [
            key for key in keys_over_limit if key[0] == keys_over_limit[0][0]
        ]
        return {
            path: partition
            for tier, partition in lowest_tier_keys
            for path in groups[tier, partition]
        }

    def _read(self, table: Table, leaf_dirs: Mapping[str, Partition]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        reader = self.spark.read.schema(schema).format(table.file_format)
        df = reader.load([f"{self.root}/{path}" for path in leaf_dirs])
        needs_merge = len(set(leaf_dirs.values())) < len(leaf_dirs)
        return table.combine(df) if table.combine and needs_merge else df

    def _write(
        self, table: Table, df: DataFrame, tier: int = 0
    ) -> dict[str, Partition]:
        """Write ``df`` to a new directory and return a mapping of leaf directories to partitions."""
        partition_cols = list(table.partition_by)
        if partition_cols:
            precomputed_cols = {name: F.col(name) for name in table.levels_in(df)}
            df = df.withColumns(table.partition_columns() | precomputed_cols)
            if table.shuffle == "range":
                df = df.repartitionByRange(*partition_cols, *table.sort_by)
            elif table.shuffle == "folder":
                df = df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        elif table.sort_by:
            df = df.orderBy(*table.sort_by)
        write_dir = files.UniqueFolder(
            self.spark, f"{self.root}/{table.name}", f"tier{tier}"
        )
        df.write.format(table.file_format).partitionBy(*partition_cols).save(
            write_dir.path
        )

        base_path = f"{table.name}/{write_dir.name}"
        leaf_dirs: dict[str, Partition] = {base_path: ()}
        for _ in partition_cols:
            leaf_dirs = {
                f"{path}/{name}": (*partition, _parse_partition_value(name))
                for path, partition in leaf_dirs.items()
                for name in files.list_names(self.spark, f"{self.root}/{path}")
            }
        self.written[write_dir] = [
            path.removeprefix(base_path).lstrip("/") for path in leaf_dirs
        ]
        return leaf_dirs


def _drop_partition_columns(table: Table, df: DataFrame) -> DataFrame:
    partition_cols = table.levels_in(df)
    return df.drop(*partition_cols) if partition_cols else df


def _parse_partition_value(dir_name: str) -> str:
    value = unquote(dir_name.partition("=")[2])
    return _NULL_PARTITION_VALUE if value == _HIVE_DEFAULT_PARTITION else value


def _parse_tier(path: str) -> int:
    tier_match = re.match(r"[^/]+/tier(\d+)-", path)
    return int(tier_match[1]) if tier_match else 0
