"""Suffix arrays stored as bucketed Spark tables (logarithmic method; Bentley and Saxe, 1980).

Each level indexes one location per distinct ``head``, the fixed-length prefix of a sampled suffix.
All levels are bucketed and sorted by ``head`` in the same way, so matching or merging two levels
is a sort-merge join without a shuffle.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import flat_bytes
from tidemark.llm.suffixes.sampling import (
    RANGE_COLUMNS,
    RANGE_SCHEMA,
    TEXT_KEY,
    MatchLengths,
    sample_suffixes,
    resolve_local_duplicates,
)
from tidemark.llm.tasks import Columns, map_batches
from tidemark.sources import files
from tidemark.sources.scratch import materialize, get_scratch_root

_SUFFIXES_PER_BATCH = 200_000
_ENTRY_SCHEMA = f"head binary, place struct<{RANGE_SCHEMA}>, indexed boolean"


@dataclass(frozen=True)
class _Level:
    folder: str
    batches: int


class SuffixIndex:
    """Incremental index that finds long matches across batches. Use as a context manager.

    After n batches there are about log n levels, and each suffix was rewritten about log n times.

    Without a ``root``, the index is discarded on exit. With one, it resumes from the stored state
    and commits new batches only if the block exits without an error, so a failed job is safe to
    retry. Concurrent jobs must not share a root. Levels from earlier runs are never deleted; the
    latest manifest under ``versions`` lists the active ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        lengths: MatchLengths = MatchLengths(),
        root: str | None = None,
    ) -> None:
        self.lengths = lengths
        self._spark = spark
        self._lasts = root is not None
        self._root = (
            files.qualify_path(spark, root) if self._lasts else get_scratch_root(spark)
        )
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._version = 0
        self._levels: list[_Level] = []
        self._match_folders: list[str] = []
        self._new_matches: list[DataFrame] = []
        self._tables: dict[str, str] = {}
        self._own: dict[str, files.UniqueFolder] = {}

    def __enter__(self) -> Self:
        if self._lasts and (
            versions := files.list_names(self._spark, f"{self._root}/versions")
        ):
            self._resume(int(versions[-1].removesuffix(".json")))
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        try:
            if self._lasts and self._new_matches and error is None:
                self._commit()
        finally:
            for folder in {*self._tables, *self._own}:
                self._drop(folder)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch of ``doc``, ``version`` and ``bytes``, and return the new long matches.

        Matches are window ranges, from this batch or an earlier one, whose suffix has the same
        ``head`` as another suffix. Across all batches, they include every duplicate window.
        """
        self._merge_equal_levels()
        new_level = _Level(self._store(self._suffix_array(texts)), batches=1)
        matches = self._read(new_level).where("matched").select("place.*")
        for level in self._levels:
            locations = F.inline(F.array("older.place", "newer.place"))
            matches = matches.union(
                self._merge_scan(level, new_level, "inner").select(locations)
            )
        self._levels.append(new_level)
        self._new_matches.append(materialize(matches))
        return self._new_matches[-1]

    def matches(self) -> DataFrame:
        """Return the long matches from all indexed batches. Requires at least one batch."""
        reader = self._spark.read.schema(RANGE_SCHEMA)
        paths = [f"{self._root}/{folder}" for folder in self._match_folders]
        committed_matches = [reader.parquet(*paths)] if paths else []
        return reduce(DataFrame.union, committed_matches + self._new_matches)

    def _suffix_array(self, texts: DataFrame) -> DataFrame:
        """Sort a batch's suffixes and flag those that match an adjacent suffix."""
        extract_prefixes = partial(_extract_suffix_prefixes, lengths=self.lengths)
        sampled = map_batches(texts, extract_prefixes, f"{RANGE_SCHEMA}, head binary")
        # Matches resolved within a task have a null head. Bucket them by document ID to avoid skew.
        entries = sampled.select(
            F.coalesce("head", F.col("doc").cast("string").cast("binary")).alias(
                "head"
            ),
            F.col("head").isNull().alias("settled"),
            F.struct(*RANGE_COLUMNS).alias("place"),
        )
        head_window = Window.partitionBy("head").orderBy("settled")
        is_first, is_last = (
            func(F.lit(0)).over(head_window).isNull() for func in (F.lag, F.lead)
        )
        return entries.repartition(self._buckets, "head").select(
            "head",
            "place",
            (is_first & ~F.col("settled")).alias("indexed"),
            (F.col("settled") | ~is_first | ~is_last).alias("matched"),
        )

    def _merge_equal_levels(self) -> None:
        while (
            len(self._levels) > 1
            and self._levels[-2].batches == self._levels[-1].batches
        ):
            older, newer = self._levels[-2:]
            merged = self._merge_scan(older, newer, "full").select(
                "head",
                F.coalesce("older.place", "newer.place").alias("place"),
                F.lit(True).alias("indexed"),
            )
            self._levels[-2:] = [_Level(self._store(merged), 2 * older.batches)]
            self._drop(older.folder)
            self._drop(newer.folder)

    def _merge_scan(self, older: _Level, newer: _Level, how: str) -> DataFrame:
        left, right = (self._read(level).where("indexed") for level in (older, newer))
        return left.alias("older").hint("merge").join(right.alias("newer"), "head", how)

    def _read(self, level: _Level) -> DataFrame:
        return self._spark.table(self._tables[level.folder])

    def _store(self, entries: DataFrame) -> str:
        folder = self._new_folder("level")
        writer = entries.write.bucketBy(self._buckets, "head").sortBy("head")
        options = {
            "path": f"{folder.path}/entries",
            "parquet.enable.dictionary": "false",
        }
        writer.saveAsTable(self._new_table(folder.name), format="parquet", **options)
        return folder.name

    def _new_folder(self, purpose: str) -> files.UniqueFolder:
        if self._lasts:
            folder = files.UniqueFolder(self._spark, self._root, purpose)
        else:
            folder = files.TemporaryFolder(self._spark, self._root)
        return self._own.setdefault(folder.name, folder)

    def _new_table(self, folder: str) -> str:
        return self._tables.setdefault(folder, f"suffix_level_{uuid.uuid4().hex}")

    def _drop(self, folder: str) -> None:
        if folder in self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop(folder)}")
        if folder in self._own:
            self._own.pop(folder).remove()

    def _manifest(self, version: int) -> str:
        return f"{self._root}/versions/{version:08d}.json"

    def _resume(self, version: int) -> None:
        state = json.loads(files.read_text(self._spark, self._manifest(version)))
        if MatchLengths(**state["lengths"]) != self.lengths:
            raise ValueError(
                f"The index in {self._root} was built for {state['lengths']}."
            )
        self._version, self._buckets = version, state["buckets"]
        self._match_folders = state["matches"]
        self._levels = [_Level(**level) for level in state["levels"]]
        for level in self._levels:
            self._spark.sql(
                f"CREATE TABLE {self._new_table(level.folder)} ({_ENTRY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (head) SORTED BY (head) INTO {self._buckets} BUCKETS LOCATION :path",
                {"path": f"{self._root}/{level.folder}/entries"},
            )

    def _commit(self) -> None:
        folder = self._new_folder("matches")
        reduce(DataFrame.union, self._new_matches).write.parquet(folder.path)
        state = {
            "lengths": asdict(self.lengths),
            "buckets": self._buckets,
            "levels": list(map(asdict, self._levels)),
            "matches": [*self._match_folders, folder.name],
        }
        # A failed write may still create the manifest, so exclude its folders from cleanup first.
        self._own.clear()
        files.create_text(
            self._spark, self._manifest(self._version + 1), json.dumps(state)
        )


def _extract_suffix_prefixes(
    batches: Iterator[pa.RecordBatch], lengths: MatchLengths
) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = flat_bytes(batch["bytes"])
        first = offsets[:-1]
        last = offsets[1:] - lengths.window
        for samples in sample_suffixes(data, first, last, lengths, _SUFFIXES_PER_BATCH):
            prefix_bytes = sliding_window_view(data, lengths.depth)[samples.suffix]
            buffers = [None, pa.py_buffer(prefix_bytes)]
            prefixes = pa.Array.from_buffers(
                pa.binary(lengths.depth), len(prefix_bytes), buffers
            )
            yield from resolve_local_duplicates(
                batch.select(TEXT_KEY), offsets, samples, prefixes
            )
