"""Extend long matches to find the exact set of duplicate windows.

A *segment* is a range of windows that select the same suffix. Its ``context`` holds the bytes they
cover, and ``lead`` is the suffix's offset within that context. A null context marks windows already
confirmed as duplicates. Hashes are only used for partitioning: duplicates are always verified by
comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import flat_bytes, duplicate_mask, true_runs
from tidemark.llm.suffixes.sampling import (
    RANGE_COLUMNS,
    RANGE_SCHEMA,
    TEXT_KEY,
    MatchLengths,
    find_duplicates,
    merge_ranges_by_text,
    sample_suffixes,
    resolve_local_duplicates,
)
from tidemark.llm.tasks import Columns, map_batches
from tidemark.sources.scratch import materialize

MAX_GROUP_SIZE = 1000
_SEGMENTS_PER_BATCH = 40_000
_SEGMENT_SCHEMA = f"{RANGE_SCHEMA}, context binary, lead int"


def repeated_windows(
    texts: DataFrame,
    matches: DataFrame,
    lengths: MatchLengths,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return the ranges of windows that have an exact duplicate within ``matches``.

    Segments are compared in groups that share a *core* substring, initially their suffix's prefix.
    Skewed groups, with more than ``max_group`` segments, are broken up by splitting their segments
    into narrower ones with longer cores. At the final width, a core spans a whole window, so the
    group needs no further comparison.
    """
    candidates = texts.join(merge_ranges_by_text(matches, reach=1), TEXT_KEY)
    segments = map_batches(
        candidates, partial(_extract_segments, lengths=lengths), _SEGMENT_SCHEMA
    )
    segments = materialize(_add_core_hash(segments, lengths.choices, lengths))
    is_pending = F.col("core").isNotNull()
    resolved, groups = [], []
    for width in (math.isqrt(lengths.choices), 1):
        group_sizes = segments.where(is_pending).groupBy("core").count()
        skewed_keys = materialize(
            group_sizes.where(F.col("count") > max_group).select("core")
        )
        if skewed_keys.isEmpty():
            break
        resolved.append(segments.where(~is_pending))
        groups.append(segments.where(is_pending).join(skewed_keys, "core", "left_anti"))
        split_df = _split_by_band(
            segments.join(skewed_keys, "core", "left_semi"), width, lengths
        )
        segments = map_batches(split_df, _resolve_duplicates, _SEGMENT_SCHEMA)
        segments = materialize(_add_core_hash(segments, width, lengths))

    grouped = reduce(DataFrame.unionByName, groups, segments.where(is_pending))
    grouped = grouped.repartition("core").sortWithinPartitions("core")
    verified = map_batches(
        grouped, partial(_compare_groups, lengths=lengths), RANGE_SCHEMA
    )
    duplicate_dfs = [verified, segments.where(~is_pending), *resolved]
    return reduce(DataFrame.union, (df.select(*RANGE_COLUMNS) for df in duplicate_dfs))


def _add_core_hash(segments: DataFrame, width: int, lengths: MatchLengths) -> DataFrame:
    """Hash the bytes shared by all windows whose distance to the suffix is in the same band."""
    band = F.floor(F.col("lead") / width)
    core = F.substring(
        "context", F.col("lead") % width + 1, F.lit(lengths.window - width + 1)
    )
    return segments.withColumn(
        "core", F.when(F.col("context").isNotNull(), F.xxhash64(band, core))
    )


def _split_by_band(segments: DataFrame, width: int, lengths: MatchLengths) -> DataFrame:
    """Split segments where the window-to-suffix distance crosses a multiple of ``width``."""
    max_lead = F.col("lead")
    min_lead = F.col("lead") - (F.col("last") - F.col("first"))
    band_start = F.sequence(min_lead - min_lead % width, max_lead, F.lit(width))
    lead = F.least(max_lead, F.col("band_start") + width - 1)
    offset = max_lead - lead
    extra_windows = lead - F.greatest(min_lead, F.col("band_start"))
    return segments.withColumn("band_start", F.explode(band_start)).select(
        *TEXT_KEY,
        (F.col("first") + offset).alias("first"),
        (F.col("first") + offset + extra_windows).alias("last"),
        F.substring("context", offset + 1, extra_windows + lengths.window).alias(
            "context"
        ),
        lead.alias("lead"),
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], lengths: MatchLengths
) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = flat_bytes(batch["bytes"])
        text_start = offsets[batch["ranges"].value_parent_indices().to_numpy()]
        first, last = (
            text_start + end.to_numpy() for end in batch["ranges"].flatten().flatten()
        )
        for samples in sample_suffixes(data, first, last, lengths, _SEGMENTS_PER_BATCH):
            bounds = zip(
                samples.first.tolist(), (samples.last + lengths.window).tolist()
            )
            contexts = pa.array(
                [data[start:end].tobytes() for start, end in bounds], pa.binary()
            )
            lead = pa.array(samples.suffix - samples.first)
            keys = batch.select(TEXT_KEY)
            yield from resolve_local_duplicates(keys, offsets, samples, contexts, lead)


def _resolve_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for segments in batches:
        is_first, has_duplicate = find_duplicates(segments["context"])
        yield segments.filter(is_first).columns
        nulls = pa.nulls(has_duplicate.sum())
        yield [
            *segments.select(RANGE_COLUMNS).filter(has_duplicate).columns,
            nulls,
            nulls,
        ]


def _compare_groups(
    batches: Iterator[pa.RecordBatch], lengths: MatchLengths
) -> Iterator[Columns]:
    """Stream segments sorted by core, buffering only the last group's distinct segments."""
    buffered = []
    for batch in batches:
        segments = pa.concat_batches([*buffered, batch])
        is_first, has_duplicate = find_duplicates(segments["context"])
        yield segments.select(RANGE_COLUMNS).filter(has_duplicate).columns
        core = segments["core"].to_numpy()
        buffered = [segments.filter(is_first & (core == core[-1]))]
        yield from _find_shared_windows(
            segments.filter(is_first & (core != core[-1])), lengths
        )
    for segments in buffered:
        yield from _find_shared_windows(segments, lengths)


def _find_shared_windows(
    segments: pa.RecordBatch, lengths: MatchLengths
) -> Iterator[Columns]:
    """Find windows that match another segment on both sides of the suffix's start position."""
    segments = segments.filter(duplicate_mask(segments["core"].to_numpy()))
    if not segments.num_rows:
        return
    first, last, lead = (
        segments[name].to_numpy() for name in ("first", "last", "lead")
    )
    data, offsets = flat_bytes(segments["context"])
    window, choices = lengths.window, lengths.choices
    # These views may overlap an adjacent context, but those bytes are outside the segment's windows.
    views = sliding_window_view(np.pad(data, window), window)
    before = _SortedStrings(views[offsets[:-1] + lead, ::-1])
    after = _SortedStrings(views[offsets[:-1] + lead + window])

    has_duplicate = np.zeros((segments.num_rows, choices + 1), bool)
    for distance in range(choices):
        indices = np.flatnonzero(
            (lead - (last - first) <= distance) & (distance <= lead)
        )
        group_ids = (
            before.kinds(distance)[indices] << 32
            | after.kinds(window - distance)[indices]
        )
        has_duplicate[indices, lead[indices] - distance] = duplicate_mask(group_ids)
    starts, ends = true_runs(has_duplicate.ravel())
    indices, window_offsets = np.divmod(starts, choices + 1)
    run_first = first[indices] + window_offsets
    yield [
        *segments.select(TEXT_KEY).take(indices).columns,
        run_first,
        run_first + (ends - starts - 1),
    ]


class _SortedStrings:
    """Sorted byte strings, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        mismatches = rows[order[1:]] != rows[order[:-1]]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
        self._shared = np.concatenate(([0], lcp))
        self._rank = np.argsort(order)

    def kinds(self, length: int) -> np.ndarray:
        """Return a group ID for each row, grouping by the first ``length`` bytes."""
        return np.cumsum(self._shared < length)[self._rank]
