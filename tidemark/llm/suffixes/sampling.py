"""Content-defined suffix sampling, and the window ranges used by all downstream steps.

Each window selects the suffix with the lowest prefix hash, as in winnowing (Schleimer, Wilkerson
and Aiken, 2003). Adjacent windows usually select the same suffix, so the sample stays small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import HASH_MULTIPLIER, enumerate_items, sizes_to_offsets
from tidemark.llm.tasks import bounded_slices

TEXT_KEY = ["doc", "version"]
RANGE_COLUMNS = [*TEXT_KEY, "first", "last"]
RANGE_SCHEMA = "doc bigint, version int, first int, last int"

_CHUNK_BYTES = 1 << 16
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class MatchLengths:
    """The minimum duplicate length (``window``) and suffix sort key length (``depth``), in bytes.

    Depth never affects results. Increasing it gives a larger index with fewer false positives.
    """

    window: int = 200
    depth: int = 48

    def __post_init__(self) -> None:
        if not 8 <= self.depth < self.window:
            raise ValueError(
                "The depth must be at least 8 bytes, and less than the window."
            )

    @property
    def choices(self) -> int:
        """The number of suffixes whose first ``depth`` bytes lie inside one window."""
        return self.window - self.depth + 1


class SuffixSamples(NamedTuple):
    """Window start ranges (``first`` to ``last``) and the ``suffix`` offset each range selects."""

    first: np.ndarray
    last: np.ndarray
    suffix: np.ndarray


def sample_suffixes(
    data: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    lengths: MatchLengths,
    batch_size: int,
) -> Iterator[SuffixSamples]:
    """Sample window ranges in ``data`` in order, yielding about ``batch_size`` suffixes at once."""
    range_idx, chunk_idx = enumerate_items(
        np.maximum((last - first) // _CHUNK_BYTES + 1, 0)
    )
    first = first[range_idx] + chunk_idx * _CHUNK_BYTES
    last = np.minimum(last[range_idx], first + _CHUNK_BYTES - 1)
    buffered, count = [], 0
    for chunk in bounded_slices(last - first + lengths.window, _CHUNK_BYTES):
        buffered.append(_sample_chunk(data, first[chunk], last[chunk], lengths))
        count += len(buffered[-1].suffix)
        if count >= batch_size or chunk.stop == len(first):
            yield SuffixSamples(*map(np.concatenate, zip(*buffered)))
            buffered, count = [], 0


def find_duplicates(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each string's first occurrence and for strings that occur more than once."""
    codes = strings.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return is_first, np.bincount(codes)[codes] > 1


def resolve_local_duplicates(
    keys: pa.RecordBatch,
    offsets: np.ndarray,
    samples: SuffixSamples,
    strings: pa.Array,
    *extra_columns: pa.Array
) -> Iterator[list]:
    """Convert samples to range rows, deduplicating their strings before the shuffle.

    One sample per distinct string is emitted with that string and ``extra_columns``. All samples
    with a duplicate are also emitted, with nulls in those columns and adjacent ranges merged. A
    task therefore shuffles each string only once per batch, regardless of its frequency.
    """

    def build_ranges(first: np.ndarray, last: np.ndarray) -> list:
        row = np.searchsorted(offsets, first, side="right") - 1
        return [*keys.take(row).columns, first - offsets[row], last - offsets[row]]

    is_first, has_duplicate = find_duplicates(strings)
    payload = [column.filter(is_first) for column in (strings, *extra_columns)]
    yield build_ranges(samples.first[is_first], samples.last[is_first]) + payload

    first = samples.first[has_duplicate]
    last = samples.last[has_duplicate]
    is_start = first != np.roll(last, 1) + 1
    nulls = [pa.nulls(is_start.sum(), column.type) for column in payload]
    yield build_ranges(first[is_start], last[np.roll(is_start, -1)]) + nulls


def merge_ranges_by_text(ranges: DataFrame, reach: int) -> DataFrame:
    """Collect each text's ``ranges`` into a sorted array, merging those at most ``reach`` apart."""
    text_window = Window.partitionBy(*TEXT_KEY).orderBy("first", "last")
    prev_end = F.max("last").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_start = F.when(
        prev_end.isNull() | (F.col("first") - prev_end > reach), F.col("first")
    )
    return (
        ranges.withColumn("opens", range_start)
        .withColumn("first", F.max("opens").over(text_window))
        .groupBy(*TEXT_KEY, "first")
        .agg(F.max("last").alias("last"))
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    )


def _sample_chunk(
    data: np.ndarray, first: np.ndarray, last: np.ndarray, lengths: MatchLengths
) -> SuffixSamples:
    ends = last + lengths.window
    chunk = np.concatenate(
        [data[start:end] for start, end in zip(first.tolist(), ends.tolist())]
    )
    offsets = sizes_to_offsets(ends - first)

    # Rank each suffix by a hash of both ends of its prefix. The low 32 bits store its position.
    hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1) * HASH_MULTIPLIER
    tail = hashes[lengths.depth - 8 :]
    ranks = ((hashes[: len(tail)] >> 32) ^ tail) * HASH_MULTIPLIER & _HIGH_32_BITS_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    covered = 1
    while covered < lengths.choices:
        step = min(covered, lengths.choices - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step

    # Windows that cross a range boundary form separate runs, which are filtered out.
    is_boundary = np.concatenate(([True], ranks[1:] != ranks[:-1], [True]))
    range_stops = offsets[1:] - lengths.window + 1
    is_boundary[offsets[:-1]] = is_boundary[range_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    range_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_range = boundaries[:-1] < range_stops[range_idx]
    starts = boundaries[:-1][in_range]
    stops = boundaries[1:][in_range]
    shift = (first - offsets[:-1])[range_idx[in_range]]
    return SuffixSamples(
        starts + shift, stops - 1 + shift, ranks[starts].astype(np.uint32) + shift
    )
