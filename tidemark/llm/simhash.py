"""SimHash near-duplicate detection, using multi-index hashing for exact Hamming search.

Fingerprints are split into a few long segments. If two fingerprints are close in Hamming distance,
at least one of their segments differs in very few bits, so the pair can be found by probing a small
Hamming ball around each segment value (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing", 2012).

Fingerprints are deduplicated first. Hash buckets are stored in blocks of bounded size. Each pair of
blocks is compared within a task, which emits only enough edges to preserve connectivity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import enumerate_items, sizes_to_offsets
from tidemark.llm.links import spanning_edges
from tidemark.llm.tasks import (
    Columns,
    bounded_slices,
    map_text_slices,
    map_batches,
    unique_column_name,
)
from tidemark.llm.texts import text_bytes
from tidemark.operators.graph import find_connected_components
from tidemark.operators.joins import join_salted, join_summary
from tidemark.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
BLOCK_SIZE = 256
_PAIRS_PER_BATCH = 1 << 19
_MAX_RADIUS = 2
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` computed over the full ``text``.

    A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with too few words is a
    single shingle, and a null or blank text has fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_text_slices(docs, text_bytes(), fingerprint_fn, "fingerprint bigint")


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so all blank
    texts are linked. ``component_id`` is the minimum id in the connected component, or null if all
    its ids are null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    distinct = _deduplicate_fingerprints(fingerprints)
    components = _assign_components(distinct, max_distance)
    component_ids = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    assignments = join_summary(components, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    clustered = join_salted(
        fingerprints, assignments, ["fingerprint"], distinct, F.col("doc_id")
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def deduplicate_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`cluster_by_simhash`.

    A row with the minimum ``doc_id`` is kept; a null id is kept only if the cluster has no other.
    """
    components = _assign_components(
        _deduplicate_fingerprints(_materialize_fingerprints(docs, shingle_words)),
        max_distance,
    )
    key_col = unique_column_name(docs, "identity")
    retained_keys = materialize(
        components.groupBy("root").agg(F.min("first").alias(key_col)).select(key_col)
    )
    # Match the materialized key type exactly so deduplication and the join share one text shuffle.
    keyed_docs = docs.withColumn(
        key_col, _row_key().cast(retained_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col]).join(retained_keys, key_col).drop(key_col)
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Connect all distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Returns ``source`` and ``target`` edges with the same connected components as the full set of
    matching pairs. ``num_segments`` must be at least two and affects only performance.
    """
    if not 2 <= num_segments <= BITS:
        raise ValueError(
            f"A fingerprint is cut into 2 to {BITS} segments, not {num_segments}."
        )
    keys, masks_by_table = zip(*_segment_tables(max_distance, num_segments))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias("table", "key")
    )
    blocks = materialize(_split_buckets(entries, block_size))

    # For each pair of buckets within the Hamming radius, probe only from the smaller key.
    flip_mask = F.explode(
        F.lit([list(masks) for masks in masks_by_table])[F.col("table")]
    )
    probes = (
        blocks.withColumn("flip", flip_mask)
        .withColumn("sought", F.col("key").bitwiseXOR(F.col("flip")))
        .where(
            (F.col("sought") > F.col("key"))
            | ((F.col("flip") == 0) & F.col("has_company"))
        )
        .select(
            "table", F.col("sought").alias("key"), F.col("members").alias("seekers")
        )
    )
    candidates = (
        probes.join(blocks, ["table", "key"])
        .select("seekers", "members")
        .hint("rebalance")
    )
    verify_fn = partial(_verify_candidate_pairs, max_distance=max_distance)
    return map_batches(candidates, verify_fn, "source bigint, target bigint")


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
    return materialize(
        fingerprints.select("doc_id", "fingerprint", _row_key().alias("identity"))
    )


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct fingerprint's minimum row key (``first``) and row count (``copies``)."""
    aggregations = F.min("identity").alias("first"), F.count("*").alias("copies")
    return materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))


def _assign_components(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Label each distinct fingerprint with the ``root`` of its connected component."""
    num_segments = _segment_count(distinct.count(), max_distance)
    roots = find_connected_components(
        find_hamming_edges(distinct, max_distance, num_segments)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose a segment count targeting one fingerprint per bucket and a search radius of 1 or 2."""
    target_segments = round(BITS / math.log2(num_fingerprints + 2))
    max_segments = max_distance // 2 + 1
    min_segments = max_distance // (_MAX_RADIUS + 1) + 1
    return max(2, min_segments, min(max_segments, target_segments))


def _segment_tables(
    max_distance: int, num_segments: int
) -> Iterator[tuple[Column, list[int]]]:
    """Yield each hash table's key and the XOR masks that enumerate its Hamming ball.

    A table misses a pair only if that segment differs in more bits than the radius. The radii are
    chosen so that a pair missed by all tables differs in at least ``max_distance + 1`` bits.
    """
    shift = 0
    for segment in range(min(num_segments, max_distance + 1)):
        width = (BITS + num_segments - 1 - segment) // num_segments
        radius = (max_distance - segment) // num_segments
        masks = [
            sum(1 << bit for bit in flipped)
            for distance in range(radius + 1)
            for flipped in combinations(range(width), distance)
        ]
        yield F.shiftrightunsigned("fingerprint", shift).bitwiseAND(
            (1 << width) - 1
        ), masks
        shift += width


def _split_buckets(entries: DataFrame, block_size: int) -> DataFrame:
    """Collect buckets into ``members`` arrays, splitting oversized ones to about ``block_size``."""
    oversized_buckets = materialize(
        entries.groupBy("table", "key")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    return (
        entries.join(oversized_buckets, ["table", "key"], "left")
        .groupBy(
            "table", "key", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("has_company", F.col("block").isNotNull() | (F.size("members") > 1))
        .drop("block")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        pair_counts = np.prod(
            [column.value_lengths().to_numpy() for column in batch.columns], axis=0
        )
        for row_slice in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
            probes, members = batch[row_slice].columns
            probe_counts = probes.value_lengths().to_numpy()
            member_counts = members.value_lengths().to_numpy()
            values = np.concatenate([probes.flatten(), members.flatten()])
            distinct, node_ids = np.unique(values, return_inverse=True)

            row_idx, pair_idx = enumerate_items(pair_counts[row_slice])
            probe_idx, member_idx = np.divmod(pair_idx, member_counts[row_idx])
            left = node_ids[sizes_to_offsets(probe_counts)[row_idx] + probe_idx]
            right = node_ids[
                probe_counts.sum()
                + sizes_to_offsets(member_counts)[row_idx]
                + member_idx
            ]
            differing_bits = (distinct[left] ^ distinct[right]).view(np.uint64)
            is_match = np.bitwise_count(differing_bits) <= max_distance
            yield [
                distinct[endpoints]
                for endpoints in spanning_edges(
                    len(distinct), left[is_match], right[is_match]
                )
            ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    # bytes.lower() and bytes.split() handle only ASCII letters and whitespace, as intended here.
    words = [text.lower().split() for text in texts.to_pylist()]
    word_counts = np.fromiter(map(len, words), np.int64, len(words))
    buffer = b" ".join(
        [b"", *(b" ".join(text_words) for text_words in words if text_words), b""]
    )
    space_offsets = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" "))

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, position = enumerate_items(shingle_counts)
    first_word = sizes_to_offsets(word_counts)[text_idx] + position
    starts = space_offsets[first_word] + 1
    ends = space_offsets[first_word + np.minimum(word_counts[text_idx], shingle_words)]
    shingles = (buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_idx)
    )

    # Counting byte values and converting them to bit counts takes 8 passes instead of 64.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(words)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()]
