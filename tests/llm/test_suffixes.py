"""Tests for repeated-substring removal, checked against a brute-force window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    prose,
    add_conflicting_columns,
)
from tidemark.llm import queries
from tidemark.llm.suffixes.dedup import keyed_texts, remove_new_repeats, remove_repeats
from tidemark.llm.suffixes.index import SuffixIndex
from tidemark.llm.suffixes.sampling import MatchLengths
from tidemark.llm.tables import read_corpus_table


def reference_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, list[bytes]]]:
    """Return the removed byte spans and the retained segments of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(data) - window + 1) for data in encoded]
    window_counts = Counter(
        hash(data[i : i + window])
        for data, starts in zip(encoded, window_starts)
        for i in starts
    )
    results = []
    for data, starts in zip(encoded, window_starts):
        mask = bytearray(b"k" * len(data))
        for i in starts:
            if window_counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"r" * window
        segments = [data[slice(*match.span())] for match in re.finditer(b"k+", mask)]
        results.append(([match.span() for match in re.finditer(b"r+", mask)], segments))
    return results


def assert_removes_all_repeats(docs_df, lengths: MatchLengths, **options) -> None:
    rows = remove_repeats(docs_df, lengths, **options).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        map(tuple, docs_df.select("doc_id", "text").collect())
    )
    expected = reference_remove_repeats([row.text for row in rows], lengths.window)
    for row, (spans, segments) in zip(rows, expected):
        assert row.removed_spans == spans
        assert row.kept_bytes == b"".join(segments)
        assert row.kept_text == "".join(
            segment.decode(errors="ignore") for segment in segments
        )


def test_query_matches_brute_force_reference(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(b"".join(segments)).hexdigest(),
        )
        for doc, (spans, segments) in zip(
            docs, reference_remove_repeats([doc.text for doc in docs], 200)
        )
    ]
    assert (
        sorted(queries.repeat_removal_digests(spark, sample_dir).collect()) == expected
    )


def test_handles_edge_case_rows_boundary_length_repeats_and_long_texts(spark):
    rng = random.Random(1)
    min_length_text, too_short_text, split_text, duplicate_text = (
        prose(rng, 60)[:size] for size in (200, 199, 300, 300)
    )
    long_text = prose(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{min_length_text}>",
        min_length_text,
        f"<{too_short_text}>",
        f"[{too_short_text}]",
        split_text,
        split_text[:150],
        split_text[150:],
        "a" * 200,
        "b" * 201,
        "abc" * 50_000,
        long_text,
        long_text[65_400:65_900],
        f"ä{duplicate_text[:250]}ä".upper(),
        f"ö{duplicate_text[:250]}ö".upper(),
    ]
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, prose(rng, 60)),
    ]
    rows += [(None, long_text[:260]), (None, prose(rng, 60))]
    conflicting_columns = (
        "doc",
        "VERSION",
        "ranges",
        "bytes",
        "first",
        "kept_text",
        "removed_spans",
    )
    assert_removes_all_repeats(
        add_conflicting_columns(create_documents_df(spark, rows), *conflicting_columns),
        MatchLengths(),
    )


def test_splits_oversized_groups_without_missing_repeats(spark, many_partitions):
    rng = random.Random(2)

    def generate_noise(size: int) -> str:
        return "".join(rng.choices("a\x00", k=size))

    lines = [prose(rng, word_count) for word_count in (3, 5, 12)]
    texts = [
        generate_noise(rng.randint(0, 40)) + rng.choice(lines) + generate_noise(30)
        for _ in range(300)
    ]
    assert_removes_all_repeats(
        documents(spark, texts), MatchLengths(40, 10), batches=3, max_group=3
    )


def test_levels_merge_geometrically_and_still_match_later_batches(spark):
    rng = random.Random(3)
    texts = [prose(rng, 80) for _ in range(4)]
    with SuffixIndex(spark) as index:
        for doc_id, text in enumerate(texts):
            assert index.add(
                keyed_texts(create_documents_df(spark, [(doc_id, text)]))
            ).isEmpty()
        assert index.level_sizes == [2, 1, 1]
        matches_df = index.add(
            keyed_texts(create_documents_df(spark, [(9, texts[1][50:300])]))
        )
        assert index.level_sizes == [4, 1]
    assert {row.doc for row in matches_df.collect()} == {1, 9}
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_persisted_index_deduplicates_each_batch_against_earlier_batches(
    spark, tmp_path
):
    rng = random.Random(4)
    root = str(tmp_path / "the crawl's index")
    shared = prose(rng, 40)[:150]
    tail = prose(rng, 40)[:100]
    batches = [
        [f"{prose(rng, 40)} {shared} {prose(rng, 40)}", f"{shared} {tail}", None],
        [prose(rng, 80)],
        [f"{prose(rng, 20)} {shared} {tail}", prose(rng, 80)],
    ]
    indexed_rows: list[tuple] = []
    for texts in batches:
        rows = list(enumerate(texts, len(indexed_rows)))
        with SuffixIndex(spark, root=root) as index:
            deduplicated_df = remove_new_repeats(
                create_documents_df(spark, rows),
                create_documents_df(spark, indexed_rows),
                index,
            )
            actual = [
                row.removed_spans for row in deduplicated_df.orderBy("doc_id").collect()
            ]
        indexed_rows += rows
        expected = reference_remove_repeats([text for _, text in indexed_rows], 200)[
            -len(rows) :
        ]
        assert actual == [spans for spans, _ in expected]
    assert actual[0] and not actual[1] and index.level_sizes == [2, 1]
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_failed_job_leaves_persisted_index_unchanged(spark, tmp_path):
    batch_df = keyed_texts(documents(spark, [prose(random.Random(5), 80)]))
    with SuffixIndex(spark, root=str(tmp_path)) as index:
        index.add(batch_df)
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(InterruptedError), SuffixIndex(
        spark, root=str(tmp_path)
    ) as index:
        assert not index.add(batch_df).isEmpty()
        raise InterruptedError
    assert sorted(tmp_path.rglob("*")) == paths_before
    with pytest.raises(ValueError), SuffixIndex(
        spark, MatchLengths(100), str(tmp_path)
    ):
        pass


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), batches=3).collect() == []


def test_rejects_depth_too_large_for_window():
    with pytest.raises(ValueError):
        MatchLengths(window=20, depth=20)
