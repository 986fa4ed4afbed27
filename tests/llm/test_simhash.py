"""Tests comparing SimHash with a reference fingerprint and a brute-force all-pairs search."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.llm.graphs import reference_connected_components
from tidemark.llm import queries, simhash
from tidemark.llm.tables import read_corpus_table


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def find_hamming_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for left_id, right_id in combinations(fingerprints, 2)
        if ((fingerprints[left_id] ^ fingerprints[right_id]) % 2**64).bit_count()
        <= max_distance
    ]


def test_simhash_components_match_brute_force(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in docs}
    components = reference_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 4)
    )
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    tied_bits_text = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        tied_bits_text,
        prose(random.Random(1), 80_000),
        "y" * 400_000,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "fingerprint")
    rows = simhash.add_fingerprints(docs).orderBy("doc_id").collect()
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )
    assert {(row["described"], row["a.b"]) for row in rows} == {("mine", "mine")}


@pytest.mark.parametrize(("distance", "segments"), [(4, 2), (4, 3), (7, 4), (1, 3)])
def test_hamming_edges_match_brute_force_components_in_skewed_buckets(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        current = centre
        for _ in range(120):
            bits = rng.sample(range(64), rng.randint(1, distance + 1))
            flip_mask = sum(1 << bit for bit in bits)
            current ^= flip_mask
            fingerprints |= {(centre ^ flip_mask) - 2**63, current - 2**63}
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_hamming_edges(df, distance, segments, block_size=8).collect()
    expected = find_hamming_pairs({value: value for value in fingerprints}, distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_clusters_nulls_and_duplicates_and_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    dup_text = prose(rng, 50)
    null_id_text = prose(rng, 50)
    rows = [
        (7, dup_text),
        (7, dup_text),
        (9, dup_text.upper()),
        (None, dup_text),
        (None, null_id_text),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*rows, (3, None), (4, " ")]), "identity", "root"
    )

    clusters = (
        simhash.cluster_by_simhash(docs).select("doc_id", "component_id").collect()
    )
    expected = [(7, 7), (7, 7), (9, 7), (None, 7), (None, None), (3, 3), (4, 3)]
    assert sorted(map(tuple, clusters), key=str) == sorted(expected, key=str)

    deduplicated = simhash.deduplicate_by_simhash(docs)
    assert deduplicated.columns == docs.columns
    assert deduplicated.select("doc_id", "text", "identity").orderBy(
        "doc_id"
    ).collect() == [
        (None, null_id_text, "mine"),
        (3, None, "mine"),
        (7, dup_text, "mine"),
    ]


def test_deduplication_shuffles_texts_once(spark, many_partitions):
    result = simhash.deduplicate_by_simhash(
        documents(spark, ["one text", "ONE text", "another"])
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    num_join_sides = 2
    assert plan.count("Exchange") == num_join_sides
    assert sorted(result.collect()) == [(0, "one text"), (2, "another")]


def test_empty_input_has_no_clusters(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).collect() == []
