"""Tests that BPE encoding matches tiktoken and round-trips exactly."""

import hashlib
import random
import struct

import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    prose,
    add_conflicting_columns,
)
from tidemark.llm import byte_pairs, queries
from tidemark.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def vocabulary() -> byte_pairs.Vocabulary:
    return byte_pairs.read_vocabulary()


def reference_token_ids(
    vocabulary: byte_pairs.Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def test_token_digests_match_tiktoken(spark, sample_dir, vocabulary):
    docs = read_corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        for doc, ids in zip(
            docs, reference_token_ids(vocabulary, [doc.text for doc in docs])
        )
    ]
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == expected


def test_edge_case_texts_and_long_words_round_trip(spark, vocabulary):
    rng = random.Random(3)
    limit = byte_pairs.MAX_SQL_WORD_LENGTH
    texts = [
        *EDGE_CASE_TEXTS,
        *("a" * size for size in (2, 3, 5, limit, limit + 1, 30_001)),
        " " * 700 + "." * 999 + "\n" * 33,
        prose(rng, 3000).replace(" ", ""),
        prose(rng, 200_000),
        "".join(f"{chr(code_point)}{chr(code_point)}a " for code_point in range(0x800)),
    ]
    docs = add_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    result = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary)
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert result.columns == docs.columns
    assert [row.token_ids for row in rows] == reference_token_ids(vocabulary, texts)
    assert [bytes(row.decoded).decode() for row in rows] == [
        text or "" for text in texts
    ]


def test_encode_handles_merges_that_create_lower_rank_pairs(spark):
    rng = random.Random(4)
    subwords = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(subwords)
    tokens = [bytes([value]) for value in range(256)] + [
        subword.encode() for subword in subwords
    ]
    shuffled_vocab = byte_pairs.Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(60), 700, 2000]]
    rows = sorted(byte_pairs.encode(documents(spark, texts), shuffled_vocab).collect())
    assert [row.token_ids for row in rows] == reference_token_ids(shuffled_vocab, texts)


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    sequences = [[valid_id], [valid_id, 10**6], [None, valid_id], [], None]
    df = spark.createDataFrame(
        [(ids,) for ids in sequences], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in byte_pairs.decode(df, vocabulary).collect()]
    assert decoded == [b"a", None, None, b"", b""]


def test_preserves_duplicate_rows_and_handles_empty_input(spark, vocabulary):
    docs = create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    result = byte_pairs.encode_and_decode(docs, vocabulary)
    assert result.select("doc_id", "n_tokens").collect() == [(1, 2), (1, 2), (None, 0)]
    assert (
        byte_pairs.encode_and_decode(documents(spark, []), vocabulary).collect() == []
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        byte_pairs.Vocabulary({b"a": 0})
