"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

Each task pre-tokenizes its texts into words and explodes uncached words into one row per byte. A
recursive query joins these rows with the merge table and merges each word's leftmost lowest-rank
pair until no merges remain. Decoding is an ordered aggregation. No shuffle is required.

Token IDs match tiktoken's output without special tokens. Null or empty text produces no tokens,
and invalid UTF-8 bytes are encoded as U+FFFD.
"""

import base64
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    to_list_array,
    enumerate_items,
    flat_bytes,
    sizes_to_offsets,
)
from tidemark.llm.long_words import Tokens, encode_long_words
from tidemark.llm.tasks import Columns, map_text_slices
from tidemark.llm.texts import valid_utf8_text

# Pre-tokenizer for 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query rescans the whole word for each merge, so its cost is quadratic in the word length.
# Words longer than this many bytes are encoded in chunks, then recombined into the exact result.
MAX_SQL_WORD_LENGTH = 512
_WORD_CACHE_SIZE = 500_000
_SLICE_BOUNDS = {"slice_bytes": 1 << 20, "slice_rows": 1 << 14}
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Each row is a token spanning bytes [start, stop) of a word. ``merged`` is the ID (and rank) of its
# merge with the next token. The chosen row is dropped and the next row extends to cover both spans.
_BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, merged, settled) AS (
    SELECT word, start, start + 1, token, next_token, merged, false
    FROM single_bytes LEFT JOIN merges USING (token, next_token)
    UNION ALL (
        WITH least AS (
            SELECT word, min((merged::BIGINT * 65536 + start) * 65536 + stop) AS packed
            FROM tokens WHERE NOT settled GROUP BY word
        ), chosen AS (
            SELECT word, (packed >> 32)::INTEGER AS formed,
                   ((packed >> 16) & 65535)::INTEGER AS pair_start,
                   (packed & 65535)::INTEGER AS seam
            FROM least
        ), contracted AS (
            SELECT word, stop, formed IS NULL AS settled,
                   if(tokens.start = seam, pair_start, tokens.start) AS start,
                   if(tokens.start = seam, formed, tokens.token) AS token,
                   if(stop = pair_start, formed, tokens.next_token) AS next_token
            FROM tokens JOIN chosen USING (word)
            WHERE tokens.start != coalesce(pair_start, -1)
        )
        SELECT word, start, stop, token, next_token, merged, settled
        FROM contracted LEFT JOIN merges USING (token, next_token)
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

# DuckDB's string_agg only supports text, so the bytes are hex-encoded for the aggregation.
_DECODE_IDS_SQL = """
SELECT sequence, count(*) AS known, unhex(string_agg(digits, '' ORDER BY place)) AS decoded
FROM ids JOIN spellings USING (token)
GROUP BY sequence
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token ``ranks``, also used as IDs, and the pre-tokenization ``pattern``."""

    ranks: dict[bytes, int]
    pattern: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )


def read_vocabulary(path: str | None = None, pattern: str = WORD_PATTERN) -> Vocabulary:
    """Read a file of ``<base64 token> <rank>`` lines. Executors do not need access to the file.

    Defaults to the 50k vocabulary in the directory given by ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation and add the ``token_ids`` array column."""
    encode_fn = _Codec(vocabulary).encode
    return map_text_slices(
        docs, valid_utf8_text(), encode_fn, "token_ids array<int>", **_SLICE_BOUNDS
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and add the ``decoded`` binary column.

    The result is empty for a null or empty array, and null if any ID is null or unknown.
    """
    ids = F.coalesce(F.col("token_ids"), F.array()).cast("array<bigint>")
    return map_text_slices(
        df, ids, _Codec(vocabulary).decode, "decoded binary", **_SLICE_BOUNDS
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` for a training shard, then decode the IDs in the same task.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    """
    result_schema = "n_tokens bigint, packed_ids binary, decoded binary"
    round_trip_fn = _Codec(vocabulary).encode_and_decode
    return map_text_slices(
        docs, valid_utf8_text(), round_trip_fn, result_schema, **_SLICE_BOUNDS
    )


class _Codec:
    """Per-task BPE codec with a DuckDB connection and a bounded cache of packed IDs by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Columns:
        return [_unpack_token_ids(self._packed_ids(texts))]

    def decode(self, sequences: pa.ListArray) -> Columns:
        sizes = sequences.value_lengths().to_numpy()
        sequence_idx, position = (
            indices.astype(np.int32) for indices in enumerate_items(sizes)
        )
        ids = pa.table(
            {"sequence": sequence_idx, "place": position, "token": sequences.flatten()}
        )
        decoded: list[bytes | None] = [None if size else b"" for size in sizes]
        for row in self._query(_DECODE_IDS_SQL, "ids", ids).to_pylist():
            if row["known"] == sizes[row["sequence"]]:
                decoded[row["sequence"]] = row["decoded"]
        return [decoded]

    def encode_and_decode(self, texts: pa.Array) -> Columns:
        packed = self._packed_ids(texts)
        sequences = _unpack_token_ids(packed)
        return [pc.list_value_length(sequences), packed, *self.decode(sequences)]

    def _packed_ids(self, texts: pa.Array) -> pa.Array:
        word_lists = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        long_words = self._learn(
            set(chain.from_iterable(word_lists)).difference(self._known)
        )
        packed = [b"".join(map(self._known.__getitem__, words)) for words in word_lists]
        for word in long_words:
            del self._known[word]
        return pa.array(packed, pa.binary())

    def _learn(self, words: Iterable[str]) -> list[str]:
        """Encode and cache new words. Return the long words, which the caller should evict."""
        short_words, long_words = [], []
        for word in words:
            word_bytes = word.encode()
            if word_bytes in self._ranks:
                self._known[word] = self._ranks[word_bytes].to_bytes(
                    _TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(word_bytes) <= MAX_SQL_WORD_LENGTH:
                short_words.append(word)
            else:
                long_words.append(word)
        if short_words:
            self._known.update(
                zip(
                    short_words, self._contract([word.encode() for word in short_words])
                )
            )
        token_lists = encode_long_words(
            [word.encode() for word in long_words], self._contract_to_tokens
        )
        for word, tokens in zip(long_words, token_lists):
            self._known[word] = np.fromiter(
                map(self._ranks.get, tokens), _TOKEN_ID_DTYPE
            ).tobytes()
        return long_words

    def _contract_to_tokens(self, words: list[bytes]) -> list[Tokens]:
        sequences = (
            np.frombuffer(packed, _TOKEN_ID_DTYPE).tolist()
            for packed in self._contract(words)
        )
        return [[self._spellings[token_id] for token_id in ids] for ids in sequences]

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """Run the recursive BPE merge query and return the packed token IDs for each word."""
        data, offsets = flat_bytes(pa.array(words, pa.binary()))
        word_idx, start = (
            indices.astype(np.int32) for indices in enumerate_items(np.diff(offsets))
        )
        token = self._byte_ids[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        byte_tokens = pa.table(
            {"word": word_idx, "start": start, "token": token, "next_token": next_token}
        )
        merged = self._query(_BPE_MERGE_SQL, "single_bytes", byte_tokens)
        packed = merged["token"].to_numpy().astype(_TOKEN_ID_DTYPE).tobytes()
        sizes = (
            np.bincount(merged["word"].to_numpy(), minlength=len(words))
            * _TOKEN_ID_DTYPE.itemsize
        )
        return [
            packed[begin:end]
            for begin, end in pairwise(sizes_to_offsets(sizes).tolist())
        ]

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return self._database.sql(sql).to_arrow_table()

    @cached_property
    def _spellings(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([value])] for value in range(256)], np.int32)

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """Create an in-memory database with the token table and all valid pair merges."""
        ranks = self._ranks
        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        tables = {
            "merges": dict(zip(("token", "next_token", "merged"), columns)),
            "spellings": {
                "token": np.fromiter(ranks.values(), np.int32),
                "digits": [token.hex() for token in ranks],
            },
        }
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, data in tables.items():
            connection.register("loaded", pa.table(data))
            connection.execute(f"CREATE TABLE {name} AS FROM loaded")
        return connection


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flat_bytes(packed)
    return to_list_array(
        data.view(_TOKEN_ID_DTYPE).astype(np.int32),
        np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize,
    )
