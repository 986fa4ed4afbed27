"""Spark text column expressions, and flat character and word arrays for use inside tasks."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.arrays import HASH_MULTIPLIER, sizes_to_offsets, true_runs
from tidemark.llm.tasks import SLICE_BYTES

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
# Unicode has no letters or digits beyond its first four planes.
_SCRIPT_CODES = 4 << 16


def text_bytes() -> Column:
    """Cast ``text`` to binary, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


class Characters:
    """The concatenated code points of a batch of texts, with a line feed after each text.

    A word is a run of letters, marks and digits of any script.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.count = len(strings)
        self.sizes = np.fromiter(map(len, strings), np.int64, self.count) + 1
        self.offsets = sizes_to_offsets(self.sizes)
        self.codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )

    @cached_property
    def folded(self) -> np.ndarray:
        """The lowercased code points, with non-word characters set to zero."""
        return _character_folding_table().take(self.codes)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and exclusive end offsets of each word."""
        return true_runs(self.folded != 0)

    @cached_property
    def word_counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.words[0], self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute 32-bit hashes of case-folded substrings, each in constant time."""
        prefix_sums, inverse_powers = self._polynomial
        value = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        return (((value ^ (value >> 31)) * HASH_MULTIPLIER) >> 32).astype(np.uint32)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.codes)
        powers, inverses = (
            _default_hash_powers() if size <= 2 * SLICE_BYTES else _hash_powers(size)
        )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.folded * powers[:size], out=prefix_sums[1:])
        return prefix_sums, inverses


@cache
def categories() -> np.ndarray:
    """Return the first letter of the Unicode category of every code point."""
    table = np.full(sys.maxunicode + 1, b"C")
    table[:_SCRIPT_CODES] = [
        unicodedata.category(chr(code))[0] for code in range(_SCRIPT_CODES)
    ]
    return table


@cache
def _character_folding_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    word_codes = np.flatnonzero(np.isin(categories(), [b"L", b"M", b"N"]))
    table[word_codes] = [ord(chr(code).lower()[0]) for code in word_codes.tolist()]
    return table


def _hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(size, HASH_MULTIPLIER)), np.cumprod(
        np.full(size, _HASH_MULTIPLIER_INVERSE)
    )


@cache
def _default_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _hash_powers(2 * SLICE_BYTES)
