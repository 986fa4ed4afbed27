"""Tests that chunked BPE encoding matches whole-word encoding for arbitrary vocabularies."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.long_words import CHUNK_BYTES, encode_long_words


def make_recording_bpe_encoder(merges: list[bytes], calls: list[bytes]):
    """Return a naive BPE encoder for rank-ordered ``merges`` that logs each word to ``calls``."""

    def encode_word(word: bytes) -> list[bytes]:
        calls.append(word)
        tokens = [bytes([value]) for value in word]
        while candidates := [
            (merges.index(left + right), i)
            for i, (left, right) in enumerate(pairwise(tokens))
            if left + right in merges
        ]:
            rank, i = min(candidates)
            tokens[i : i + 2] = [merges[rank]]
        return tokens

    return lambda words: list(map(encode_word, words))


def spellings(min_size: int, max_size: int):
    return st.text("abc", min_size=min_size, max_size=max_size).map(str.encode)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(spellings(2, 4), min_size=8),
    st.lists(spellings(1, 120)),
    st.integers(1, 20),
)
def test_chunked_encoding_matches_whole_word_encoding(merges, words, chunk_bytes):
    encode = make_recording_bpe_encoder(merges, [])
    assert encode_long_words(words, encode, chunk_bytes) == encode(words)


def test_last_byte_can_change_all_preceding_tokens():
    word = bytes(range(101))
    encode = make_recording_bpe_encoder(
        [bytes(pair) for pair in pairwise(word)][::-1], []
    )
    assert encode_long_words([word], encode, 10) == encode([word])


def test_long_run_misaligned_with_chunks_needs_few_short_encoder_inputs():
    calls = []
    [tokens] = encode_long_words(
        [b" " + b"a" * 100_000], make_recording_bpe_encoder([b"aa", b"aaaa"], calls)
    )
    assert tokens == [b" ", *[b"aaaa"] * 25_000]
    assert len(calls) < 20 and max(map(len, calls)) < 2 * CHUNK_BYTES
