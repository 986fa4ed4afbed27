"""Byte-pair encoding (BPE) of arbitrarily long words by encoding short segments.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes: the first merge across a token boundary would also occur for that pair in isolation.
Two encodings that overlap by one token can therefore be spliced. A long word is encoded in chunks,
and a window around each chunk boundary is re-encoded, widening until its outer tokens are stable.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, pairwise

Tokens = list[bytes]

CHUNK_BYTES = 64
_BOUNDARY_TOKENS = 4
_SEGMENTS_PER_CALL = 4096


def encode_long_words(
    words: list[bytes],
    encode_fn: Callable[[list[bytes]], list[Tokens]],
    chunk_bytes: int = CHUNK_BYTES,
) -> list[Tokens]:
    """Return the same tokens as ``encode_fn(words)``, calling it only on short segments.

    Segments are batched across words and cached, so no segment is encoded twice.
    """
    cache: dict[bytes, Tokens] = {}

    def encode_and_cache(segments: Iterable[bytes]) -> None:
        for batch in batched(set(segments).difference(cache), _SEGMENTS_PER_CALL):
            cache.update(zip(batch, encode_fn(list(batch))))

    word_chunks = [list(map(bytes, batched(word, chunk_bytes))) for word in words]
    encode_and_cache(chain.from_iterable(word_chunks))
    encode_and_cache(
        b"".join(cache[left][-_BOUNDARY_TOKENS:] + cache[right][:_BOUNDARY_TOKENS])
        for chunks in word_chunks
        for left, right in pairwise(chunks)
    )
    encodings = [cache[chunks[0]].copy() for chunks in word_chunks]
    mergers = [
        _merge_chunks(tokens, chunks[1:], cache)
        for tokens, chunks in zip(encodings, word_chunks)
    ]
    while cache_misses := [
        segment for merger in mergers if (segment := next(merger, None))
    ]:
        encode_and_cache(cache_misses)
    return encodings


def _merge_chunks(
    tokens: Tokens, chunks: list[bytes], cache: dict[bytes, Tokens]
) -> Iterator[bytes]:
    """Merge ``chunks`` into ``tokens`` in place, yielding cache misses for the caller to encode."""
    for chunk in chunks:
        next_tokens = cache[chunk]
        lookback = lookahead = _BOUNDARY_TOKENS
        while True:
            window = tokens[-lookback:] + next_tokens[:lookahead]
            if (segment := b"".join(window)) not in cache:
                yield segment
            reencoded = cache[segment]
            if reencoded[-1] != window[-1] and lookahead < len(next_tokens):
                lookahead = len(next_tokens)
            elif reencoded[0] != window[0] and lookback < len(tokens):
                lookback *= 2
            else:
                break
        tokens[-lookback:] = reencoded + next_tokens[lookahead:]
