"""Vectorized n-gram operations for quality filtering, run on executors over batches of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from touchline.llm.arrays import TokenizedTexts, offsets, split_words

_WHITE_SPACE = b" \t\n\v\f\r"
_WHITE_SPACE_TO_SPACE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
# Classifies each byte as whitespace (0), a word character (1) or punctuation (2).
_BYTE_KIND = bytes(
    0 if byte in _WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Tokens never contain whitespace, so the hash of a space is a safe sentinel.
_REPEATED_TOKEN_HASH = np.uint64(xxh3_64_intdigest(b" "))


def _text_indices(tokens: TokenizedTexts) -> np.ndarray:
    """Return the index of the text that each token belongs to."""
    return np.repeat(np.arange(len(tokens.starts) - 1), np.diff(tokens.starts))


def split_tokens(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize UTF-8 texts into runs of word characters or punctuation, preserving case."""
    joined = b" ".join([b"", *texts, b""])
    kinds = np.frombuffer(joined.translate(_BYTE_KIND), np.uint8)
    boundaries = np.flatnonzero(kinds[1:] != kinds[:-1])
    is_token = kinds[boundaries[1:]] != 0
    token_offsets = offsets(np.diff(boundaries)[is_token])
    buffers = [
        None,
        pa.py_buffer(token_offsets),
        pa.py_buffer(joined.translate(None, _WHITE_SPACE)),
    ]
    tokens = pa.Array.from_buffers(
        pa.large_binary(), len(token_offsets) - 1, buffers
    ).dictionary_encode()
    starts = np.searchsorted(
        boundaries[:-1][is_token], offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(tokens.dictionary, tokens.indices.to_numpy(), starts)


def hashed_ngrams(
    texts: Sequence[bytes], order: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, for each n from 1 to `order`.

    A token equal to the previous one in its text is replaced by a shared sentinel. Otherwise,
    consecutive repeats would be spread over one bigram per word, each too rare to be a signal.
    """
    tokens = split_tokens(texts)
    terms = tokens.terms.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64)[tokens.codes]
    text_idx = _text_indices(tokens)
    ngram_hashes = np.zeros_like(hashes)
    hashes[1:][
        (np.diff(tokens.codes) == 0) & (np.diff(text_idx) == 0)
    ] = _REPEATED_TOKEN_HASH
    for shift in range(order):
        count = max(0, len(hashes) - shift)
        ngram_hashes = (ngram_hashes[:count] + hashes[shift:]) * _HASH_MULTIPLIER
        same_text = text_idx[:count] == text_idx[shift:]
        yield text_idx[:count][same_text], (
            (ngram_hashes[same_text] >> 32) * n_buckets >> 32
        ).astype(np.int64)


def repeated_word_counts(texts: Sequence[bytes], width: int) -> np.ndarray:
    """Count the words in each text covered by a `width`-word n-gram that repeats in that text.

    Matching is exact and uses prefix doubling: equal n-grams share an id, and the ids of two
    shorter n-grams form the key of a longer one. Unique n-grams are pruned at each step.
    """
    words = split_words(texts, _WHITE_SPACE_TO_SPACE)
    text_idx = _text_indices(words)
    n_words = len(words.codes)
    positions = np.arange(n_words)
    keys = text_idx << 32 | words.codes
    span = 1
    while True:
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(codes)[codes] > 1
        positions = positions[is_repeated]
        if span == width:
            break
        ngram_ids = np.full(n_words, -1)
        ngram_ids[positions] = codes[is_repeated]
        step = min(span, width - span)
        span += step
        positions = positions[positions + span <= words.starts[text_idx[positions] + 1]]
        positions = positions[ngram_ids[positions + step] >= 0]
        keys = ngram_ids[positions] << 32 | ngram_ids[positions + step]
    covered_words = np.minimum(np.diff(positions, append=n_words), width)
    return np.bincount(text_idx[positions], covered_words, len(texts)).astype(np.int64)
