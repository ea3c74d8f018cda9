"""Executor-side helpers for size-bounded batching, word tokenization and range expansion."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    sep_bytes = bytes(separators)
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(sep_bytes, b" " * len(sep_bytes)))
    )


# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
# Words are runs of anything but ASCII whitespace.
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes` index `terms`; text i spans `starts[i]:starts[i + 1]`."""

    terms: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words without allocating a Python object per word."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    begins, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        *map(pa.py_buffer, (offsets(ends - begins), joined.translate(None, b" "))),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(begins), buffers
    ).dictionary_encode()
    starts = np.searchsorted(begins, offsets([len(text) + 1 for text in texts]))
    return TokenizedTexts(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), starts
    )


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning the range index and the value of each element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - offsets(lengths)[:-1])[range_ids],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`, or that hold a single item."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `limit` bytes of `text`, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def to_list_array(
    bounds: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from `values`, using `bounds` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
