"""Build and intersect the posting lists of one positional index segment."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    ALPHANUMERIC,
    to_list_array,
    offsets,
    slice_by_size,
    expand_ranges,
    split_words,
)

_CANDIDATE_BATCH_SIZE = 1_000_000
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a single-row inverted index, numbering words consecutively across the documents.

    `gaps` holds the positions grouped by term, delta-encoded modulo 2^32.
    """
    words = split_words(docs["text"].to_pylist(), ALPHANUMERIC)
    keys = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    )
    columns = {
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
        "n_words": np.diff(words.starts),
        "terms": words.terms,
        "counts": np.bincount(words.codes).astype(np.int32),
    }
    row = {
        name: to_list_array([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        row | {"gaps": [np.diff(keys, prepend=0).astype("<u4").tobytes()]}
    )


class _Phrases(NamedTuple):
    """Distinct phrases of equal length; phrase i occurs in items `owners[first[i]:first[i + 1]]`."""

    codes: np.ndarray
    first: np.ndarray
    owners: np.ndarray


class QueryBlock(NamedTuple):
    """The encoded phrases of a batch of items, which can be searched for in any segment."""

    item_ids: pa.Array
    terms: pa.Array
    phrases: list[_Phrases]

    def to_bytes(self) -> bytes:
        """Serialize the block as a single-row Arrow IPC stream."""
        columns = {"item_ids": self.item_ids, "terms": self.terms}
        for name, dtype in zip(_Phrases._fields, (pa.int32(), pa.int64(), pa.int64())):
            arrays = [getattr(phrases, name).ravel() for phrases in self.phrases]
            columns[name] = pa.array(arrays, pa.list_(dtype))
        row = pa.record_batch(
            {name: to_list_array([0, len(col)], col) for name, col in columns.items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema) as stream:
            stream.write_batch(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QueryBlock":
        row = pa.ipc.open_stream(data).read_next_batch()
        phrases = []
        for fields in zip(*(row[name].flatten() for name in _Phrases._fields)):
            codes, owner_offsets, owners = (field.values.to_numpy() for field in fields)
            phrases.append(
                _Phrases(
                    codes.reshape(len(owner_offsets) - 1, -1), owner_offsets, owners
                )
            )
        return cls(row["item_ids"].flatten(), row["terms"].flatten(), phrases)


def build_query_block(
    item_ids: pa.Array, texts: Sequence[bytes], window: int | None
) -> QueryBlock:
    """Split items into sliding windows of `window` words, or one phrase each if it is None."""
    words = split_words(texts, ALPHANUMERIC)
    n_words = np.diff(words.starts)
    lengths = np.minimum(n_words, window) if window else n_words
    phrases = []
    for length in np.unique(lengths[lengths > 0]):
        items = np.flatnonzero(lengths == length)
        item_idx, starts = expand_ranges(
            words.starts[items], n_words[items] - length + 1
        )
        windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[starts]
        codes, phrase = np.unique(windows, axis=0, return_inverse=True)
        phrase, owner = np.divmod(
            np.unique(phrase.ravel() * len(items) + item_idx), len(items)
        )
        phrases.append(_Phrases(codes, offsets(np.bincount(phrase)), items[owner]))
    return QueryBlock(item_ids, words.terms, phrases)


class Segment:
    """An index segment with its postings decoded into a sorted array of (term, position) keys."""

    def __init__(self, row: pa.RecordBatch):
        self.docs = {name: row[name].flatten() for name in ("doc_id", "text_hash")}
        self.doc_starts = offsets(row["n_words"].flatten().to_numpy())
        self.terms = row["terms"].flatten()
        # Append a sentinel term with no postings for out-of-vocabulary words.
        self.counts = np.append(row["counts"].flatten().to_numpy(), 0)
        self.list_starts = offsets(self.counts)
        positions = np.cumsum(
            np.frombuffer(row["gaps"][0].as_buffer(), "<u4"), dtype=np.uint32
        )
        terms = np.repeat(np.arange(len(self.counts)), self.counts)
        self.keys = terms << _POSITION_BITS | positions

    def search(self, block: QueryBlock, slop: int) -> pa.RecordBatch:
        """Return the merged document spans matched by each item's phrases."""
        term_ids = (
            pc.index_in(block.terms, self.terms).fill_null(len(self.terms)).to_numpy()
        )
        spans = [np.empty((3, 0), np.int64)]
        for phrases in block.phrases:
            for phrase, start, end in self._matches(term_ids[phrases.codes], slop):
                owner_offset = phrases.first[phrase]
                match, entry = expand_ranges(
                    owner_offset, phrases.first[phrase + 1] - owner_offset
                )
                spans.append(
                    _merge_spans(phrases.owners[entry], start[match], end[match])
                )
        item, start, end = _merge_spans(*np.concatenate(spans, axis=1))
        doc = self._document(start)
        return pa.record_batch(
            {name: values.take(doc) for name, values in self.docs.items()}
            | {
                "item_id": block.item_ids.take(item),
                "start": start - self.doc_starts[doc],
                "end": end - self.doc_starts[doc],
            }
        )

    def _matches(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield matching spans by intersecting each phrase's posting lists, rarest term first."""
        length = phrases.shape[1]
        min_counts = self.counts[phrases].min(axis=1)
        candidates = np.flatnonzero(min_counts)
        for batch in slice_by_size(
            min_counts[candidates] + length, _CANDIDATE_BATCH_SIZE
        ):
            terms = phrases[candidates[batch]].astype(np.int64)
            term_order = np.argsort(self.counts[terms], axis=1, kind="stable")
            sorted_terms = np.take_along_axis(terms, term_order, axis=1)
            rarest = sorted_terms[:, 0]
            row, posting = expand_ranges(self.list_starts[rarest], self.counts[rarest])
            anchor = self.keys[posting] & _POSITION_MASK
            for step in range(1, length):
                shift = term_order[row, step] - term_order[row, 0]
                earliest = anchor + shift - slop * (shift < 0)
                within_slop = (
                    self._from(sorted_terms[row, step], earliest) <= earliest + slop
                )
                row = row[within_slop]
                anchor = anchor[within_slop]
            start = anchor - term_order[row, 0]
            last = start + length - 1
            if slop:
                start, last = self._tightest(terms, row, term_order[row, 0], anchor)
            valid = (last - start < length + slop) & (
                self._document(start) == self._document(last)
            )
            yield _merge_spans(
                candidates[batch][row[valid]], start[valid], last[valid] + 1
            )

    def _tightest(
        self,
        terms: np.ndarray,
        row: np.ndarray,
        anchor_col: np.ndarray,
        anchor: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive bounds of a minimal span containing the phrase's words in order."""
        length = terms.shape[1]
        start = anchor
        for col in reversed(range(length)):
            start = np.where(
                col < anchor_col, self._until(terms[row, col], start - 1), start
            )
        exists, last = start >= 0, start
        for col in range(1, length):
            last = self._from(terms[row, col], last + 1)
        exists = exists & (last < _POSITION_MASK)
        start = last
        for col in reversed(range(length - 1)):
            start = self._until(terms[row, col], start - 1)
        return np.where(exists, start, -1), np.where(exists, last, _POSITION_MASK)

    def _from(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or `_POSITION_MASK` if none."""
        base = term << _POSITION_BITS
        target = base + np.maximum(position, 0)
        key = self.keys.take(np.searchsorted(self.keys, target), mode="clip")
        return np.where(
            key >= target, np.minimum(key - base, _POSITION_MASK), _POSITION_MASK
        )

    def _until(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before `position`, or -1 if none."""
        base = term << _POSITION_BITS
        target = base + position
        key = self.keys.take(
            np.searchsorted(self.keys, target, "right") - 1, mode="clip"
        )
        return np.where(key <= target, np.maximum(key - base, -1), -1)

    def _document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, position, "right") - 1


def _merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per owner and return an array with rows owner, start and end."""
    starts = np.sort(owner << _POSITION_BITS | start)
    ends = np.sort(owner << _POSITION_BITS | end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return np.stack(
        [starts >> _POSITION_BITS, starts & _POSITION_MASK, ends & _POSITION_MASK]
    )
