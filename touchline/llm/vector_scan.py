"""Executor-side scoring of queries against posting lists."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import to_list_array, offsets, expand_ranges

_MAX_BATCH_CELLS = 2**20
# Far above the rounding error of an inner product, relative to the norms of its two vectors.
_ROUNDING_TOLERANCE = 1e-11


def to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to `dim`."""
    lengths = np.minimum(vectors.value_lengths().to_numpy(), dim)
    _, value_indices = expand_ranges(vectors.offsets.to_numpy()[:-1], lengths)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = vectors.values.to_numpy(False)[
        value_indices
    ]
    return matrix


def top_k_neighbours(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    dim: int,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` candidates by inner product, excluding its own id.

    Each block holds the query and candidate row indices to compare, and must include either all
    duplicates of a vector or none. Matrix products are used only for shortlisting, because their
    rounding depends on a vector's position. Shortlisted pairs are rescored by summing in dimension
    order, so a pair gets the same score in every posting list.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    query_vecs = to_matrix(queries["embedding"], dim)
    candidate_vecs = to_matrix(candidates["embedding"], dim)
    margin = (
        _ROUNDING_TOLERANCE
        * np.abs(query_vecs).sum(axis=1)
        * np.abs(candidate_vecs).max(initial=0)
    )
    is_eligible = _mark_first_copies(candidate_vecs, ids, k + 1)
    shortlist = _TopKCandidates(query_ids, ids, margin, k)
    for rows, columns in blocks:
        columns = columns[is_eligible[columns]]
        for batch_rows in np.array_split(
            rows, len(rows) * len(columns) // _MAX_BATCH_CELLS + 1
        ):
            shortlist.offer(
                batch_rows, columns, query_vecs[batch_rows] @ candidate_vecs[columns].T
            )

    row_idx, col_idx = shortlist.tighten()
    scores = np.zeros(len(row_idx))
    for query_component, candidate_component in zip(
        query_vecs.T.copy(), candidate_vecs.T.copy()
    ):
        scores += query_component[row_idx] * candidate_component[col_idx]

    order, _ = _top_k_per_row(row_idx, ids[col_idx], scores, k)
    neighbours = pa.StructArray.from_arrays(
        [-scores[order], ids[col_idx][order]], ["loss", "vec_id"]
    )
    list_offsets = offsets(np.bincount(row_idx[order], minlength=len(query_vecs)))
    return pa.record_batch(
        {"query_id": query_ids, "best": to_list_array(list_offsets, neighbours)}
    )


class _TopKCandidates:
    """Buffer of pairs that may be in a query's top `k`, given scores accurate to within `margin`.

    Each query has a score threshold (`floor`) that `k` other ids are known to reach. Thresholds
    are raised and the buffer is pruned whenever it doubles in size, so it holds roughly `k` pairs
    per query, plus ties, regardless of how many posting lists are scanned.
    """

    def __init__(
        self, query_ids: np.ndarray, ids: np.ndarray, margin: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.ids = ids
        self.margin = margin
        self.k = k
        self.floor = np.full(len(query_ids), -np.inf)
        self.pieces = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.room = 2 * k * len(query_ids)

    def offer(
        self, rows: np.ndarray, columns: np.ndarray, approx_scores: np.ndarray
    ) -> None:
        """Buffer the pairs in a `rows` by `columns` score matrix that meet their query's threshold."""
        # This many entries guarantee k distinct ids other than the query's own.
        depth = self.k + 1 + len(columns) - len(np.unique(self.ids[columns]))
        keep_mask = approx_scores >= self.floor[rows, None]
        over_limit = np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > depth)
        if len(over_limit):
            self._raise(
                rows[over_limit],
                np.partition(approx_scores[over_limit], -depth, axis=1)[:, -depth],
            )
            keep_mask[over_limit] = (
                approx_scores[over_limit] >= self.floor[rows[over_limit], None]
            )
        flat_idx = np.flatnonzero(keep_mask)
        row_idx = rows[flat_idx // len(columns)]
        col_idx = columns[flat_idx % len(columns)]
        not_self = self.query_ids[row_idx] != self.ids[col_idx]
        self.pieces.append(
            (
                row_idx[not_self],
                col_idx[not_self],
                approx_scores.ravel()[flat_idx[not_self]],
            )
        )
        self.room -= len(flat_idx)
        if self.room < 0:
            self.tighten()

    def tighten(self) -> tuple[np.ndarray, np.ndarray]:
        """Update the thresholds, prune the buffer and return the remaining row and column indices."""
        row_idx, col_idx, approx_scores = map(np.concatenate, zip(*self.pieces))
        order, ranks = _top_k_per_row(row_idx, self.ids[col_idx], approx_scores, self.k)
        kth = order[ranks == self.k - 1]
        self._raise(row_idx[kth], approx_scores[kth])
        keep_mask = approx_scores >= self.floor[row_idx]
        self.pieces = [
            (row_idx[keep_mask], col_idx[keep_mask], approx_scores[keep_mask])
        ]
        self.room = max(self.k * len(self.floor), np.count_nonzero(keep_mask))
        return row_idx[keep_mask], col_idx[keep_mask]

    def _raise(self, rows: np.ndarray, cutoff_scores: np.ndarray) -> None:
        self.floor[rows] = np.maximum(
            self.floor[rows], cutoff_scores - self.margin[rows]
        )


def _top_k_per_row(
    row_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's top `k` distinct ids, breaking ties by lowest id."""
    order = np.lexsort((-scores, ids, row_idx))
    order = order[_rank_in_group(row_idx[order], ids[order]) == 0]
    order = order[np.lexsort((-scores[order], row_idx[order]))]
    ranks = _rank_in_group(row_idx[order])
    return order[ranks < k], ranks[ranks < k]


def _mark_first_copies(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Flag the `max_copies` lowest ids per distinct vector; the rest would lose every tie-break."""
    row_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.lexsort((ids, group_ids))
    order = order[_rank_in_group(group_ids[order], ids[order]) == 0]
    return np.isin(
        np.arange(len(ids)), order[_rank_in_group(group_ids[order]) < max_copies]
    )


def _rank_in_group(*sorted_keys: np.ndarray) -> np.ndarray:
    positions = np.arange(len(sorted_keys[0]))
    is_group_start = np.any([keys != np.roll(keys, 1) for keys in sorted_keys], axis=0)
    return positions - np.maximum.accumulate(np.where(is_group_start, positions, 0))


def list_members(assignments: pa.ListArray) -> dict[int, np.ndarray]:
    """Build an inverted index from posting list id to row indices."""
    list_ids = assignments.flatten().to_numpy()
    rows = assignments.value_parent_indices().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(rows[order], starts[1:])))
