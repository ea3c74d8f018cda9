"""Executor-side shingling and MinHash sketches for near-duplicate detection."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from touchline.llm.arrays import NON_SPACE, split_words


def deterministic_randoms(seed: str, count: int) -> np.ndarray:
    """Return odd pseudorandom 64-bit integers that are identical on every machine."""
    return np.array(
        [xxh3_64_intdigest(seed.encode(), n) | 1 for n in range(count)], np.uint64
    )


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, NON_SPACE)
    terms = words.terms.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64)[words.codes]
    factors = deterministic_randoms("shingle", width)
    n_windows = max(0, len(hashes) - width + 1)
    window_hashes = sum(
        hashes[i : i + n_windows] * factor for i, factor in enumerate(factors)
    )
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            text_hash = (hashes[start:end] * factors[: end - start]).sum(keepdims=True)
            sets.append(text_hash[: end - start])
    return sets


class OnePermutationHash:
    """MinHash from a single hash per shingle (Li, Owen and Zhang, 2012).

    The hash range is split into one bin per signature row, and each bin keeps its minimum. An
    empty bin probes the others in its own random order and copies the first non-empty one, which
    is the optimal densification of Shrivastava (2017).
    """

    def __init__(self, bands: int, rows: int):
        n_bins = bands * rows
        self.bin_starts = np.array(
            [(n << 64) // n_bins for n in range(n_bins)], np.uint64
        )
        probe_keys = deterministic_randoms("probe", n_bins * n_bins).reshape(
            n_bins, n_bins
        )
        self.probed_at = probe_keys.argsort(axis=1).astype(np.uint16)
        self.factors = deterministic_randoms("band", n_bins).reshape(bands, rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature of a sorted, non-empty shingle set."""
        min_indices = np.searchsorted(shingles, self.bin_starts)
        is_empty = min_indices == np.concatenate([min_indices[1:], [len(shingles)]])
        if is_empty.any():
            filled = np.flatnonzero(~is_empty)
            source_bins = filled[
                self.probed_at[is_empty].take(filled, axis=1).argmin(axis=1)
            ]
            min_indices[is_empty] = min_indices[source_bins]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, shared by sets whose signatures match in that band."""
        if not len(shingles):
            return np.empty(0, np.int64)
        banded = self.signature(shingles).reshape(self.factors.shape)
        return (banded * self.factors).sum(axis=1).view(np.int64)
