"""Executor-side language identification: feature extraction, linear SVMs and one-vs-one voting."""

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

UNDETERMINED = "und"

_FEATURE_BITS = 14
N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_ORDER = 3
# Fibonacci hashing: an odd multiplier (2^32 / golden ratio) spreads n-grams over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sigmoid slope that maps a margin of 1, the training target, to a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0


class Featurizer:
    """Extracts hashed character 1- to 3-grams from the lowercased letters of a full text."""

    def __init__(self):
        self.folded = np.zeros(0x110000, np.uint32)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Return a sparse unit vector as (indices, values), or None if the text has no letters."""
        symbols = self._fold(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32))
        is_letter = symbols != ord(" ")
        if not is_letter.any():
            return None
        symbols = symbols[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
        ngrams = [symbols * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_ORDER):
            ngrams.append((ngrams[-1][:-1] + symbols[length:]) * _HASH_MULTIPLIER)
        hashed = np.concatenate(ngrams) >> (32 - _FEATURE_BITS)
        counts = np.bincount(hashed)
        indices = np.flatnonzero(counts > 0)
        return indices, np.sqrt(counts[indices] / len(hashed), dtype=np.float32)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self.folded.take(code_points)
        if symbols.all():
            return symbols
        for code in np.unique(code_points[symbols == 0]):
            self.folded[code] = ord(
                chr(code).lower()[0] if chr(code).isalpha() else " "
            )
        return self.folded.take(code_points)


def mean_features(texts: Iterable[str]) -> np.ndarray:
    """Return the mean features of `texts` as a dense, L2-normalized vector."""
    total = np.zeros(N_FEATURES)
    for indices, values in filter(None, map(Featurizer(), texts)):
        total[indices] += values
    return total / max(np.linalg.norm(total), 1e-12)


def cluster_profiles(
    profiles: np.ndarray, members: np.ndarray, k: int
) -> list[np.ndarray]:
    """Recursively bisect `members` on the first principal component into `k` balanced clusters."""
    if k == 1:
        return [members]
    centred = profiles[members] - profiles[members].mean(axis=0)
    _, eigenvectors = np.linalg.eigh(centred @ centred.T)
    ordered = members[np.argsort(eigenvectors[:, -1], kind="stable")]
    k_low = k // 2
    low, high = np.split(ordered, [len(members) * k_low // k])
    return cluster_profiles(profiles, low, k_low) + cluster_profiles(
        profiles, high, k - k_low
    )


def train_svm(
    texts: Sequence[str], signs: Sequence[int], cost: float = 1.0, epochs: int = 12
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The training data is augmented with a short excerpt of each text. Long texts alone are so easily
    separated that the decision boundary would be poorly constrained for short ones.
    """
    rng = np.random.default_rng(0)
    featurize = Featurizer()
    examples = []
    for text, sign in zip(texts, signs):
        middle = len(text) // 2
        for sample in (text, text[middle : middle + rng.integers(8, 80)]):
            if features := featurize(sample):
                examples.append((*features, sign))
    weights = np.zeros(N_FEATURES)
    duals = np.zeros(len(examples))
    ridge = 0.5 / cost
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            indices, values, sign = examples[i]
            gradient = sign * (weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * sign * values
    return weights.astype(np.float32)


class OneVsOneClassifier(NamedTuple):
    """One-vs-one SVMs; `weights` has one column per pair of `classes`, in `combinations` order."""

    classes: list[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the top-voted class and a confidence from its minimum margin (the tiebreaker)."""
        votes = [0] * len(self.classes)
        minima = [np.inf] * len(self.classes)
        margins = (values @ self.weights.take(indices, axis=0)).tolist()
        for (i, j), margin in zip(combinations(range(len(votes)), 2), margins):
            votes[i if margin >= 0 else j] += 1
            minima[i], minima[j] = min(minima[i], margin), min(minima[j], -margin)
        best = max(range(len(votes)), key=lambda idx: (votes[idx], minima[idx]))
        return self.classes[best], float(
            1 / (1 + np.exp(-_CONFIDENCE_SLOPE * minima[best]))
        )


class LanguageModel(NamedTuple):
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(
        self, features: tuple[np.ndarray, np.ndarray] | None
    ) -> tuple[str, float]:
        """Return the predicted language and the lower of the family and language confidences."""
        if features is None or not self.languages:
            return UNDETERMINED, 0.0
        family, family_score = self.families.winner(*features)
        language, score = self.languages[family].winner(*features)
        return language, min(family_score, score)
