"""In-memory part of the vector index: balanced centroids and their nearest-neighbor graph.

All points lie on the unit sphere, and all distances are squared.
"""

import numpy as np

# Keeps distance ratios meaningful for a point that coincides with a centroid.
_MIN_DISTANCE = 1e-9
_SPLIT_ITERATIONS = 8
_MAX_CELLS_PER_BATCH = 2**22


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length without overflow or underflow; zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)


def augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Add a coordinate that reduces maximum inner product search to nearest-neighbor search.

    See Neyshabur and Srebro (2015).
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalize(queries), np.zeros(len(queries))])


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * points @ others.T, 0) + _MIN_DISTANCE


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit the centroids of `k` equal-sized clusters by bisecting k-means with fixed split sizes."""
    if k == 1:
        return l2_normalize(points.mean(axis=0, keepdims=True))
    split_index = len(points) * (k // 2) // k
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argsort(points @ direction, kind="stable")
        low = points[order[:split_index]]
        high = points[order[split_index:]]
        direction = high.mean(axis=0) - low.mean(axis=0)
    child_centroids = fit_balanced_centroids(low, k // 2), fit_balanced_centroids(
        high, k - k // 2
    )
    return np.concatenate(child_centroids)


class CentroidGraph:
    """Nearest-neighbor graph of centroids; each also links to the next, so all are reachable."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        _, unique_indices = np.unique(centroids, axis=0, return_index=True)
        self.centroids = centroids[np.sort(unique_indices)]
        n_centroids = len(self.centroids)
        neighbors, _ = self._nearest(self.centroids, degree + 1)
        self.links = np.column_stack(
            [neighbors, (np.arange(n_centroids) + 1) % n_centroids]
        )
        self.entries = np.unique(np.linspace(0, n_centroids - 1, degree).astype(int))

    def assign(
        self, points: np.ndarray, replicas: int, slack: float
    ) -> list[np.ndarray]:
        """Assign each point to its nearest posting list and to others at most `slack` times as far.

        A list is skipped if its centroid is closer to an already selected centroid than to the
        point, since a query that probes one of the two will usually probe both.
        """
        list_ids, dists = self._nearest(points, replicas)
        selected = dists <= slack * dists[:, :1]
        for i in range(1, list_ids.shape[1]):
            for j in range(i):
                pair = self.centroids[list_ids[:, i]], self.centroids[list_ids[:, j]]
                centroid_dists = 2 - 2 * np.einsum("ij,ij->i", *pair)
                selected[:, i] &= ~(selected[:, j] & (centroid_dists < dists[:, i]))
        return [row[mask] for row, mask in zip(list_ids, selected)]

    def route(
        self, query: np.ndarray, ratio: float, beam_width: int = 16
    ) -> np.ndarray:
        """Beam-search for `query`; return lists within `ratio` times the minimum distance found."""
        visited = np.empty(0, int)
        dists = np.empty(0)
        frontier = self.entries
        expanded = np.empty(0, bool)
        unvisited = np.ones(len(self.centroids), bool)
        while len(frontier):
            unvisited[frontier] = False
            visited = np.concatenate([visited, frontier])
            dists = np.concatenate(
                [dists, pairwise_squared_distances(query, self.centroids[frontier])]
            )
            expanded = np.concatenate([expanded, np.zeros(len(frontier), bool)])
            max_dist = max(ratio * dists.min(), np.sort(dists)[:beam_width][-1])
            to_expand = (dists <= max_dist) & ~expanded
            expanded |= to_expand
            is_neighbor = np.zeros_like(unvisited)
            is_neighbor[self.links[visited[to_expand]]] = True
            frontier = np.flatnonzero(is_neighbor & unvisited)
        return np.sort(visited[dists <= ratio * dists.min()])

    def _nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        k = min(k, len(self.centroids))
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(self.centroids))
        list_ids = []
        dists = []
        for start in range(0, len(points), batch_size):
            matrix = pairwise_squared_distances(
                points[start : start + batch_size], self.centroids
            )
            top_k = np.argpartition(matrix, k - 1, axis=1)[:, :k]
            order = np.take_along_axis(matrix, top_k, axis=1).argsort(
                axis=1, kind="stable"
            )
            list_ids.append(np.take_along_axis(top_k, order, axis=1))
            dists.append(np.take_along_axis(matrix, list_ids[-1], axis=1))
        return np.concatenate(list_ids), np.concatenate(dists)
