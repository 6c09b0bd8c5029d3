"""In-memory components of the posting-list index: balanced centroids and their search graph."""

from __future__ import annotations

import numpy as np

from loadstone.llm.vectors import top_k_indices, offsets_within_runs

_BISECTION_STEPS = 8
_NUM_NEIGHBOUR_EDGES = 32
_ROW_BATCH_SIZE = 256


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow. All-zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.sqrt(deterministic_row_sums(scaled * scaled))[:, None]
    return scaled / np.where(norms > 0, norms, 1)


def deterministic_row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row from left to right, so that identical rows give identical sums in any batch."""
    return np.cumsum(matrix, axis=1)[:, -1]


def fit_balanced_centroids(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to `max_centroids` distinct unit-norm centroids over equally sized clusters.

    Uses bisecting k-means, with each split constrained to keep cluster sizes balanced.
    """
    rng = np.random.default_rng(0)
    centroids = []
    stack = [(points, min(max_centroids, len(points)))]
    while stack:
        members, num_clusters = stack.pop()
        if num_clusters == 1:
            centroids.append(members.mean(axis=0))
            continue
        size = len(members) * (num_clusters // 2) // num_clusters
        direction = rng.normal(size=members.shape[1])
        for _ in range(_BISECTION_STEPS):
            low, high = np.split(
                members[np.argsort(members @ direction, kind="stable")], [size]
            )
            direction = high.mean(axis=0) - low.mean(axis=0)
        stack += [(low, num_clusters // 2), (high, num_clusters - num_clusters // 2)]
    return np.unique(normalise_rows(np.array(centroids)).astype(np.float32), axis=0)


class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours and reverse nearest neighbours.

    Skip links at index offsets 1, 4, 16 and so on keep the graph connected.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        count = len(centroids)
        nearest = [
            np.argsort(-(batch @ centroids.T))[:, :_NUM_NEIGHBOUR_EDGES].copy()
            for batch in np.split(
                centroids, range(_ROW_BATCH_SIZE, count, _ROW_BATCH_SIZE)
            )
        ]
        skips = (
            np.arange(count)[:, None] + 4 ** np.arange((count.bit_length() + 1) // 2)
        ) % count
        forward = np.hstack([skips, np.vstack(nearest)])
        sources, ranks = np.indices(forward.shape)
        is_knn_edge = ranks >= skips.shape[1]
        sources, targets, ranks = (
            np.append(outgoing, reverse[is_knn_edge])
            for outgoing, reverse in (
                (sources, forward),
                (forward, sources),
                (ranks, ranks),
            )
        )
        top_k = top_k_indices(sources, targets, -ranks, forward.shape[1])
        # Pad unused edge slots with self-loops, which the search never follows.
        self._edges = np.indices(forward.shape)[0]
        self._edges[sources[top_k], offsets_within_runs(sources[top_k])] = targets[
            top_k
        ]

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's approximate `k` nearest centroids and squared distances.

        Results are sorted nearest first.
        """
        k = min(k, len(self.centroids))
        batch_results = [
            self._search(points[start : start + _ROW_BATCH_SIZE].astype(np.float32), k)
            for start in range(0, len(points), _ROW_BATCH_SIZE)
        ]
        nodes, distances = map(np.vstack, zip(*batch_results))
        order = np.lexsort((nodes, distances))
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(
            distances, order, 1
        )

    def _search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search of width `k`, expanding every point's nearest open node per step."""
        rows = np.arange(len(points))[:, None]
        nodes = np.tile(np.arange(k) * len(self.centroids) // k, (len(points), 1))
        distances = self._distances(points, nodes)
        is_open = np.ones(nodes.shape, bool)
        is_visited = np.zeros((len(points), len(self.centroids)), bool)
        is_visited[rows, nodes] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            expanded = np.where(is_open[active], distances[active], np.inf).argmin(
                axis=1
            )
            is_open[active, expanded] = False
            neighbours = self._edges[nodes[active, expanded]]
            is_new = ~is_visited[active[:, None], neighbours]
            is_visited[active[:, None], neighbours] = True
            new_distances = np.where(
                is_new, self._distances(points[active], neighbours), np.inf
            )
            top_k = np.argpartition(
                np.hstack([distances[active], new_distances]), k - 1
            )[:, :k]
            for beam, added in (
                (nodes, neighbours),
                (distances, new_distances),
                (is_open, is_new),
            ):
                beam[active] = np.take_along_axis(
                    np.hstack([beam[active], added]), top_k, 1
                )
        return nodes, distances

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.maximum(
            2 - 2 * np.einsum("pnd,pd->pn", self.centroids[nodes], points), 0
        )
