"""Inverted multi-index (Babenko and Lempitsky, 2012) over L2-normalized vectors.

Each half of a vector is quantized with its own codebook, and a pair of centroids defines a *cell*.
The squared distance to a cell is the sum over both halves, so a heap can enumerate cells nearest
first without a full scan. For unit vectors, a smaller distance means a higher cosine similarity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LLOYD_ITERATIONS = 12
_CALIBRATION_QUERIES = 1000
# Side length of the square tiles of cells on the heap. Iterating per cell in Python would be slow.
_PROBE_GRID_SIZE = 32
# Floating-point rounding in matrix products varies with the batch shape.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks for both vector halves, and the number of cells to probe (``depth``)."""

    front: np.ndarray
    back: np.ndarray
    depth: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, top_k: int, recall: float
    ) -> MultiIndex:
        """Run k-means on each half and calibrate the probe depth to reach ``recall`` on the sample.

        Recall is measured against a brute-force search of the sample. Neighbours are closer in a
        larger table, so the same depth gives higher recall there.
        """
        vectors = l2_normalize(sample)
        halves = np.hsplit(vectors, [vectors.shape[1] // 2])
        index = cls(*(_fit_kmeans(half, num_centroids) for half in halves))
        cells, depths = index.cells_of(sample), [1]
        for row, query in enumerate(vectors[:_CALIBRATION_QUERIES]):
            cosines = vectors @ query
            cosines[row] = np.inf
            k = min(top_k, len(vectors) - 1)
            nearest = np.setdiff1d(np.argpartition(-cosines, k)[: k + 1], row)
            distances = np.add.outer(*index.distances(query)).ravel()
            depths += [
                np.count_nonzero(distances <= distances[cell])
                for cell in cells[nearest]
            ]
        return replace(index, depth=int(np.quantile(depths, recall, method="higher")))

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.front.shape[1] + self.back.shape[1]

    @property
    def cells(self) -> int:
        """The total number of cells."""
        return len(self.front) * len(self.back)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each half to its centroids, minus a constant per half."""
        front, back = np.split(l2_normalize(vectors), [self.front.shape[1]], axis=-1)
        return _distances(front, self.front), _distances(back, self.back)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        front, back = self.distances(vectors)
        return front.argmin(axis=1) * len(self.back) + back.argmin(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in order of increasing distance from ``query``."""
        for cells, _ in self._shells(query):
            yield from cells.tolist()

    def probe(
        self, query: np.ndarray, cell_sizes: np.ndarray, min_entries: int
    ) -> tuple[np.ndarray, float]:
        """Return the non-empty cells to search, along with the search radius.

        Probes ``depth`` cells, then continues until they contain at least ``min_entries`` entries.
        The radius is the squared distance that separates the probed cells from the rest.
        """
        visited, depth, radius = [], self.depth, np.inf
        for cells, distances in self._shells(query):
            sizes = cell_sizes[cells]
            cutoff = max(depth - 1, np.searchsorted(sizes.cumsum(), min_entries))
            if cutoff < len(cells):
                radius = distances[cutoff] + _ROUNDING_TOLERANCE
            visited.append(cells[(sizes > 0) & (distances <= radius)])
            if radius < np.inf:
                break
            depth = depth - len(cells)
            min_entries = min_entries - sizes.sum()
        return np.concatenate(visited), radius

    def _shells(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of cells with their distances from ``query``, nearest first."""
        front, back = self.distances(query)
        rows = np.argsort(front, kind="stable")
        columns = np.argsort(back, kind="stable")
        front, back = front[rows], back[columns]
        frontier = [(front[0] + back[0], 0, 0)]
        cells = np.zeros(0, np.int64)
        distances = np.zeros(0)
        while frontier:
            _, i, j = heapq.heappop(frontier)
            next_i = i + _PROBE_GRID_SIZE
            next_j = j + _PROBE_GRID_SIZE
            if next_j < len(back):
                heapq.heappush(frontier, (front[i] + back[next_j], i, next_j))
            if j == 0 and next_i < len(front):
                heapq.heappush(frontier, (front[next_i] + back[0], next_i, 0))
            cells = np.append(
                cells, np.add.outer(rows[i:next_i] * len(back), columns[j:next_j])
            )
            distances = np.append(
                distances, np.add.outer(front[i:next_i], back[j:next_j])
            )
            # The next tile's corner is a lower bound on the distance of every unvisited cell.
            is_pending = distances >= (frontier[0][0] if frontier else np.inf)
            ready = np.flatnonzero(~is_pending)
            ready = ready[np.argsort(distances[ready])]
            yield cells[ready], distances[ready]
            cells = cells[is_pending]
            distances = distances[is_pending]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. The vectors must be non-zero."""
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def exact_cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute cosine similarities with a fixed summation order, so identical vectors always tie.

    ``query`` is either a single vector or one vector per row of ``vectors``.
    """
    query = _rescale(query)
    vectors = _rescale(vectors)
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt(
        (query * query).sum(axis=-1)
    )
    return (vectors * query).sum(axis=1) / norms


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to prevent overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run k-means and return at most ``num_centroids`` centroids."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_centroids
    ]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids
