"""Build and search one shard of a vector index, clustered into cells of nearby vectors.

Vectors are quantized relative to their cell's centroid. Small residuals keep the quantization error
low and allow whole cells to be pruned with the triangle inequality.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sponsorlens.llm import arrays, bit_codes

_TWO_MEANS_PASSES = 3
_PAIRS_PER_BATCH = 2**16
_COMPONENTS_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-9


class Cell(NamedTuple):
    """A centroid plus each vector's id, components, count of duplicates with smaller ids, and binary code."""

    centre: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    earlier_copies: np.ndarray
    bits: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray

    def contenders(self, k: int) -> "Cell":
        """Return the cell without duplicates that can never rank in the top `k`.

        Ties are broken by smallest id. Up to `k + 1` copies are kept, as one may be the query itself.
        """
        return Cell(
            self.centre, *(field[self.earlier_copies <= k] for field in self[1:])
        )


def make_cells(
    ids: np.ndarray, points: np.ndarray, max_cell_rows: int, rotation_matrix: np.ndarray
) -> Iterator[Cell]:
    """Bisect vectors into cells of at most `max_cell_rows` rows. The input must be sorted by id."""
    duplicate_counts = _count_earlier_duplicates(points)
    pending_clusters = [np.arange(len(ids))]
    while pending_clusters:
        rows = pending_clusters.pop()
        centroid = points[rows].mean(axis=0, dtype=np.float64)
        residuals = points[rows] - centroid
        if len(rows) > max_cell_rows:
            pending_clusters += [
                rows[cluster] for cluster in _bisect_cluster(residuals)
            ]
        else:
            yield Cell(
                centroid,
                ids[rows],
                points[rows],
                duplicate_counts[rows],
                *bit_codes.encode(residuals, rotation_matrix)
            )


def _count_earlier_duplicates(points: np.ndarray) -> np.ndarray:
    point_bytes = arrays.binary_array(
        points.ravel(), np.arange(len(points) + 1) * points.shape[1]
    )
    group_ids = point_bytes.dictionary_encode().indices.to_numpy()
    counts = np.empty(len(points), np.int32)
    counts[np.argsort(group_ids, kind="stable")] = arrays.concat_ranges(
        0, np.bincount(group_ids)
    )
    return counts


def _bisect_cluster(residuals: np.ndarray) -> list[np.ndarray]:
    """Split a cluster with 2-means and return the row indices of both subclusters.

    Each gets at least an eighth of the rows so that outliers and duplicates can't stall the split.
    """
    min_size = max(len(residuals) // 8, 1)
    direction = residuals[np.linalg.norm(residuals, axis=1).argmax()]
    threshold = 0.0
    for _ in range(_TWO_MEANS_PASSES):
        projections = residuals @ direction
        split_index = np.clip(
            np.count_nonzero(projections <= threshold),
            min_size,
            len(residuals) - min_size,
        )
        clusters = np.split(np.argsort(projections, kind="stable"), [split_index])
        left_mean, right_mean = (
            residuals[cluster].mean(axis=0) for cluster in clusters
        )
        direction = right_mean - left_mean
        threshold = (right_mean @ right_mean - left_mean @ left_mean) / 2
    return clusters


class Search:
    """State of a k-nearest-neighbour search: the current top `k` per query and distance computation counts.

    Results are sorted by ascending distance. Empty slots hold NaN, which sorts last and prunes nothing.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        confidence: float,
        rotation_matrix: np.ndarray,
    ):
        self._query_ids = query_ids
        self._queries = queries.astype(np.float64)
        self._k = k
        self._confidence = confidence
        self._rotate = rotation_matrix
        self._ids = np.zeros((len(queries), k), np.int64)
        self._distances = np.full((len(queries), k), np.nan)
        self.estimated_pairs = self.measured_pairs = 0

    def visit(self, cells: Sequence[Cell]) -> None:
        """Scan each query's nearest cell, then every other cell that could contain a closer neighbour."""
        cells = [
            cell
            for cell in (full_cell.contenders(self._k) for full_cell in cells)
            if len(cell.ids)
        ]
        nearest_cells = np.zeros(len(self._queries), int)
        min_distances = np.full(len(self._queries), np.inf)
        for cell_index, cell in enumerate(cells):
            centroid_distances = self._distances_to(cell)
            nearest_cells[centroid_distances < min_distances] = cell_index
            min_distances = np.fmin(min_distances, centroid_distances)
        for cell_index, cell in enumerate(cells):
            self._scan(cell, np.flatnonzero(nearest_cells == cell_index))
        for cell_index, cell in enumerate(cells):
            is_pruned = (
                self._distances_to(cell) * (1 - _ROUNDING_TOLERANCE)
                > cell.radii.max() + self._distances[:, -1]
            )
            self._scan(cell, np.flatnonzero((nearest_cells != cell_index) & ~is_pruned))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, neighbour ids and distances of the results, omitting empty slots."""
        rows, ranks = np.nonzero(~np.isnan(self._distances))
        return (
            self._query_ids[rows],
            self._ids[rows, ranks],
            self._distances[rows, ranks],
        )

    def _distances_to(self, cell: Cell) -> np.ndarray:
        return np.linalg.norm(self._queries - cell.centre, axis=1)

    def _scan(self, cell: Cell, query_rows: np.ndarray) -> None:
        codes = bit_codes.BinaryCodes(cell.bits, cell.radii, cell.alignments)
        for batch in _batch_slices(
            len(query_rows),
            _PAIRS_PER_BATCH // max(len(cell.ids), self._rotate.shape[1]),
        ):
            rows = query_rows[batch]
            estimates, std_errors = bit_codes.estimate_squared_distances(
                codes, self._queries[rows] - cell.centre, self._rotate
            )
            self.estimated_pairs += estimates.size
            is_candidate = self._query_ids[rows, None] != cell.ids
            if len(cell.ids) > self._k and np.isnan(self._distances[rows, -1]).any():
                # Compute exact distances for the best estimates first to establish a pruning threshold.
                is_top_estimate = (
                    estimates <= np.partition(estimates, self._k)[:, self._k, None]
                )
                self._measure(cell, rows, is_candidate & is_top_estimate)
                is_candidate &= ~is_top_estimate
            is_pruned = (
                estimates - self._confidence * std_errors
                > self._distances[rows, -1:] ** 2
            )
            self._measure(cell, rows, is_candidate & ~is_pruned)

    def _measure(
        self, cell: Cell, query_rows: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        query_positions, point_rows = np.nonzero(is_candidate)
        self.measured_pairs += len(point_rows)
        for batch in _batch_slices(
            len(point_rows), _COMPONENTS_PER_BATCH // len(cell.centre)
        ):
            rows = query_rows[query_positions[batch]]
            distances = np.sqrt(
                np.square(cell.points[point_rows[batch]] - self._queries[rows]).sum(
                    axis=1
                )
            )
            is_within_threshold = ~(distances > self._distances[rows, -1])
            self._keep_best(
                rows[is_within_threshold],
                cell.ids[point_rows[batch]][is_within_threshold],
                distances[is_within_threshold],
            )

    def _keep_best(
        self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        affected_rows = np.unique(rows)
        rows = np.append(rows, np.repeat(affected_rows, self._k))
        ids = np.append(ids, self._ids[affected_rows])
        distances = np.append(distances, self._distances[affected_rows])
        order = np.lexsort([ids, distances, rows])
        top_k_indices = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(self._k)
        ]
        self._ids[affected_rows], self._distances[affected_rows] = (
            ids[top_k_indices],
            distances[top_k_indices],
        )


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    size = max(batch_size, 1)
    return (slice(start, start + size) for start in range(0, count, size))
