"""Find similar unit vectors by counting collisions in sorted one-dimensional random projections.

Along a random Gaussian direction, the difference between two vectors at distance d is normally
distributed with standard deviation d. Similar vectors therefore fall within each other's window in
most projections, and unrelated vectors in few.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The window radius, relative to the maximum match distance, that best separates matching pairs.
_WINDOW = 1.6
_PAIRS_PER_BATCH = 1 << 16
_GRID = 1 << 20


def _random_directions(seed: int, count: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (count, dimensions)
    )


@dataclass(frozen=True)
class CollisionCounter:
    """Finds candidate pairs that are within ``reach`` in at least ``min_count`` projections."""

    projections: int
    reach: float
    min_count: int

    @classmethod
    def calibrated(
        cls, cosine: float, miss_rate: float, projections: int
    ) -> "CollisionCounter":
        """Choose the highest ``min_count`` that meets ``miss_rate`` at similarity ``cosine``."""
        collision_prob = math.erf(_WINDOW / math.sqrt(2))
        binomial_pmf = [
            math.comb(projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** (projections - count)
            for count in range(projections)
        ]
        min_count = int(np.count_nonzero(np.cumsum(binomial_pmf) <= miss_rate))
        return cls(projections, _WINDOW * math.sqrt(2 - 2 * cosine) + 1e-9, min_count)

    def candidates(
        self, unit_vectors: np.ndarray, query_count: int, candidate_start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate index pairs (i, j) in bounded batches.

        Each pair satisfies i < j, i < ``query_count`` and j >= ``candidate_start``.
        """
        projected = (
            _random_directions(0, self.projections, unit_vectors.shape[1])
            @ unit_vectors.T
        )
        index_type = np.min_scalar_type(2 * len(unit_vectors))
        ranks, starts, ends = np.empty((3, *projected.shape), index_type)
        for projection, order in enumerate(projected.argsort(axis=1)):
            ordered = projected[projection, order]
            ranks[projection, order] = np.arange(len(order))
            starts[projection, order] = np.searchsorted(ordered, ordered - self.reach)
            ends[projection, order] = np.searchsorted(
                ordered, ordered + self.reach, "right"
            )
        widths = ends - starts
        count_type = np.min_scalar_type(self.projections)
        batch_size = max(_PAIRS_PER_BATCH // len(unit_vectors), 1)
        for left_start in range(0, query_count, batch_size):
            batch = slice(left_start, min(left_start + batch_size, query_count))
            right_start = max(candidate_start, left_start + 1)
            # Unsigned subtraction wraps for ranks before the window, so one test covers both bounds.
            collides = (
                ranks[:, None, right_start:] - starts[:, batch, None]
                < widths[:, batch, None]
            )
            counts = collides.view(np.uint8).sum(axis=0, dtype=count_type)
            left, right = np.nonzero(counts >= self.min_count)
            is_ordered = left + left_start < right + right_start
            yield left[is_ordered] + left_start, right[is_ordered] + right_start


@dataclass(frozen=True)
class Cells:
    """Random hyperplane LSH with ``layouts`` hash tables, each keyed by ``bits`` projection signs.

    Windows alone would compare all pairs, since even unrelated vectors collide in a third of them.
    Sorting the projections per cell keeps the work only slightly superlinear in the row count.
    """

    layouts: int
    bits: int

    @classmethod
    def calibrated(cls, cosine: float, miss_rate: float, cell_count: float) -> "Cells":
        """Choose the fewest layouts that meet ``miss_rate`` at similarity ``cosine``."""
        bits = math.ceil(math.log2(max(cell_count, 2)))
        collision_prob = min((1 - math.acos(cosine) / math.pi) ** bits, 0.99)
        return cls(math.ceil(math.log(miss_rate) / math.log(1 - collision_prob)), bits)

    def before(self, layout_index: int) -> "Cells":
        """Return a copy with only the layouts before ``layout_index``."""
        return Cells(layout_index, self.bits)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell id in each layout.

        Values are quantized to integers so that dot products are exact in any summation order and
        every task computes the same cells.
        """
        directions = _random_directions(
            1, self.layouts * self.bits, unit_vectors.shape[1]
        )
        signs = np.rint(unit_vectors * _GRID) @ np.rint(directions * _GRID).T > 0
        return signs.reshape(len(unit_vectors), self.layouts, self.bits) @ (
            1 << np.arange(self.bits)
        )
