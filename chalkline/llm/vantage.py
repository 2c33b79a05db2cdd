"""Vantage-point trees for Hamming distance search over 64-bit fingerprints.

Each node assigns points within its radius of the vantage point to the inside subtree and the rest to the outside
subtree. By the triangle inequality, a query at distance ``d`` from the vantage point can have a neighbor within
``reach`` inside only if ``d - reach <= radius``, and outside only if ``d + reach > radius``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 128
QUERY_BATCH_SIZE = 2**15


@dataclass(frozen=True, slots=True)
class _Fork:
    vantage: np.uint64
    radius: int
    inside: "_Fork | int"
    outside: "_Fork | int"


class VantagePointTree:
    """Partitions the fingerprint space into numbered leaves, each holding at most ``leaf_size`` of the given points."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_POINTS):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.unique(points), leaf_size, np.random.default_rng(0))

    def route(
        self, queries: np.ndarray, reach: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf's ID, its member queries, and its probes: other queries that may have a neighbor in it.

        Where two points' paths diverge, only the outside point probes the other's subtree, so a pair meets in one leaf only.
        """
        stack = [(self._root, queries, queries[:0])]
        while stack:
            node, members, probes = stack.pop()
            if not len(members) + len(probes):
                continue
            if not isinstance(node, _Fork):
                yield node, members, probes
                continue
            member_distances, probe_distances = (
                _hamming_distances(points, node.vantage) for points in (members, probes)
            )
            is_inside = member_distances <= node.radius
            boundary_members = members[
                ~is_inside & (member_distances <= node.radius + reach)
            ]
            inside_probes = np.concatenate(
                [probes[probe_distances <= node.radius + reach], boundary_members]
            )
            stack.append((node.inside, members[is_inside], inside_probes))
            stack.append(
                (
                    node.outside,
                    members[~is_inside],
                    probes[probe_distances > node.radius - reach],
                )
            )

    def pairs_within(self, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs of indexed points within Hamming distance ``reach``, without duplicates."""
        for _, members, probes in self.route(np.concatenate(self.leaves), reach):
            for left, right in _search_leaf(members, members, reach):
                yield left[left < right], right[left < right]
            yield from _search_leaf(probes, members, reach)

    def search(
        self, queries: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, indexed point) pairs within Hamming distance ``reach``."""
        stack = [(self._root, queries)]
        while stack:
            node, queries = stack.pop()
            if not isinstance(node, _Fork):
                yield from _search_leaf(queries, self.leaves[node], reach)
            elif len(queries):
                distances = _hamming_distances(queries, node.vantage)
                stack.append((node.inside, queries[distances <= node.radius + reach]))
                stack.append((node.outside, queries[distances > node.radius - reach]))

    def _grow(
        self, points: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> _Fork | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        vantage = rng.choice(points)
        distances = _hamming_distances(points, vantage)
        # Pick the radius with the most balanced split. Excluding the largest distance keeps both sides non-empty.
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.argmin(np.abs(2 * cumulative_counts - len(points))))
        subsets = (points[distances <= radius], points[distances > radius])
        return _Fork(
            vantage, radius, *(self._grow(subset, leaf_size, rng) for subset in subsets)
        )


def _hamming_distances(points: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ other).view(np.int8)


def _search_leaf(
    queries: np.ndarray, leaf: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        query_indices, point_indices = np.nonzero(
            _hamming_distances(batch[:, None], leaf) <= reach
        )
        if len(query_indices):
            yield batch[query_indices], leaf[point_indices]
