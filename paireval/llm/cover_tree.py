"""A cover tree that assigns whole subtrees to their nearest centroid (Lang and Schubert, 2023).

A node is a contiguous range of points in tree order. Its first point is the routing point, and its
radius covers all the others. If the nearest codebook entry is at distance ``d`` from the routing
point, then by the triangle inequality no entry farther than ``d + 2 * radius`` can be nearest to
any point in the subtree, so those entries are pruned. Children inherit the remaining candidates. A
node with a single candidate is assigned without scanning its points: their sum is the difference
of two prefix sums.

Construction and search are vectorized, one level at a time. Points have integer coordinates.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from paireval.llm.texts import Ragged, sizes_to_bounds, run_starts, spans

# The covering radius shrinks by this factor at each level.
_BASE = 1.5
# Cap the fan-out: in high dimensions a cover can need one child per point. Oversized children are
# split at a later level.
_MAX_CHILDREN = 16
_LEAF_POINTS = 6
# Ensures that rounding in the square roots can keep an extra candidate but never prune a valid one.
_TOLERANCE_FACTOR = 1 + 1e-9


class AssignmentRuns(NamedTuple):
    """Contiguous ranges of points in tree order, each assigned to a single codebook entry."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray


class CoverTree(NamedTuple):
    """Points in tree order, their original indices (``rows``), and the nodes in level order."""

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    squared_radii: np.ndarray
    n_children: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> Self:
        """Build a tree from a non-empty matrix with one point per row."""
        points, rows = points.astype(np.int64), np.arange(len(points))
        starts = np.array([0])
        sizes = np.array([len(points)])
        distances = squared_norms(points - points[0])
        levels = []
        while len(starts):
            squared_radii = np.maximum.reduceat(distances, sizes_to_bounds(sizes)[:-1])
            should_split = (sizes > _LEAF_POINTS) & (squared_radii > 0)
            indices = spans(starts[should_split], sizes[should_split])
            distances = distances[np.repeat(should_split, sizes)]
            child_ids, distances = _split_nodes(
                points[indices], distances, sizes[should_split]
            )
            child_ids += _MAX_CHILDREN * np.repeat(
                np.flatnonzero(should_split), sizes[should_split]
            )
            order = np.argsort(2 * child_ids + (distances > 0), kind="stable")
            points[indices], rows[indices] = (
                points[indices[order]],
                rows[indices[order]],
            )
            child_ids = child_ids[order]
            distances = distances[order]
            child_starts = run_starts(child_ids)
            n_children = np.bincount(
                child_ids[child_starts] // _MAX_CHILDREN, minlength=len(starts)
            )
            levels.append((starts, sizes, squared_radii, n_children))
            starts = indices[child_starts]
            sizes = np.diff(child_starts, append=len(indices))
        return cls(points, rows, *map(np.concatenate, zip(*levels)))

    def assign(self, codebook: np.ndarray) -> AssignmentRuns:
        """Assign points to their nearest entry, by subtree where possible. Lowest index wins ties."""
        return AssignmentRuns(*map(np.concatenate, zip(*self._descend(codebook))))

    def totals(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each codebook entry."""
        starts, sizes, entries = self.assign(codebook)
        prefix_sums = np.pad(np.cumsum(self.points, axis=0), ((1, 0), (0, 0)))
        counts = np.zeros(len(codebook), np.int64)
        sums = np.zeros(codebook.shape, np.int64)
        np.add.at(counts, entries, sizes)
        np.add.at(sums, entries, prefix_sums[starts + sizes] - prefix_sums[starts])
        return counts, sums

    def codes(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance to it, in the original order."""
        starts, sizes, entries = self.assign(codebook)
        indices = spans(starts, sizes)
        nearest = np.repeat(entries, sizes)
        codes, errors = np.empty((2, len(indices)), np.int64)
        codes[self.rows[indices]] = nearest
        errors[self.rows[indices]] = squared_norms(
            self.points[indices] - codebook[nearest]
        )
        return codes, errors

    def _descend(self, codebook: np.ndarray) -> Iterator[AssignmentRuns]:
        first_child = 1 + sizes_to_bounds(self.n_children)
        nodes = np.array([0])
        candidates = Ragged(np.arange(len(codebook)), sizes_to_bounds([len(codebook)]))
        while len(nodes):
            starts = self.starts[nodes]
            sizes = self.sizes[nodes]
            distances, min_distances = self._distances(starts, candidates, codebook)
            pruning_bounds = (
                _TOLERANCE_FACTOR
                * (np.sqrt(min_distances) + 2 * np.sqrt(self.squared_radii[nodes])) ** 2
            )
            candidates = candidates.where(
                distances <= np.repeat(pruning_bounds, candidates.sizes())
            )
            is_resolved = candidates.sizes() == 1
            yield AssignmentRuns(
                starts[is_resolved],
                sizes[is_resolved],
                candidates.firsts()[is_resolved],
            )

            n_children = self.n_children[nodes]
            leaves = np.flatnonzero(~is_resolved & (n_children == 0))
            indices = spans(starts[leaves], sizes[leaves])
            leaf_candidates = candidates.take(np.repeat(leaves, sizes[leaves]))
            distances, min_distances = self._distances(
                indices, leaf_candidates, codebook
            )
            nearest = leaf_candidates.where(
                distances == np.repeat(min_distances, leaf_candidates.sizes())
            )
            yield AssignmentRuns(indices, np.ones_like(indices), nearest.firsts())

            unresolved = np.flatnonzero(~is_resolved)
            candidates = candidates.take(np.repeat(unresolved, n_children[unresolved]))
            nodes = spans(first_child[nodes[unresolved]], n_children[unresolved])

    def _distances(
        self, indices: np.ndarray, candidates: Ragged, codebook: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each point to its candidates, and the per-point minimum."""
        points = np.repeat(self.points[indices], candidates.sizes(), axis=0)
        distances = squared_norms(points - codebook.take(candidates.values, axis=0))
        return distances, np.minimum.reduceat(distances, candidates.bounds[:-1])


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _split_nodes(
    points: np.ndarray, distances: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split nodes of the given sizes, using each point's squared distance to its routing point.

    The routing point stays in child 0. While the farthest point is outside the covering radius, it
    becomes the routing point of a new child. Returns each point's child id and its squared distance
    to that child's routing point.
    """
    starts = sizes_to_bounds(sizes)[:-1]
    child_ids = np.zeros(len(points), np.int64)
    squared_cover_radii = np.maximum.reduceat(distances, starts) / _BASE**2
    for child_id in range(1, _MAX_CHILDREN):
        max_distances = np.maximum.reduceat(distances, starts)
        if not (needs_child := max_distances > squared_cover_radii).any():
            break
        farthest = np.flatnonzero(distances == np.repeat(max_distances, sizes))
        farthest = points[farthest[np.searchsorted(farthest, starts)]]
        new_distances = squared_norms(points - np.repeat(farthest, sizes, axis=0))
        reassigned = np.flatnonzero(
            (new_distances < distances) & np.repeat(needs_child, sizes)
        )
        child_ids[reassigned], distances[reassigned] = (
            child_id,
            new_distances[reassigned],
        )
    return child_ids, distances
