"""Cover trees over unit vectors (Beygelzimer et al., 2006) and a dual-tree traversal to find similar pairs.

On the unit sphere, cosine similarity maps to Euclidean distance. The root covers the whole sphere, and each level
covers its parent nodes with balls of half the radius, whose centres are more than that radius apart. Points are
ordered so that every node is a contiguous range starting with its centre, so a tree can be stored as just the
level at which each point becomes a centre.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np

from timepoint.llm.tasks import expand_counts, slices_by_weight

MAX_LEVEL = 12
# Margin by which a distance bound must hold to prune or accept a node pair. Far larger than any rounding error.
TOLERANCE = 1e-6
PAIR_BATCH_SIZE = 1 << 16
DENSE_PAIR_THRESHOLD = 256


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return sqrt(2 - 2 * cosine)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled exactly by powers of two so squaring cannot overflow or underflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def build_tree_layout(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' indices in tree order and, in that order, the level at which each becomes a centre."""
    vectors, norms = _rescale_vectors(vectors)
    points = vectors / norms[:, None]
    order = []
    levels = np.full(len(vectors), MAX_LEVEL)

    def build_subtree(members: np.ndarray, level: int) -> None:
        levels[members[0]] = min(levels[members[0]], level)
        if len(members) == 1 or level == MAX_LEVEL - 1:
            order.extend(members.tolist())
            return
        node_points = points[members]
        unassigned = np.ones(len(members), bool)
        radius = 0.5**level
        for centre in range(len(members)):
            if unassigned[centre]:
                in_radius = unassigned[centre:] & (
                    node_points[centre:] @ node_points[centre] >= 1 - radius**2 / 2
                )
                unassigned[centre:] &= ~in_radius
                build_subtree(members[centre:][in_radius], level + 1)

    build_subtree(np.arange(len(vectors)), 0)
    return np.array(order), levels[order]


class CoverTree:
    """Vectors in tree order, with each level's node range ``bounds`` and measured covering ``radii``."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray):
        self.vectors, self.norms = _rescale_vectors(vectors)
        self.points = self.vectors / self.norms[:, None]
        self.bounds = [
            np.append(np.flatnonzero(levels <= level), len(levels))
            for level in range(MAX_LEVEL + 1)
        ]
        self.radii = []
        for level, bounds in enumerate(self.bounds):
            non_centre = levels > level
            distances = np.zeros(len(levels))
            centres = np.repeat(bounds[:-1], np.diff(bounds))[non_centre]
            distances[non_centre] = np.linalg.norm(
                self.points[non_centre] - self.points[centres], axis=1
            )
            self.radii.append(np.maximum.reduceat(distances, bounds[:-1]))

    def children(self, nodes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each node's first child on the next level, and its number of children."""
        start, end = np.searchsorted(self.bounds[level + 1], self.ranges(nodes, level))
        return start, end - start

    def ranges(self, nodes: np.ndarray, level: int) -> np.ndarray:
        """Return the start and stop offsets of each node's points as a two-row array."""
        return self.bounds[level][np.stack([nodes, nodes + 1])]

    def centres(self, nodes: np.ndarray, level: int) -> np.ndarray:
        """Return the node centres as unit vectors."""
        return self.points[self.bounds[level][nodes]]


def _iter_child_pairs(
    a: CoverTree, b: CoverTree, a_nodes: np.ndarray, b_nodes: np.ndarray, level: int
) -> Iterator[tuple]:
    """Yield the child pairs of the given node pairs, with their centres' cosine similarities, in bounded batches."""
    (a_start, a_count), (b_start, b_count) = a.children(a_nodes, level), b.children(
        b_nodes, level
    )
    is_dense = a_count * b_count >= DENSE_PAIR_THRESHOLD
    for pair in np.flatnonzero(is_dense):
        rows = a_start[pair] + np.arange(a_count[pair])
        y = b_start[pair] + np.arange(b_count[pair])
        b_centres = b.centres(y, level + 1).T
        for x in np.array_split(
            rows, min(len(rows), 1 + len(rows) * len(y) // PAIR_BATCH_SIZE)
        ):
            yield x[:, None], y, a.centres(x, level + 1) @ b_centres
    counts = np.where(is_dense, 0, a_count * b_count)
    for batch in slices_by_weight(counts, PAIR_BATCH_SIZE // 16):
        pair, offset = expand_counts(counts[batch])
        row, column = np.divmod(offset, b_count[batch][pair])
        x = a_start[batch][pair] + row
        y = b_start[batch][pair] + column
        yield x, y, np.vecdot(a.centres(x, level + 1), b.centres(y, level + 1))


def find_similar_ranges(
    a: CoverTree, b: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ranges of ``a`` and ``b`` in which all point pairs meet ``min_cosine``, covering each match exactly once."""
    max_distance = cosine_to_distance(min_cosine)

    def traverse(
        a_nodes: np.ndarray, b_nodes: np.ndarray, level: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for x, y, cosines in _iter_child_pairs(a, b, a_nodes, b_nodes, level - 1):
            distance = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            radius_sum = a.radii[level][x] + b.radii[level][y]
            candidates = np.nonzero(distance - radius_sum <= max_distance + TOLERANCE)
            x, y = (
                np.broadcast_to(nodes, cosines.shape)[candidates] for nodes in (x, y)
            )
            is_match = (
                distance[candidates] + radius_sum[candidates]
                <= max_distance - TOLERANCE
            )
            a_ranges = a.ranges(x, level)
            b_ranges = b.ranges(y, level)
            is_leaf_pair = (a_ranges[1] - a_ranges[0] == 1) & (
                b_ranges[1] - b_ranges[0] == 1
            )
            a_idx = a_ranges[0, is_leaf_pair]
            b_idx = b_ranges[0, is_leaf_pair]
            exact_cosines = (a.vectors[a_idx] * b.vectors[b_idx]).sum(axis=1) / (
                a.norms[a_idx] * b.norms[b_idx]
            )
            is_match[is_leaf_pair] = (exact_cosines >= min_cosine) | (
                a.vectors[a_idx] == b.vectors[b_idx]
            ).all(axis=1)
            if is_match.any():
                yield a_ranges[:, is_match], b_ranges[:, is_match]
            if (unresolved := ~is_match & ~is_leaf_pair).any():
                yield from traverse(x[unresolved], y[unresolved], level + 1)

    return traverse(np.zeros(1, int), np.zeros(1, int), 1)
