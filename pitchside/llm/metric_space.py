"""Exact Jaccard similarity join within a single task, using pivot-based Voronoi partitioning.

Jaccard distance satisfies the triangle inequality. If x is nearest to pivot p and y is within r of
x, then p is at most 2r farther from y than y's own nearest pivot. A region therefore needs only its
home members plus replicas of the members within that margin, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pitchside.llm.arrays import RaggedArray

MAX_PIVOTS, PIVOT_SAMPLE = 8, 24
# Split a region only if at most this fraction of its candidate pairs remains.
MIN_SHRINK = 0.75
_MAX_LEAF_MEMBERS = 16
_MAX_MATRIX_CELLS = 1 << 22
# Floating-point tolerance, always applied in favor of comparing a pair.
_EPSILON = 1e-9


class RegionMembers(NamedTuple):
    """The sets in a region. The join looks for similar pairs of a ``left`` and a ``right`` member.

    Home members are on both sides, and replicas only on the right. ``sets`` omits elements that
    occur in no other set, but ``size`` still counts them.
    """

    node: np.ndarray
    size: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sets: RaggedArray

    @classmethod
    def of(cls, table: pa.Table) -> RegionMembers:
        """Build members from the columns named after the fields, with ``shingles`` as ``sets``."""
        columns = (table[name].to_numpy() for name in cls._fields[:-1])
        return cls(*columns, RaggedArray.of_bytes(table["shingles"], np.uint64))

    def take(self, indices: np.ndarray) -> RegionMembers:
        """Return the members at the given indices."""
        return RegionMembers(
            *(column[indices] for column in self[:-1]), self.sets.take(indices)
        )

    def distances(self, pivot: np.ndarray) -> np.ndarray:
        """Return each member's Jaccard distance to ``pivot``, which must be sorted."""
        if not len(pivot):
            return np.ones(len(self.node))
        candidates = pivot.take(np.searchsorted(pivot, self.sets.values), mode="clip")
        intersection = self.sets.count_where(candidates == self.sets.values)
        return 1 - intersection / (self.size + len(pivot) - intersection)


class Placement(NamedTuple):
    """The rows assigned to one region of a split, with their join sides and core membership.

    The core consists of the home members within half the radius of the pivot, which are guaranteed
    to be pairwise similar.
    """

    rows: np.ndarray
    left: np.ndarray
    right: np.ndarray
    core: np.ndarray


def choose_pivots(sample: RegionMembers, radius: float) -> list[np.ndarray]:
    """Choose one pivot per cluster of the sample: the elements found in at least half of its sets.

    This centers each pivot on a group of near-duplicates and avoids pivots that are too close to
    each other to partition the data.
    """
    pivots = []
    while len(sample.node) and len(pivots) < MAX_PIVOTS:
        in_cluster = (
            sample.distances(sample.sets.take(np.array([0])).values) <= 2 * radius
        )
        in_cluster[0] = True
        cluster = sample.take(np.flatnonzero(in_cluster))
        elements, counts = np.unique(cluster.sets.values, return_counts=True)
        pivots.append(elements[2 * counts >= in_cluster.sum()])
        sample = sample.take(np.flatnonzero(~in_cluster))
    return pivots or [np.empty(0, np.uint64)]


def split(
    members: RegionMembers, pivots: list[np.ndarray], radius: float
) -> list[Placement]:
    """Partition the members by pivot so that every similar pair falls in exactly one region.

    Members with different home regions are compared in the region with the lower index.
    """
    distances = np.stack([members.distances(pivot) for pivot in pivots])
    min_distance = distances.min(axis=0)
    tie_rank = (
        np.arange(len(pivots))[:, None] + _tie_break_hashes(members.node, pivots[0])
    ) % len(pivots)
    home_region = np.where(distances == min_distance, tie_rank, len(pivots)).argmin(
        axis=0
    )
    placements = []
    for region, distance in enumerate(distances):
        is_home = members.left & (home_region == region)
        within_margin = distance - min_distance <= 2 * radius + _EPSILON
        is_replica = (
            members.right & within_margin & (~members.left | (region < home_region))
        )
        rows = np.flatnonzero(is_home | is_replica)
        is_core = is_home & (distance <= radius / 2 - _EPSILON)
        placements.append(
            Placement(rows, is_home[rows], members.right[rows], is_core[rows])
        )
    return placements


def links(members: RegionMembers, min_percent: int) -> Iterator[np.ndarray]:
    """Yield each similar left-right pair once, in batches of node IDs with shape (2, n).

    Regions are split recursively as long as splitting prunes enough candidate pairs.
    """
    if not _count_pairs(members):
        return
    if len(members.node) > _MAX_LEAF_MEMBERS:
        radius = 1 - min_percent / 100
        left_rows = np.flatnonzero(members.left)
        sample = members.take(left_rows[:: -(-len(left_rows) // PIVOT_SAMPLE)])
        regions = split(members, choose_pivots(sample, radius), radius)
        if sum(map(_count_pairs, regions)) <= MIN_SHRINK * _count_pairs(members):
            for region in regions:
                region_members = members.take(region.rows)._replace(
                    left=region.left, right=region.right
                )
                yield from links(region_members, min_percent)
            return
    yield _find_similar_pairs(members, min_percent)


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given (2, n) ``edges``."""
    root = np.arange(n_nodes)
    while (edge_roots := root[edges])[:, edge_roots[0] != edge_roots[1]].size:
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _count_pairs(region: RegionMembers | Placement) -> int:
    """Count the candidate pairs in a region."""
    n_both_sides = (region.left & region.right).sum()
    return (
        region.left.sum() * region.right.sum() - n_both_sides * (n_both_sides + 1) // 2
    )


def _tie_break_hashes(nodes: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    """Hash nodes to spread ties across pivots, salted with ``pivot`` to vary between splits."""
    hashes = (nodes.astype(np.uint64) ^ np.bitwise_xor.reduce(pivot)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return (hashes >> np.uint64(40)).astype(np.int64)


def _find_similar_pairs(members: RegionMembers, min_percent: int) -> np.ndarray:
    """Find a region's similar pairs, using incidence matrix products for exact intersections."""
    left = np.flatnonzero(members.left)
    right = np.flatnonzero(members.right)
    order = np.argsort(members.sets.values)
    _, element_counts = np.unique(members.sets.values[order], return_counts=True)
    member_indices = members.sets.owners[order][
        np.repeat(element_counts > 1, element_counts)
    ]
    columns = RaggedArray.of_lengths(member_indices, element_counts[element_counts > 1])

    intersection = np.zeros((len(left), len(right)), np.int64)
    n_columns = len(columns.lengths)
    block_size = max(1, _MAX_MATRIX_CELLS // len(members.node))
    for start in range(0, n_columns, block_size):
        block = columns.take(np.arange(start, min(start + block_size, n_columns)))
        incidence = np.zeros((len(members.node), len(block.lengths)), np.float32)
        incidence[block.values, block.owners] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)

    union = members.size[left, None] + members.size[right] - intersection
    is_symmetric = members.right[left, None] & members.left[right]
    is_canonical = ~is_symmetric | (left[:, None] < right)
    left_matches, right_matches = np.nonzero(
        is_canonical & (100 * intersection >= min_percent * union)
    )
    return members.node[np.stack([left[left_matches], right[right_matches]])]
