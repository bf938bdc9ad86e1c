"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node partitions points by their distance to a vantage point, and those within a threshold go inside. By the
triangle inequality, points within ``radius`` of each other differ by at most ``radius`` in that distance. Replicating
points within ``radius`` of the boundary to the outside therefore co-locates every close pair in at least one
partition, so no cross-partition comparisons are needed.

Each tree measures a subset of the bits. A dense cluster that those bits cannot separate, such as a large group of
near-duplicates, is forked into subtrees that measure the bits that vary within the cluster.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 192
VANTAGE_CANDIDATES = 4
TILE_PAIRS = 2**20

# Points that match on all of a tree's bits share a leaf. Up to this many on average is cheaper than adding trees.
POINTS_PER_PATTERN = 128

# A split must leave less than this fraction of the candidate pairs, or replicating points costs more than it saves.
WORTHWHILE = 0.9

# A fork replicates all its points, so it needs enough to fill this many leaves and must leave a smaller pair fraction.
CROWD_LEAVES = 16
WORTH_A_FORK = 0.25


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``. Points within ``radius`` of each other must be co-located."""

    mask: int
    radius: int

    def distances(
        self, points: np.ndarray, vantage: np.uint64 | np.ndarray
    ) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).view(np.int8)


class Split(NamedTuple):
    metric: HammingMetric
    vantage: np.uint64
    threshold: int

    @property
    def metrics(self) -> tuple[HammingMetric, HammingMetric]:
        return self.metric, self.metric

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points inside the threshold, and those outside it or near the boundary."""
        distances = self.metric.distances(points, self.vantage)
        return (
            points[distances <= self.threshold],
            points[distances > self.threshold - self.metric.radius],
        )


class Fork(NamedTuple):
    """Replicates all points to each subtree. Every close pair is within the radius of at least one subtree's metric."""

    metrics: list[HammingMetric]

    def sides(self, points: np.ndarray) -> list[np.ndarray]:
        return [points] * len(self.metrics)


class ShardTree(NamedTuple):
    """The upper levels of a tree, with shards as leaves. Node 0 is the root, and siblings have consecutive ids."""

    branches: dict[int, tuple[Split | Fork, int]]
    metrics: list[HammingMetric]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        metric: HammingMetric,
        max_distance: int,
        samples_per_shard: int,
    ) -> "ShardTree":
        """Recursively partition the sample into small shards. The sample affects shard balance, not results."""
        branches = {}
        metrics = [metric]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if branch := _choose_branch(
                points, metrics[node], max_distance, samples_per_shard
            ):
                branches[node] = branch, len(metrics)
                stack.extend(enumerate(branch.sides(points), len(metrics)))
                metrics.extend(branch.metrics)
        return cls(branches, metrics)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points to shards, yielding the id and points of each non-empty shard."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if len(points) and node in self.branches:
                branch, first_child = self.branches[node]
                stack.extend(enumerate(branch.sides(points), first_child))
            elif len(points):
                yield node, points


def build_covering_metrics(max_distance: int, points: int) -> list[HammingMetric]:
    """Build metrics for a small set of trees such that every close pair is within the radius of at least one.

    Full 64-bit distances concentrate around 32, so a multi-bit overlap would replicate most points at every level.
    Each tree therefore measures a subset of the bits and needs only a one-bit overlap. Disjoint subsets need the fewest
    trees: by the pigeonhole principle, a close pair cannot exceed the radius in all of them. Very large inputs need
    more bits per tree to separate the points. Each tree then omits a different combination of blocks, and one of
    those combinations covers all but one of a pair's differing bits.
    """
    num_trees = max_distance // 2 + 1
    metrics, num_blocks = [
        HammingMetric(mask, max_distance // num_trees) for mask in _blocks(num_trees)
    ], max_distance
    while points > POINTS_PER_PATTERN << min(
        metric.mask.bit_count() for metric in metrics
    ):
        num_blocks += 1
        metrics = [
            HammingMetric(sum(masks), 1)
            for masks in combinations(
                _blocks(num_blocks), num_blocks - max_distance + 1
            )
        ]
    return metrics


def find_best_split(points: np.ndarray, metric: HammingMetric) -> Split | None:
    """Find the sampled vantage point and threshold that minimize candidate pairs, or None if the gain is too small."""
    candidates = points[:: -(-len(points) // VANTAGE_CANDIDATES)]
    histograms = [
        np.bincount(row, minlength=65)
        for row in metric.distances(points, candidates[:, None])
    ]
    inside = np.cumsum(histograms, axis=1) / len(points)
    outside = np.ones_like(inside)
    outside[:, metric.radius :] -= inside[:, : 65 - metric.radius]
    pair_fractions = inside**2 + outside**2
    best, threshold = divmod(int(pair_fractions.argmin()), 65)
    return (
        Split(metric, candidates[best], threshold)
        if pair_fractions[best, threshold] < WORTHWHILE
        else None
    )


def find_best_fork(
    points: np.ndarray, max_distance: int, leaf_size: int
) -> Fork | None:
    """Assign bits to subtrees round-robin, highest variance first. Return None if their splits prune too few pairs."""
    imbalance = [
        abs(2 * np.count_nonzero(points & np.uint64(1 << bit)) - len(points))
        for bit in range(64)
    ]
    bits = np.argsort(imbalance, kind="stable").tolist()
    num_trees = max_distance // 2 + 1
    fork = Fork(
        [
            HammingMetric(
                sum(1 << bit for bit in bits[i::num_trees]), max_distance // num_trees
            )
            for i in range(num_trees)
        ]
    )

    pair_budget = WORTH_A_FORK * len(points) ** 2
    stack = list(zip(fork.sides(points), fork.metrics))
    while stack and pair_budget > 0:
        subset, metric = stack.pop()
        if len(subset) > leaf_size and (split := find_best_split(subset, metric)):
            stack.extend(zip(split.sides(subset), split.metrics))
        else:
            pair_budget -= len(subset) ** 2
    return fork if pair_budget > 0 else None


def find_spanning_edges(
    points: np.ndarray, metric: HammingMetric, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each point to the smallest point in its connected component. ``points`` must be sorted and distinct.

    A pair is guaranteed to be found if it is within the metric's radius and differs in at most ``max_distance`` bits
    overall. There are fewer edges than points, regardless of how many pairs are close.
    """
    parents = np.arange(len(points))
    for leaf in _leaves(points, metric, max_distance):
        _union_leaf_pairs(parents, points, leaf, max_distance)
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return points[non_roots], points[_find_roots(parents, non_roots)]


def _blocks(count: int) -> list[int]:
    return [
        2**end - 2**start
        for start, end in pairwise(64 * block // count for block in range(count + 1))
    ]


def _choose_branch(
    points: np.ndarray, metric: HammingMetric, max_distance: int, leaf_size: int
) -> Split | Fork | None:
    """Choose a split or fork for a node, or return None if it should be a leaf."""
    if len(points) > leaf_size and (split := find_best_split(points, metric)):
        return split
    return (
        find_best_fork(points, max_distance, leaf_size)
        if len(points) > CROWD_LEAVES * leaf_size
        else None
    )


def _leaves(
    points: np.ndarray, metric: HammingMetric, max_distance: int
) -> Iterator[np.ndarray]:
    stack = [(points, metric)]
    while stack:
        points, metric = stack.pop()
        if branch := _choose_branch(points, metric, max_distance, LEAF_POINTS):
            stack.extend(zip(branch.sides(points), branch.metrics))
        else:
            yield points


def _union_leaf_pairs(
    parents: np.ndarray, points: np.ndarray, leaf: np.ndarray, max_distance: int
) -> None:
    """Union the close pairs in a leaf. Each iteration compares a batch against the leaf, then removes that batch.

    Large leaves are dense, so most points quickly merge into one component and can be skipped as query points.
    """
    batch_size = LEAF_POINTS
    while len(leaf) > LEAF_POINTS:
        roots = _find_roots(parents, np.searchsorted(points, leaf))
        components, sizes = np.unique(roots, return_counts=True)
        unmerged = np.flatnonzero(roots != components[sizes.argmax()])
        batch_indices = unmerged[:: len(unmerged) // batch_size + 1]
        _union_close_pairs(parents, points, leaf[batch_indices], leaf, max_distance)
        if len(batch_indices) == len(unmerged):
            return
        leaf = np.delete(leaf, batch_indices)
        batch_size = 2 * batch_size
    _union_close_pairs(parents, points, leaf, leaf, max_distance)


def _union_close_pairs(
    parents: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    leaf: np.ndarray,
    max_distance: int,
) -> None:
    """Union each query point with its neighbors in the leaf, computing distances in tiles to bound memory."""
    tile_rows = max(TILE_PAIRS // max(len(leaf), 1), 1)
    for start in range(0, len(queries), tile_rows):
        tile = queries[start : start + tile_rows]
        is_close = np.bitwise_count(tile[:, None] ^ leaf) <= max_distance
        if np.count_nonzero(is_close) > len(tile):
            rows, columns = np.divmod(np.flatnonzero(is_close), len(leaf))
            _union_sets(
                parents,
                np.searchsorted(points, tile)[rows],
                np.searchsorted(points, leaf)[columns],
            )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest, always under the smaller root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
