"""Linkage costs and merge order for a bounded number of clusters, computed locally within a task.

Ties must be detected reliably. The SSE-based linkages therefore work on sums and divide only once, at the
end, which is exact for points on a lattice. Average-linkage costs are compared at reduced precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The minimum, maximum and mean distance between two clusters' points; the sum of squared errors (SSE)
# of the merged cluster; and the increase in SSE caused by the merge.
LINKAGES = ("single", "complete", "average", "merged_sse", "ward")
_CENTROID_LINKAGES = ("merged_sse", "ward")
_CHUNK_CELLS = 1 << 20
_COST_PRECISION_BITS = 38


class Clusters(NamedTuple):
    """Cluster statistics ordered by name. ``sums`` and ``squares`` accumulate offsets from one member, the anchor."""

    names: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @staticmethod
    def of_points(
        names: np.ndarray, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> Clusters:
        """Create a singleton cluster for each point."""
        sizes = np.ones(len(names)) if weights is None else weights.astype(float)
        return Clusters(
            names, sizes, positions, np.zeros(positions.shape), np.zeros(len(names))
        )

    @property
    def means(self) -> np.ndarray:
        """The centroid of each cluster."""
        return self.anchors + self.sums / self.sizes[:, None]

    @property
    def pair_squares(self) -> np.ndarray:
        """The sum of squared pairwise distances within each cluster, equal to its size times its SSE."""
        return np.maximum(
            self.sizes * self.squares - np.vecdot(self.sums, self.sums), 0
        )

    def take(self, indices: np.ndarray | slice) -> Clusters:
        """Return the clusters at the given indices."""
        return Clusters(*(values[indices] for values in self))

    def pooled(self, group_ids: np.ndarray) -> Clusters:
        """Aggregate into one cluster per group. Group ids must be contiguous and start at 0."""
        names = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(names, group_ids, self.names)
        anchors = np.empty((len(names), self.anchors.shape[1]))
        is_anchor = self.names == names[group_ids]
        anchors[group_ids[is_anchor]] = self.anchors[is_anchor]
        sums, squares = self.around(anchors[group_ids])
        group_sums = np.column_stack(
            [np.bincount(group_ids, column) for column in sums.T]
        )
        return Clusters(
            names,
            np.bincount(group_ids, self.sizes),
            anchors,
            group_sums,
            np.bincount(group_ids, squares),
        )

    def around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sums and sums of squares of the offsets relative to the given anchors."""
        shifts = self.anchors - anchors
        sums = self.sums + self.sizes[..., None] * shifts
        return sums, self.squares + np.vecdot(shifts, sums + self.sums)


class Merges(NamedTuple):
    """A sequence of merges: the indices ``a < b`` of the two clusters, the merged size and the cost."""

    a: np.ndarray
    b: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def validate_linkage(linkage: str) -> None:
    """Raise ``ValueError`` if ``linkage`` is not supported."""
    if linkage not in LINKAGES:
        raise ValueError(f"linkage must be one of {LINKAGES}, not {linkage!r}")


def compute_summary_costs(left: Clusters, right: Clusters, linkage: str) -> np.ndarray:
    """Compute pairwise costs from summary statistics. Exact for SSE-based linkages, otherwise only for singletons."""
    left_sizes = left.sizes[:, None]
    right_sizes = right.sizes
    pair_counts = left_sizes * right_sizes
    # The squared distance between the centroids, times the squared number of pairs.
    scaled_sq_distances = sum(
        np.square(
            pair_counts * (p[:, None] - q) + (right_sizes * s[:, None] - left_sizes * t)
        )
        for p, q, s, t in zip(
            left.anchors.T, right.anchors.T, left.sums.T, right.sums.T
        )
    )
    if linkage == "ward":
        return scaled_sq_distances / (pair_counts * (left_sizes + right_sizes))
    if linkage == "merged_sse":
        left_sq = left.pair_squares[:, None]
        right_sq = right.pair_squares
        return (
            left_sq
            + right_sq
            + (
                right_sizes**2 * left_sq
                + left_sizes**2 * right_sq
                + scaled_sq_distances
            )
            / pair_counts
        ) / (left_sizes + right_sizes)
    return np.sqrt(scaled_sq_distances / pair_counts**2)


def compute_member_costs(
    left_points: Clusters, right_points: Clusters, linkage: str
) -> tuple[Clusters, Clusters, np.ndarray]:
    """Compute exact costs between clusters from their member points, each labelled with its cluster's name."""
    (_, left_groups), (right_starts, right_groups) = (
        np.unique(side.names, True, True)[1:] for side in (left_points, right_points)
    )
    left = left_points.pooled(left_groups)
    right = right_points.pooled(right_groups)
    if linkage in _CENTROID_LINKAGES:
        return left, right, compute_summary_costs(left, right, linkage)

    combine = {"single": np.minimum, "complete": np.maximum, "average": np.add}[linkage]
    costs = np.full(
        (len(left.names), len(right.names)), np.inf if linkage == "single" else 0.0
    )
    chunk_size = max(1, _CHUNK_CELLS // len(right_groups))
    for start in range(0, len(left_groups), chunk_size):
        chunk = left_points.take(slice(start, start + chunk_size))
        distances = np.sqrt(
            sum(
                np.square(p[:, None] - q)
                for p, q in zip(chunk.anchors.T, right_points.anchors.T)
            )
        )
        if linkage == "average":
            distances *= chunk.sizes[:, None] * right_points.sizes
        chunk_groups, chunk_starts = np.unique(
            left_groups[start : start + chunk_size], return_index=True
        )
        reduced = combine.reduceat(
            combine.reduceat(distances, right_starts, axis=1), chunk_starts, axis=0
        )
        costs[chunk_groups] = combine(costs[chunk_groups], reduced)
    return (
        left,
        right,
        costs / (left.sizes[:, None] * right.sizes) if linkage == "average" else costs,
    )


def compute_merges(
    clusters: Clusters,
    linkage: str,
    target_count: int = 1,
    costs: np.ndarray | None = None,
    limits: np.ndarray | None = None,
) -> Merges:
    """Merge the lowest-cost pair until ``target_count`` clusters remain, breaking ties by the lowest names.

    Each cluster's nearest neighbour is cached, so a merge rescans only the rows that it affects.
    If the clusters are a subset of a larger set, ``limits`` holds a lower bound on each one's cost of merging
    with an outside cluster. Only merges that no outside cluster can pre-empt are then made (Dhulipala et al., 2023).
    """
    max_cost = np.finfo(float).max
    count = len(clusters.names)
    state = Clusters(clusters.names, *(values.astype(float) for values in clusters[1:]))
    limits = np.full(count, np.inf) if limits is None else limits.copy()
    is_removed = np.zeros(count, bool)
    blocked_penalty = np.zeros(count)
    merges = []
    with np.errstate(over="ignore", invalid="ignore"):
        exact_costs = np.fmin(
            compute_summary_costs(state, state, linkage) if costs is None else costs,
            max_cost,
        )
        costs = quantize_costs(exact_costs, linkage)
        np.fill_diagonal(costs, np.inf)
        neighbours = costs.argmin(axis=1)
        min_costs = costs.min(axis=1)

        while len(merges) < count - target_count:
            a = (min_costs + blocked_penalty).argmin()
            b, cost = neighbours[a], min_costs[a] + blocked_penalty[a]
            if cost == np.inf:
                break
            if (
                blocked_penalty[b]
                or neighbours[b] != a
                or not cost < min(limits[a], limits[b])
            ):
                blocked_penalty[a] = np.inf
                continue
            exact_costs[a] = exact_costs[:, a] = row = np.fmin(
                _merge_clusters(state, exact_costs, a, b, linkage), max_cost
            )
            merges.append((a, b, state.sizes[a], cost))

            row, is_removed[b], limits[a] = (
                quantize_costs(row, linkage),
                True,
                min(limits[a], limits[b]),
            )
            row[is_removed] = row[a] = costs[:, b] = min_costs[b] = np.inf
            costs[a] = costs[:, a] = row
            stale = np.flatnonzero(
                ((neighbours == a) | (neighbours == b)) & (row > min_costs)
            )
            neighbours[(row < min_costs) | ((row == min_costs) & (neighbours > a))] = a
            np.minimum(min_costs, row, out=min_costs)
            neighbours[stale] = costs[stale].argmin(axis=1)
            min_costs[stale] = costs[stale, neighbours[stale]]
    a, b, sizes, merge_costs = np.array(merges).reshape(-1, 4).T
    # These linkages are monotonic; the running maximum removes inversions caused by rounding.
    return Merges(
        a.astype(np.intp), b.astype(np.intp), sizes, np.maximum.accumulate(merge_costs)
    )


def quantize_costs(costs: np.ndarray, linkage: str) -> np.ndarray:
    """Round average-linkage costs for comparison, since their low-order bits depend on summation order."""
    if linkage != "average":
        return costs
    mantissas, exponents = np.frexp(costs)
    with np.errstate(over="ignore"):
        rounded = np.ldexp(
            np.rint(np.ldexp(mantissas, _COST_PRECISION_BITS)),
            exponents - _COST_PRECISION_BITS,
        )
    return np.where(rounded < np.inf, rounded, costs)


def compute_cost_lower_bounds(
    clusters: Clusters, distances: np.ndarray, linkage: str
) -> np.ndarray:
    """Return a lower bound on each cluster's cost of merging with another, given the centroid ``distances``."""
    if linkage in _CENTROID_LINKAGES:
        base_cost = (
            clusters.pair_squares / clusters.sizes if linkage == "merged_sse" else 0
        )
        return base_cost + clusters.sizes / (clusters.sizes + 1) * np.square(distances)
    return np.zeros(len(distances)) if linkage == "single" else distances


def _merge_clusters(
    state: Clusters, costs: np.ndarray, a: int, b: int, linkage: str
) -> np.ndarray:
    """Merge cluster ``b`` into ``a`` in place, and return the merged cluster's cost to every cluster."""
    state.sizes[a] += state.sizes[b]
    if linkage == "single":
        return np.minimum(costs[a], costs[b])
    if linkage == "complete":
        return np.maximum(costs[a], costs[b])
    if linkage == "average":
        return costs[a] + (costs[b] - costs[a]) * (state.sizes[b] / state.sizes[a])
    sums, squares = state.take(b).around(state.anchors[a])
    state.sums[a] += sums
    state.squares[a] += squares
    return compute_summary_costs(state.take(slice(a, a + 1)), state, linkage)[0]
