"""Approximate agglomerative clustering of a whole table, in any dimension, using a bounded-size summary.

Each pass refines a partition of space by splitting the cells with the highest sum of squared errors (SSE), so
large groups are separated regardless of the number of outliers. The cells are then merged exactly, as
microclusters with their sizes and sums (after Zhang, Ramakrishnan and Livny, 1996). The result is exact
when there are no more distinct positions than cells.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.operators.blocks import CachedBlocks, map_batches, arrow_to_matrix
from fitloom.operators.clustering.hierarchy import compute_cut_labels
from fitloom.operators.clustering.kmeans import Points, nearest, cache_point_blocks
from fitloom.operators.clustering.linkage import Clusters, validate_linkage
from fitloom.operators.stints import RoundPasses, run_training_round

log = logging.getLogger(__name__)

DEFAULT_CELLS = 2000
# Ward clusters are refined until an iteration reduces their SSE by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3

Labeller = Callable[[np.ndarray], np.ndarray]


class Clustering(NamedTuple):
    """A function mapping vectors to cluster labels, numbered from 0 by lowest point id, and the cluster centroids."""

    label: Labeller
    means: np.ndarray


def agglomerate(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    k: int,
    linkages: Sequence[str],
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """For each linkage, add ``<linkage>_cluster`` (at most ``k`` labels) and ``<linkage>_distance`` to the centroid."""
    with cache_point_blocks(df, key, vector) as blocks:
        return add_cluster_columns(
            df, vector, fit_clusterings(blocks, k, linkages, cells)
        )


def fit_clusterings(
    blocks: CachedBlocks, k: int, linkages: Sequence[str], cells: int = DEFAULT_CELLS
) -> dict[str, Clustering | None]:
    """Fit ``k`` clusters for each linkage from one shared cell summary. The values are None for empty input."""
    for linkage in linkages:
        validate_linkage(linkage)
    if not 1 <= k <= cells:
        raise ValueError(f"{cells} cells cannot be merged into {k} clusters")
    summary = run_training_round(blocks, summary_of, cells, weights=0)
    if summary is None:
        return dict.fromkeys(linkages)

    clusterings = {}
    microclusters = summary.cells.clusters
    sorted_microclusters = microclusters.take(np.argsort(microclusters.names))
    for linkage in linkages:
        labels = compute_cut_labels(sorted_microclusters, k, linkage)
        within_cell_sse = _compute_sse(microclusters)
        total_sse = _compute_sse(sorted_microclusters.pooled(labels))
        log.info(
            "%s linkage: of a squared error of %g, %g lies inside cells",
            linkage,
            total_sse,
            within_cell_sse,
        )
        clusterings[linkage] = summary.clustering(labels)
        if linkage == "ward" and within_cell_sse > 0:
            clusterings[linkage] = run_training_round(
                blocks,
                partial(_refine_clustering, total_sse),
                clusterings[linkage],
                weights=0,
            )
    return clusterings


def add_cluster_columns(
    df: DataFrame, vector: ColumnOrName, clusterings: Mapping[str, Clustering | None]
) -> DataFrame:
    """Add the cluster and distance columns described in :func:`agglomerate`."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = arrow_to_matrix(batch["_vector"])
            labelled = batch.drop_columns("_vector")
            for name, clustering in clusterings.items():
                labels = clustering.label(vectors)
                labelled = labelled.append_column(
                    f"{name}_cluster", pa.array(labels, pa.int32())
                )
                distances = np.linalg.norm(vectors - clustering.means[labels], axis=1)
                labelled = labelled.append_column(
                    f"{name}_distance", pa.array(distances)
                )
            yield labelled

    new_fields = StructType.fromDDL(
        ", ".join(f"{name}_cluster int, {name}_distance double" for name in clusterings)
    )
    return map_batches(
        df.withColumn("_vector", as_column(vector)),
        assign_clusters,
        StructType([*df.schema, *new_fields]),
    )


@dataclass(frozen=True)
class GroupStats:
    """Cluster statistics, per-axis SSE and bounding box for each group id in ``numbers``."""

    numbers: np.ndarray
    clusters: Clusters
    errors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pooled(self) -> GroupStats:
        group_ids, groups = np.unique(self.numbers, return_inverse=True)
        clusters = self.clusters.pooled(groups)
        order = np.argsort(groups, kind="stable")
        errors = self.errors + self.clusters.sizes[:, None] * np.square(
            self.clusters.means - clusters.means[groups]
        )
        starts = np.searchsorted(groups[order], np.arange(len(group_ids)))
        reductions = zip(
            (np.add, np.minimum, np.maximum), (errors, self.low, self.high)
        )
        return GroupStats(
            group_ids,
            clusters,
            *(
                combine.reduceat(values[order], starts)
                for combine, values in reductions
            ),
        )

    def __add__(self, other: GroupStats) -> GroupStats:
        left, right = (
            (stats.numbers, stats.errors, stats.low, stats.high)
            for stats in (self, other)
        )
        group_ids, *rest = map(np.concatenate, zip(left, right))
        return GroupStats(
            group_ids,
            Clusters(*map(np.concatenate, zip(self.clusters, other.clusters))),
            *rest,
        ).pooled()


class _QuadTree(NamedTuple):
    """Each internal node splits two ``axes`` at ``thresholds`` into four consecutive ``children`` (0 for a leaf)."""

    axes: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(vectors), np.intp)
        active_rows = np.arange(len(vectors))
        while len(active_rows := active_rows[self.children[nodes[active_rows]] > 0]):
            is_above = (
                vectors[active_rows[:, None], self.axes[nodes[active_rows]]]
                > self.thresholds[nodes[active_rows]]
            )
            nodes[active_rows] = self.children[nodes[active_rows]] + is_above @ [1, 2]
        return nodes

    def split(self, cells: GroupStats, split_indices: np.ndarray) -> _QuadTree:
        """Split cells at their mean along the axis with the highest SSE, and the second axis if its SSE is comparable."""
        errors = np.where(cells.low < cells.high, _quantize(cells.errors), -1)[
            split_indices
        ]
        axes = np.argsort(-errors, axis=1, kind="stable")[
            :, [0, min(1, errors.shape[1] - 1)]
        ]
        low, high, means = (
            values[split_indices[:, None], axes]
            for values in (cells.low, cells.high, cells.clusters.means)
        )
        thresholds = np.fmin(
            low + _quantize(np.maximum(means - low, 0)), np.nextafter(high, -np.inf)
        )
        primary_sse, secondary_sse = np.take_along_axis(errors, axes, axis=1).T
        thresholds[secondary_sse < primary_sse / 4, 1] = np.inf

        new_tree = _QuadTree(
            *(
                np.concatenate(
                    [
                        field,
                        np.zeros(
                            (4 * len(split_indices), *field.shape[1:]), field.dtype
                        ),
                    ]
                )
                for field in self
            )
        )
        nodes = cells.numbers[split_indices]
        new_tree.axes[nodes], new_tree.thresholds[nodes] = axes, thresholds
        new_tree.children[nodes] = len(self.children) + 4 * np.arange(
            len(split_indices)
        )
        return new_tree


class CellSummary(NamedTuple):
    """A ``tree`` that partitions space into ``cells``, with statistics for the points in each."""

    tree: _QuadTree
    cells: GroupStats

    def clustering(self, labels: np.ndarray) -> Clustering:
        """Build a clustering from the cells' ``labels``, which must be ordered by cell name."""
        node_labels = np.zeros(len(self.tree.children), np.int32)
        node_labels[self.cells.numbers[np.argsort(self.cells.clusters.names)]] = labels
        means = self.cells.clusters.pooled(node_labels[self.cells.numbers]).means
        return Clustering(partial(_label_by_leaf, self.tree, node_labels), means)


def summary_of(passes: RoundPasses, cells: int) -> CellSummary | None:
    """Summarise the points in roughly ``cells`` cells, splitting by highest SSE. Return None for empty input."""
    tree = _QuadTree(np.zeros((1, 2), np.intp), np.zeros((1, 2)), np.zeros(1, np.intp))
    root_stats = _compute_group_stats(passes, tree.leaves)
    return root_stats and refine_summary(
        passes,
        CellSummary(tree, root_stats),
        cells,
        lambda stats: stats.errors.sum(axis=1),
    )


def refine_summary(
    passes: RoundPasses,
    summary: CellSummary,
    cells: int,
    priority_fn: Callable[[GroupStats], np.ndarray],
) -> CellSummary:
    """Split the cells ranked highest by ``priority_fn`` on each pass, until there are roughly ``cells``."""
    tree, stats = summary
    while len(
        split_indices := _select_cells_to_split(
            stats, _quantize(priority_fn(stats)), cells
        )
    ):
        tree = tree.split(stats, split_indices)
        stats = _compute_group_stats(passes, tree.leaves)
    return CellSummary(tree, stats)


def _compute_group_stats(passes: RoundPasses, labeller: Labeller) -> GroupStats | None:
    def compute_block_stats(block: Points, _: None) -> GroupStats:
        points = Clusters.of_points(*block)
        vectors = block.vectors
        return GroupStats(
            labeller(vectors), points, np.zeros(vectors.shape), vectors, vectors
        ).pooled()

    return passes.aggregate(compute_block_stats, result_bytes=4 << 20)


def _select_cells_to_split(
    stats: GroupStats, errors: np.ndarray, cells: int
) -> np.ndarray:
    """Select all splittable cells while well under the cell budget, then only the highest-error ones that fit."""
    remaining_budget = cells - len(stats.numbers)
    splittable = np.flatnonzero((stats.low < stats.high).any(axis=1))
    ranked = splittable[np.argsort(-errors[splittable], kind="stable")]
    if len(ranked) and 16 * len(ranked) > remaining_budget:
        ranked = ranked[errors[ranked] >= errors[ranked].mean() / 2]
    return ranked[: max(0, -(-remaining_budget // 2))]


def _refine_clustering(
    error: float, passes: RoundPasses, clustering: Clustering
) -> Clustering:
    """Reassign points to their nearest centroid to reduce the SSE introduced by the cell approximation."""
    while True:
        centres = clustering.means
        reassigned = _compute_group_stats(
            passes, lambda vectors: nearest(vectors, centres)[0]
        ).clusters
        if (
            len(reassigned.names) < len(centres)
            or not _compute_sse(reassigned) < (1 - _CONVERGENCE_TOLERANCE) * error
        ):
            return clustering
        order = np.argsort(reassigned.names)
        error = _compute_sse(reassigned)
        clustering = Clustering(
            partial(_label_by_nearest_centre, centres, np.argsort(order)),
            reassigned.means[order],
        )


def _label_by_leaf(
    tree: _QuadTree, labels: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    return labels[tree.leaves(vectors)]


def _label_by_nearest_centre(
    centres: np.ndarray, labels: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    return labels[nearest(vectors, centres)[0]]


def _compute_sse(clusters: Clusters) -> float:
    return (clusters.pair_squares / clusters.sizes).sum()


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to about three significant digits, so that decisions do not depend on summation order."""
    mantissas, exponents = np.frexp(np.fmin(values, 1e300))
    # The offset keeps round numbers, such as the means of a lattice, off the rounding boundaries.
    return np.ldexp(np.rint(mantissas * 1024 + 0.0137), exponents - 10)
