"""Agglomerative clustering of a full table using summary cells (micro-clusters), with a proven error bound.

The distance between two cells' means is a lower bound on their complete and average linkage. Their radii give
an upper bound on complete linkage, and their variances on average linkage. Both bounds extend to merged clusters,
so every merge is optimal to within the gap between the bounds. The cells with the widest gaps or the highest
internal merge costs are split until the cell budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fitloom.functions.columns import ColumnOrName
from fitloom.operators.blocks import CachedBlocks
from fitloom.operators.clustering.components import find_component_roots
from fitloom.operators.clustering.kmeans import cache_point_blocks
from fitloom.operators.clustering.linkage import (
    Merges,
    compute_merges,
    compute_summary_costs,
)
from fitloom.operators.clustering.microclusters import (
    DEFAULT_CELLS,
    GroupStats,
    CellSummary,
    refine_summary,
    summary_of,
    add_cluster_columns,
)
from fitloom.operators.stints import RoundPasses, run_training_round

BOUNDED_LINKAGES = ("complete", "average", "merged_sse")


class BoundedCut(NamedTuple):
    """A dendrogram cut of a summary's cells, with error bounds. ``merges`` indexes the cells sorted by name.

    If the points within each cell are merged first, and then the cells in this order, no merge costs more than
    ``height`` or exceeds the cheapest available merge by more than ``slack``. A slack of 0 means exact linkage.
    """

    merges: Merges
    height: float
    slack: float


def agglomerate_within_bounds(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    k: int,
    linkages: Sequence[str],
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """For each linkage, add ``<linkage>_cluster`` and ``_distance``, plus the cut's ``_height`` and ``_slack``."""
    with cache_point_blocks(df, key, vector) as blocks:
        summary, cuts = fit_bounded_cuts(blocks, k, linkages, cells)
    clusterings = dict.fromkeys(linkages)
    bound_columns = {}
    for linkage in linkages:
        merges, height, slack = cuts.get(linkage, (None, 0.0, 0.0))
        bound_columns |= {
            f"{linkage}_height": lit(height),
            f"{linkage}_slack": lit(slack),
        }
        if merges is not None:
            roots = find_component_roots(len(summary.cells.numbers), merges.a, merges.b)
            clusterings[linkage] = summary.clustering(np.unique_inverse(roots)[1])
    return add_cluster_columns(df, vector, clusterings).withColumns(bound_columns)


def fit_bounded_cuts(
    blocks: CachedBlocks, k: int, linkages: Sequence[str], cells: int = DEFAULT_CELLS
) -> tuple[CellSummary | None, dict[str, BoundedCut]]:
    """Build a summary of about ``cells`` cells and cut it into ``k`` clusters for each linkage.

    Return ``(None, {})`` if there are no points.
    """
    if not set(linkages) <= set(BOUNDED_LINKAGES) or not 1 <= k <= cells:
        raise ValueError(
            f"{cells} cells cannot be merged into {k} clusters within bounds under {linkages}"
        )
    summary = run_training_round(
        blocks, partial(_build_summary, k, linkages, cells), None, weights=0
    )
    return summary, {
        linkage: _compute_bounded_cut(summary.cells, k, linkage)
        for linkage in linkages
        if summary
    }


def _build_summary(
    k: int, linkages: Sequence[str], cells: int, passes: RoundPasses, _: None
) -> CellSummary | None:
    """Estimate each linkage's cut height from a coarse summary, then split the cells with the most relative slack."""
    if (coarse_summary := summary_of(passes, max(k, cells // 8))) is None:
        return None
    heights = {
        linkage: _compute_bounded_cut(coarse_summary.cells, k, linkage).height or 1.0
        for linkage in linkages
    }

    def compute_split_priority(stats: GroupStats) -> np.ndarray:
        return np.max(
            [
                _compute_max_intra_cell_costs(stats, linkage) / height
                for linkage, height in heights.items()
            ],
            axis=0,
        )

    return refine_summary(passes, coarse_summary, cells, compute_split_priority)


def _compute_bounded_cut(cells: GroupStats, k: int, linkage: str) -> BoundedCut:
    order = np.argsort(cells.clusters.names)
    max_intra_cost = _compute_max_intra_cell_costs(cells, linkage).max()
    merges = compute_merges(cells.clusters.take(order), linkage, k)
    if linkage == "merged_sse":
        return BoundedCut(
            merges,
            float(merges.costs.max(initial=max_intra_cost)),
            float(max_intra_cost),
        )

    with np.errstate(over="ignore", invalid="ignore"):
        bounds = np.fmin(
            _compute_merge_cost_bounds(cells, linkage)[:, order[:, None], order],
            np.finfo(float).max / 2,
        )
    sizes = cells.clusters.sizes[order]
    height = max_intra_cost
    slack = max_intra_cost
    for a, b, size in zip(merges.a, merges.b, merges.sizes):
        lower, upper = bounds[:, a, b]
        height, slack, weight_b, sizes[a] = (
            max(height, upper),
            max(slack, upper - lower),
            sizes[b] / size,
            size,
        )
        bounds_a, bounds_b = bounds[:, a], bounds[:, b]
        merged = (
            np.maximum(bounds_a, bounds_b)
            if linkage == "complete"
            else bounds_a + (bounds_b - bounds_a) * weight_b
        )
        bounds[:, a] = bounds[:, :, a] = merged
    return BoundedCut(merges, float(height), float(slack))


def _compute_merge_cost_bounds(cells: GroupStats, linkage: str) -> np.ndarray:
    """Return lower and upper bounds on the merge cost of every pair of cells."""
    distances = compute_summary_costs(cells.clusters, cells.clusters, linkage)
    means = cells.clusters.means
    if linkage == "complete":
        radii = np.linalg.norm(
            np.maximum(cells.high - means, means - cells.low), axis=1
        )
        return np.stack([distances, distances + radii[:, None] + radii])
    variances = cells.errors.sum(axis=1) / cells.clusters.sizes
    return np.stack(
        [distances, np.hypot(distances, np.sqrt(variances[:, None] + variances))]
    )


def _compute_max_intra_cell_costs(cells: GroupStats, linkage: str) -> np.ndarray:
    """Return an upper bound on the merge cost within each cell: its squared error or bounding-box diagonal."""
    with np.errstate(over="ignore"):
        costs = (
            cells.errors.sum(axis=1)
            if linkage == "merged_sse"
            else np.linalg.norm(cells.high - cells.low, axis=1)
        )
    return np.fmin(costs, np.finfo(float).max)
