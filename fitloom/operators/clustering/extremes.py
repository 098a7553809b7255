"""Minimum and maximum point distance between each pair of clusters, using a dual-tree search.

Each cluster's points are sorted along a Hilbert curve and packed into the leaves of a bounding box tree.
Node pairs are then traversed one level at a time (Gray and Moore, 2001). A node pair is pruned as soon as
its distance bound shows that it cannot improve on a known distance between two actual points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, max_by, min_by, struct, when

from fitloom.functions.vectors import euclidean_distance
from fitloom.operators.blocks import map_batches
from fitloom.operators.clustering.grid import bounding_box_aggregates
from fitloom.operators.groups import repartition_by_keys
from fitloom.operators.joins import lookup_join, measured
from fitloom.operators.ranking import add_global_row_number, add_group_row_number
from fitloom.storage import materialize, materialize_with_count

log = logging.getLogger(__name__)

LEAF_POINTS = 128
FAN_OUT = 16

_CURVE_BITS = 31
_PAIR_KEYS = ["cluster_a", "cluster_b", "sign"]
# A bounding box is represented by the extreme point on each of its four sides.
_BOX_AGGREGATES = {
    "x0": (min_by, "x"),
    "x1": (max_by, "x"),
    "y0": (min_by, "y"),
    "y1": (max_by, "y"),
}


def compute_min_max_distances(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact ``min_distance`` and ``max_distance`` for each pair ``label_a < label_b`` in a group.

    ``points`` must have finite ``x`` and ``y``, a ``label`` and at least one ``by`` column, all non-null.
    """
    sites = materialize(points.select(*by, "label", "x", "y").distinct())
    boxes = sites.groupBy(*by, "label").agg(
        *bounding_box_aggregates(), F.count("*").alias("size")
    )
    clusters, _ = add_global_row_number(boxes, [*by, "label"], "cluster")
    leaves = _leaves(lookup_join(sites, clusters, [*by, "label"]))

    left, right = (
        clusters.selectExpr(
            *by, f"label AS label_{suffix}", f"cluster AS cluster_{suffix}"
        )
        for suffix in "ab"
    )
    cluster_pairs = materialize(
        lookup_join(left, right, by).filter("cluster_a < cluster_b")
    )
    # A sign of -1 negates the distances, so the maximum is found by the same minimization.
    frontier = cluster_pairs.selectExpr(
        *_PAIR_KEYS[:2], "explode(array(1, -1)) AS sign", "0L AS node_a", "0L AS node_b"
    )
    max_leaves = math.ceil((clusters.agg(F.max("size")).first()[0] or 1) / LEAF_POINTS)
    leaves_per_node = 1
    while leaves_per_node < max_leaves:
        leaves_per_node *= FAN_OUT
    while leaves_per_node := leaves_per_node // FAN_OUT:
        frontier = _expand_frontier(frontier, leaves, leaves_per_node)

    leaf_pairs = frontier
    for suffix in "ab":
        leaf_points = leaves.selectExpr(
            f"cluster AS cluster_{suffix}",
            f"leaf AS node_{suffix}",
            f"coordinates AS points_{suffix}",
        )
        leaf_pairs = lookup_join(
            leaf_pairs, leaf_points, [f"cluster_{suffix}", f"node_{suffix}"]
        )
    schema = "cluster_a bigint, cluster_b bigint, least double, most double"
    grouped = map_batches(
        repartition_by_keys(leaf_pairs, [*_PAIR_KEYS, "node_a", "node_b"]),
        _compute_leaf_extremes,
        schema,
    ).groupBy(*_PAIR_KEYS[:2])
    extremes = grouped.agg(
        F.min("least").alias("min_distance"), F.max("most").alias("max_distance")
    )
    return cluster_pairs.join(extremes, _PAIR_KEYS[:2]).select(
        *by, "label_a", "label_b", "min_distance", "max_distance"
    )


def _leaves(sites: DataFrame) -> DataFrame:
    """Return one row per ``cluster`` and ``leaf``, with its four extreme points and all its ``coordinates``."""
    # Use the same scale for both axes; otherwise a distant outlier would flatten all leaves into strips.
    half_extent = "greatest(x1 / 2 - x0 / 2, y1 / 2 - y0 / 2)"
    scaled_exprs = (
        f"coalesce(try_divide({axis} / 2 - {axis}0 / 2, {half_extent}), 0) AS share_{axis}"
        for axis in "xy"
    )
    scaled = sites.selectExpr("cluster", "x", "y", *scaled_exprs)
    indexed = map_batches(
        scaled, _add_curve_index, "cluster bigint, x double, y double, place bigint"
    )
    ordered = add_group_row_number(indexed, ["place", "x", "y"], by=["cluster"])
    grouped = ordered.groupBy(
        "cluster", expr(f"(position - 1) div {LEAF_POINTS} AS leaf")
    )
    box_aggs = (
        agg_fn(struct("x", "y"), axis).alias(side)
        for side, (agg_fn, axis) in _BOX_AGGREGATES.items()
    )
    return materialize(
        grouped.agg(
            *box_aggs, expr("flatten(collect_list(array(x, y))) AS coordinates")
        )
    )


def _expand_frontier(
    frontier: DataFrame, leaves: DataFrame, leaves_per_node: int
) -> DataFrame:
    """Expand the frontier to its child node pairs and prune those that cannot contain the minimum or maximum."""
    box_aggs = (
        agg_fn(side, f"{side}.{axis}").alias(side)
        for side, (agg_fn, axis) in _BOX_AGGREGATES.items()
    )
    nodes = leaves.groupBy("cluster", expr(f"leaf div {leaves_per_node} AS child")).agg(
        *box_aggs
    )
    nodes = materialize(nodes.selectExpr("*", f"child div {FAN_OUT} AS node"))
    for suffix in "ab":
        suffixed_nodes = nodes.toDF(*(f"{name}_{suffix}" for name in nodes.columns))
        frontier = lookup_join(
            frontier, suffixed_nodes, [f"cluster_{suffix}", f"node_{suffix}"]
        )

    min_deltas = [
        expr(
            f"greatest({axis}0_a.{axis} - {axis}1_b.{axis}, {axis}0_b.{axis} - {axis}1_a.{axis}, 0d)"
        )
        for axis in "xy"
    ]
    max_deltas = [
        expr(
            f"greatest({axis}1_a.{axis} - {axis}0_b.{axis}, {axis}1_b.{axis} - {axis}0_a.{axis})"
        )
        for axis in "xy"
    ]
    lower_bound = when(col("sign") > 0, euclidean_distance(min_deltas, [0, 0]))
    lower_bound = lower_bound.otherwise(-euclidean_distance(max_deltas, [0, 0])).alias(
        "hoped"
    )
    points_a, points_b = (
        [[col(f"{side}_{suffix}.{axis}") for axis in "xy"] for side in _BOX_AGGREGATES]
        for suffix in "ab"
    )
    upper_bound = least(
        *(col("sign") * euclidean_distance(p, q) for p in points_a for q in points_b)
    )
    children = frontier.select(
        *_PAIR_KEYS, "child_a", "child_b", lower_bound, upper_bound.alias("reached")
    )
    best_bounds = measured(
        children.groupBy(*_PAIR_KEYS).agg(F.min("reached").alias("best"))
    )
    candidates = lookup_join(children, best_bounds, _PAIR_KEYS).filter("hoped <= best")
    frontier, count = materialize_with_count(
        candidates.selectExpr(*_PAIR_KEYS, "child_a AS node_a", "child_b AS node_b")
    )
    log.info(
        "%d pairs of boxes of %d points are left", count, leaves_per_node * LEAF_POINTS
    )
    return frontier


def _add_curve_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = (
            (batch[f"share_{axis}"].to_numpy() * (2**_CURVE_BITS - 1)).astype(np.int64)
            for axis in "xy"
        )
        hilbert_index = np.zeros(len(batch), np.int64)
        for bit in reversed(range(_CURVE_BITS)):
            right, upper = x >> bit & 1, y >> bit & 1
            hilbert_index = hilbert_index << 2 | (3 * right) ^ upper
            # In each of the two lower quadrants, the curve is reflected across one of the diagonals.
            x, y = np.where(upper, x, y ^ -right), np.where(upper, y, x ^ -right)
        yield batch.select(["cluster", "x", "y"]).append_column(
            "place", pa.array(hilbert_index)
        )


def _compute_leaf_extremes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        extremes = np.empty((2, len(batch)))
        for row, leaf_pair in enumerate(zip(batch["points_a"], batch["points_b"])):
            coords_a, coords_b = (
                leaf.values.to_numpy().reshape(-1, 2).T for leaf in leaf_pair
            )
            with np.errstate(over="ignore"):
                sq_distances = sum(
                    np.square(p[:, None] - q) for p, q in zip(coords_a, coords_b)
                )
            extremes[:, row] = np.sqrt([sq_distances.min(), sq_distances.max()])
        yield pa.record_batch(
            [batch["cluster_a"], batch["cluster_b"], *extremes],
            names=[*_PAIR_KEYS[:2], "least", "most"],
        )
