"""Partition the clusters of large point sets into compact tiles (sort-tile packing; Leutenegger et al., 1997)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
)

from fitloom.operators.joins import lookup_join, measured
from fitloom.operators.ranking import add_group_row_number
from fitloom.storage import materialize

TILE_KEYS = ["set_id", "strip", "tile"]


def assign_compact_tiles(
    members: DataFrame, sites_per_tile: int, shift: float
) -> DataFrame:
    """Add the ``TILE_KEYS`` of each site ``(set_id, name, x, y, weight)``, and the bounding boxes ``around`` its tile.

    A tile holds whole clusters totalling about ``sites_per_tile`` sites. The centroid of every cluster outside it
    lies in one of four boxes ``x0, y0, x1, y1``, which are flattened into one array and are null when empty.
    All tile boundaries are offset by ``shift``, given as a fraction of a tile.
    """
    centroid_columns = [
        (F.sum(col(axis) * col("weight")) / F.sum("weight")).alias(axis)
        for axis in "xy"
    ]
    clusters = materialize(
        members.groupBy("set_id", "name").agg(
            *centroid_columns, count("*").alias("sites")
        )
    )
    grid_sizes = clusters.groupBy("set_id").agg(
        ceil(sqrt(F.sum("sites") / sites_per_tile)).alias("side")
    )
    strips = _partition_along_axes(
        lookup_join(clusters, measured(grid_sizes), "set_id"),
        TILE_KEYS[:2],
        "xy",
        col("side") * sites_per_tile,
        shift,
    )
    tiled_clusters = _partition_along_axes(
        strips, TILE_KEYS, "yx", lit(sites_per_tile), shift
    )

    edge_aggregates = {"x0": F.min, "y0": F.min, "x1": F.max, "y1": F.max}
    boxes = tiled_clusters.groupBy(*TILE_KEYS).agg(
        *(agg_fn(edge[0]).alias(edge) for edge, agg_fn in edge_aggregates.items())
    )
    side_windows = [
        Window.partitionBy(*TILE_KEYS[:depth])
        .orderBy(order(TILE_KEYS[depth]))
        .rangeBetween(Window.unboundedPreceding, -1)
        for depth in (1, 2)
        for order in (asc, desc)
    ]
    surrounding_boxes = array(
        *(
            agg_fn(edge).over(window)
            for window in side_windows
            for edge, agg_fn in edge_aggregates.items()
        )
    )
    tiles = tiled_clusters.select(*TILE_KEYS, "name").join(
        boxes.select(*TILE_KEYS, surrounding_boxes.alias("around")), TILE_KEYS
    )
    return lookup_join(members, materialize(tiles), ["set_id", "name"])


def compute_boundary_distances(
    means: np.ndarray, surrounding_boxes: list[float | None]
) -> np.ndarray:
    """Return a lower bound on the distance from each centroid in a tile to any centroid outside it."""
    low, high = np.split(np.array(surrounding_boxes, float).reshape(4, 4), 2, axis=1)
    # Subtract a tolerance, since the boxes and the centroids were computed with different rounding errors.
    gaps = np.maximum(low - means[:, None], means[:, None] - high) - 1e-9 * np.abs(
        means[:, None]
    )
    distances = np.nan_to_num(np.hypot.reduce(np.maximum(gaps, 0), axis=2))
    return (1 - 1e-9) * distances.min(
        axis=1,
        initial=np.inf,
        where=[edge is not None for edge in surrounding_boxes[::4]],
    )


def _partition_along_axes(
    clusters: DataFrame, keys: list[str], axes: str, capacity: Column, shift: float
) -> DataFrame:
    """Add the last key as a bucket index of about ``capacity`` sites, sorted by ``axes`` and grouped by the other keys."""
    exploded = clusters.withColumn("seat", explode(sequence(lit(1), "sites")))
    cluster_starts = add_group_row_number(
        exploded, [*axes, "name", "seat"], by=keys[:-1]
    ).filter("seat = 1")
    bucket = floor((col("position") - 1) / capacity + shift)
    return materialize(cluster_starts.select(*clusters.columns, bucket.alias(keys[-1])))
