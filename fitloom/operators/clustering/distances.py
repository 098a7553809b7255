"""Distances between 2D points: within a radius, pairwise within a group, and between clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from fitloom.functions.vectors import euclidean_distance, squared_distance
from fitloom.operators.clustering.grid import cell_index_sql, cells_in_radius_sql
from fitloom.operators.groups import (
    repartition_by_keys,
    ensure_parallelism,
    replicate_for_tile_pairs,
)
from fitloom.operators.joins import lookup_join, star_join
from fitloom.operators.metrics import centroids
from fitloom.storage import materialize

TILE_POINTS = 1024


def find_pairs_within_radius(points_df: DataFrame, radius: float) -> DataFrame:
    """Return every ordered pair ``(point_id, neighbor_id)`` within ``radius``, with its ``distance``.

    Each point is its own neighbour. One side of the join is replicated to nearby cells along y and the
    other along x, so that each pair matches in exactly one cell of an equi-join.
    """
    if not 0 < radius < math.inf:
        raise ValueError(f"the radius must be positive, not {radius}")
    scale = 2.0 ** -math.ceil(math.log2(radius))
    x = f"x * {scale!r}d"
    y = f"y * {scale!r}d"
    scaled_radius = f"{radius * scale!r}d"
    queries_df = ensure_parallelism(
        points_df.select("point_id", "x", "y"), "point_id"
    ).selectExpr(
        "*",
        f"{cell_index_sql(x)} AS cx",
        f"{cells_in_radius_sql(y, y, scaled_radius)} AS cy",
    )
    neighbor_exprs = "point_id AS neighbor_id", "x AS other_x", "y AS other_y"
    candidates_df = points_df.selectExpr(
        *neighbor_exprs,
        f"{cells_in_radius_sql(x, x, scaled_radius)} AS cx",
        f"{cell_index_sql(y)} AS cy",
    )
    distance = euclidean_distance(["x", "y"], ["other_x", "other_y"])
    pairs_df = lookup_join(queries_df, candidates_df, ["cx", "cy"]).filter(
        distance <= radius
    )
    return pairs_df.select("point_id", "neighbor_id", distance.alias("distance"))


def compute_pairwise_distances(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``distance`` between each pair of points in a group, with the smaller ID as ``point_a``.

    The output is inherently quadratic in the group size; large groups are spread over many tasks.
    """
    pairs_df = _self_join_pairs(
        points_df.select(*by, "point_id", "x", "y"), by, "point_id"
    )
    return pairs_df.select(
        least("point_id_a", "point_id_b").alias("point_a"),
        greatest("point_id_a", "point_id_b").alias("point_b"),
        *by,
        "distance",
    )


def compute_cluster_distances(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the min, max and mean distance and the merged SSE for each pair of ``label`` values in a group.

    Duplicate points are first collapsed into weighted rows, and pairs are aggregated in the task that generates them.
    """
    points_df = materialize(points_df.select(*by, "label", "x", "y"))
    sites_df = points_df.groupBy(*by, "label", "x", "y").agg(
        count("*").cast("double").alias("weight")
    )
    weight = col("weight_a") * col("weight_b")
    labels = [
        least("label_a", "label_b").alias("label_a"),
        greatest("label_a", "label_b").alias("label_b"),
    ]
    stats_df = (
        _self_join_pairs(sites_df, by, "label")
        .groupBy(*by, *labels)
        .agg(
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
            (F.sum(weight * col("distance")) / F.sum(weight)).alias("mean_distance"),
        )
    )

    centroids_df = centroids(points_df, [*by, "label"], ["x", "y"])
    joined_df = star_join(
        stats_df,
        [
            (_add_column_suffix(centroids_df, by, suffix), [*by, f"label_{suffix}"])
            for suffix in "ab"
        ],
        "inner",
    )
    centroid_sq_distance = squared_distance(
        ["centre_x_a", "centre_y_a"], ["centre_x_b", "centre_y_b"]
    )
    merged_sse = (
        expr("sse_a + sse_b")
        + expr("n_points_a / (n_points_a + n_points_b) * n_points_b")
        * centroid_sq_distance
    )
    return joined_df.select(*stats_df.columns, merged_sse.alias("merged_sse"))


def _self_join_pairs(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Return each unordered pair of rows in a group that differ in ``id_col``, as columns ``*_a`` and ``*_b``."""
    join_keys = [*by, "tile_a", "tile_b"]
    sides = replicate_for_tile_pairs(df, by, [id_col, "x", "y"], TILE_POINTS)
    left_df, right_df = (
        repartition_by_keys(_add_column_suffix(side, join_keys, suffix), join_keys)
        for side, suffix in zip(sides, "ab")
    )
    joined_df = left_df.join(right_df.hint("merge"), join_keys)
    unique_pairs_df = joined_df.filter(
        f"if(tile_a = tile_b, {id_col}_a < {id_col}_b, {id_col}_a != {id_col}_b)"
    )
    return unique_pairs_df.withColumn(
        "distance", euclidean_distance(["x_a", "y_a"], ["x_b", "y_b"])
    )


def _add_column_suffix(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in keys}
    )
