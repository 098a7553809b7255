"""Scaling, centroid and distance computations for points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, min_by

from fitloom.functions.labels import NOISE
from fitloom.functions.vectors import squared_distance
from fitloom.operators import ranking
from fitloom.operators.clustering.distances import (
    compute_cluster_distances,
    compute_pairwise_distances,
    find_pairs_within_radius,
)
from fitloom.operators.clustering.nearest import join_nearest_centre
from fitloom.operators.joins import lookup_join, measured
from fitloom.operators.metrics import centroids
from fitloom.operators.scaling import fit_scaler
from fitloom.operators.splits import SEED
from fitloom.plans.points.inputs import (
    STANDARD_DENSITY,
    COORDINATE_COLUMNS,
    read_finite_points,
)
from fitloom.sources.formats import parse_clusters
from fitloom.sources.tables import read_table

__all__ = [
    "scale_range",
    "set_centroids",
    "nearest_centroid",
    "radius_neighbors",
    "pairwise_distances",
    "linkage_distances",
    "weighted_draw",
]


def scale_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each coordinate to [0, 1] using its finite values; non-finite values become null."""
    points_df = read_table(spark, data_dir, "points")
    scaler = fit_scaler(points_df, COORDINATE_COLUMNS)
    return points_df.select(
        "point_id",
        *(
            scaler.scaled(axis, "range").alias(f"{axis}_scaled")
            for axis in COORDINATE_COLUMNS
        ),
    )


def set_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's size, centroid and sum of squared distances to the centroid."""
    return centroids(
        read_finite_points(spark, data_dir), ["set_id"], COORDINATE_COLUMNS
    )


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest set centroid for each point, which may belong to a different set."""
    points_df = read_finite_points(spark, data_dir)
    centroids_df = points_df.groupBy(col("set_id").alias("centre_id")).agg(
        *(avg(axis).alias(axis) for axis in COORDINATE_COLUMNS)
    )
    return join_nearest_centre(points_df, centroids_df).selectExpr(
        "point_id", "set_id", "centre_id AS nearest_set_id", "distance"
    )


def radius_neighbors(
    spark: SparkSession, data_dir: str, radius: float = STANDARD_DENSITY.eps
) -> DataFrame:
    """Return all ordered pairs of points within ``radius``; ``inside`` marks pairs with ``distance < radius``."""
    return find_pairs_within_radius(
        read_finite_points(spark, data_dir), radius
    ).withColumn("inside", col("distance") < radius)


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise distances within each set."""
    return compute_pairwise_distances(read_finite_points(spark, data_dir), ["set_id"])


def linkage_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four linkage distances for every cluster pair in each saved assignment file, excluding noise."""
    records_df = parse_clusters(read_table(spark, data_dir, "landed_files")).records
    return compute_cluster_distances(
        records_df.filter(col("ok") & (col("label") != str(NOISE))), ["file_path"]
    )


def weighted_draw(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample each set's second k-means++ seed, weighted by squared distance from the set's first point."""
    points_df = read_finite_points(spark, data_dir)
    first_points_df = points_df.groupBy("set_id").agg(
        F.min("point_id").alias("first_id"),
        *(
            min_by(axis, "point_id").alias(f"first_{axis}")
            for axis in COORDINATE_COLUMNS
        ),
    )
    weight = squared_distance(COORDINATE_COLUMNS, ["first_x", "first_y"]).alias(
        "weight"
    )
    weighted_df = lookup_join(points_df, measured(first_points_df), "set_id").select(
        "set_id", "first_id", "point_id", weight
    )
    sampled_df = ranking.weighted_draw(
        weighted_df, ["set_id"], "point_id", "weight", seed
    )
    return sampled_df.selectExpr(
        "set_id", "first_id", "total_weight", "point_id AS drawn_id", "weight"
    )
