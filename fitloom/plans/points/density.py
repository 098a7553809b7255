"""DBSCAN clustering over the full point dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, get

from fitloom.functions.labels import cluster_name
from fitloom.operators.clustering.dbscan import (
    density_clusters,
    summarize_dbscan_settings,
)
from fitloom.operators.clustering.density import Density
from fitloom.operators.metrics import centroids
from fitloom.plans.points.inputs import (
    STANDARD_DENSITY,
    TIGHT_DENSITY,
    WIDE_DENSITY,
    COORDINATE_COLUMNS,
    read_finite_points,
)
from fitloom.sources.outputs import OutputFolder

__all__ = ["dbscan", "dbscan_cluster_profile", "dbscan_setting_scan"]


def dbscan(
    spark: SparkSession,
    data_dir: str,
    eps: float = STANDARD_DENSITY.eps,
    min_points: int = STANDARD_DENSITY.min_points,
) -> DataFrame:
    """Run DBSCAN and return each point's neighbour count, role (core, border or noise) and cluster."""
    labelled_df = density_clusters(
        read_finite_points(spark, data_dir),
        Density(eps, min_points),
        count_neighbors=True,
    )
    return labelled_df.select("point_id", "n_neighbors", "role", "cluster")


def dbscan_cluster_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Density = TIGHT_DENSITY,
) -> DataFrame:
    """Return the name, size, centroid and spread of each DBSCAN cluster and of the noise points.

    Writes ``members``, every point with its cluster, sorted within partitions so that filters on
    ``cluster`` benefit from data skipping.
    """
    labelled_df = density_clusters(read_finite_points(spark, data_dir), params)
    members_df = OutputFolder(spark, output_dir).write_table(
        "members", labelled_df.sortWithinPartitions("cluster")
    )
    profile_df = centroids(
        members_df,
        ["cluster"],
        COORDINATE_COLUMNS,
        count_if(col("role") == "core").alias("n_cores"),
    )
    return profile_df.select(
        "cluster", cluster_name("cluster").alias("name"), *profile_df.columns[1:]
    )


def dbscan_setting_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and core, border and noise points for three parameter sets and three boundary rules.

    ``inclusive`` treats a point at exactly ``eps`` as a neighbour and ``strict`` does not; ``strict_more``
    also requires a core point to have more than ``min_points`` neighbours.
    """
    boundary_rules = {
        "inclusive": (0, True),
        "strict": (0, False),
        "strict_more": (1, False),
    }
    param_grid, setting_structs = [], []
    for base_params in (TIGHT_DENSITY, STANDARD_DENSITY, WIDE_DENSITY):
        for rule, (min_points_offset, inclusive) in boundary_rules.items():
            param_grid.append(
                Density(
                    base_params.eps,
                    base_params.min_points + min_points_offset,
                    inclusive,
                )
            )
            setting_structs.append(
                expr(
                    f"struct({base_params.eps} AS eps, {base_params.min_points} AS min_pts, '{rule}' AS rule)"
                )
            )
    summary_df = summarize_dbscan_settings(
        read_finite_points(spark, data_dir), param_grid
    )
    annotated_df = summary_df.withColumn(
        "setting", get(array(*setting_structs), "setting")
    )
    return annotated_df.select("setting.*", *summary_df.columns[1:])
