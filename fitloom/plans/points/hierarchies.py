"""Agglomerative clustering, per set and over the full point dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, sqrt

from fitloom.operators.clustering import hierarchy, microclusters
from fitloom.operators.clustering.bounded_linkage import (
    BOUNDED_LINKAGES,
    agglomerate_within_bounds,
)
from fitloom.operators.clustering.extremes import compute_min_max_distances
from fitloom.operators.clustering.microclusters import DEFAULT_CELLS
from fitloom.operators.clustering.single_linkage import single_linkage
from fitloom.plans.points.inputs import (
    NUM_CLUSTERS,
    read_finite_points,
    has_finite_coordinates,
    position,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

__all__ = [
    "agglomerative_per_set",
    "ward_merge_tree",
    "ward_per_set",
    "single_linkage_clusters",
    "ward_clusters",
    "ward_cluster_gaps",
    "agglomerative_large",
]


def agglomerative_per_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Compute ``k`` clusters per set using exact single, complete, average and merged-SSE linkage.

    Sets with fewer than ``k`` valid points produce no rows and are written to ``small_sets``.
    """
    set_sizes_df = (
        read_table(spark, data_dir, "points")
        .groupBy("set_id")
        .agg(count_if(has_finite_coordinates()).alias("n_points"))
    )
    OutputFolder(spark, output_dir).write_table(
        "small_sets", set_sizes_df.filter(col("n_points") < k)
    )
    linkages = ["single", "complete", "average", "merged_sse"]
    return hierarchy.agglomerate_sets(read_finite_points(spark, data_dir), k, linkages)


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's full Ward dendrogram with merge heights, so it can be cut at any number of clusters."""
    dendrograms_df = hierarchy.build_dendrograms(
        read_finite_points(spark, data_dir), "ward"
    )
    return dendrograms_df.select(
        "set_id",
        "step",
        "name_a",
        "name_b",
        "n_points",
        sqrt(2 * col("cost")).alias("height"),
    )


def ward_per_set(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Compute ``k`` clusters using exact Ward linkage for each set with at least ``k`` points."""
    labelled_df = hierarchy.agglomerate_sets(
        read_finite_points(spark, data_dir), k, ["ward"]
    )
    return labelled_df.withColumnRenamed("ward_cluster", "cluster")


def single_linkage_clusters(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Compute ``k`` maximally separated clusters over all points using exact single linkage."""
    single_layer_df = read_finite_points(spark, data_dir).withColumn("layer", lit(0))
    return single_linkage(single_layer_df, k).select("point_id", "cluster")


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Compute ``k`` Ward clusters over all points: exact for small inputs, otherwise via ``cells`` microclusters."""
    labelled_df = microclusters.agglomerate(
        read_finite_points(spark, data_dir), "point_id", position(), k, ["ward"], cells
    )
    return labelled_df.selectExpr("point_id", "ward_cluster AS cluster")


def ward_cluster_gaps(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Cluster all points by Ward linkage and return the exact minimum and maximum distance for each cluster pair."""
    labelled_df = microclusters.agglomerate(
        read_finite_points(spark, data_dir), "point_id", position(), k, ["ward"], cells
    )
    distances_df = compute_min_max_distances(
        labelled_df.selectExpr("'ward' AS linkage", "ward_cluster AS label", "x", "y"),
        ["linkage"],
    )
    return distances_df.selectExpr(
        "label_a AS cluster_a", "label_b AS cluster_b", "min_distance", "max_distance"
    )


def agglomerative_large(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Compute ``k`` clusters over all points using complete, average and merged-SSE linkage.

    The result is approximate when there are more distinct positions than microclusters (``cells``), and
    includes error bounds for each linkage: every merge costs at most ``height``, and at most ``slack`` more
    than the cheapest available merge.
    """
    points_df = read_finite_points(spark, data_dir)
    labelled_df = agglomerate_within_bounds(
        points_df, "point_id", position(), k, BOUNDED_LINKAGES, cells
    )
    columns = (
        f"{linkage}_{suffix}"
        for suffix in ("cluster", "height", "slack")
        for linkage in BOUNDED_LINKAGES
    )
    return labelled_df.select("point_id", *columns)
