"""K-means clustering of points with different initialisation strategies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.blocks import CachedBlocks
from fitloom.operators.bounded import create_empty_df, create_small_df
from fitloom.operators.clustering import kmeans
from fitloom.operators.clustering.grouped_kmeans import kmeans_by_set
from fitloom.operators.clustering.kmeans import Run
from fitloom.operators.clustering.many_centres import fit_scalable_kmeans
from fitloom.plans.points.inputs import (
    NUM_CLUSTERS,
    COORDINATE_COLUMNS,
    read_finite_points,
    collect_first_positions,
    position,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.progress import CheckpointStore

__all__ = [
    "kmeans_given_start",
    "kmeans_restarts",
    "kmeans_many_clusters",
    "kmeans_per_set",
]

NUM_RESTARTS = 10
SEEDED_MAX_ITER = 300


def kmeans_given_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_centres: np.ndarray | None = None,
    max_steps: int = 100,
) -> DataFrame:
    """Run k-means from ``initial_centres`` until it converges or reaches ``max_steps`` iterations.

    The default initial centres are the six points with the lowest IDs. Centres are checkpointed to
    ``centres`` after every iteration, and a rerun resumes from the latest checkpoint.
    """
    points_df = read_finite_points(spark, data_dir)
    if initial_centres is None:
        initial_centres = collect_first_positions(points_df)
        if len(initial_centres) < NUM_CLUSTERS:
            return create_empty_df(
                spark, "point_id bigint, cluster int, centre_x double, centre_y double"
            )

    with point_blocks(points_df) as blocks:
        run_fingerprint = (
            f"{initial_centres.tolist()} {max_steps} {kmeans.fingerprint(blocks)}"
        )
        checkpoint_store = CheckpointStore(
            OutputFolder(spark, output_dir), "centres", run_fingerprint
        )
        run = Run(initial_centres, max_steps)
        if checkpoint := checkpoint_store.latest():
            centres = np.array(checkpoint.state["centres"])
            run = Run(
                centres,
                max_steps,
                steps=checkpoint.step,
                assignment_hash=checkpoint.state["hash"],
            )

        def save_checkpoint(runs: list[Run]) -> None:
            if runs[0].sizes is None:
                checkpoint_store.save(
                    runs[0].steps,
                    {
                        "centres": runs[0].centres.tolist(),
                        "hash": runs[0].assignment_hash,
                    },
                )

        (run,) = kmeans.run_lloyd(blocks, [run], on_step=save_checkpoint)
    return with_nearest_centre(points_df, run.centres).select(
        "point_id", "cluster", "centre_x", "centre_y"
    )


def kmeans_restarts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means++ ten times and summarise each run's clusters; ``is_best`` marks the run with the lowest SSE.

    Writes ``labels``, the cluster assignments of the best run.
    """
    points_df = read_finite_points(spark, data_dir)
    with point_blocks(points_df) as blocks:
        seed_sets = kmeans.init_kmeans_plus_plus(blocks, NUM_CLUSTERS, NUM_RESTARTS)
        runs = kmeans.run_lloyd(
            blocks, [Run(seeds.vectors, SEEDED_MAX_ITER) for seeds in seed_sets]
        )

    best_run = min(runs, key=lambda run: run.sse.sum(), default=None)
    labels_df = (
        with_nearest_centre(points_df, best_run.centres)
        if best_run
        else create_empty_df(spark, "point_id bigint, cluster int")
    )
    OutputFolder(spark, output_dir).write_table(
        "labels", labels_df.select("point_id", "cluster")
    )
    rows = [
        (
            run_index,
            cluster,
            seeds.ids[cluster],
            *run.centres[cluster],
            run.sizes[cluster],
            run.sse[cluster],
            run is best_run,
        )
        for run_index, (seeds, run) in enumerate(zip(seed_sets, runs))
        for cluster in range(NUM_CLUSTERS)
    ]
    schema = (
        "run int, cluster int, seed_point_id bigint, centre_x double, centre_y double, "
        "n_points bigint, sse double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def kmeans_many_clusters(
    spark: SparkSession, data_dir: str, k: int = 1000, max_steps: int = 20
) -> DataFrame:
    """Fit k-means with a large ``k``, initialised in six passes, and assign each point to its nearest centre.

    No cluster is empty, and clusters are numbered in order of their lowest point ID. With fewer than ``k``
    distinct positions, each position becomes a centre.
    """
    points_df = read_finite_points(spark, data_dir).select(
        "point_id", *COORDINATE_COLUMNS
    )
    with point_blocks(points_df) as blocks:
        centres = fit_scalable_kmeans(blocks, k, max_steps)
    if centres is None:
        return create_empty_df(
            spark,
            "point_id bigint, cluster int, centre_x double, centre_y double, distance double",
        )
    columns = (
        "point_id",
        "cluster",
        "centre[0] AS centre_x",
        "centre[1] AS centre_y",
        "distance",
    )
    return centres.label(points_df, position()).selectExpr(*columns)


def kmeans_per_set(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means independently on each set, initialised from its first ``k`` distinct positions."""
    return kmeans_by_set(read_finite_points(spark, data_dir), k)


def point_blocks(points_df: DataFrame) -> CachedBlocks:
    """Cache the point coordinates as blocks for repeated passes."""
    return kmeans.cache_point_blocks(points_df, "point_id", position())


def with_nearest_centre(points_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's index (``cluster``) and coordinates (``centre_x``, ``centre_y``)."""
    centre_columns = {
        f"centre_{name}": kmeans.centre_column("cluster", centres, axis)
        for axis, name in enumerate(COORDINATE_COLUMNS)
    }
    return points_df.withColumn(
        "cluster", kmeans.cluster_column(COORDINATE_COLUMNS, centres)
    ).withColumns(centre_columns)
