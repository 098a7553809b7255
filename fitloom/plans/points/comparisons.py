"""End-to-end jobs that compare several clustering methods.

Each job writes points with invalid coordinates to ``rejected_points`` and its result to ``assignments``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from fitloom.operators.bounded import create_empty_df, create_small_df
from fitloom.operators.clustering import kmeans, microclusters, mixture
from fitloom.operators.clustering.dbscan import density_clusters
from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.kmeans import Run, cluster_column
from fitloom.operators.reshape import select_and_rename
from fitloom.operators.scaling import fit_scaler
from fitloom.plans.points.centres import (
    NUM_RESTARTS,
    SEEDED_MAX_ITER,
    point_blocks,
    with_nearest_centre,
)
from fitloom.plans.points.inputs import (
    NUM_CLUSTERS,
    STANDARD_DENSITY,
    TIGHT_DENSITY,
    WIDE_DENSITY,
    COORDINATE_COLUMNS,
    read_validated_points,
)
from fitloom.sources.outputs import OutputFolder

__all__ = [
    "cluster_points_job",
    "kmeans_density_comparison_job",
    "kmeans_plus_plus_job",
    "clustering_methods_job",
]

BOX_INIT_MAX_ITER = 10
KMEANS_PLUS_PLUS_MAX_ITER = 50
SAMPLE_MAX_ITER = 100
SCALING_METHODS = {"raw": "none", "range": "range", "zscore": "zscore"}


def cluster_points_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run DBSCAN, and up to ten iterations of randomly initialised k-means under three scaling methods.

    Also writes ``density_clusters`` and ``kmeans_clusters`` as ``X,Y,Cluster`` CSV, and each run's
    final ``centres`` in that run's scaled coordinates.
    """
    output = OutputFolder(spark, output_dir)
    points_df = read_validated_points(spark, data_dir, output)
    scaler = fit_scaler(points_df, COORDINATE_COLUMNS)
    scaled_columns = {
        name: [scaler.scaled(axis, method) for axis in COORDINATE_COLUMNS]
        for name, method in SCALING_METHODS.items()
    }

    runs = {}
    if scaler.stats["x"].low is not None:
        initial_runs = []
        for run_index, method in enumerate(SCALING_METHODS.values()):
            low, high = zip(
                *(scaler.bounds(axis, method) for axis in COORDINATE_COLUMNS)
            )
            feature_slice = slice(
                len(COORDINATE_COLUMNS) * run_index,
                len(COORDINATE_COLUMNS) * (run_index + 1),
            )
            initial_runs.append(
                Run(
                    kmeans.init_from_bounding_box(low, high, NUM_CLUSTERS, run_index),
                    BOX_INIT_MAX_ITER,
                    feature_slice,
                )
            )
        feature_vector = array(
            *(
                column
                for coordinates in scaled_columns.values()
                for column in coordinates
            )
        )
        with kmeans.cache_point_blocks(points_df, "point_id", feature_vector) as blocks:
            runs = dict(zip(scaled_columns, kmeans.run_lloyd(blocks, initial_runs)))
    _write_centres(output, runs)

    label_columns = {
        f"cluster_{name}": (
            cluster_column(coordinates, runs[name].centres)
            if runs
            else lit(None).cast("int")
        )
        for name, coordinates in scaled_columns.items()
    }
    labelled_df = _with_density_clusters(points_df, TIGHT_DENSITY).withColumns(
        label_columns
    )
    result_df = output.write_table(
        "assignments",
        labelled_df.select(
            "point_id", *COORDINATE_COLUMNS, "density_cluster", *label_columns
        ),
    )
    for name, column in (
        ("density_clusters", "density_cluster"),
        ("kmeans_clusters", "cluster_raw"),
    ):
        output.write_csv(
            name, select_and_rename(result_df, {"x": "X", "y": "Y", column: "Cluster"})
        )
    return result_df


def kmeans_density_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare DBSCAN with k-means initialised from randomly sampled points and from k-means++ seeds.

    Also writes both runs' final ``centres``. Returns no rows if there are fewer than six points.
    """
    output = OutputFolder(spark, output_dir)
    points_df = read_validated_points(spark, data_dir, output)
    runs = {}
    with point_blocks(points_df) as blocks:
        if sample := kmeans.init_from_sample(blocks, NUM_CLUSTERS):
            (seeds,) = kmeans.init_kmeans_plus_plus(
                blocks, NUM_CLUSTERS, repeat_if_short=True
            )
            initial_runs = [
                Run(sample.vectors, SAMPLE_MAX_ITER),
                Run(seeds.vectors, SEEDED_MAX_ITER),
            ]
            runs = dict(
                zip(("sample", "seeded"), kmeans.run_lloyd(blocks, initial_runs))
            )
    _write_centres(output, runs)
    if not runs:
        label_schema = "sample_cluster int, sample_converged boolean, seeded_cluster int, seeded_converged boolean"
        return _write_empty_assignments(
            output, f"density_cluster bigint, {label_schema}"
        )

    label_columns = []
    for name, run in runs.items():
        label_columns.append(
            cluster_column(COORDINATE_COLUMNS, run.centres).alias(f"{name}_cluster")
        )
        label_columns.append(lit(run.converged).alias(f"{name}_converged"))
    labelled_df = _with_density_clusters(points_df, STANDARD_DENSITY).select(
        "point_id", "density_cluster", *label_columns
    )
    return output.write_table("assignments", labelled_df)


def kmeans_plus_plus_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare k-means++ (up to fifty iterations) with DBSCAN using a large, exclusive radius.

    ``seed_no`` marks the points sampled as seeds. Returns no rows if there are fewer than six distinct positions.
    """
    output = OutputFolder(spark, output_dir)
    points_df = read_validated_points(spark, data_dir, output)
    with point_blocks(points_df) as blocks:
        seed_sets = kmeans.init_kmeans_plus_plus(blocks, NUM_CLUSTERS)
        runs = kmeans.run_lloyd(
            blocks,
            [Run(seeds.vectors, KMEANS_PLUS_PLUS_MAX_ITER) for seeds in seed_sets],
        )
    if not runs:
        label_schema = "density_cluster bigint, seed_no int, cluster int, centre_x double, centre_y double"
        return _write_empty_assignments(output, label_schema)

    labelled_df = with_nearest_centre(
        _with_density_clusters(points_df, WIDE_DENSITY), runs[0].centres
    )
    seed_no = kmeans.seed_index_column("point_id", seed_sets[0]).alias("seed_no")
    result_df = labelled_df.select(
        "point_id", "density_cluster", seed_no, "cluster", "centre_x", "centre_y"
    )
    return output.write_table("assignments", result_df)


def clustering_methods_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every point by k-means++, the best of ten k-means runs, Ward linkage and two Gaussian mixtures.

    ``mixture_cluster`` is initialised from randomly sampled points and is null if all points are collinear;
    ``seeded_mixture_cluster`` is initialised from the best k-means run. Also writes the ``centres`` of both
    k-means results. Returns no rows if there are fewer than six distinct positions.
    """
    output = OutputFolder(spark, output_dir)
    points_df = read_validated_points(spark, data_dir, output)
    methods = ("plus_plus", "best_of_ten", "ward", "mixture", "seeded_mixture")
    with point_blocks(points_df) as blocks:
        seed_sets = kmeans.init_kmeans_plus_plus(blocks, NUM_CLUSTERS, NUM_RESTARTS + 1)
        if not seed_sets:
            _write_centres(output, {})
            return _write_empty_assignments(
                output, ", ".join(f"{method}_cluster int" for method in methods)
            )
        max_iters = [SEEDED_MAX_ITER] * NUM_RESTARTS + [KMEANS_PLUS_PLUS_MAX_ITER]
        *restarts, single_run = kmeans.run_lloyd(
            blocks,
            [
                Run(seeds.vectors, max_iter)
                for seeds, max_iter in zip(seed_sets, max_iters)
            ],
        )
        runs = {
            "plus_plus": single_run,
            "best_of_ten": min(restarts, key=lambda run: run.sse.sum()),
        }
        mixture_fits = {
            "mixture": mixture.fit_from_means(
                blocks, kmeans.init_from_sample(blocks, NUM_CLUSTERS).vectors
            ),
            "seeded_mixture": mixture.fit_from_clusters(
                blocks, runs["best_of_ten"].centres
            ),
        }
        ward_clustering = microclusters.fit_clusterings(blocks, NUM_CLUSTERS, ["ward"])
    _write_centres(output, runs)

    label_columns = {
        name: cluster_column(COORDINATE_COLUMNS, run.centres)
        for name, run in runs.items()
    } | {"ward": col("ward_cluster")}
    label_columns |= {
        name: (
            fit.mixture.likeliest(COORDINATE_COLUMNS) if fit else lit(None).cast("int")
        )
        for name, fit in mixture_fits.items()
    }
    columns = [label_columns[method].alias(f"{method}_cluster") for method in methods]
    labelled_df = microclusters.add_cluster_columns(
        points_df, array(*COORDINATE_COLUMNS), ward_clustering
    ).select("point_id", *columns)
    return output.write_table("assignments", labelled_df)


def _with_density_clusters(points_df: DataFrame, params: Density) -> DataFrame:
    return density_clusters(points_df, params).withColumnRenamed(
        "cluster", "density_cluster"
    )


def _write_centres(output: OutputFolder, runs: Mapping[str, Run]) -> None:
    rows = [
        (
            name,
            cluster,
            *centre,
            run.sizes[cluster],
            run.sse[cluster],
            run.steps,
            run.converged,
        )
        for name, run in runs.items()
        for cluster, centre in enumerate(run.centres)
    ]
    schema = (
        "run string, cluster int, centre_x double, centre_y double, "
        "n_points bigint, sse double, n_steps int, converged boolean"
    )
    output.write_table("centres", create_small_df(output.spark, rows, schema))


def _write_empty_assignments(output: OutputFolder, label_schema: str) -> DataFrame:
    return output.write_table(
        "assignments", create_empty_df(output.spark, f"point_id bigint, {label_schema}")
    )
