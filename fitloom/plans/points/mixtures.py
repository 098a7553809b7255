"""Jobs that fit and evaluate six-component Gaussian mixture models on the points table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.bounded import create_empty_df, create_small_df
from fitloom.operators.clustering import kmeans, mixture
from fitloom.operators.clustering.mixture import GaussianMixture, MixtureFit
from fitloom.operators.moments import compute_vector_moments
from fitloom.plans.points.centres import SEEDED_MAX_ITER, point_blocks
from fitloom.plans.points.inputs import (
    NUM_CLUSTERS,
    COORDINATE_COLUMNS,
    read_finite_points,
    collect_first_positions,
    position,
)
from fitloom.sources.outputs import OutputFolder

__all__ = [
    "mixture_responsibilities",
    "mixture_weighted_moments",
    "gaussian_mixture",
    "gaussian_mixture_kmeans",
]

_MOMENTS_SCHEMA = (
    "mean_x double, mean_y double, var_x double, cov_xy double, var_y double"
)


def mixture_responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's responsibilities under six broad, equally weighted components centred on the first six points."""
    points = read_finite_points(spark, data_dir)
    model = _init_broad_mixture(points)
    if model is None:
        responsibility_columns = ", ".join(
            f"r{component} double" for component in range(NUM_CLUSTERS)
        )
        return create_empty_df(
            spark,
            f"point_id bigint, component int, log_density double, {responsibility_columns}",
        )
    responsibility_columns = [
        col("responsibilities")[component].alias(f"r{component}")
        for component in range(NUM_CLUSTERS)
    ]
    return model.score(points, COORDINATE_COLUMNS).select(
        "point_id", "component", "log_density", *responsibility_columns
    )


def mixture_weighted_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's soft count, mean and covariance after one EM step.

    The six broad components are initialised at the first six points.
    """
    points = read_finite_points(spark, data_dir)
    model, rows = _init_broad_mixture(points), []
    if model is not None:
        e_step = mixture.run_e_step_uncached(points, position(), model)
        updated_model = model.refitted(e_step.moments)
        for component, stats in enumerate(e_step.moments):
            moments = (
                _get_component_moments(updated_model, component)
                if stats
                else [None] * 5
            )
            rows.append(
                (
                    component,
                    stats.mass if stats else 0.0,
                    updated_model.weights[component],
                    *moments,
                    e_step.log_likelihood,
                )
            )
    return create_small_df(
        spark,
        rows,
        f"component int, mass double, weight double, {_MOMENTS_SCHEMA}, log_likelihood double",
    )


def gaussian_mixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a full-covariance mixture initialised from six random points. Writes each point's component to ``labels``."""
    points = read_finite_points(spark, data_dir)
    with point_blocks(points) as blocks:
        seeds = kmeans.init_from_sample(blocks, NUM_CLUSTERS)
        fit = seeds and mixture.fit_from_means(blocks, seeds.vectors)
    seed_ids = seeds.ids[:, None] if fit else []
    return _report_mixture_fit(
        points, fit, seed_ids, "start_point_id bigint", OutputFolder(spark, output_dir)
    )


def gaussian_mixture_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a full-covariance mixture initialised with k-means. Writes each point's component to ``labels``."""
    points = read_finite_points(spark, data_dir)
    fit, centroids = None, []
    with point_blocks(points) as blocks:
        if seed_sets := kmeans.init_kmeans_plus_plus(blocks, NUM_CLUSTERS):
            centroids = kmeans.run_lloyd(
                blocks, [kmeans.Run(seed_sets[0].vectors, SEEDED_MAX_ITER)]
            )[0].centres
            fit = mixture.fit_from_clusters(blocks, centroids)
    return _report_mixture_fit(
        points,
        fit,
        centroids,
        "start_x double, start_y double",
        OutputFolder(spark, output_dir),
    )


def _init_broad_mixture(points: DataFrame) -> GaussianMixture | None:
    means = collect_first_positions(points)
    return (
        GaussianMixture.around(means, compute_vector_moments(points, position()))
        if len(means) == NUM_CLUSTERS
        else None
    )


def _get_component_moments(model: GaussianMixture, component: int) -> list[float]:
    return [
        *model.means[component],
        *model.covariances[component][np.triu_indices(len(COORDINATE_COLUMNS))],
    ]


def _report_mixture_fit(
    points: DataFrame,
    fit: MixtureFit | None,
    init_rows: Sequence,
    init_schema: str,
    output: OutputFolder,
) -> DataFrame:
    spark = points.sparkSession
    labels = (
        fit.mixture.score(points, COORDINATE_COLUMNS)
        if fit
        else create_empty_df(spark, "point_id bigint, component int")
    )
    output.write_table("labels", labels.select("point_id", "component"))
    rows = [
        (
            i,
            *init_row,
            fit.mixture.weights[i],
            *_get_component_moments(fit.mixture, i),
            fit.sizes[i],
            fit.steps,
            fit.log_likelihood,
        )
        for i, init_row in enumerate(init_rows)
    ]
    summary_schema = "n_points bigint, n_steps int, log_likelihood double"
    return create_small_df(
        spark,
        rows,
        f"component int, {init_schema}, weight double, {_MOMENTS_SCHEMA}, {summary_schema}",
    )
