"""Tests for Gaussian mixtures against a NumPy EM reference with the same initialisation."""

import numpy as np
import pytest

from fitloom.operators.clustering.mixture import GaussianMixture
from fitloom.plans.points import mixtures as jobs
from tests import brute_force
from tests.support import (
    fetched,
    make_points_df,
    make_point_rows,
    write_tables,
    read_parquet_output,
)


@pytest.fixture(scope="module")
def positions():
    rng = np.random.default_rng(0)
    return np.tile(rng.uniform(0, 300, (6, 2)), (50, 1)) + rng.normal(size=(300, 2)) @ [
        [2, 1],
        [0, 1],
    ]


def assert_fit_matches_reference(
    result, positions, initial_params, tolerance, labels, compare_start=False
):
    model, n_steps, log_likelihood = brute_force.expectation_maximisation(
        positions, initial_params, tolerance, compare_start
    )
    expected_labels = brute_force.weighted_log_densities(positions, *model).argmax(
        axis=1
    )
    assert (result.n_steps == n_steps).all() and np.allclose(
        result.log_likelihood, log_likelihood
    )
    assert np.allclose(result.weight, model[0]) and np.allclose(
        result[["mean_x", "mean_y"]], model[1]
    )
    assert np.allclose(
        result[["var_x", "cov_xy", "cov_xy", "var_y"]], model[2].reshape(-1, 4)
    )
    assert np.array_equal(result.n_points, np.bincount(expected_labels, minlength=6))
    assert np.array_equal(labels.sort_values("point_id").component, expected_labels)


def test_fit_with_random_init_matches_reference(spark, positions, tmp_path):
    result = fetched(
        jobs.gaussian_mixture(
            spark,
            write_tables(tmp_path, points=make_point_rows(positions)),
            str(tmp_path),
        )
    )
    initial_params = (
        np.full(6, 1 / 6),
        positions[result.start_point_id],
        [np.cov(positions.T)] * 6,
    )
    assert result.start_point_id.is_unique
    assert_fit_matches_reference(
        result,
        positions,
        initial_params,
        1e-4,
        read_parquet_output(tmp_path / "labels"),
    )


def test_fit_with_kmeans_init_matches_reference(spark, positions, tmp_path):
    data_dir = write_tables(tmp_path, points=make_point_rows(positions))
    result = fetched(jobs.gaussian_mixture_kmeans(spark, data_dir, str(tmp_path)))
    clusters = brute_force.distances(
        positions, result[["start_x", "start_y"]].to_numpy()
    ).argmin(axis=1)
    initial_params = brute_force.moments(positions, np.eye(6)[clusters])
    assert_fit_matches_reference(
        result,
        positions,
        initial_params,
        1e-3 * len(positions),
        read_parquet_output(tmp_path / "labels"),
        compare_start=True,
    )
    assert (result.n_steps == 1).all()


def test_extreme_outliers_do_not_produce_nan(spark, tiny_dir):
    result = fetched(jobs.gaussian_mixture(spark, tiny_dir))
    assert np.isfinite(
        result.to_numpy(float)
    ).all() and result.weight.sum() == pytest.approx(1)
    assert (result.var_x * result.var_y > result.cov_xy**2).all()


def test_scores_stay_finite_when_densities_underflow(spark):
    model = GaussianMixture(
        np.array([0.5, 0.5, 0.0]),
        np.array([(0.0, 0), (1, 0), (9, 9)]),
        np.array([np.eye(2)] * 3),
    )
    row = model.score(make_points_df(spark, [(1e4, 0)]), ["x", "y"]).first()
    assert (row.component, row.responsibilities) == (1, [0, 1, 0])
    assert row.log_density == pytest.approx(-(9999**2) / 2 - np.log(4 * np.pi))


@pytest.mark.parametrize("job", [jobs.mixture_responsibilities, jobs.gaussian_mixture])
@pytest.mark.parametrize("slope", [0, 0.3])
def test_collinear_points_return_no_rows(spark, tmp_path, job, slope):
    collinear_points = [(0.1 * i, 0.7 + slope * 0.1 * i) for i in range(30)]
    assert job(
        spark, write_tables(tmp_path, points=make_point_rows(collinear_points))
    ).isEmpty()
