"""Full-covariance Gaussian mixtures, fitted by expectation-maximisation (EM) with one pass per iteration."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, exp

from fitloom.functions.vectors import argmax_class
from fitloom.operators.blocks import (
    CachedBlocks,
    arrow_to_matrix,
    aggregate_partitions,
    total,
)
from fitloom.operators.clustering.kmeans import Points, nearest
from fitloom.operators.moments import Moments

log = logging.getLogger(__name__)

RIDGE = 1e-6
MAX_STEPS = 100


@dataclass(frozen=True)
class GaussianMixture:
    """Weights, means and covariances of the components. Variances are clamped to at least ``floor``."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    floor: float = np.finfo(float).tiny

    @staticmethod
    def around(means: np.ndarray, moments: Moments) -> GaussianMixture | None:
        """Create equally weighted components sharing the sample covariance. Return None if it is singular."""
        variances = np.diag(moments.scatter)
        if not np.isfinite(moments.scatter).all() or (variances <= 0).any():
            return None
        deviations = np.sqrt(variances)
        if (
            np.linalg.eigvalsh(moments.scatter / np.outer(deviations, deviations))[0]
            <= 1e-13
        ):
            return None
        k = len(means)
        return GaussianMixture(
            np.full(k, 1 / k), means, np.array([moments.sample_covariance] * k)
        )

    def refitted(self, moments: Sequence[Moments | None]) -> GaussianMixture:
        """Run the M-step with ridge regularisation. An empty component keeps its parameters and gets weight 0."""
        masses = np.array([0.0 if stats is None else stats.mass for stats in moments])
        means = self.means.copy()
        covariances = self.covariances.copy()
        for i, stats in enumerate(moments):
            if stats is not None:
                # A fixed ridge would round away next to a huge variance, leaving a two-outlier component singular.
                ridge = np.maximum(RIDGE, 1e-14 * np.diag(stats.covariance))
                means[i], covariances[i] = stats.mean, stats.covariance + np.diag(ridge)
        return GaussianMixture(masses / masses.sum(), means, covariances, RIDGE)

    @cached_property
    def _whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Each component's whitening matrix and the log of its weighted density at the mean."""
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, self.floor)
        with np.errstate(divide="ignore"):
            log_peaks = (
                np.log(self.weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2
            )
        return eigenvectors / np.sqrt(variances)[:, None, :], log_peaks

    def log_densities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log of weight times density, with one row per component and one column per vector."""
        transforms, log_peaks = self._whitening
        sq_mahalanobis = [
            np.square(transform.T @ (vectors - mean).T).sum(axis=0)
            for transform, mean in zip(transforms, self.means)
        ]
        return log_peaks[:, None] - np.array(sq_mahalanobis) / 2

    def log_density_columns(self, columns: Sequence[str]) -> list[Column]:
        """Return :meth:`log_densities` as one expression per component, for a small number of coordinate columns."""
        log_probs = []
        for mean, transform, log_peak in zip(self.means, *self._whitening):
            offsets = [
                col(name) - centre for name, centre in zip(columns, mean.tolist())
            ]
            whitened = [
                reduce(add, (offset * factor for offset, factor in zip(offsets, axis)))
                for axis in transform.T.tolist()
            ]
            log_probs.append(
                float(log_peak) - reduce(add, (value * value for value in whitened)) / 2
            )
        return log_probs

    def likeliest(self, columns: Sequence[str]) -> Column:
        """Return the component with the highest weighted density, taking the first on ties."""
        return argmax_class(array(*self.log_density_columns(columns)))

    def score(self, points: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the most likely ``component``, ``log_density`` and ``responsibilities``; log-sum-exp avoids underflow."""
        log_probs = {
            f"_log_{i}": log_prob
            for i, log_prob in enumerate(self.log_density_columns(columns))
        }
        max_log_prob = array_max(array(*log_probs))
        scaled_probs = {
            f"_odds_{i}": exp(col(name) - col("_top"))
            for i, name in enumerate(log_probs)
        }
        staged_df = (
            points.withColumns(log_probs)
            .withColumn("_top", max_log_prob)
            .withColumns(scaled_probs)
        )
        normaliser = reduce(add, map(col, scaled_probs))
        return staged_df.select(
            *points.columns,
            argmax_class(array(*log_probs)).alias("component"),
            (col("_top") + F.log(normaliser)).alias("log_density"),
            array(*(col(name) / normaliser for name in scaled_probs)).alias(
                "responsibilities"
            ),
        )


class EStepResult(NamedTuple):
    """The output of one E-step: responsibility-weighted moments, hard cluster sizes and the log-likelihood."""

    moments: list[Moments | None]
    sizes: np.ndarray
    log_likelihood: float


class MixtureFit(NamedTuple):
    """A fitted mixture, with the cluster sizes and log-likelihood of the final model."""

    mixture: GaussianMixture
    steps: int
    sizes: np.ndarray
    log_likelihood: float


def run_e_step(blocks: CachedBlocks, mixture: GaussianMixture) -> EStepResult:
    """Run an E-step over the cached points, weighting each by its responsibilities."""
    return EStepResult(
        *blocks.aggregate(
            lambda block, broadcast_mixture: _compute_e_step_stats(
                block.vectors, broadcast_mixture
            ),
            mixture,
        )
    )


def run_e_step_uncached(
    points: DataFrame, vector: Column, mixture: GaussianMixture
) -> EStepResult:
    """Run an E-step directly on a DataFrame, for a single pass that does not justify caching."""
    vectors_df = points.select(vector.alias("vector"))
    return EStepResult(
        *aggregate_partitions(
            vectors_df,
            lambda batches: total(
                _compute_e_step_stats(arrow_to_matrix(b[0]), mixture) for b in batches
            ),
        )
    )


def _compute_e_step_stats(vectors: np.ndarray, mixture: GaussianMixture) -> tuple:
    log_probs = mixture.log_densities(vectors)
    max_log_prob = log_probs.max(axis=0)
    scaled_probs = np.exp(log_probs - max_log_prob)
    normaliser = scaled_probs.sum(axis=0)
    moments = [
        Moments.of(vectors, responsibilities)
        for responsibilities in scaled_probs / normaliser
    ]
    return (
        moments,
        np.bincount(log_probs.argmax(axis=0), minlength=len(log_probs)),
        float((max_log_prob + np.log(normaliser)).sum()),
    )


def fit_from_means(
    blocks: CachedBlocks, means: np.ndarray, tolerance: float = 1e-4
) -> MixtureFit | None:
    """Fit to convergence, starting from equally weighted components at ``means`` with the overall covariance."""
    initial_mixture = GaussianMixture.around(
        means, blocks.aggregate(lambda block, _: Moments.of(block.vectors))
    )
    return (
        None
        if initial_mixture is None
        else fit_mixture(blocks, initial_mixture, tolerance, compare_start=False)
    )


def fit_from_clusters(
    blocks: CachedBlocks, centres: np.ndarray, tolerance_per_point: float = 1e-3
) -> MixtureFit:
    """Fit a mixture initialised from the proportion, mean and covariance of the points nearest to each centre."""

    def compute_cluster_moments(block: Points, _: None) -> list[Moments | None]:
        labels = nearest(block.vectors, centres)[0]
        return [Moments.of(block.vectors[labels == i]) for i in range(len(centres))]

    moments = blocks.aggregate(compute_cluster_moments)
    k, dimensions = centres.shape
    initial_mixture = GaussianMixture(
        np.zeros(k), centres, np.array([RIDGE * np.eye(dimensions)] * k)
    ).refitted(moments)
    tolerance = tolerance_per_point * sum(stats.mass for stats in moments if stats)
    return fit_mixture(blocks, initial_mixture, tolerance, compare_start=True)


def fit_mixture(
    blocks: CachedBlocks,
    initial_mixture: GaussianMixture,
    tolerance: float,
    compare_start: bool,
    max_steps: int = MAX_STEPS,
) -> MixtureFit:
    """Run EM until the total log-likelihood changes by less than ``tolerance``.

    Set ``compare_start`` if the initial mixture is already fitted, so that EM can converge on the first iteration.
    """
    mixture = initial_mixture
    e_step = run_e_step(blocks, initial_mixture)
    steps = 0
    prev_log_likelihood = e_step.log_likelihood if compare_start else -np.inf
    while steps < max_steps:
        mixture = mixture.refitted(e_step.moments)
        e_step = run_e_step(blocks, mixture)
        steps = steps + 1
        log.info("mixture step %d: log-likelihood %f", steps, e_step.log_likelihood)
        if abs(e_step.log_likelihood - prev_log_likelihood) < tolerance:
            break
        prev_log_likelihood = e_step.log_likelihood
    return MixtureFit(mixture, steps, e_step.sizes, e_step.log_likelihood)
