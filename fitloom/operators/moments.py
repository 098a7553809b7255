"""Numerically stable means and covariances of vectors, merged from per-batch summaries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.operators.blocks import arrow_to_matrix, aggregate_partitions, total


@dataclass(frozen=True)
class Moments:
    """The total weight, mean and scatter matrix of a set of vectors. Instances can be merged with ``+``."""

    mass: float
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, weights: np.ndarray | None = None) -> Moments | None:
        """Compute the moments of a matrix's rows, or return None if their total weight is zero."""
        weights = np.ones(len(vectors)) if weights is None else weights
        total_weight = float(weights.sum())
        if total_weight == 0:
            return None
        # Shifting by one of the rows keeps the mean of a constant column exact.
        shift = vectors[weights.argmax()]
        mean = shift + (weights / total_weight) @ (vectors - shift)
        deviations = (vectors - mean) * np.sqrt(weights)[:, None]
        return Moments(total_weight, mean, deviations.T @ deviations)

    def __add__(self, other: Moments) -> Moments:
        larger, smaller = (self, other) if self.mass >= other.mass else (other, self)
        total_weight = larger.mass + smaller.mass
        delta = smaller.mean - larger.mean
        fraction = smaller.mass / total_weight
        between_scatter = np.outer(delta, delta) * (larger.mass * fraction)
        return Moments(
            total_weight,
            larger.mean + delta * fraction,
            larger.scatter + smaller.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance."""
        return self.scatter / self.mass

    @property
    def sample_covariance(self) -> np.ndarray:
        """The sample covariance, with divisor ``n - 1``."""
        return self.scatter / (self.mass - 1)

    def standardise(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean and divide by the population standard deviation. Constant features become 0."""
        std = np.sqrt(np.diag(self.covariance))
        return np.divide(
            vectors - self.mean, std, out=np.zeros(vectors.shape), where=std > 0
        )


def compute_vector_moments(df: DataFrame, vector_col: ColumnOrName) -> Moments | None:
    """Compute the moments of a column of finite, equal-length arrays in one pass. Return None if there are no rows."""
    vectors_df = df.select(as_column(vector_col).alias("vector"))
    return aggregate_partitions(
        vectors_df,
        lambda batches: total(
            Moments.of(arrow_to_matrix(b["vector"])) for b in batches
        ),
    )
