"""Test truncated singular value decomposition against NumPy's full SVD."""

import numpy as np
import pytest
from fitloom.operators.learning import slots
from fitloom.operators.learning.linear import LinearSetting, fit_linear
from fitloom.plans.proteins.embeddings import embedding_svd_projection
from tests import brute_force
from tests.support import fetched


def exact_spectrum(matrix):
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    components *= np.sign(
        components[range(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    return (
        singular_values,
        components.T,
        (matrix @ components.T).var(axis=0) / matrix.var(axis=0).sum(),
    )


def test_embedding_projection_matches_numpy_svd(spark, odd_dir):
    _, vectors = brute_force.load_embedding_matrix(odd_dir)
    _, basis, variance_ratios = exact_spectrum(vectors)
    actual = fetched(embedding_svd_projection(spark, odd_dir)).pivot(
        index="record_id", columns="component"
    )
    assert np.allclose(
        actual, vectors @ basis[:, : np.argmax(variance_ratios.cumsum() >= 0.95) + 1]
    )
