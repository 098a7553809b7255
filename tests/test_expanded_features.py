"""Tests for expanded features, which are computed on each pass instead of being cached."""

import numpy as np

from fitloom.operators.bounded import create_small_df
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.rows import with_products


def test_pairwise_products_are_computed_per_pass_and_not_cached(spark):
    features = np.random.default_rng(0).normal(size=(1200, 64))
    rows = [(row_id, 0, "train", vector) for row_id, vector in enumerate(features)]
    df = create_small_df(
        spark, rows, "id bigint, label int, split string, features array<double>"
    )
    left_idx, right_idx = np.triu_indices(64)
    with Design(
        df, "id", 2144, len(rows), partitions=2, expand=with_products
    ) as design:
        assert np.allclose(
            design.centre,
            np.hstack([features, features[:, left_idx] * features[:, right_idx]]).mean(
                axis=0
            ),
        )
        assert design.blocks.stored_bytes < 1.1 * features.nbytes
        assert (
            max(design.blocks.aggregate(lambda block, _: {block.dense.nbytes: 1}))
            <= 8 << 20
        )
