"""Tests that blocks of mostly binary features serialise compactly and round-trip bit for bit."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from tests.support import make_dense_block


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_binary_features_use_one_byte_each_and_other_values_are_preserved(kind):
    block = make_dense_block(2000, 40)
    dense = (block.dense > 1).astype(kind)
    dense[:, 0], dense[-1, 1:4] = block.dense[:, 0], [-0.0, np.nan, 2]
    serialised = pickle.dumps(replace(block, dense=dense), pickle.HIGHEST_PROTOCOL)
    restored = pickle.loads(serialised)
    assert len(serialised) < len(block) * (40 + 4 * dense.itemsize + 17)
    assert restored.dense.dtype == kind and restored.dense.tobytes() == dense.tobytes()
    assert (
        restored.split == "train"
        and (restored.ids == block.ids).all()
        and (restored.labels == block.labels).all()
    )


@pytest.mark.parametrize("shape", [(5, 0), (0, 3), (5, 3)])
def test_blocks_without_binary_features_round_trip_unchanged(shape):
    block = make_dense_block(*shape)
    assert np.array_equal(pickle.loads(pickle.dumps(block)).dense, block.dense)
