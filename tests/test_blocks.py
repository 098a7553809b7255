"""Tests for aggregation over cached blocks and mergeable summary statistics."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from fitloom.operators import blocks
from fitloom.operators.blocks import CachedBlocks
from fitloom.operators.hashing import compute_checksum
from fitloom.operators.moments import Moments


@pytest.fixture(scope="module")
def numbers(spark):
    with CachedBlocks(
        spark.range(0, 1000, numPartitions=7),
        lambda batch: [batch["id"].to_numpy() / 7],
    ) as cached:
        yield cached


def test_aggregate_is_deterministic_after_cache_loss_and_task_retries(spark, numbers):
    def flaky_sum(block, factor):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return factor * block.sum()

    baseline = numbers.aggregate(lambda block, factor: factor * block.sum(), 0.1)
    spark.catalog.clearCache()
    assert numbers.aggregate(flaky_sum, 0.1) == baseline == pytest.approx(49950 / 7)


def test_large_results_are_tree_reduced_in_chunks(numbers, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_BYTES", 300_000)
    monkeypatch.setattr(blocks, "PIECE_BYTES", 100_000)
    matrix = np.arange(60_000).reshape(3, -1)
    total, stats = numbers.aggregate(
        lambda block, state: (len(block) * state, {"rows": len(block), "no": None}),
        matrix,
    )
    assert np.array_equal(total, 1000 * matrix) and stats == {"rows": 1000, "no": None}


def test_oversized_model_is_not_broadcast(numbers, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_STATE_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        numbers.aggregate(lambda block, state: 0, np.ones(1000))


@given(st.integers(0, 40))
def test_merged_partial_summaries_match_full_summary(split):
    ids = np.arange(40)
    vectors = np.random.default_rng(0).normal(1e9, 1, (40, 3))
    merged = blocks.add_up(Moments.of(vectors[:split]), Moments.of(vectors[split:]))
    assert np.allclose(merged.sample_covariance, np.cov(vectors.T), atol=1e-6)
    assert compute_checksum(ids[:split], vectors[:split]) + compute_checksum(
        ids[split:], vectors[split:]
    ) == compute_checksum(ids, vectors)


def test_driver_collects_one_sum_instead_of_one_model_per_task(spark, monkeypatch):
    df_class = type(spark.range(0))
    collected_bytes = []
    to_arrow = df_class.toArrow
    model = np.ones(100_000, np.float32)
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_bytes.append((table := to_arrow(df)).nbytes) or table,
    )
    with CachedBlocks(
        spark.range(0, 16, numPartitions=16), lambda batch: [len(batch)]
    ) as cached:
        assert np.array_equal(
            cached.aggregate(lambda n_rows, state: n_rows * state, model), 16 * model
        )
    assert model.nbytes < sum(collected_bytes) < 2 * model.nbytes
