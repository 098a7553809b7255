"""Tests for neural classifiers: gradients, equivalence of distribution strategies, and model quality."""

import logging

import numpy as np
import pytest
from fitloom.operators.bounded import create_small_df
from fitloom.operators.learning import linear, slots
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.rows import RowBlock
from fitloom.operators.splits import random_split
from fitloom.sources.tables import read_table
from tests import brute_force
from tests.support import fetched

WIDTH = 32


@pytest.fixture(scope="module")
def block():
    """Return a block with two numeric features and two categorical features with some missing values."""
    rng = np.random.default_rng(0)
    codes = np.column_stack([rng.integers(2, 7, 300), rng.integers(7, WIDTH, 300)])
    codes[rng.random(codes.shape) < 0.1] = -1
    dense = rng.normal(size=(300, 2))
    return RowBlock(
        "train",
        np.arange(300),
        1 + (dense[:, 0] > 0) + (codes[:, 0] > 4),
        dense,
        codes,
        np.arange(WIDTH),
    )


@pytest.fixture(scope="module")
def design(spark, block):
    rows = zip(
        block.ids,
        block.labels,
        np.where(block.ids < 240, "train", "val"),
        block.dense,
        block.codes,
    )
    df = create_small_df(
        spark,
        rows,
        "id bigint, label int, split string, features array<double>, slots array<bigint>",
    )
    with Design(df, "id", WIDTH, 300, partitions=3) as design_matrix:
        yield design_matrix


@pytest.fixture
def as_tables(monkeypatch):
    """Return a callable that makes all subsequently created weights exceed the broadcast threshold."""
    return lambda: monkeypatch.setattr(slots, "BROADCAST_BYTES", 0)


def numeric_gradient(loss_fn, values):
    steps = 1e-6 * np.eye(values.size).reshape(-1, *values.shape)
    return np.array(
        [(loss_fn(values + step) - loss_fn(values - step)) / 2e-6 for step in steps]
    ).reshape(values.shape)


@pytest.mark.parametrize("columns", [3, 40])
def test_sparse_products_match_dense_products(block, columns):
    rng = np.random.default_rng(1)
    matrix = block.columns(np.arange(WIDTH))
    weights = rng.normal(size=(WIDTH, columns))
    values = rng.normal(size=(300, columns))
    assert np.array_equal(matrix[:, 2:].sum(axis=1), (block.codes >= 0).sum(axis=1))
    assert np.allclose(block.times(weights), matrix @ weights)
    assert np.allclose(
        block.add_transposed(values, np.zeros_like(weights)), matrix.T @ values
    )


def test_linear_fit_with_weight_table_converges_within_ten_jobs_per_iteration(
    spark, design, block, as_tables, monkeypatch
):
    tracker = spark.sparkContext.statusTracker()
    latest_job_ids = []
    original_sweep = design.sweep

    def tracked_sweep(*args, **kwargs):
        latest_job_ids.append(max(tracker.getJobIdsForGroup()))
        return original_sweep(*args, **kwargs)

    as_tables()
    monkeypatch.setattr(linear, "HEAD_SLOTS", 14)
    monkeypatch.setattr(design, "sweep", tracked_sweep)
    model = linear.fit_linear(
        design, [linear.LinearSetting(max_iter=12, positive=3)], "lbfgs"
    )
    margins = fetched(model.margins(design))
    matrix = block.columns(np.arange(WIDTH))
    expected = brute_force.logistic_probabilities(
        matrix[:240], block.labels[:240] == 3, matrix
    )
    assert 1 / (1 + np.exp(-np.concatenate(margins.margins))) == pytest.approx(
        expected, abs=0.005
    )
    assert np.median(np.diff(latest_job_ids)) <= 10


def test_scoring_with_weight_table_shuffles_only_weights(spark, design, as_tables):
    as_tables()
    weights = slots.create_slots(spark, WIDTH, 8).assign(
        lambda slot: {"weights": np.ones((len(slot), 1))}
    )
    scored_df = design.score(
        lambda block, block_weights: {"total": block.times(block_weights)[:, 0]},
        weights,
        "total double",
    )
    plan = scored_df._jdf.queryExecution().executedPlan().initialPlan()
    stack, shuffled_columns = [plan], []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        shuffled_columns += (
            [list(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
    assert len(shuffled_columns) == 2 and all(
        "weights" in columns and "payload" not in columns
        for columns in shuffled_columns
    )


def test_lbfgs_and_newton_reach_same_lasso_minimum(design, block):
    def objective(solver):
        model = linear.fit_linear(
            design, [linear.LinearSetting(positive=2)], solver, penalty="l1"
        )
        weights = model.slots["weights"][:, 0]
        margins = (
            block.with_constant(np.arange(WIDTH))
            @ weights
            * np.where(block.labels == 2, 1, -1)
        )[:240]
        return np.abs(weights[:-1]).sum() + np.logaddexp(0, -margins).sum()

    assert objective("lbfgs") == pytest.approx(objective("newton"), rel=1e-5)


def linear_baseline_accuracy(data_dir, split_df, eval_split):
    records, vectors = brute_force.load_embedding_matrix(data_dir)
    rows = fetched(split_df.select("record_id", "split", "label"))
    vectors = vectors[records.label >= 0]
    is_train = (rows.split == "train").to_numpy()
    probabilities = brute_force.logistic_probabilities(
        vectors[is_train], rows.label[is_train].to_numpy(), vectors
    )
    return ((probabilities > 0.5) == rows.label)[rows.split == eval_split].mean()
