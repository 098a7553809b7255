"""Tests for linear classifiers against exact minimisers and optimality conditions."""

import numpy as np
import pytest

from fitloom.operators.learning import linear
from fitloom.plans.census import income
from fitloom.plans.proteins.embeddings import stratified_split
from tests import brute_force, odd_rows
from tests.support import (
    assert_same_rows,
    fetched,
    read_rows,
    write_tables,
    read_parquet_output,
)


@pytest.fixture(scope="module")
def census(odd_dir):
    rows, features = brute_force.load_census_matrix(odd_dir)
    is_train = (rows.origin == "train").to_numpy()
    matrix = features.to_numpy()
    exact_probabilities = brute_force.logistic_probabilities(
        matrix[is_train], rows.label[is_train].to_numpy(), matrix
    )
    return rows.assign(exact=exact_probabilities), features, is_train


@pytest.mark.parametrize("solver", ["newton", "newton_cg", "lbfgs"])
def test_ridge_probabilities_match_exact_solution(
    spark, odd_dir, census, monkeypatch, solver
):
    monkeypatch.setattr(linear, "HEAD_SLOTS", 100)
    monkeypatch.setattr(income, "quickest_solver", lambda width: solver)
    result = fetched(income.income_logistic_l2(spark, odd_dir))
    rows = census[0]
    assert result[["row_id", "origin", "label"]].equals(
        rows[["row_id", "origin", "label"]]
    )
    assert np.abs(result.probability - rows.exact).max() < 1e-3
    assert result.predicted.equals(result.probability > 0.5)


def test_lasso_weights_are_optimal(spark, odd_dir, census):
    rows, features, is_train = census
    weights = (
        fetched(income.income_logistic_l1(spark, odd_dir)).set_index("feature").weight
    )
    assert sorted(weights.index) == sorted([*features.columns, "intercept"])
    assert weights["workclass_only in test"] == 0

    coefs = weights[features.columns].to_numpy()
    matrix = features[is_train].to_numpy()
    errors = (
        1 / (1 + np.exp(-matrix @ coefs - weights["intercept"]))
        - rows.label[is_train].to_numpy()
    )
    gradient = (matrix - matrix.mean(axis=0)).T @ errors
    violation = np.where(
        coefs != 0,
        np.abs(gradient + np.sign(coefs)),
        np.maximum(np.abs(gradient) - 1, 0),
    )
    assert (
        abs(errors.sum()) < 0.02
        and (violation < 0.02 * np.maximum(matrix.std(axis=0), 1)).all()
    )


def test_iteration_sweep(spark, odd_dir, census, tmp_path):
    rows, features, is_train = census
    result = fetched(income.income_sweep_job(spark, odd_dir, str(tmp_path)))
    is_correct = (rows.exact > 0.5) == rows.label
    assert result.max_iter.tolist() == [20, 50, 100, 500, 1000, 2000, 4000, 7000]
    expected = [
        is_train.sum(),
        (~is_train).sum(),
        features.shape[1],
        is_correct[is_train].mean(),
        is_correct[~is_train].mean(),
    ]
    assert result.iloc[-1, 1:].tolist() == pytest.approx(expected)
    saved = np.loadtxt(next(tmp_path.glob("accuracies/part-*")), delimiter=",")
    assert np.array_equal(saved, result[["max_iter", "train_acc", "test_acc"]])
    assert len(read_parquet_output(tmp_path / "rejected_rows")) == len(
        read_rows(odd_dir, "census")
    ) - len(rows)


def test_l1_and_l2_train_accuracy_improves_with_iterations(spark, odd_dir):
    result = fetched(income.income_penalty_curves(spark, odd_dir, caps=(1, 50))).query(
        "split == 'train'"
    )
    curves = result.pivot(index="penalty", columns="max_iter", values="accuracy")
    assert list(curves.index) == ["l1", "l2"] and (curves[1] < curves[50]).all()


def test_extra_categories_do_not_change_per_iteration_accuracy(
    spark, odd_dir, tmp_path
):
    new_category_rows = [
        odd_rows.make_census_row(1000 + i, "test", workclass=f"class {i}")
        for i in range(300)
    ]
    wide_dir = write_tables(
        tmp_path, census=read_rows(odd_dir, "census") + new_category_rows
    )
    curves = [
        income.income_penalty_curves(spark, data_dir, (1, 2)).filter("split = 'train'")
        for data_dir in (odd_dir, wide_dir)
    ]
    assert_same_rows(*curves, tolerance=1e-3)


def test_single_class_training_set_returns_no_rows(spark, tmp_path):
    rows = [
        odd_rows.make_census_row(0, "train"),
        odd_rows.make_census_row(1, "test", income="<=50K"),
    ]
    assert income.income_logistic_l2(
        spark, write_tables(tmp_path, census=rows)
    ).isEmpty()


@pytest.fixture(scope="module")
def trainable_dir(odd_dir, tmp_path_factory):
    records, _ = brute_force.load_embedding_matrix(odd_dir)
    labelled_ids = set(records.record_id[records.label >= 0])
    rows = [
        row
        for row in read_rows(odd_dir, "protein_embeddings")
        if row[0] in labelled_ids
    ]
    return write_tables(tmp_path_factory.mktemp("trainable"), protein_embeddings=rows)
