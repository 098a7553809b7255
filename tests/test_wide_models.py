"""Test classifiers on high-dimensional, unscaled features against exact solutions. The CSV tables are synthetic."""

import logging

import numpy as np
import pandas as pd
import pytest

from fitloom.functions.proteins import RESIDUES, residue_frequencies
from fitloom.operators.bounded import create_small_df
from fitloom.operators.learning import hessian_free, linear
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.linear import (
    LinearSetting,
    fit_linear,
    squared_hinge_loss,
)
from fitloom.plans.proteins.ingest import cohort_fasta_job
from fitloom.plans.proteins.sequences import sequence_baseline_job
from tests import brute_force
from tests.support import fetched, read_csv_output, read_parquet_output


def make_unscaled_data(num_rows, num_features):
    """Generate unscaled features and binary labels determined by the first ten features.

    Each feature has standard deviation 100 around a mean drawn with standard deviation 2,000.
    """
    rng = np.random.default_rng(num_features)
    z_scores = rng.normal(size=(num_rows, num_features))
    return 100 * z_scores + rng.normal(0, 2000, num_features), (
        z_scores[:, :10].sum(axis=1) > 0
    ).astype(int)


def make_design(spark, features, labels, num_train_rows):
    rows = [
        (i, labels[i], "train" if i < num_train_rows else "test", vector)
        for i, vector in enumerate(features)
    ]
    df = create_small_df(
        spark, rows, "id bigint, label int, split string, features array<double>"
    )
    return Design(df, "id", features.shape[1], len(rows))


def logistic_scores(train_features, labels, eval_features, c):
    probabilities = brute_force.logistic_probabilities(
        train_features, labels, eval_features, c
    )
    return np.log(probabilities) - np.log1p(-probabilities)


@pytest.mark.parametrize("width", [320, 1280])
def test_hessian_free_newton_matches_exact_svm(spark, caplog, width):
    features, labels = make_unscaled_data(280, width)
    with make_design(spark, features, labels, 240) as design, caplog.at_level(
        logging.INFO, hessian_free.__name__
    ):
        models = fit_linear(
            design,
            [LinearSetting(c, None) for c in (0.01, 100)],
            "newton_cg",
            squared_hinge_loss,
        )
        actual = np.vstack(fetched(models.margins(design)).margins)
    expected = [
        brute_force.support_vector_scores(features[:240], labels[:240], features, c)
        for c in (0.01, 100)
    ]
    assert (
        np.abs(actual.T - expected).max() < 0.001 and caplog.records[0].args[-1] < 130
    )


@pytest.mark.parametrize("solver", ["newton", "newton_cg"])
def test_separable_high_variance_data_matches_hard_margin_svm(spark, solver):
    features, labels = make_unscaled_data(30, 40)
    with make_design(spark, 1e6 * features, labels, 20) as design:
        actual = fetched(
            fit_linear(
                design, [LinearSetting(100, None)], solver, squared_hinge_loss
            ).margins(design)
        )
    expected = brute_force.support_vector_scores(
        features[:20], labels[:20], features, 1e6
    )
    assert np.abs(np.concatenate(actual.margins) - expected).max() < 0.001


def test_fit_without_max_iter_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MOST_ITERATIONS", 3)
    with make_design(spark, *make_unscaled_data(60, 20), 60) as design:
        fit_linear(design, [LinearSetting(max_iter=3)], "lbfgs", squared_hinge_loss)
        with pytest.raises(ArithmeticError, match="not converged"):
            fit_linear(
                design, [LinearSetting(max_iter=None)], "lbfgs", squared_hinge_loss
            )


def test_sequence_baseline_matches_exact_fit_on_residue_frequencies(
    spark, odd_dir, tmp_path
):
    key_cols = ["row_id", "response_id", "record_no"]
    actual = fetched(sequence_baseline_job(spark, odd_dir, str(tmp_path)), *key_cols)
    records = fetched(cohort_fasta_job(spark, odd_dir), *key_cols)
    valid_records = records[records.sequence != ""].reset_index()
    frequencies = np.array(
        [
            [
                seq.encode().upper().count(ord(residue)) / len(seq)
                for residue in RESIDUES
            ]
            for seq in valid_records.sequence
        ]
    )
    assert actual[key_cols].equals(valid_records[key_cols]) and np.array_equal(
        actual.label, valid_records.cohort == "med"
    )
    assert np.array_equal(np.vstack(actual.shares), frequencies)

    train_mask = actual.split != "test"
    expected = brute_force.logistic_probabilities(
        frequencies[train_mask], actual.label[train_mask].to_numpy(), frequencies
    )
    assert np.abs(actual.probability - expected).max() < 1e-4 and np.array_equal(
        actual.predicted, actual.probability > 0.5
    )
    best_model_row = [
        "No Embeddings",
        "C=1",
        f"{(actual.predicted == actual.label)[~train_mask].mean():.4f}",
    ]
    assert read_csv_output(tmp_path / "logreg_no_embeddings_best_test_accuracies")[
        1
    ] == [best_model_row]
    assert (
        len(read_parquet_output(tmp_path / "rejected_records"))
        == len(records) - len(valid_records)
        > 0
    )


def test_residue_frequencies_count_only_ascii_letters(spark):
    sequences_df = create_small_df(spark, [("aAßı😀x",)], "sequence string")
    assert (
        sequences_df.select(residue_frequencies(sequences_df.sequence)).first()[0]
        == [2 / 6] + [0] * 19
    )
