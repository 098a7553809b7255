"""End-to-end tests for jobs that train models from raw files and report on their outputs, using synthetic data."""

import numpy as np
import pandas as pd
import pytest
from fitloom.plans.census.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from fitloom.plans.census.income import ITERATION_CAPS, income_files_job
from fitloom.plans.files.loading import read_census_files
from fitloom.plans.files.training import train_on_labelled_csv
from fitloom.plans.ratings.scoring import fit_rating_model, rating_files_scoring_job
from tests import brute_force
from tests.support import (
    fetched,
    read_rows,
    write_tables,
    read_csv_output,
    read_parquet_output,
)


def test_tunes_and_saves_model_from_csv_with_arbitrary_columns(spark, tmp_path):
    rng = np.random.default_rng(0)
    table = pd.DataFrame(
        rng.normal(size=(300, 3)).astype("f4"), columns=["b", "a.1", "z"]
    ).astype(float)
    table.insert(
        1, "label", (table.b - table.z + rng.normal(0, 0.5, 300) > 0).astype(int)
    )
    table.loc[299, "z"] = np.inf
    table.to_csv(tmp_path / "large.csv", index_label="record_id")
    table.query("label == 1").to_csv(
        tmp_path / "one_label.csv", index_label="record_id"
    )
    actual = fetched(
        train_on_labelled_csv(
            spark, [f"{tmp_path}/large.csv", f"{tmp_path}/one_label.csv"], str(tmp_path)
        )
    )

    weights = (
        read_parquet_output(tmp_path / "table_0" / "model")
        .set_index("feature")
        .weight[["b", "a.1", "z", "intercept"]]
    )
    matrix = brute_force.add_intercept_column(table[["b", "a.1", "z"]][:299])
    assert actual.split.value_counts().to_dict() == {
        "train": 239,
        "val": 30,
        "test": 30,
    }
    assert set(actual.n_features) == {3}
    assert np.allclose(actual.score, matrix @ weights) and np.array_equal(
        actual.predicted, actual.score > 0
    )
    signed_features = (matrix * (2 * actual.label.to_numpy() - 1)[:, None])[
        actual.split != "test"
    ]
    neg_loss_gradient = (
        2
        * actual.c[0]
        * signed_features.T
        @ np.maximum(1 - signed_features @ weights, 0)
    )
    assert np.allclose(neg_loss_gradient, [*weights[:3], 0], atol=0.01)

    accuracy = actual.query("split == 'test'").eval("label == predicted").mean()
    expected_best_row = ["C sweep", f"C={actual.c[0]:g}", f"{accuracy:.4f}"]
    assert read_csv_output(tmp_path / "table_0" / "svm_best_test_accuracies")[1] == [
        expected_best_row
    ]
    assert read_parquet_output(
        tmp_path / "table_0" / "rejected_lines"
    ).record_id.tolist() == ["299"]
    assert read_parquet_output(tmp_path / "skipped_tables").path.tolist() == [
        f"{tmp_path}/one_label.csv"
    ]


def test_census_job_matches_reference_model_and_writes_convergence_report(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    key_cols = ["file_path", "line_no"]
    actual = fetched(income_files_job(spark, data_dir, str(tmp_path)), *key_cols)
    records = fetched(read_census_files(spark, data_dir), *key_cols)
    valid = records.dropna(subset=NUMERIC_FIELDS).reset_index(drop=True)
    is_train = ~valid.income.str.endswith(".", na=False)
    labels = valid.income.isin([">50K", ">50K."])
    matrix = np.column_stack(
        [valid[NUMERIC_FIELDS], pd.get_dummies(valid[CATEGORICAL_FIELDS])]
    ).astype(float)
    expected = brute_force.logistic_probabilities(
        matrix[is_train], labels[is_train].to_numpy(), matrix
    )
    assert (
        actual[key_cols].equals(valid[key_cols])
        and actual.label.equals(labels)
        and actual.split.eq("train").equals(is_train)
    )
    assert np.abs(actual.probability - expected).max() < 0.002

    report = read_parquet_output(tmp_path / "convergence").pivot(
        index="max_iter", columns="split", values="accuracy"
    )
    assert tuple(report.index) == ITERATION_CAPS
    assert (
        report.iloc[-1].to_dict()
        == actual.eval("label == predicted").groupby(actual.split).mean().to_dict()
    )
    assert (
        len(read_parquet_output(tmp_path / "model"))
        == len(read_parquet_output(tmp_path / "feature_layout")) + 1
    )


def test_saved_rating_model_scores_files_without_training_data(
    spark, tiny_dir, tmp_path
):
    rows, matrix = brute_force.load_rating_matrix(tiny_dir)
    is_train = (rows.split == "train").to_numpy()
    lookups = {n: read_rows(tiny_dir, n) for n in ("viewers", "movies")}
    train_rows = [
        row
        for row in read_rows(tiny_dir, "ratings")
        if row[0] in set(rows.rating_id[is_train])
    ]
    train_dir = write_tables(
        tmp_path / "fit",
        **lookups,
        ratings=train_rows,
        genres=read_rows(tiny_dir, "genres"),
    )
    fit_rating_model(spark, train_dir, str(tmp_path / "model"))

    (tmp_path / "drop").mkdir()
    tsv_text = (
        rows[["user_id", "movie_id", "rating", "rated_at"]]
        .astype(int)
        .to_csv(sep="\t", header=False, index=False)
    )
    (tmp_path / "drop" / "ratings.tsv").write_text(tsv_text + "1\t1\t6\t1\n")
    job_dirs = write_tables(tmp_path / "score", **lookups), *(
        str(tmp_path / name) for name in ("out", "drop", "model")
    )
    actual = fetched(rating_files_scoring_job(spark, *job_dirs), "line_no")

    ratings = rows.rating.to_numpy()
    class_probs = [
        brute_force.logistic_probabilities(
            matrix[is_train], ratings[is_train] == label, matrix
        )
        for label in range(1, 6)
    ]
    expected = np.array(class_probs)
    assert np.allclose(
        [expected.max(axis=0), expected[actual.predicted - 1, range(len(rows))]],
        actual.probability,
        atol=0.002,
    )
    assert read_parquet_output(tmp_path / "out" / "rejected_lines").text.tolist() == [
        "1\t1\t6\t1"
    ]
    assert read_parquet_output(tmp_path / "out" / "metrics").accuracy[
        0
    ] == pytest.approx((actual.predicted == ratings).mean())
