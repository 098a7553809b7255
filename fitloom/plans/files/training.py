"""Tune, evaluate and save linear support vector classifiers from labelled CSV files of any width."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from fitloom.operators.bounded import create_empty_df, create_small_df
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.linear import (
    LinearSetting,
    quickest_solver,
    squared_hinge_loss,
)
from fitloom.operators.learning.selection import linear_study
from fitloom.operators.reshape import union_all
from fitloom.operators.splits import stratified_split
from fitloom.plans.files.loading import read_feature_names, load_labelled_features
from fitloom.plans.proteins.classifiers import C_VALUES, FEWEST_EXAMPLES, write_winners
from fitloom.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "record_id bigint, n_features int, label int, split string, c double, score double, predicted int"


def train_on_labelled_csv(
    spark: SparkSession, table_paths: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Train a separate model per table, and return each valid row's split and its score from the final model.

    Each path is a CSV file, directory or glob with a unique ``record_id`` and a ``label`` of 0 or 1; all
    other columns are features. The model with the best ``C`` on the validation split is refitted with that
    split included. Table ``n`` (zero-based) writes ``rejected_lines``, ``svm_best_test_accuracies`` and
    ``model`` under ``table_<n>``. Tables with fewer than ``FEWEST_EXAMPLES`` rows of either class produce
    no rows and are listed in ``skipped_tables``.
    """
    output = OutputFolder(spark, output_dir)
    result_dfs = [create_empty_df(spark, _RESULT_SCHEMA)]
    skipped_tables = []
    for table_index, path in enumerate(table_paths):
        table_output = OutputFolder(spark, output.path(f"table_{table_index}"))
        loaded_df = load_labelled_features(
            spark, path, table_output.root, data_type="double"
        )
        valid_df = loaded_df.filter("ok AND record_id IS NOT NULL AND label IN (0, 1)")
        class_counts = valid_df.agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        ).first()
        if min(class_counts) >= FEWEST_EXAMPLES:
            result_dfs.append(
                _train_and_score(
                    valid_df, read_feature_names(spark, path), table_output
                )
            )
        else:
            log.warning(
                "%s has only %d and %d usable lines of the two labels",
                path,
                *class_counts,
            )
            skipped_tables.append((path, *class_counts))
            table_output.write_table(
                "model", create_empty_df(spark, "feature string, weight double")
            )
            write_winners([], table_output, "svm")
    output.write_table(
        "skipped_tables",
        create_small_df(
            spark, skipped_tables, "path string, n_label_0 bigint, n_label_1 bigint"
        ),
    )
    return union_all(result_dfs)


def _train_and_score(
    labelled_df: DataFrame, feature_names: Sequence[str], output: OutputFolder
) -> DataFrame:
    split_df, sizes = stratified_split(labelled_df, "record_id", "label")
    param_grid = {"C sweep": [LinearSetting(c, max_iter=None) for c in C_VALUES]}
    with Design(
        split_df, "record_id", len(feature_names), sum(sizes.values())
    ) as design:
        trials, model = linear_study(
            design, quickest_solver(design.width), squared_hinge_loss, param_grid
        )
        scored_df = model.margins(design).withColumn("score", col("margins")[0])
    write_winners(trials, output, "svm")
    feature_names_df = create_small_df(
        output.spark, enumerate(feature_names), "slot bigint, feature string"
    )
    output.write_table("model", model.named_weights(feature_names_df))
    extra_columns = {
        "n_features": lit(len(feature_names)),
        "c": lit(model.settings[0].c),
        "predicted": expr("int(score > 0)"),
    }
    return scored_df.withColumns(extra_columns).drop("margins")
