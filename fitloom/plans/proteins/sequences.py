"""Sequence-only cohort classifier, used as the baseline for the embedding models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fitloom.functions.numeric import sigmoid
from fitloom.functions.proteins import RESIDUES, residue_frequencies
from fitloom.operators.bounded import create_empty_df
from fitloom.operators.learning.linear import LinearSetting, fit_linear
from fitloom.operators.learning.selection import Trial
from fitloom.operators.ranking import add_global_row_number
from fitloom.operators.splits import TEST, TRAIN, VAL
from fitloom.plans.proteins.classifiers import (
    has_enough_of_both,
    stratified_design,
    write_winners,
)
from fitloom.plans.proteins.cohorts import read_cohort_organisms, read_responses
from fitloom.plans.proteins.ingest import join_organism_responses
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.proteins import parse_fasta_records
from fitloom.storage import materialize

__all__ = ["sequence_baseline_job"]

_RECORD_KEY = ("row_id", "response_id", "record_no")


def sequence_baseline_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each downloaded protein's cohort by logistic regression on its 20 residue frequencies.

    Writes records without a sequence to ``rejected_records``, and the test accuracy for the
    leaderboard to the CSV ``logreg_no_embeddings_best_test_accuracies``. Returns no rows if either
    cohort has fewer than three records.
    """
    output = OutputFolder(spark, output_dir)
    records = parse_fasta_records(
        join_organism_responses(
            read_cohort_organisms(spark, data_dir),
            read_responses(spark, data_dir, "fasta"),
        )
    )
    label = expr("int(cohort = 'med')")
    frequencies = residue_frequencies(col("sequence"))
    featurized = materialize(
        records.select(
            *_RECORD_KEY, label.alias("label"), frequencies.alias("features")
        )
    )
    valid_records = output.set_aside(
        "rejected_records", featurized, col("features").isNotNull()
    )
    examples, _ = add_global_row_number(valid_records, _RECORD_KEY)

    trials = []
    scored = create_empty_df(
        spark, "position bigint, split string, margins array<double>"
    )
    with stratified_design(examples, "position", len(RESIDUES)) as design:
        if has_enough_of_both(design):
            model = fit_linear(design, [LinearSetting()], "newton", splits=(TRAIN, VAL))
            (accuracy,) = model.accuracies(design, [TEST])[TEST]
            trials = [
                Trial(
                    "No Embeddings",
                    1,
                    model.settings[0],
                    None,
                    None,
                    is_best=True,
                    test_acc=accuracy,
                )
            ]
            scored = model.margins(design).drop("label")
    write_winners(trials, output, "logreg_no_embeddings")

    probability = sigmoid(col("margins")[0])
    prediction_columns = probability.alias("probability"), (probability > 0.5).cast(
        "int"
    ).alias("predicted")
    joined = examples.withColumnRenamed("features", "shares").join(scored, "position")
    return joined.select(*_RECORD_KEY, "label", "shares", "split", *prediction_columns)
