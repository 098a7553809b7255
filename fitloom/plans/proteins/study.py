"""End-to-end protein study pipeline, from ingestion to leaderboard."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.joins import lookup_join
from fitloom.plans.proteins import classifiers
from fitloom.plans.proteins.embeddings import is_trainable
from fitloom.plans.proteins.ingest import cohort_fasta_job
from fitloom.plans.results.reports import rank_winners
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.progress import run_stage
from fitloom.sources.tables import read_table, compute_table_fingerprints

__all__ = ["protein_study_job"]


def protein_study_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sweeps: classifiers.NetworkSweeps = classifiers.NETWORK_SWEEPS,
    max_weights: int = 0,
) -> DataFrame:
    """Ingest the cohorts' proteins, tune three classifiers on their embeddings, and rank the best models.

    The training table contains the valid embeddings of proteins that were downloaded for an organism of
    the same cohort. Every stage writes under the output folder, and a rerun skips stages that have
    already completed on the same input. Best models without a test accuracy, such as a combined network
    too large for the cluster or for ``max_weights``, are written to ``unranked``.
    """
    output = OutputFolder(spark, output_dir)
    ingest_output = OutputFolder(spark, output.path("ingest"))
    results_output = OutputFolder(spark, output.path("results"))

    def build_training_table() -> None:
        downloaded_proteins = (
            ingest_output.read_table("records").select("accession", "cohort").distinct()
        )
        valid_embeddings = read_table(spark, data_dir, "protein_embeddings").filter(
            is_trainable()
        )
        matched_embeddings = lookup_join(
            valid_embeddings, downloaded_proteins, ["accession", "cohort"], "left_semi"
        )
        output.write_table(
            "training_table", classifiers.as_examples(matched_embeddings)
        )

    def run_sweep(study_fn: Callable) -> None:
        with classifiers.stratified_design(
            output.read_table("training_table")
        ) as design:
            study_fn(design, results_output)

    def write_ranking() -> None:
        output.write_table(
            "ranking",
            rank_winners(results_output, output).drop("file_path", "record_no"),
        )

    ingest_fingerprints = compute_table_fingerprints(
        spark, data_dir, "organisms", "protein_responses"
    )
    training_fingerprints = ingest_fingerprints | compute_table_fingerprints(
        spark, data_dir, "protein_embeddings"
    )
    network_params = {"sweeps": sweeps, "max_weights": max_weights}
    run_stage(
        output,
        "ingest",
        ingest_fingerprints,
        partial(cohort_fasta_job, spark, data_dir, ingest_output.root),
    )
    run_stage(output, "training_table", training_fingerprints, build_training_table)
    run_stage(
        output,
        "logistic_regression",
        training_fingerprints,
        partial(run_sweep, classifiers.logistic_study),
    )
    run_stage(
        output,
        "support_vector_classifier",
        training_fingerprints,
        partial(run_sweep, classifiers.svm_study),
    )
    run_stage(
        output,
        "network",
        training_fingerprints | network_params,
        partial(run_sweep, partial(classifiers.mlp_study, **network_params)),
    )
    run_stage(
        output, "leaderboard", training_fingerprints | network_params, write_ranking
    )
    return output.read_table("ranking")
