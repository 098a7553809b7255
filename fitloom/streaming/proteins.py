"""Streaming jobs for protein downloads and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.plans.proteins.embeddings import (
    COHORT_LABELS,
    WIDTH,
    features,
    is_trainable,
    label,
)
from fitloom.sources.models import load_network
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.proteins import count_fasta_records
from fitloom.sources.stored import IncrementalTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    make_sum_aggregator,
)

__all__ = ["stream_download_audit", "stream_embedding_scoring"]


def stream_download_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count responses, records and mismatches per requested taxon in incoming FASTA downloads.

    Updates the ``taxon_counts`` table. Each response is counted once, even if it is late or redelivered.
    """
    output = OutputFolder(spark, output_dir)
    schema = "requested_taxon bigint, n_responses bigint, n_empty bigint, n_records bigint, n_mismatches bigint"
    counts_table = IncrementalTable(
        output, "taxon_counts", schema, make_sum_aggregator(["requested_taxon"])
    )

    downloads_df = stream_table(spark, data_dir, "protein_responses").filter(
        "body_format = 'fasta'"
    )
    deduplicated_df = deduplicate_stream(
        count_fasta_records(downloads_df), "response_id"
    )
    increments_df = deduplicated_df.selectExpr(
        "*", "1 AS n_responses", "int(n_records = 0) AS n_empty"
    )
    run_available_now(
        increments_df,
        output,
        lambda batch_df, batch_id: counts_table.put(batch_id, batch_df),
    )
    return counts_table.publish()


def stream_embedding_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify incoming embeddings with the network in ``landed_files`` and update ``taxon_results``.

    If there is no valid network, the stream is not started and the records are left for a later run.
    """
    output = OutputFolder(spark, output_dir)
    schema = (
        "taxonomy_id bigint, n_records bigint, n_predicted_low bigint, n_correct bigint"
    )
    results_table = IncrementalTable(
        output, "taxon_results", schema, make_sum_aggregator(["taxonomy_id"])
    )

    model = load_network(
        read_table(spark, data_dir, "landed_files"), WIDTH, len(COHORT_LABELS)
    )
    if model is not None:
        embeddings_df = stream_table(spark, data_dir, "protein_embeddings").filter(
            "taxonomy_id IS NOT NULL"
        )
        valid_df = embeddings_df.filter(is_trainable()).select(
            "taxonomy_id", label().alias("label"), features().alias("vector")
        )
        scored_df = model.score(valid_df, "vector").withColumn(
            "predicted", expr("int(logits[1] > logits[0])")
        )
        count_exprs = (
            "1 AS n_records",
            "1 - predicted AS n_predicted_low",
            "int(predicted = label) AS n_correct",
        )
        increments_df = scored_df.selectExpr("taxonomy_id", *count_exprs)
        run_available_now(
            increments_df,
            output,
            lambda batch_df, batch_id: results_table.put(batch_id, batch_df),
        )
    return results_table.publish(
        "taxonomy_id",
        "n_records",
        "n_predicted_low",
        "n_correct / n_records AS accuracy",
    )
