"""Streaming jobs for rating files and logged model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.joins import star_join
from fitloom.plans.results.logs import predicted_rating, usable_scores
from fitloom.sources import formats, landed
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.stored import IncrementalTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.storage import materialize
from fitloom.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    make_sum_aggregator,
)

__all__ = ["stream_rating_files", "stream_model_metrics"]


def stream_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich valid lines of incoming rating files with viewer and movie attributes and append them exactly once.

    Updates the ``ratings`` and ``rejected_lines`` tables.
    """
    output = OutputFolder(spark, output_dir)
    schema = (
        "file_path string, line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint, "
        "gender string, occupation string, movie_title string"
    )
    ratings_table = IncrementalTable(output, "ratings", schema)
    rejected_table = IncrementalTable(
        output, "rejected_lines", "file_path string, line_no bigint, text string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(batch_df)
        viewers_df = read_table(lines_df.sparkSession, data_dir, "viewers").select(
            "user_id", "gender", "occupation"
        )
        movies_df = read_table(lines_df.sparkSession, data_dir, "movies").select(
            "movie_id", "movie_title"
        )
        ratings_table.put(
            batch_id,
            star_join(
                lines_df.filter("ok"),
                [(viewers_df, "user_id"), (movies_df, "movie_id")],
            ),
        )
        rejected_table.put(batch_id, landed.rejected(lines_df))

    run_available_now(
        formats.rating_lines(stream_table(spark, data_dir, "landed_files")),
        output,
        write_batch,
    )
    return ratings_table.read()


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's daily accuracy and RMSE from incoming scores and update ``daily_metrics``.

    There is no watermark: each score is counted once, by event date, even if it is late or redelivered.
    """
    output = OutputFolder(spark, output_dir)
    schema = "model_id bigint, day date, n_rows bigint, n_correct bigint, squared_error bigint"
    metrics_table = IncrementalTable(
        output, "daily_metrics", schema, make_sum_aggregator(["model_id", "day"])
    )

    scores_df = usable_scores(stream_table(spark, data_dir, "model_scores"))
    errors_df = scores_df.select(
        "score_id",
        "model_id",
        "scored_at",
        (predicted_rating() - col("rating")).alias("error"),
    )
    sum_exprs = (
        "1 AS n_rows",
        "int(error = 0) AS n_correct",
        "error * error AS squared_error",
    )
    increments_df = deduplicate_stream(errors_df, "score_id").selectExpr(
        "model_id", "date(scored_at) AS day", *sum_exprs
    )
    run_available_now(
        increments_df,
        output,
        lambda batch_df, batch_id: metrics_table.put(batch_id, batch_df),
    )
    metric_exprs = (
        "n_correct / n_rows AS accuracy",
        "sqrt(squared_error / n_rows) AS rmse",
    )
    return metrics_table.publish("model_id", "day", "n_rows", *metric_exprs)
