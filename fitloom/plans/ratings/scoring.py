"""Train and persist a rating model, and load it for batch scoring of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.operators.bounded import create_empty_df, create_small_df
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.linear import LinearModels, fit_linear
from fitloom.operators.metrics import split_metrics
from fitloom.operators.splits import TEST, TRAIN
from fitloom.plans.ratings.layout import RatingLayout
from fitloom.plans.ratings.models import likeliest_ratings, one_model_per_value
from fitloom.sources import formats
from fitloom.sources.formats import HIGHEST_RATING, LOWEST_RATING
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.split_files import read_lines
from fitloom.sources.tables import read_table

__all__ = ["rating_files_scoring_job"]


def rating_files_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str = "",
    model_dir: str = "",
) -> DataFrame:
    """Fit and save a rating model, then load it to score every valid line of the rating files.

    If ``model_dir`` is set, training is skipped. If ``files_dir`` is set, that folder is scored instead
    of ``landed_files``. Writes ``model`` and the outputs of :func:`score_rating_files`.
    """
    output = OutputFolder(spark, output_dir)
    if not model_dir:
        fit_rating_model(spark, data_dir, model_dir := output.path("model"))
    files = (
        read_lines(spark, files_dir, "*ratings.tsv")
        if files_dir
        else read_table(spark, data_dir, "landed_files")
    )
    return score_rating_files(files, data_dir, model_dir, output.root)


def fit_rating_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit one-vs-rest logistic models on all valid ratings, and save the feature layout, ``weights`` and ``classes``.

    ``classes`` is left empty if there are fewer than two distinct rating values.
    """
    model_folder = OutputFolder(spark, model_dir)
    # Clear the classes first and write them last, so a partially overwritten model makes no predictions.
    model_folder.write_table("classes", create_empty_df(spark, "rating int"))
    ratings = read_table(spark, data_dir, "ratings").dropna(
        subset=["user_id", "movie_id"]
    )
    ratings = ratings.filter(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    layout = RatingLayout.fit(spark, data_dir, ratings)
    with _build_design(layout, ratings, data_dir, TRAIN) as design:
        if len(classes := design.labels(TRAIN)) > 1:
            layout.save(model_folder)
            models = fit_linear(
                design, one_model_per_value(classes, max_iter=None), "lbfgs"
            )
            model_folder.write_table("weights", models.slots.to_frame(spark))
            model_folder.write_table(
                "classes", create_small_df(spark, zip(classes), "rating int")
            )


def score_rating_files(
    files: DataFrame, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the most likely rating and its probability for each valid line.

    Reads only the user and movie tables from ``data_dir``. Writes ``rejected_lines``, ``predictions`` and ``metrics``.
    """
    spark = files.sparkSession
    model_folder = OutputFolder(spark, model_dir)
    output = OutputFolder(spark, output_dir)
    valid_lines = output.quarantine(
        "rejected_lines", formats.rating_lines(files), key="rating_id"
    ).filter("ok")
    scored = create_empty_df(
        spark, "rating_id bigint, predicted int, probability double"
    )
    if classes := sorted(
        row.rating for row in model_folder.read_table("classes").collect()
    ):
        layout = RatingLayout.load(model_folder)
        models = LinearModels.load(
            one_model_per_value(classes),
            model_folder.read_table("weights"),
            layout.encoder.width,
        )
        with _build_design(layout, valid_lines, data_dir, TEST) as design:
            scored = likeliest_ratings(models, design)
    columns = (
        "file_path",
        "line_no",
        "user_id",
        "movie_id",
        "rating",
        "predicted",
        "probability",
    )
    predictions = output.write_table(
        "predictions", valid_lines.join(scored, "rating_id").select(*columns)
    )
    predictions_and_labels = predictions.select(
        "predicted", col("rating").alias("label"), lit(TEST).alias("split")
    )
    output.write_table(
        "metrics", split_metrics(predictions_and_labels, []).drop("split")
    )
    return predictions


def _build_design(
    layout: RatingLayout, ratings: DataFrame, data_dir: str, split: str
) -> Design:
    examples = ratings.selectExpr(
        "rating_id", "user_id", "movie_id", "rating AS label"
    ).withColumn("split", lit(split))
    return Design(
        layout.encode(examples, data_dir),
        "rating_id",
        layout.encoder.width,
        ratings.count(),
    )
