"""Export tables as text files. Each job reads its output back and returns it as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.groups import ensure_parallelism
from fitloom.operators.reshape import select_and_rename
from fitloom.plans.points.inputs import COORDINATE_COLUMNS, read_finite_points
from fitloom.sources.files import read_csv, read_delimited
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

__all__ = ["write_table_csv", "write_point_matrix"]


def write_table_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ``movies`` table as CSV, preserving spaces, quotes, backslashes and line breaks in titles."""
    column_mapping = {
        "movie_id": "movie_id",
        "movie_title": "title",
        "release_date": "release_date",
        "info_url": "url",
    }
    movies_df = select_and_rename(read_table(spark, data_dir, "movies"), column_mapping)
    return read_csv(
        spark,
        OutputFolder(spark, output_dir).write_csv("movies", movies_df),
        movies_df.schema,
        line_end="\n",
    )


def write_point_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the coordinates as the headerless matrix ``points``, in full-precision scientific notation."""
    points_df = ensure_parallelism(
        read_finite_points(spark, data_dir), "point_id"
    ).select(*COORDINATE_COLUMNS)
    return read_delimited(
        spark,
        OutputFolder(spark, output_dir).write_matrix("points", points_df),
        points_df.schema,
    )
