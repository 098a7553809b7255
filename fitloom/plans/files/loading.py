"""Load landed files. Invalid lines stay in the result with ``ok = false`` and are also quarantined with their raw text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, get, lit, transform, trim, when
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.functions.columns import as_column, evaluate_once, deduplicate_column_names
from fitloom.functions.labels import join_flagged_names
from fitloom.functions.numeric import parse_integer, parse_number
from fitloom.functions.vectors import is_finite_vector
from fitloom.operators.ranking import get_last_per_group
from fitloom.operators.reshape import assemble_features, union_all
from fitloom.sources import formats
from fitloom.sources.files import CSV_DIALECT
from fitloom.sources.landed import Field
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.stored import IncrementalTable
from fitloom.sources.tables import SCHEMAS, genre_names, read_table
from fitloom.storage import materialize

__all__ = [
    "read_point_files",
    "read_census_files",
    "read_rating_files",
    "read_movie_files",
    "read_organism_files",
    "upsert_viewer_files",
]

_LINE_METADATA_COLUMNS = ("file_path", "line_no", "ok")
_WIDE_CSV_OPTIONS = CSV_DIALECT | {"header": True, "maxColumns": 1 << 20}


def read_point_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load whitespace-delimited coordinate files. Writes ``rejected_lines``."""
    lines_df = formats.point_lines(read_table(spark, data_dir, "landed_files"))
    return _quarantine_invalid_lines(
        lines_df, formats.POINT_FIELDS, OutputFolder(spark, output_dir)
    )


def read_census_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load headerless census files, applying the schema by field position. Writes ``rejected_lines``."""
    lines_df = formats.census_lines(read_table(spark, data_dir, "landed_files"))
    return _quarantine_invalid_lines(
        lines_df, formats.CENSUS_FIELDS, OutputFolder(spark, output_dir)
    )


def read_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tab-separated rating files in a single batch, e.g. for a backfill. Writes ``rejected_lines``."""
    lines_df = formats.rating_lines(read_table(spark, data_dir, "landed_files"))
    return _quarantine_invalid_lines(
        lines_df, formats.RATING_FIELDS, OutputFolder(spark, output_dir)
    )


def read_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Latin-1 movie files, taking the names of the trailing flag columns from the genre table.

    Writes ``movies``, with one flag column per genre, and ``rejected_lines``.
    """
    output = OutputFolder(spark, output_dir)
    genres = genre_names(spark, data_dir)
    parsed_df = formats.parse_movies(
        read_table(spark, data_dir, "landed_files"), len(genres)
    )
    lines_df = output.quarantine("rejected_lines", parsed_df)
    base_columns = [field.name for field in formats.MOVIE_FIELDS]
    genre_flags = [get("genre_flags", index) for index in range(len(genres))]
    output.write_table(
        "movies",
        lines_df.filter("ok")
        .select(*base_columns, *genre_flags)
        .toDF(*deduplicate_column_names([*base_columns, *genres])),
    )
    return lines_df.select(
        *_LINE_METADATA_COLUMNS,
        *base_columns,
        when(col("ok"), join_flagged_names(genre_flags, genres)).alias("genre_names"),
    )


def read_organism_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load organism CSV files, using each file's own header. Writes ``rejected_files`` and ``rejected_records``."""
    output = OutputFolder(spark, output_dir)
    records_df, rejected_files_df = formats.parse_organisms(
        read_table(spark, data_dir, "landed_files")
    )
    output.write_table("rejected_files", rejected_files_df)
    records_df = output.quarantine("rejected_records", records_df)
    return records_df.select(
        "file_path",
        "record_no",
        "ok",
        *(field.name for field in formats.ORGANISM_FIELDS),
    )


def upsert_viewer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed viewer files into the ``viewers`` table and return each viewer with the action taken.

    Each stored row is versioned by its source line and is only replaced by a later one, so the upsert
    is idempotent and files may arrive out of order. Also writes ``rejected_lines``.
    """
    output = OutputFolder(spark, output_dir)
    columns = [field.name for field in formats.VIEWER_FIELDS]
    version_columns = ["landed_at", "file_path", "line_no"]
    schema = f"{SCHEMAS['viewers']}, landed_at timestamp_ntz, file_path string, line_no bigint, original boolean"

    def get_latest_records(df: DataFrame) -> DataFrame:
        return get_last_per_group(
            df, ["user_id"], version_columns, bool_or("original").alias("original")
        )

    viewers_table = IncrementalTable(output, "viewers", schema, get_latest_records)
    lines_df = output.quarantine(
        "rejected_lines",
        formats.parse_viewers(read_table(spark, data_dir, "landed_files")),
    )
    change_dfs = [
        lines_df.filter("ok").select(
            *columns, *version_columns, lit(False).alias("original")
        )
    ]
    batch_no = viewers_table.next_batch_no()
    if batch_no == 0:
        change_dfs.append(
            read_table(spark, data_dir, "viewers").withColumn("original", lit(True))
        )
    viewers_table.put(batch_no, union_all(change_dfs))

    action_expr = "CASE WHEN file_path IS NULL THEN 'kept' WHEN original THEN 'updated' ELSE 'inserted' END AS action"
    return viewers_table.publish(*columns, action_expr)


def load_labelled_features(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    key_column: str = "record_id",
    label_column: str = "label",
    data_type: str = "float",
) -> DataFrame:
    """Load wide CSV files as training data, treating every column except the key and label as a feature.

    A line with a missing or non-numeric value has ``ok = false`` and is written to ``rejected_lines``.
    """
    header = _read_csv_header(spark, path)
    reader = spark.read.options(
        **_WIDE_CSV_OPTIONS, enforceSchema=False, columnNameOfCorruptRecord="_uneven"
    )
    lines_df = reader.csv(
        path,
        StructType([StructField(name, StringType()) for name in (*header, "_uneven")]),
    )
    assembled_df = assemble_features(
        lines_df, label_column, keep=[key_column, "_uneven"]
    ).withColumnRenamed("features", "texts")
    parsed_features = transform(
        "texts", lambda text: parse_number(trim(text), data_type)
    )
    parsed_label = parse_integer(trim(as_column(label_column)), "int")
    is_valid = (
        col("_uneven").isNull()
        & parsed_label.isNotNull()
        & is_finite_vector("numbers", len(header) - 2)
    )
    validated_df = assembled_df.select(
        "*", evaluate_once(parsed_features).alias("numbers")
    ).withColumn("ok", is_valid)
    validated_df = materialize(
        validated_df.withColumn("texts", when(~col("ok"), col("texts")))
    )

    OutputFolder(spark, output_dir).write_table(
        "rejected_lines",
        validated_df.filter("NOT ok").select(key_column, label_column, "texts"),
    )
    return validated_df.select(
        parse_integer(trim(as_column(key_column))).alias(key_column),
        "ok",
        when(col("ok"), parsed_label).alias(label_column),
        when(col("ok"), col("numbers")).alias("features"),
    )


def read_feature_names(
    spark: SparkSession,
    path: str,
    key_column: str = "record_id",
    label_column: str = "label",
) -> list[str]:
    """Return the feature names in the order of the ``features`` array from :func:`load_labelled_features`."""
    return [
        name
        for name in _read_csv_header(spark, path)
        if name not in (key_column, label_column)
    ]


def _read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_WIDE_CSV_OPTIONS).csv(path).columns


def _quarantine_invalid_lines(
    lines_df: DataFrame, fields: Sequence[Field], output: OutputFolder
) -> DataFrame:
    return output.quarantine("rejected_lines", lines_df).select(
        *_LINE_METADATA_COLUMNS, *(field.name for field in fields)
    )
