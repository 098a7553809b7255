"""Readers for well-formed files, using Spark's built-in splittable text and CSV sources.

These readers fail on malformed lines. For landing directories of unvalidated files, where each
malformed line must be detected and quarantined, see :mod:`fitloom.sources.formats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row, allowing multiline quoted fields. Infers the schema if none is given.

    The line separator is auto-detected unless ``line_end`` is set. Setting it preserves carriage returns in fields.
    """
    reader = spark.read.options(
        **CSV_DIALECT, header=True, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        lineSep=line_end,
        enforceSchema=False,
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read headerless, unquoted delimited files, mapping fields to ``schema`` by position. Use ``ISO-8859-1`` for Latin-1."""
    reader = spark.read.options(
        sep=sep, encoding=encoding, quote="", ignoreLeadingWhiteSpace=True
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")
