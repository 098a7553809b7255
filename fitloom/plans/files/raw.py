"""Load raw files of any size from file paths into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.reshape import tagged_union
from fitloom.session import run_concurrently
from fitloom.sources import formats
from fitloom.sources.landed import explode_lines
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.proteins import with_header_fields
from fitloom.sources.split_files import Paths, read_fasta, read_lines

# File name glob pattern for each file type.
FILE_PATTERNS = {
    "points": "*.dat",
    "census": "*census.txt",
    "ratings": "*ratings.tsv",
    "fasta": "*.fasta",
}

_PARSERS = {
    "points": formats.parse_points,
    "census": formats.parse_census,
    "ratings": formats.parse_ratings,
}


def load_raw_files(
    spark: SparkSession, paths: Paths, output_dir: str | None = None, kind: str = ""
) -> DataFrame:
    """Load point, census, rating and FASTA files of any size in parallel splits, preserving source line numbers.

    ``paths`` are files, directories or globs. The file type is inferred from the file name, unless ``kind``
    sets it for all files. Writes the typed tables ``points``, ``census``, ``ratings`` and ``fasta``, and
    quarantines invalid lines of the first three in ``rejected_<kind>``.

    Returns ``(file_path, line_no, ok, fields, kind)`` for every non-blank line and every FASTA record. A FASTA
    record takes its header's line number and is ``ok`` if that header is complete. ``fields`` holds the raw
    values of a valid line, or a FASTA header and its sequence.
    """
    if kind not in ("", *FILE_PATTERNS):
        raise ValueError(f"the kind must be one of {list(FILE_PATTERNS)}, not {kind!r}")
    output = OutputFolder(spark, output_dir)
    patterns_by_kind = {kind: "*"} if kind else FILE_PATTERNS
    loaded_dfs = run_concurrently(
        spark,
        *(
            partial(_load_raw_files, output, paths, *kind_and_pattern)
            for kind_and_pattern in patterns_by_kind.items()
        ),
    )
    return tagged_union(dict(zip(patterns_by_kind, loaded_dfs)), "kind")


def _load_raw_files(
    output: OutputFolder, paths: Paths, kind: str, names: str
) -> DataFrame:
    location_columns = "file_path", "line_no"
    if kind == "fasta":
        records_df = with_header_fields(read_fasta(output.spark, paths, names))
        output.write_table(kind, records_df.drop("header"))
        return records_df.selectExpr(
            *location_columns,
            "raw_header IS NULL AS ok",
            "array(header, sequence) AS fields",
        )
    parsed_df = _PARSERS[kind](
        explode_lines(read_lines(output.spark, paths, names).drop("landed_at"))
    )
    lines_df = output.quarantine(f"rejected_{kind}", parsed_df)
    output.write_table(kind, lines_df.filter("ok").drop("ok", "text", "cells"))
    return lines_df.selectExpr(*location_columns, "ok", "if(ok, cells, NULL) AS fields")
