"""Parsers for the file formats found in landing folders, each with a declared schema.

Each reader selects its files by path suffix. Malformed lines are retained with ``ok = false`` so that
the caller can quarantine them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    get,
    left,
    length,
    lit,
    rint,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from fitloom.functions.labels import label_by_value
from fitloom.functions.numeric import parse_integer, parse_number
from fitloom.sources import landed
from fitloom.sources.landed import (
    Field,
    field_named,
    filter_by_suffix,
    parse_fields,
    explode_lines,
)

POINT_FIELDS = (
    Field("x", "double", required=True),
    Field("y", "double", required=True),
)
CENSUS_FIELDS = (
    Field("age", "int"),
    Field("workclass"),
    Field("fnlwgt", "bigint"),
    Field("education"),
    Field("education_num", "int"),
    Field("marital_status"),
    Field("occupation"),
    Field("relationship"),
    Field("race"),
    Field("sex"),
    Field("capital_gain", "int"),
    Field("capital_loss", "int"),
    Field("hours_per_week", "int"),
    Field("native_country"),
    Field("income"),
)
RATING_FIELDS = (
    Field("user_id", "bigint", required=True),
    Field("movie_id", "bigint", required=True),
    Field("rating", "int", required=True),
    Field("rated_at", "bigint", required=True),
)
VIEWER_FIELDS = (
    Field("user_id", "bigint", required=True),
    Field("age", "int"),
    Field("gender"),
    Field("occupation"),
    Field("zip_code"),
)
MOVIE_FIELDS = (
    Field("movie_id", "bigint", required=True),
    Field("movie_title"),
    Field("release_date"),
    Field("video_release_date"),
    Field("info_url"),
)
ORGANISM_FIELDS = (
    Field("species"),
    Field("taxonomy_id", "bigint"),
    Field("habitat"),
    Field("topt_ave", "double"),
)
SWEEP_FIELDS = tuple(
    Field(name, "double", required=True)
    for name in ("max_iter", "train_acc", "test_acc")
)

# Column headers and file names of the CSV files exchanged with other tools.
ORGANISM_HEADERS = ("species", "taxonomy_id", "habitat", "Topt_ave")
BEST_RESULT_HEADERS = ("Experiment", "Best Hyperparameter", "Test Accuracy")
SUMMARY_HEADERS = {
    "train_acc": "Train Acc",
    "val_acc": "Val Acc",
    "test_acc": "Test Acc",
    "train_rmse": "Train RMSE",
    "val_rmse": "Val RMSE",
    "test_rmse": "Test RMSE",
}
SUMMARY_VARIANTS = {"results_summary_noSVD.csv": "No", "results_summary_SVD.csv": "Yes"}

LOWEST_RATING, HIGHEST_RATING = 1, 5
MAX_ITERATION_CAP = 1e15


class ParsedCsv(NamedTuple):
    """Records from files with a valid header, plus the path and header of each rejected file."""

    records: DataFrame
    bad_files: DataFrame


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse two space- or tab-separated coordinates, keeping the raw values in ``cells``. ``#`` starts a comment."""
    content = btrim(substring_index("text", "#", 1), lit(" \t"))
    return parse_fields(
        lines.filter(content != ""),
        split(content, r"[ \t]+"),
        POINT_FIELDS,
        keep_as="cells",
    )


def parse_census(lines: DataFrame, require_numbers: bool = False) -> DataFrame:
    """Parse the 15 comma-separated, space-padded census fields, keeping the raw values in ``cells``."""
    fields = [
        field._replace(required=require_numbers and field.data_type != "string")
        for field in CENSUS_FIELDS
    ]
    return parse_fields(lines, split(trim("text"), " *+, *+"), fields, keep_as="cells")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse four tab-separated integers, the third a rating from 1 to 5, keeping the raw values in ``cells``."""
    in_range = parse_integer(get("texts", 2)).between(LOWEST_RATING, HIGHEST_RATING)
    return parse_fields(
        lines, split("text", "\t"), RATING_FIELDS, in_range, keep_as="cells"
    )


def point_lines(files: DataFrame) -> DataFrame:
    """Parse ``*.dat`` files with :func:`parse_points`."""
    return parse_points(explode_lines(filter_by_suffix(files, ".dat"))).drop("cells")


def census_lines(files: DataFrame, require_numbers: bool = False) -> DataFrame:
    """Parse ``*census.txt`` files with :func:`parse_census`."""
    return parse_census(
        explode_lines(filter_by_suffix(files, "census.txt")), require_numbers
    ).drop("cells")


def rating_lines(files: DataFrame) -> DataFrame:
    """Parse ``*ratings.tsv`` files with :func:`parse_ratings`."""
    return parse_ratings(explode_lines(filter_by_suffix(files, "ratings.tsv"))).drop(
        "cells"
    )


def parse_viewers(files: DataFrame) -> DataFrame:
    """Parse pipe-separated ``*viewers.psv`` files into the columns of the viewers table."""
    return parse_fields(
        explode_lines(filter_by_suffix(files, "viewers.psv")),
        split("text", r"\|"),
        VIEWER_FIELDS,
    )


def parse_movies(files: DataFrame, genre_count: int) -> DataFrame:
    """Parse Latin-1 ``*movies.psv`` files: five pipe-separated fields, then a 0 or 1 per genre (``genre_flags``)."""
    lines = explode_lines(filter_by_suffix(files, "movies.psv"), "ISO-8859-1")
    n_fixed = len(MOVIE_FIELDS)
    tokens = split("text", r"\|")
    well_formed = col("text").rlike(
        rf"\A[^|]*+(?:\|[^|]*+){{{n_fixed - 1}}}(?:\|[01]){{{genre_count}}}\z"
    )
    parsed = parse_fields(lines, F.slice(tokens, 1, n_fixed), MOVIE_FIELDS, well_formed)
    flags = F.slice(tokens, n_fixed + 1, genre_count).try_cast("array<int>")
    return parsed.withColumn("genre_flags", when(col("ok"), flags))


def parse_sweeps(files: DataFrame) -> DataFrame:
    """Parse headerless ``<config>_sweep.csv`` files: an integer iteration limit and two accuracies."""
    suffix = "_sweep.csv"
    max_iter = parse_number(get("texts", 0))
    is_valid_max_iter = max_iter.between(1, MAX_ITERATION_CAP) & (
        max_iter == rint(max_iter)
    )
    lines = explode_lines(filter_by_suffix(files, suffix))
    parsed = parse_fields(
        lines, split(trim("text"), " *+, *+"), SWEEP_FIELDS, is_valid_max_iter
    )
    file_name = landed.file_name()
    config = left(file_name, length(file_name) - len(suffix))
    return parsed.withColumns(
        {"max_iter": col("max_iter").cast("bigint"), "config": config}
    )


def parse_organisms(files: DataFrame) -> ParsedCsv:
    """``*organisms.csv``: species, taxon, habitat and temperature, found by name in each header."""
    records, bad_files = _split_by_header_validity(
        filter_by_suffix(files, "organisms.csv"),
        landed.header_contains(ORGANISM_HEADERS),
    )
    tokens = _trim_numeric_fields(
        [field_named(name) for name in ORGANISM_HEADERS], ORGANISM_FIELDS
    )
    return ParsedCsv(
        parse_fields(records, tokens, ORGANISM_FIELDS, landed.matches_header_length()),
        bad_files,
    )


def parse_clusters(files: DataFrame) -> ParsedCsv:
    """``*_clusters.csv``: the columns x, y and label, or else the first three (``renamed``)."""
    fields = (*POINT_FIELDS, Field("label", required=True))
    records, bad_files = _split_by_header_validity(
        filter_by_suffix(files, "_clusters.csv"), size("header") >= len(fields)
    )
    records = records.withColumn(
        "renamed", ~landed.header_contains([field.name for field in fields])
    )
    tokens = [
        when(col("renamed"), get("fields", index)).otherwise(field_named(field.name))
        for index, field in enumerate(fields)
    ]
    return ParsedCsv(
        parse_fields(
            records,
            _trim_numeric_fields(tokens, fields),
            fields,
            landed.matches_header_length(),
        ),
        bad_files,
    )


def parse_best_results(files: DataFrame) -> ParsedCsv:
    """``*_best_test_accuracies.csv``: each experiment's winning setting and its test accuracy."""
    result_files = filter_by_suffix(files, "_best_test_accuracies.csv")
    records, bad_files = _split_by_header_validity(
        result_files, landed.header_contains(BEST_RESULT_HEADERS)
    )
    experiment, hyperparameter, accuracy = map(field_named, BEST_RESULT_HEADERS)
    results = records.withColumns(
        {"experiment": experiment, "hyperparameter": hyperparameter}
    )
    fields = [Field("test_accuracy", "double", required=True)]
    return ParsedCsv(
        parse_fields(
            results, array(trim(accuracy)), fields, landed.matches_header_length()
        ),
        bad_files,
    )


def parse_summaries(files: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Parse a model name and six metrics by position from summaries produced with or without SVD (``svd``).

    With ``allow_empty``, a metric may be missing, as happens when a split has no rows.
    """
    variant = label_by_value(landed.file_name(), SUMMARY_VARIANTS)
    records = landed.explode_csv_records(
        landed.parse_csv_files(
            filter_by_suffix(files, "SVD.csv").filter(variant.isNotNull())
        )
    )
    summaries = records.withColumns({"svd": variant, "model": get("fields", 0)})
    metrics = transform(F.slice("fields", 2, size("fields")), lambda token: trim(token))
    return parse_fields(
        summaries,
        metrics,
        [Field(name, "double", required=not allow_empty) for name in SUMMARY_HEADERS],
    )


def _split_by_header_validity(files: DataFrame, has_valid_header: Column) -> ParsedCsv:
    parsed = landed.parse_csv_files(files)
    return ParsedCsv(
        landed.explode_csv_records(parsed.filter(has_valid_header)),
        parsed.filter(~has_valid_header).select("file_path", "header"),
    )


def _trim_numeric_fields(tokens: Sequence[Column], fields: Sequence[Field]) -> Column:
    return array(
        *(
            token if field.data_type == "string" else trim(token)
            for token, field in zip(tokens, fields)
        )
    )
