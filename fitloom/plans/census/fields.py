"""Profiling and feature encoding for the census fields."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count, trim

from fitloom.functions.labels import binary_label
from fitloom.operators import profiling
from fitloom.operators.encoding import fit_encoder
from fitloom.operators.groups import ensure_parallelism
from fitloom.operators.scaling import fit_scaler
from fitloom.operators.splits import TEST, TRAIN
from fitloom.sources.formats import CENSUS_FIELDS
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table
from fitloom.storage import materialize

__all__ = [
    "distinct_profile",
    "distinct_values",
    "scale_zscore",
    "census_design_matrix",
]

FIELD_NAMES = [field.name for field in CENSUS_FIELDS]
NUMERIC_FIELDS = [field.name for field in CENSUS_FIELDS if field.data_type != "string"]
CATEGORICAL_FIELDS = [
    name for name in FIELD_NAMES if name not in (*NUMERIC_FIELDS, "income")
]

# Both variants of the high-income label; test files add a trailing full stop.
HIGH_INCOME_LABELS = (">50K", ">50K.")


def distinct_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each field's distinct values in its own column, in order of first appearance, training rows first.

    Also writes the result as CSV to ``distinct_profile``.
    """
    return write_profile(
        read_table(spark, data_dir, "census"), OutputFolder(spark, output_dir)
    )


def write_profile(census_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the :func:`distinct_profile` of the given census rows."""
    is_training = col("origin") == TRAIN
    profile_df = materialize(
        profiling.distinct_profile(
            ensure_parallelism(census_df, "row_id"), FIELD_NAMES, "row_id", is_training
        )
    )
    output.write_csv(
        "distinct_profile", profile_df.orderBy("position").select(*FIELD_NAMES)
    )
    return profile_df


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trimmed category and label value in the training and test sets."""
    fields = [*CATEGORICAL_FIELDS, "income"]
    trimmed_df = read_table(spark, data_dir, "census").withColumns(
        {name: trim(name) for name in fields}
    )
    counts_df = materialize(
        profiling.value_counts(trimmed_df, fields, "origin", [TRAIN, TEST])
    )
    cardinality_df = counts_df.groupBy("field").agg(count("*").alias("n_distinct"))
    return counts_df.join(broadcast(cardinality_df), "field")


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric fields of all rows using the training set's mean and population standard deviation."""
    census_df = read_table(spark, data_dir, "census").select(
        "row_id", "origin", *NUMERIC_FIELDS
    )
    return fit_scaler(
        census_df.filter(col("origin") == TRAIN), NUMERIC_FIELDS
    ).transform(census_df, "zscore")


def census_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training and test rows together as a sparse design matrix, with one row per person and non-zero feature."""
    labelled_df = prepare_labelled_rows(
        read_table(spark, data_dir, "census").filter(is_usable())
    )
    encoder = fit_encoder(labelled_df, NUMERIC_FIELDS, CATEGORICAL_FIELDS)
    entries_df = encoder.entries(
        encoder.with_slots(ensure_parallelism(labelled_df, "row_id")),
        ["row_id", "origin", "label"],
    )
    return entries_df.select("row_id", "slot", "feature", "value", "origin", "label")


def is_usable() -> Column:
    """Return a predicate matching training and test rows with no null numeric fields."""
    return reduce(
        and_,
        (col(name).isNotNull() for name in NUMERIC_FIELDS),
        col("origin").isin(TRAIN, TEST),
    )


def prepare_labelled_rows(census_df: DataFrame) -> DataFrame:
    """Project usable rows to a Boolean ``label``, unscaled numeric ``features`` and trimmed categorical columns."""
    return census_df.select(
        "row_id",
        "origin",
        binary_label("income", HIGH_INCOME_LABELS).alias("label"),
        array(*NUMERIC_FIELDS).cast("array<double>").alias("features"),
        *(trim(name).alias(name) for name in CATEGORICAL_FIELDS),
    )
