"""Read and write wide CSV tables (one column per feature) using arrays, so any number of features is supported."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    nanvl,
    regexp_replace,
    repeat,
    size,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fitloom.functions.columns import evaluate_once, deduplicate_column_names
from fitloom.functions.vectors import is_finite_vector
from fitloom.operators.bounded import collect_bounded
from fitloom.operators.joins import lookup_join
from fitloom.sources.landed import explode_lines
from fitloom.sources.split_files import Paths, read_lines
from fitloom.storage import materialize

# Spark's cast also accepts literals such as 1d and 0x1p3. All of them contain a character that this pattern matches.
_NON_NUMERIC_PATTERN = r"[^0-9eE+\-., \t]"


def to_wide_csv_lines(
    df: DataFrame,
    key_col: str,
    vectors_col: str,
    label_col: str,
    lengths: Mapping[str, int],
) -> DataFrame:
    """Format records as a single string column of CSV lines, using the CSV header as the column name.

    Each line contains the key, the first ``lengths[layer]`` values of each layer, and the label. Lines are
    built directly from the arrays to avoid creating a Spark column per feature. Missing and NaN values
    become empty fields, and control characters in layer names are replaced with spaces.
    """

    def format_layer(layer: Column, length: Column) -> Column:
        vector = coalesce(
            F.slice(try_element_at(vectors_col, layer), 1, length), array()
        )
        fields = transform(
            vector, lambda value: nanvl(value.cast("double"), lit(None)).cast("string")
        )
        padding = repeat(lit(","), length - greatest(size(vector), lit(1)))
        return concat(array_join(fields, ",", ""), padding)

    feature_names = (
        re.sub(r"[\x00-\x1f]", " ", f"feature_{layer}_{i}")
        for layer in lengths
        for i in range(lengths[layer])
    )
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow(
        deduplicate_column_names([key_col, *feature_names, label_col])
    )
    layer_fields = zip_with(
        lit([*lengths]).cast("array<string>"),
        lit([*lengths.values()]).cast("array<int>"),
        format_layer,
    )
    key_field, label_field = (
        coalesce(col(name).cast("string"), lit("")) for name in (key_col, label_col)
    )
    return df.select(
        concat_ws(",", key_field, layer_fields, label_field).alias(header.getvalue())
    )


def read_feature_lines(
    spark: SparkSession, path: Paths, label_col: str = "label"
) -> tuple[list[str], DataFrame]:
    """Return the feature names and a ``(file_path, line_no, text, ok, label, features)`` row per data line.

    Every header column except ``label_col`` is a feature. A line is ``ok`` if every feature is a finite number
    and the label is 0 or 1. ``line_no`` starts at 1 after the header; blank lines are counted but produce
    no row. Multiple files must share the same header, and numbering continues across files in path order.
    """
    raw_df = read_lines(spark, path).drop("landed_at")
    headers = collect_bounded(
        explode_lines(raw_df.filter("line_no = 1")).select("text").distinct(),
        1,
        "different header",
    )
    column_names = (
        [name.strip() for name in next(csv.reader([headers[0].text]))]
        if headers
        else [label_col]
    )
    if column_names.count(label_col) != 1 or (headers and len(column_names) == 1):
        raise ValueError(
            f"the header of {path} must have features and one column {label_col!r}"
        )

    line_counts_df = raw_df.groupBy("file_path").agg((count("*") - 1).alias("size"))
    offsets_df = line_counts_df.select(
        "file_path",
        (F.sum("size").over(Window.orderBy("file_path")) - col("size")).alias("past"),
    )
    lines_df = lookup_join(
        explode_lines(raw_df.filter("line_no > 1")),
        materialize(offsets_df),
        "file_path",
    )

    text = col("text")
    label_index = column_names.index(label_col)
    unquoted = when(
        text.contains('"'), regexp_replace(text, '"([^",]*)"', "$1")
    ).otherwise(text)
    numbers = when(
        ~unquoted.rlike(_NON_NUMERIC_PATTERN),
        split(unquoted, ",").try_cast("array<double>"),
    )
    is_valid = is_finite_vector("numbers", len(column_names)) & get(
        "numbers", label_index
    ).isin(0, 1)
    features = concat(
        F.slice("numbers", 1, label_index),
        F.slice("numbers", label_index + 2, len(column_names)),
    )
    parsed_df = lines_df.select("*", evaluate_once(numbers).alias("numbers")).select(
        "file_path",
        (col("past") + col("line_no") - 1).alias("line_no"),
        "text",
        is_valid.alias("ok"),
        when(is_valid, get("numbers", label_index).cast("int")).alias("label"),
        when(is_valid, features).alias("features"),
    )
    return [name for name in column_names if name != label_col], parsed_df
