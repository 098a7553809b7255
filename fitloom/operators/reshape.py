"""Operators that reshape a DataFrame to match another schema or a model's input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode

from fitloom.functions.columns import as_column


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in that order."""
    return df.select(
        *(as_column(old).alias(new) for old, new in column_mapping.items())
    )


def assemble_features(df: DataFrame, label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Assemble all columns except ``label`` and those in ``keep`` into a ``features`` array, in schema order."""
    feature_cols = [
        as_column(name) for name in df.columns if name != label and name not in keep
    ]
    return df.select(
        *map(as_column, keep), as_column(label), array(*feature_cols).alias("features")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames and record each row's source in ``tag_col``."""
    return union_all(df.withColumn(tag_col, lit(source)) for source, df in dfs.items())


def explode_embeddings(df: DataFrame, embedding_col: str) -> DataFrame:
    """Explode a map of vectors into one row per element, with ``layer``, ``position`` and ``value`` columns."""
    other_cols = [name for name in df.columns if name != embedding_col]
    vectors_df = df.select(*other_cols, explode(embedding_col).alias("layer", "vector"))
    elements_df = vectors_df.select(
        *other_cols, "layer", posexplode("vector").alias("position", "value")
    )
    return elements_df.withColumn("value", col("value").cast("double"))
