"""Column profiling: summary statistics, value counts and distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from fitloom.functions.columns import as_column
from fitloom.functions.numeric import finite_or_null
from fitloom.operators.ranking import add_group_row_number

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_value_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute per-group counts of finite and invalid values, and the min, max, mean and population standard deviation."""
    value = finite_or_null(column)
    return df.groupBy(*by).agg(
        count(value).alias("n_values"),
        count_if(value.isNull()).alias("n_bad"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean"),
        stddev_pop(value).alias("std"),
    )


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per input row and field, with the ``field`` name and its ``value`` as a string."""
    pairs = [
        struct(lit(name).alias("field"), as_column(name).cast("string").alias("value"))
        for name in fields
    ]
    return df.select(*id_cols, inline(array(*pairs)))


def value_counts(
    df: DataFrame, fields: Sequence[str], by: str, groups: Sequence[str]
) -> DataFrame:
    """Count each field's non-null values, with one ``n_<group>`` column per listed value of ``by``."""
    values_df = unpivot_fields(
        df.filter(col(by).isin(list(groups))), fields, by
    ).filter("value IS NOT NULL")
    count_exprs = [count_if(col(by) == group).alias(f"n_{group}") for group in groups]
    return values_df.groupBy("field", "value").agg(*count_exprs)


def distinct_profile(
    df: DataFrame, fields: Sequence[str], key: str, is_priority: Column
) -> DataFrame:
    """List each field's distinct values, including null, in its own column in order of first appearance.

    Rows matching ``is_priority`` come first; within each of the two groups, rows are ordered by the unique ``key``.
    """
    values_df = unpivot_fields(
        df,
        fields,
        when(is_priority, col(key)).alias("leading_key"),
        col(key).alias("key"),
    )
    first_seen_df = values_df.groupBy("field", "value").agg(
        F.min("leading_key").alias("leading_key"), F.min("key").alias("key")
    )
    ranked_df = add_group_row_number(
        first_seen_df, [asc_nulls_last("leading_key"), "key"], by=["field"]
    )
    pivot_exprs = [
        F.max(when(col("field") == name, col("value"))).alias(name) for name in fields
    ]
    return ranked_df.groupBy("position").agg(*pivot_exprs)


def approximate_distinct_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each integer or string field."""
    summaries = [
        struct(
            lit(name).alias("field"),
            count(name).alias("n_filled"),
            hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS)).alias("n_distinct"),
        )
        for name in fields
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
