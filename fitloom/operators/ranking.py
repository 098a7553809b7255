"""Exact row numbering, per-group selection and weighted sampling, without moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.functions.numeric import uniform_hash
from fitloom.operators.joins import lookup_join, measured
from fitloom.storage import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a 1-based row number in the given order, which must have no ties, and also return the row count.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to compute each partition's offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_seat", monotonically_increasing_id())
    )
    partition_id = shiftright("_seat", _ROW_BITS).cast("int")
    partition_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_sizes = [
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0) + 1)
    ]
    offsets = expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(partition_sizes, initial=1))})"
    )
    row_number = get(offsets, partition_id) + col("_seat").bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn(name, row_number).drop("_seat"), sum(partition_sizes)


def add_group_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a ``row_number`` within groups of any size. The ``by`` columns must not be null."""
    numbered_df, _ = add_global_row_number(df, [*by, *order_by], name)
    if not by:
        return numbered_df
    offsets_df = numbered_df.groupBy(*by).agg(F.min(name).alias("_first"))
    joined_df = lookup_join(numbered_df, measured(offsets_df), by)
    return joined_df.select(
        *map(as_column, df.columns), (col(name) - col("_first") + 1).alias(name)
    )


def get_first_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's first row in the given order, which must have no ties, plus any ``extra_aggs``.

    Uses an aggregate rather than a window, so skewed groups are partially aggregated before the shuffle.
    """
    return _select_row_per_group(min_by, df, by, order_by, extra_aggs)


def get_last_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's last row in the given order, plus any ``extra_aggs``."""
    return _select_row_per_group(max_by, df, by, order_by, extra_aggs)


def _select_row_per_group(
    agg_func: Callable,
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # With a single ordering column and only numeric values, Spark can use hash aggregation instead of sorting.
    sort_key = (
        struct(*map(as_column, order_by))
        if len(order_by) > 1
        else as_column(order_by[0])
    )
    excluded_cols = {*by, *df.select(*extra_aggs).columns}
    agg_exprs = [
        agg_func(as_column(name), sort_key).alias(name)
        for name in df.columns
        if name not in excluded_cols
    ]
    return df.groupBy(*by).agg(*agg_exprs, *extra_aggs)


def weighted_draw(
    df: DataFrame, by: Sequence[str], key: str, weight_col: str, seed: int
) -> DataFrame:
    """Sample one row per group with probability proportional to ``weight_col``, and add the group's ``total_weight``.

    Each row gets an exponentially distributed sort key whose rate is its weight, and the smallest is selected
    (Efraimidis and Spirakis, 2006). This needs no cumulative sum and does not depend on row order.
    """
    sort_key = -log(uniform_hash(seed, key)) / col(weight_col)
    return get_first_per_group(
        df.filter(col(weight_col) > 0),
        by,
        [sort_key],
        F.sum(weight_col).alias("total_weight"),
    )
