"""Skew-resistant equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fitloom.functions.columns import as_column
from fitloom.operators.bounded import fits_broadcast
from fitloom.session import get_parallelism
from fitloom.storage import materialize

MIN_HOT_KEYS = 256
SKEW_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_HITS = 10
SALTS_PER_TASK = 32


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    A lookup table within the broadcast threshold is broadcast. A larger one is shuffled: hot keys
    are salted into small buckets, and only the lookup rows for those keys are replicated to each
    bucket. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return star_join(rows, [(lookup_df, on)], how)


def star_join(
    fact_df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str | Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Apply :func:`lookup_join` for each ``(lookup_df, keys)`` pair. All join keys must be columns of ``fact_df``."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined {how!r}")
    joined_df = fact_df
    for lookup_df, on in lookups:
        keys = [on] if isinstance(on, str) else list(on)
        if fits_broadcast(lookup_df):
            joined_df = joined_df.join(broadcast(lookup_df), keys, how)
        else:
            joined_df = _salted_join(
                joined_df, lookup_df, keys, how, _estimate_salt_counts(fact_df, keys)
            )
    return joined_df


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregate columns to each row. The key may be skewed but must not be null.

    A window needs one shuffle, whereas grouping and joining back needs two. However, a window sends all
    rows of a hot key to one task, so the few hot keys are aggregated separately and joined back.
    """
    window_cols = {
        name: column.over(Window.partitionBy(key))
        for name, column in aggregates.items()
    }
    hot_keys = list(_estimate_salt_counts(rows, [key]))
    if not hot_keys:
        return rows.withColumns(window_cols)
    is_hot = _key_hash(rows, [key]).isin(hot_keys)
    hot_df = rows.filter(is_hot)
    non_hot_df = rows.filter(~is_hot)
    hot_agg_df = materialize(
        hot_df.groupBy(key).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return non_hot_df.withColumns(window_cols).unionByName(
        lookup_join(hot_df, hot_agg_df, key)
    )


def measured(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table to get an accurate size estimate, unless it is already broadcastable.

    Spark estimates an aggregate or filter of a large table to be large too. Materializing it may show
    that it can be broadcast after all, which avoids shuffling the other side of the join.
    """
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(
        *(as_column(key).try_cast(rows.schema[key].dataType) for key in keys)
    )


def _estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys from a sample and return the number of salt buckets for each, by key hash.

    At least twice as many keys are considered as there are tasks, so any other key holds under half
    of an average task's rows. Sampling affects only partitioning, never which rows match.
    """
    num_tasks = get_parallelism(rows.sparkSession)
    sample_df = rows.select(_key_hash(rows, keys).alias("key")).sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )
    frequent_keys_df = (
        sample_df.rollup("key").count().filter(col("count") >= HOT_KEY_MIN_HITS)
    )
    key_counts = dict(
        frequent_keys_df.orderBy(desc("count"))
        .limit(max(MIN_HOT_KEYS, 2 * num_tasks) + 1)
        .collect()
    )
    bucket_size = key_counts.pop(None, 0) / (SALTS_PER_TASK * num_tasks)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in key_counts.items()
        if count > bucket_size
    }


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    if not salt_counts:
        return rows.join(lookup_df, keys, how)
    key_hash = _key_hash(rows, keys)
    salt_count_map = expr(
        f"map({', '.join(f'{hashed}L, {count}' for hashed, count in salt_counts.items())})"
    )
    num_salts = when(
        key_hash.isin(list(salt_counts)), element_at(salt_count_map, key_hash)
    ).otherwise(1)
    # Derive the salt from the row's numeric columns (ids and measures) so it is deterministic across task retries.
    numeric_cols = [
        as_column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, NumericType)
    ]
    salt = pmod(xxhash64(lit(0), *numeric_cols), num_salts).cast("int")
    lookup_salts = explode(sequence(lit(0), num_salts - 1))
    joined_df = rows.withColumn("_salt", salt).join(
        lookup_df.withColumn("_salt", lookup_salts), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")
