"""Partitioning helpers that bound how much of a group one task processes, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fitloom.operators.bounded import estimate_size_bytes
from fitloom.operators.joins import lookup_join, measured
from fitloom.session import get_parallelism
from fitloom.storage import materialize

BYTES_PER_CORE = 32 << 20


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most ``max_rows`` rows, and the rows of larger groups (None if none exist)."""
    return split_by_group_membership(
        df,
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > max_rows)
        .select(*group_cols),
    )


def split_by_group_membership(
    df: DataFrame, groups_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with no match in ``groups_df``, and the matching rows (None if ``groups_df`` is empty)."""
    if groups_df.isEmpty():
        return df, None
    groups_df, group_cols = materialize(groups_df), groups_df.columns
    unmatched_df, matched_df = (
        lookup_join(df, groups_df, group_cols, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df, matched_df


def replicate_for_tile_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_cols: Sequence[str],
    rows_per_tile: int,
) -> tuple[DataFrame, DataFrame]:
    """Return two replicated copies of ``df``, keyed by ``(tile_a, tile_b)`` for every pair of tiles in a group.

    Each group is hashed on ``hash_cols`` into tiles of about ``rows_per_tile`` rows. The first copy holds
    the rows of ``tile_a``, the second those of ``tile_b >= tile_a``. This splits an all-pairs computation
    within a group into evenly sized units that can be distributed across the whole cluster.
    """
    tile_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / rows_per_tile).alias("_tiles")
    )
    tile_id = pmod(xxhash64(*hash_cols), col("_tiles"))
    tiled_df = materialize(
        lookup_join(df, measured(tile_counts), group_cols).withColumn("_tile", tile_id)
    )
    tile_b_ids = sequence("_tile", col("_tiles") - 1)
    tile_a_ids = sequence(lit(0).cast("bigint"), "_tile")
    left_df = tiled_df.select(
        *df.columns, col("_tile").alias("tile_a"), explode(tile_b_ids).alias("tile_b")
    )
    right_df = tiled_df.select(
        *df.columns, explode(tile_a_ids).alias("tile_a"), col("_tile").alias("tile_b")
    )
    return left_df, right_df


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all task slots, for stages that are compute-heavy relative to their input size."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table ahead of expensive work; return a larger table unchanged.

    A small table has too few Parquet row groups to use every core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= num_cores * BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, key).sortWithinPartitions(key)
