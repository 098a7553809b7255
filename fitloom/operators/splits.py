"""Training and holdout splits of exact sizes that do not depend on row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from fitloom.operators.bounded import create_small_df
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import add_global_row_number, add_group_row_number
from fitloom.storage import materialize

TRAIN, VAL, TEST = "train", "val", "test"
SPLITS = (TRAIN, VAL, TEST)
SEED = 42

FEW_CLASSES = 100
_BUCKET_BITS = 16


class SplitResult(NamedTuple):
    """A DataFrame with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]


def split_by_time(
    df: DataFrame, order_by: Sequence[str], train_fraction: float = 0.8
) -> SplitResult:
    """Assign the earliest ``floor(train_fraction * n)`` rows to training and the rest to validation.

    Also adds a ``position`` column.
    """
    numbered_df, n_rows = add_global_row_number(df, order_by)
    n_train = math.floor(_to_fraction(train_fraction) * n_rows)
    split = when(col("position") <= n_train, TRAIN).otherwise(VAL)
    return SplitResult(
        numbered_df.withColumn("split", split), {TRAIN: n_train, VAL: n_rows - n_train}
    )


def approximate_cutoff(df: DataFrame, column: str, quantile: float = 0.8) -> DataFrame:
    """Return an approximate quantile of ``column``, with exact counts of the rows below it and at or below it."""
    cutoff = df.agg(percentile_approx(column, quantile, 10_000)).first()[0]
    cutoff_col = lit(cutoff).cast(df.schema[column].dataType)
    counts_df = df.agg(
        F.count(column).alias("n_rows"),
        cutoff_col.alias("cutoff"),
        count_if(col(column) < cutoff_col).alias("n_before"),
        count_if(col(column) <= cutoff_col).alias("n_through"),
    )
    return counts_df.filter("n_rows > 0")


def random_split(
    df: DataFrame,
    key: str,
    fraction: float = 0.2,
    holdout: str = TEST,
    seed: int = SEED,
) -> SplitResult:
    """Hold out exactly ``ceil(fraction * n)`` rows at random. ``key`` is a unique integer column."""
    split_df, sizes = stratified_split(
        df.withColumn("_all", lit(0)), key, "_all", {holdout: fraction}, seed
    )
    return SplitResult(split_df.drop("_all"), sizes)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    holdouts: Mapping[str, float] | None = None,
    seed: int = SEED,
) -> SplitResult:
    """Assign ``ceil(fraction * remaining)`` rows to each holdout in turn, preserving class proportions.

    By default 10% of the rows go to test and 11% of the rest to validation. Within a class, rows are
    ordered by a hash of their unique integer ``key``; distinct 64-bit keys never collide.
    """
    holdouts = holdouts or {TEST: 0.1, VAL: 0.11}
    # Encode the label as JSON so that null is treated as a regular class.
    stratum = to_json(array(label))
    key_hash = xxhash64(lit(seed), col(key).cast("bigint"))
    helper_cols = {"_stratum": stratum, "_draw": key_hash}
    # Finding the thresholds takes three passes over the keys, so materialize them to avoid re-running
    # a filter on wide feature columns.
    keys_df = materialize(df.select(key, label)) if len(df.columns) > 2 else df
    class_counts_df = (
        keys_df.groupBy(label).count().select(stratum.alias("_stratum"), "count")
    )
    class_counts = dict(sorted(class_counts_df.limit(FEW_CLASSES + 1).collect()))
    has_few_classes = len(class_counts) <= FEW_CLASSES

    n_remaining = sum(class_counts.values()) if has_few_classes else keys_df.count()
    sizes = {}
    for split, fraction in holdouts.items():
        sizes[split] = math.ceil(_to_fraction(fraction) * n_remaining)
        n_remaining -= sizes[split]
    if has_few_classes:
        split_df = df.withColumns(helper_cols).withColumn(
            "split",
            _split_by_thresholds(keys_df.withColumns(helper_cols), class_counts, sizes),
        )
    else:
        split_df = _split_by_rank(
            df.withColumns(helper_cols), class_counts_df, sizes, n_remaining
        )
    return SplitResult(
        split_df.select(*df.columns, "split"), {TRAIN: n_remaining, **sizes}
    )


def allocate_by_largest_remainder(
    counts: Mapping[str, int], sample_size: int
) -> dict[str, int]:
    """Allocate ``sample_size`` in proportion to ``counts`` using the largest remainder method."""
    total = sum(counts.values()) or 1
    quotas = {name: count * sample_size // total for name, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda name: -(counts[name] * sample_size % total)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _split_by_thresholds(
    hashed_df: DataFrame, class_counts: Mapping[str, int], sizes: Mapping[str, int]
) -> Column:
    """Build the split column from per-class hash thresholds. Used for few classes; assigns rows without a shuffle."""
    remaining, ranks = dict(class_counts), []
    for split, size in sizes.items():
        for stratum, quota in allocate_by_largest_remainder(remaining, size).items():
            remaining[stratum] -= quota
            ranks.append((stratum, split, class_counts[stratum] - remaining[stratum]))
    map_entries: dict[str, list[Column]] = {split: [] for split in sizes}
    for split, stratum, key_hash in _find_hashes_at_ranks(
        hashed_df.select("_stratum", "_draw"), ranks
    ):
        map_entries[split] += [lit(stratum), lit(key_hash).cast("bigint")]
    thresholds = {
        split: try_element_at(create_map(*pairs), "_stratum")
        for split, pairs in map_entries.items()
        if pairs
    }
    cases = [
        when(col("_draw") <= threshold, split)
        for split, threshold in thresholds.items()
    ]
    return coalesce(*cases, lit(TRAIN))


def _find_hashes_at_ranks(
    hashed_df: DataFrame, ranks: list[tuple[str, str, int]]
) -> list[Row]:
    """Return the ``(split, stratum, hash)`` for each requested ``(stratum, split, rank)``.

    A histogram of the hashes' top bits locates the bucket that contains each rank, and only those
    buckets are sorted. Hashes are uniform, so a bucket holds a small, fixed fraction of even the largest class.
    """
    ranks_df = create_small_df(
        hashed_df.sparkSession, ranks, "_stratum string, split string, rank bigint"
    )
    bucketed_df = hashed_df.withColumn("bucket", shiftright("_draw", 64 - _BUCKET_BITS))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("bucket")
    ) - col("count")
    histogram_df = (
        bucketed_df.groupBy("_stratum", "bucket")
        .count()
        .withColumn("before", bucket_offset)
    )
    # Both broadcast DataFrames are small: one row per class and holdout.
    bucket_ranks_df = histogram_df.join(broadcast(ranks_df), "_stratum").withColumn(
        "place", col("rank") - col("before")
    )
    target_buckets_df = bucket_ranks_df.filter(col("place").between(1, col("count")))
    rank_in_bucket = row_number().over(
        Window.partitionBy("_stratum", "split", "bucket").orderBy("_draw")
    )
    candidates_df = bucketed_df.join(
        broadcast(target_buckets_df), ["_stratum", "bucket"]
    ).withColumn("found", rank_in_bucket)
    return (
        candidates_df.filter("found = place")
        .select("split", "_stratum", "_draw")
        .collect()
    )


def _split_by_rank(
    hashed_df: DataFrame,
    class_counts_df: DataFrame,
    sizes: Mapping[str, int],
    n_train: int,
) -> DataFrame:
    """Assign splits by ranking every row within its class. Used for many classes; quotas stay in a DataFrame."""
    quotas_df = class_counts_df.withColumn("left", col("count"))
    n_remaining = n_train + sum(sizes.values())
    for split, size in sizes.items():
        numerator = f"cast(left AS decimal(19)) * {size}"
        denominator = max(n_remaining, 1)
        base_quotas_df = quotas_df.selectExpr(
            "*",
            f"{numerator} div {denominator} AS quota",
            f"{numerator} % {denominator} AS remainder",
        )
        ranked_df, _ = add_global_row_number(
            base_quotas_df, [desc("remainder"), "_stratum"]
        )
        n_unallocated = size - ranked_df.agg(F.sum("quota")).first()[0]
        class_remaining = (
            col("left") - col("quota") - (col("position") <= n_unallocated).cast("int")
        )
        allocated_df = ranked_df.withColumns(
            {
                "left": class_remaining,
                f"_through_{split}": col("count") - class_remaining,
            }
        )
        quotas_df = allocated_df.drop("quota", "remainder", "position")
        n_remaining = n_remaining - size
    numbered_df = add_group_row_number(
        hashed_df, ["_draw"], by=["_stratum"], name="_place"
    )
    cases = [when(col("_place") <= col(f"_through_{split}"), split) for split in sizes]
    joined_df = lookup_join(numbered_df, quotas_df.drop("count", "left"), "_stratum")
    return joined_df.withColumn("split", coalesce(*cases, lit(TRAIN)))


def _to_fraction(value: float) -> Fraction:
    if not 0 <= value <= 1:
        raise ValueError(f"a share lies from 0 to 1, not at {value}")
    return Fraction(str(value))
