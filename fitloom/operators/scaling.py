"""Feature scalers that are fitted with a single aggregation and applied as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, when

from fitloom.functions.columns import as_column
from fitloom.functions.numeric import finite_or_null

SCALING_METHODS = ("none", "range", "zscore")


@dataclass(frozen=True)
class ColumnStats:
    """Min, max, mean and population standard deviation of a column's finite values; all None if it has none."""

    low: float | None
    high: float | None
    mean: float | None
    std: float | None


@dataclass(frozen=True)
class Scaler:
    """Column statistics fitted on one DataFrame that can be used to scale any other."""

    stats: dict[str, ColumnStats]

    def scaled(self, name: str, method: str) -> Column:
        """Return the column unscaled (``none``), min-max scaled (``range``) or standardised (``zscore``).

        A constant column scales to 0. Non-finite values, and columns that had no values
        to fit on, become null.
        """
        if method not in SCALING_METHODS:
            raise ValueError(
                f"scaling method must be one of {SCALING_METHODS}, not {method!r}"
            )
        value = finite_or_null(as_column(name).cast("double"))
        stats = self.stats[name]
        if method == "none":
            return value
        if stats.low is None:
            return lit(None).cast("double")
        if stats.low == stats.high or (method == "zscore" and stats.std == 0):
            return when(value.isNotNull(), 0.0)
        if method == "zscore":
            return (value - stats.mean) / stats.std
        if math.isinf(stats.high - stats.low):
            return (value / 2 - stats.low / 2) / (stats.high / 2 - stats.low / 2)
        return (value - stats.low) / (stats.high - stats.low)

    def bounds(self, name: str, method: str) -> tuple[float, float]:
        """Return the column's fitted minimum and maximum after scaling."""
        stats = self.stats[name]
        if method == "none":
            return stats.low, stats.high
        if stats.low == stats.high or stats.std == 0:
            return 0.0, 0.0
        if method == "range":
            return 0.0, 1.0
        return (stats.low - stats.mean) / stats.std, (
            stats.high - stats.mean
        ) / stats.std

    def transform(self, df: DataFrame, method: str) -> DataFrame:
        """Replace every fitted column with its scaled values."""
        return df.withColumns({name: self.scaled(name, method) for name in self.stats})


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on the given columns in one pass."""
    values = [finite_or_null(as_column(name).cast("double")) for name in columns]
    row = df.agg(
        *(array(F.min(v), F.max(v), avg(v), stddev_pop(v)) for v in values)
    ).first()
    return Scaler({name: ColumnStats(*stats) for name, stats in zip(columns, row)})
