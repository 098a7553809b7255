"""Expressions for validating, parsing and formatting numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    exp,
    format_string,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fitloom.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true if finite, false for NaN or infinity, and null for null. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer. Return null for other input or on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a finite number with an optional fraction and exponent. Return null for input like ``nan`` or ``1d``."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast(data_type)))


def format_fixed(value: ColumnOrName, decimals: int) -> Column:
    """Format the value with exactly ``decimals`` decimal places, preserving nulls."""
    return _format_number(value, f"%.{decimals}f")


def format_scientific(value: ColumnOrName) -> Column:
    """Format the value in scientific notation with 18 decimal places, which round-trips to the same double."""
    return _format_number(value, "%.18e")


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    value = as_column(value)
    return when(value.isNotNull(), format_string(pattern, value.cast("double")))


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's margin to a probability."""
    return 1 / (1 + exp(-margin))


def uniform_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *map(as_column, keys)), 12)
    return (bits.cast("double") + 0.5) / 2.0**52
