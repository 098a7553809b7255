"""Expressions over coordinates, score arrays and embedding maps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    coalesce,
    concat,
    exp,
    get,
    lit,
    log,
    size,
    sqrt,
)

from fitloom.functions.columns import ColumnOrName, as_column

Coordinates = Sequence[ColumnOrName | float]


def is_finite_vector(vector: ColumnOrName, length: int) -> Column:
    """Check that an array has exactly ``length`` elements, none null, NaN or infinite. Never returns null."""
    vector = as_column(vector)
    # array_contains returns null instead of false if an element is null; NaN sorts above infinity.
    no_nulls = ~array_contains(vector, lit(-math.inf).cast("float"))
    return coalesce(
        (size(vector) == length) & no_nulls & (array_max(vector) < math.inf), lit(False)
    )


def squared_distance(a: Coordinates, b: Coordinates) -> Column:
    """Return the squared Euclidean distance between two points given as coordinate sequences."""
    diffs = [
        _coordinate_to_column(p) - _coordinate_to_column(q)
        for p, q in zip(a, b, strict=True)
    ]
    return reduce(add, (diff * diff for diff in diffs))


def euclidean_distance(a: Coordinates, b: Coordinates) -> Column:
    """Return the Euclidean distance between two points given as coordinate sequences."""
    return sqrt(squared_distance(a, b))


def _coordinate_to_column(value: ColumnOrName | float) -> Column:
    return as_column(value) if isinstance(value, (str, Column)) else lit(float(value))


def argmax_class(scores: ColumnOrName, first_class: int = 0) -> Column:
    """Return the highest-scoring class, numbered from ``first_class``. Ties resolve to the lowest index."""
    scores = as_column(scores)
    return (array_position(scores, array_max(scores)) + (first_class - 1)).cast("int")


def cross_entropy(logits: ColumnOrName, true_class: Column, num_classes: int) -> Column:
    """Compute the overflow-safe softmax cross-entropy of a row of logits. ``true_class`` is zero-based."""
    logits = as_column(logits)
    max_logit = array_max(logits).cast("double")
    sum_exp = reduce(add, (exp(get(logits, i) - max_logit) for i in range(num_classes)))
    return (max_logit - get(logits, true_class)) + log(sum_exp)


def feature_name(layer: ColumnOrName, position: ColumnOrName) -> Column:
    """Build the name ``feature_<layer>_<position>`` for an element of an embedding map."""
    return concat(
        lit("feature_"), as_column(layer), lit("_"), as_column(position).cast("string")
    )
