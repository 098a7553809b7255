"""Expressions that derive labels, cohorts and display names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    trim,
    when,
)

from fitloom.functions.columns import ColumnOrName, as_column

NOISE = -1


def binary_label(text: ColumnOrName, positive_values: Sequence[str]) -> Column:
    """Return true if the space-trimmed text is in ``positive_values``, and false otherwise."""
    return coalesce(trim(as_column(text)).isin(list(positive_values)), lit(False))


def label_by_range(
    value: ColumnOrName, ranges: Mapping[str, tuple[float, float]]
) -> Column:
    """Return the name of the first inclusive range containing the value, or null if none matches."""
    value = as_column(value)
    return coalesce(
        *(when(value.between(low, high), name) for name, (low, high) in ranges.items())
    )


def label_by_substring(
    text: ColumnOrName, rules: Mapping[str, str], default: str
) -> Column:
    """Return the label of the first rule whose key is a case-insensitive substring of the text, or ``default``."""
    lower_text = lower(as_column(text))
    matches = [
        when(lower_text.contains(substring.lower()), label)
        for substring, label in rules.items()
    ]
    return coalesce(*matches, lit(default))


def label_by_value(value: ColumnOrName, labels: Mapping[str, int | str]) -> Column:
    """Look up the value's label by exact match, returning null if there is none."""
    value = as_column(value)
    return coalesce(*(when(value == key, label) for key, label in labels.items()))


def is_key_mismatch(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return true if either key is null or the two differ when compared as strings."""
    return coalesce(
        as_column(actual).cast("string") != as_column(expected).cast("string"),
        lit(True),
    )


def join_flagged_names(flags: Sequence[Column], names: Sequence[str]) -> Column:
    """Join the names whose flag is 1 with ``|``, in order. Return an empty string if there are none."""
    return concat_ws(
        "|", *(when(flag == 1, name) for flag, name in zip(flags, names, strict=True))
    )


def join_names(names: Column) -> Column:
    """Join an array's non-empty names with a comma and a space. Return an empty string if there are none."""
    return concat_ws(", ", array_remove(names, ""))


def cluster_name(cluster_id: ColumnOrName) -> Column:
    """Return a cluster's display name, such as ``Cluster 3``, or ``Noise`` for the noise label."""
    cluster_id = as_column(cluster_id)
    return when(cluster_id == NOISE, "Noise").otherwise(
        concat(lit("Cluster "), cluster_id.cast("string"))
    )
