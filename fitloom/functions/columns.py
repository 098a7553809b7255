"""Helpers for naming and evaluating columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column as is, or resolve a string as a literal top-level name, escaping dots and backticks."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive expression only once per row. Must be used as a top-level projection.

    Catalyst inlines a projected expression into every downstream filter that references it. Generator
    output is never inlined, so a single-element ``explode`` prevents repeated parsing.
    """
    return explode(array(column))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make data-derived column names unique, ignoring case, by appending underscores to duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
