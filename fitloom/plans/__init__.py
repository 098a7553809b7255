"""Spark jobs over the input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job's result can be
expressed in SQL, a ``.sql`` file with the same name is stored next to its module.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"^-- include: (\S+)$", re.MULTILINE)


def load_result_sql(job: Callable) -> str:
    """Load the DuckDB query that computes the expected result of ``job`` from the input tables.

    Each ``-- include: <path>`` line is replaced with the shared common table expressions in that file.
    """
    package_dir = resources.files(sys.modules[job.__module__].__package__)
    sql = package_dir.joinpath(f"{job.__name__}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: resources.files(__package__)
        .joinpath(match[1])
        .read_text(encoding="utf-8"),
        sql,
    )
