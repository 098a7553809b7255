"""Test helpers for building small tables and comparing results."""

import csv
import math
import tracemalloc
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fitloom.operators.bounded import create_small_df
from fitloom.operators.learning.rows import RowBlock
from fitloom.plans import load_result_sql
from fitloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "map<string,array<float>>": pa.map_(pa.string(), pa.list_(pa.float32())),
}


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the named table's schema."""
    columns = [
        column.split()
        for column in SCHEMAS[table_name]
        .replace("string, array", "string,array")
        .split(", ")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write each list of tuples as a Parquet table and return the data directory path."""
    for table_name, rows in tables.items():
        write_rows(Path(data_dir) / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a table from a data directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    ]


def read_pandas(data_dir, table_name):
    """Read a table from a data directory as a pandas DataFrame."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas()


def read_parquet_output(output_dir):
    """Read a Parquet output directory as a pandas DataFrame."""
    return pq.read_table(output_dir).to_pandas()


def read_csv_output(output_dir):
    """Return the header and records of a CSV output directory, in file order."""
    header, records = None, []
    for part_file in sorted(Path(output_dir).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *part_records = csv.reader(file)
        records += part_records
    return header, records


def fetched(df, *sort_cols):
    """Collect a Spark DataFrame to pandas, sorted by the given columns (default: the first column)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or df.columns[:1]), ignore_index=True)
    )


def make_points_df(spark, positions, set_ids=None):
    """Create a points DataFrame with sequential IDs starting at 0."""
    return create_small_df(
        spark, make_point_rows(positions, set_ids), SCHEMAS["points"]
    ).repartition(3, "point_id")


def make_point_rows(positions, set_ids=None):
    """Build rows for the points table with sequential IDs starting at 0."""
    set_ids = np.zeros(len(positions), int) if set_ids is None else set_ids
    return [
        (i, int(set_id), float(x), float(y))
        for i, (set_id, (x, y)) in enumerate(zip(set_ids, positions))
    ]


def query_rows(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, job, data_dir):
    """Assert that a job's result has the same columns, types and rows as its reference SQL."""
    expected = query_rows(data_dir, load_result_sql(job))
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections have the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert all(
                _is_close(a, b, tolerance)
                for a, b in zip(row, expected_row, strict=True)
            ), f"{row} != {expected_row}"


def _to_tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        zip(*(column.to_pylist() for column in rows.columns))
        if isinstance(rows, pa.Table)
        else map(tuple, rows)
    )


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def make_dense_block(n_rows, n_features):
    """Create a block of random training rows with binary labels and no indicator features."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, n_rows)
    dense = rng.normal(size=(n_rows, n_features))
    return RowBlock(
        "train",
        np.arange(n_rows),
        labels,
        dense,
        np.zeros((n_rows, 0), np.int32),
        np.arange(n_features),
    )


def measure_peak_memory(func):
    """Call a function and return its peak memory allocation in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
