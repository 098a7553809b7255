"""Shared storage for truncating lineage, and small-file utilities for any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``, which must be accessible to all executors.

    A local session falls back to a temporary folder if none is configured; on a cluster it is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fitloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory in the shared folder."""
    sc = spark.sparkContext
    if sc not in _scratch_roots:
        _scratch_roots.setdefault(
            sc, f"{get_shared_folder(spark)}/fitloom-{uuid.uuid4().hex}"
        )
    return f"{_scratch_roots[sc]}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory. Previously returned DataFrames may still depend on it."""
    root = _scratch_roots.pop(spark.sparkContext, None)
    if root is not None:
        fs, hadoop_path = _resolve_hadoop_path(spark, root)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    Like a checkpoint, this survives executor loss. Unlike a checkpoint, it allows column pruning
    downstream and provides accurate size statistics, which determine whether it can be broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregates in the same pass.

    A retried task can be counted twice, so use sums and counts only for control flow, never as results.
    """
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in aggregates.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with an upper bound on its row count, which is 0 only if it is empty."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count(lit(1)))
    return materialized_df, metrics["rows"]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """List the names in a folder that start with ``prefix``, sorted. A file path lists only its own name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        name
        for status in statuses
        if (name := status.getPath().getName()).startswith(prefix)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
