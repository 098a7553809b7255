"""Helpers for creating a Spark session, shipping this package to executors, and managing parallelism."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from fitloom import storage

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets halve the fixed overhead per pass. Local only: cluster container paths are often too long for them.
LOCAL_SPARK_CONF = {"spark.python.unix.domain.socket.enabled": "true"}
SMALL_BATCH_BYTES = 8 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    defaults = (
        SPARK_CONF | LOCAL_SPARK_CONF
        if master and master.startswith("local")
        else SPARK_CONF
    )
    builder = SparkSession.builder.appName("fitloom").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for jobs run in a ``with`` block.

    Use this for large rows, since a Python worker holds several batches in memory at once.
    """
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SMALL_BATCH_BYTES)
    )


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so they do not need it installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    # Executors that start later also fetch the archive, so it must outlive the scratch tables.
    storage.get_shared_folder(spark)
    path = f"{context.getCheckpointDir()}/{__package__}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count that saturates the cluster, for stages whose input size does not reflect their cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads, so their Spark stages overlap and use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
