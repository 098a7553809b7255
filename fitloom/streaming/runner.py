"""Shared streaming helpers for exactly-once incremental processing, deduplication and sum aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.blocks import map_batches
from fitloom.sources.outputs import OutputFolder

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    stream_df: DataFrame,
    output: OutputFolder,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Process all data that has arrived since the last run with this output folder, then stop.

    After a failure Spark replays the unfinished micro-batch with the same batch id, so ``write_batch``
    is exactly-once as long as its writes are keyed by batch id. Unless the session configures a state store
    provider, state is kept on disk in RocksDB, because the deduplication state can outgrow the heap.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.option(
        "checkpointLocation", output.path("checkpoint")
    ).foreachBatch(write_batch)
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col``, however late duplicates arrive. Rows with the same key must be identical.

    Spark's stateful deduplication has no map-side stage, so each task first deduplicates its own Arrow
    batches. This prevents a frequently redelivered row from skewing the partition that holds its key.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(np.unique(batch[key_col], return_index=True)[1])

    return map_batches(
        stream_df, lambda batches: map(deduplicate_batch, batches), stream_df.schema
    ).dropDuplicates([key_col])


def make_sum_aggregator(key_cols: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return an ``IncrementalTable`` aggregator that groups by ``key_cols`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in key_cols)
        )

    return sum_by_key
