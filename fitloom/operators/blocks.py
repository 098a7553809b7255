"""Distributed matrix operations over a table, for training that is hard to express as SQL aggregates.

Spark partitions the rows, each task reduces its partition to a model-sized partial result with NumPy,
and a tree reduction sums the partial results. Iterative training converts its rows to blocks once
and caches them, because converting rows to Arrow costs more than most passes do.
"""

from __future__ import annotations

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from fitloom.session import ship_library
from fitloom.storage import checkpoint

MAX_STATE_BYTES = 1 << 30
MERGE_BYTES = 128 << 20
# Partial results whose combined size exceeds this are reduced on the executors before being collected.
DRIVER_BYTES = 4 << 20
PIECE_BYTES = 4 << 20
MAX_FAN_IN = 512
_CLOSURE_BYTES = 64 << 10
_ARROW_RESULT_BYTES = 256 << 10

# A message is (key, rank, value): messages are grouped by key and ordered by rank within each group.
Message = tuple[int, int, Any]
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", LongType()),
        StructField("rank", LongType()),
        StructField("payload", BinaryType()),
    ]
)


def add_up(a: Any, b: Any) -> Any:
    """Add two partial results: numbers, arrays, or dicts, lists and tuples of them. None is the identity."""
    if a is None or b is None:
        return b if a is None else a
    if isinstance(a, dict):
        return {key: add_up(a.get(key), b.get(key)) for key in a | b}
    if isinstance(a, (list, tuple)):
        return [add_up(x, y) for x, y in zip(a, b, strict=True)]
    return a + b


def arrow_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: Any = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(len(vectors), len(values) // len(vectors))


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Ship this package to the executors and run ``mapInArrow`` over the non-empty batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(batch for batch in batches if len(batch)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and run ``applyInArrow``. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def serialize_messages(messages: Iterable[Message]) -> pa.Table:
    """Serialize messages to an Arrow table with ``MESSAGE_SCHEMA``."""
    keys, ranks, payloads = [], [], []
    for key, rank, value in messages:
        keys.append(key)
        ranks.append(rank)
        payloads.append(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    columns = [
        pa.array(keys, pa.int64()),
        pa.array(ranks, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, names=MESSAGE_SCHEMA.names)


def deserialize_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[Message]:
    """Lazily deserialize messages from Arrow batches."""
    for batch in batches:
        for key, rank, payload in zip(
            batch["key"].to_pylist(), batch["rank"].to_pylist(), batch["payload"]
        ):
            yield key, rank, pickle.loads(payload.as_buffer())


def sort_messages_by_rank(batches: Iterable[pa.RecordBatch]) -> list[Message]:
    """Deserialize all messages of a group and sort them by rank. The group must fit in memory."""
    return sorted(deserialize_messages(batches), key=lambda message: message[1])


def compute_fan_in(message_bytes: int) -> int:
    """Return how many messages of this size can be merged at once."""
    return max(2, min(MAX_FAN_IN, MERGE_BYTES // max(message_bytes, 1)))


def tree_reduce(
    messages_df: DataFrame, num_ranks: int, fan_in: int, left: int
) -> DataFrame:
    """Sum each key's messages, ``fan_in`` at a time, until at most ``min(fan_in, left)`` or just one remain.

    All ranks must be less than ``num_ranks``.
    """

    def merge_group(table: pa.Table) -> pa.Table:
        group = sort_messages_by_rank(table.to_batches())
        key, rank, _ = group[0]
        return serialize_messages(
            [(key, rank // fan_in, total(value for _, _, value in group))]
        )

    while num_ranks > max(1, min(fan_in, left)):
        bucketed_df = messages_df.withColumn("lane", expr(f"rank div {fan_in}"))
        messages_df = map_groups(
            bucketed_df, ["key", "lane"], merge_group, MESSAGE_SCHEMA
        )
        num_ranks = math.ceil(num_ranks / fan_in)
    return messages_df


def aggregate_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Any],
    result_bytes: int = 0,
    partitions: int | None = None,
) -> Any:
    """Run ``partition_func`` on each partition's batches and sum the results in a deterministic order.

    Large arrays are split into chunks that are reduced in parallel, so no Spark row holds a whole model.
    """
    chunk_bytes = PIECE_BYTES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks: dict[str, Any] = {}
        chunks[""] = extract_large_arrays(
            partition_func(batches), "", chunks, chunk_bytes
        )
        for name, chunk in chunks.items():
            message = (
                zlib.crc32(name.encode()),
                TaskContext.get().partitionId(),
                {name: chunk},
            )
            yield from serialize_messages([message]).to_batches()

    partitions = df.rdd.getNumPartitions() if partitions is None else partitions
    fan_in = compute_fan_in(min(result_bytes, chunk_bytes))
    max_partials = DRIVER_BYTES // max(result_bytes, 1)
    partials_df = tree_reduce(
        map_batches(df, process_partition, MESSAGE_SCHEMA),
        partitions,
        fan_in,
        max_partials,
    )
    if result_bytes <= _ARROW_RESULT_BYTES:
        summed = total(
            pickle.loads(row.payload)
            for row in sorted(partials_df.collect(), key=lambda row: row.rank)
        )
    else:
        summed = total(
            value
            for *_, value in sort_messages_by_rank(partials_df.toArrow().to_batches())
        )
    return summed and restore_large_arrays(summed[""], summed)


@dataclass(frozen=True)
class _ArrayPlaceholder:
    """Placeholder in a partial result for an array that is sent separately as named chunks."""

    shape: tuple[int, ...]
    names: list[str]

    def __add__(self, other: _ArrayPlaceholder) -> _ArrayPlaceholder:
        return self


def extract_large_arrays(
    value: Any, path: str, chunks: dict[str, Any], chunk_bytes: int
) -> Any:
    """Replace the large arrays in a partial result with placeholders and add their named chunks to ``chunks``."""
    if isinstance(value, (list, tuple)):
        return [
            extract_large_arrays(item, f"{path}/{index}", chunks, chunk_bytes)
            for index, item in enumerate(value)
        ]
    if not isinstance(value, np.ndarray) or value.nbytes <= chunk_bytes:
        return value
    names = [
        f"{path}:{index}" for index in range(math.ceil(value.nbytes / chunk_bytes))
    ]
    chunks.update(zip(names, np.array_split(value.ravel(), len(names))))
    return _ArrayPlaceholder(value.shape, names)


def restore_large_arrays(value: Any, chunks: dict[str, Any]) -> Any:
    """Replace the placeholders from :func:`extract_large_arrays` with the reassembled arrays."""
    if isinstance(value, _ArrayPlaceholder):
        return np.concatenate([chunks[name] for name in value.names]).reshape(
            value.shape
        )
    return (
        [restore_large_arrays(item, chunks) for item in value]
        if isinstance(value, list)
        else value
    )


def total(partials: Iterable[Any]) -> Any:
    """Sum any number of partial results, or return None if there are none."""
    return reduce(add_up, partials, None)


class CachedBlocks:
    """A table cached as blocks of NumPy arrays. Use it as a context manager to unpersist the cache on exit.

    The blocks are checkpointed before caching, so exactly the same blocks are reloaded after an executor loss.
    """

    def __init__(
        self, rows: DataFrame, build_blocks: Callable[[pa.RecordBatch], Iterable[Any]]
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in build_blocks(batch))
            for index, block in enumerate(blocks):
                serialized = serialize_messages(
                    [(TaskContext.get().partitionId(), index, block)]
                )
                size_accumulator.add(serialized.nbytes)
                yield from serialized.to_batches()

        self.spark = rows.sparkSession
        size_accumulator = rows.sparkSession.sparkContext.accumulator(0)
        checkpointed_df = checkpoint(
            map_batches(rows, serialize_blocks, MESSAGE_SCHEMA)
        )
        self.partitions = checkpointed_df.rdd.getNumPartitions()
        self.stored_bytes = size_accumulator.value
        self.parcels = checkpointed_df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._dealt = {self.partitions: self.parcels}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.parcels.unpersist()

    def aggregate(
        self,
        kernel: Callable[[Any, Any], Any],
        state: Any = None,
        result_bytes: int = 0,
    ) -> Any:
        """Sum ``kernel(block, state)`` over all blocks in one pass. Return None if there are no rows."""
        return self.aggregate_tasks(
            lambda blocks, s: total(kernel(b, s) for b in blocks), state, result_bytes
        )

    def aggregate_tasks(
        self,
        task: Callable[[Iterator, Any], Any],
        state: Any = None,
        result_bytes: int = 0,
    ) -> Any:
        """Sum ``task(blocks, state)`` over all partitions in one pass."""
        state_bytes = get_pickled_size(state)
        if state_bytes > MAX_STATE_BYTES:
            raise ValueError(
                f"a model of {state_bytes} bytes is too large to send to every task"
            )

        def run_pass(load_state: Callable[[], Any]) -> Any:
            def process_partition(batches: Iterator[pa.RecordBatch]) -> Any:
                _exclude_imports_from_gc()
                return task(
                    (block for _, _, block in deserialize_messages(batches)),
                    load_state(),
                )

            return aggregate_partitions(
                self.parcels,
                process_partition,
                max(result_bytes, state_bytes),
                self.partitions,
            )

        if state_bytes <= _CLOSURE_BYTES:
            return run_pass(lambda: state)
        broadcast = self.spark.sparkContext.broadcast(state)
        try:
            return run_pass(lambda: broadcast.value)
        finally:
            broadcast.destroy()

    def numbered(self) -> DataFrame:
        """Return the serialized blocks with a unique key for each block."""
        return self.parcels.withColumn(
            "key", col("rank") * self.partitions + col("key")
        )

    def dealt(self, partitions: int) -> DataFrame:
        """Return the serialized blocks repartitioned in a deterministic round-robin order."""
        if partitions not in self._dealt:
            partition_id = expr(f"int((key + rank) % {partitions})")
            shuffled_df = self.parcels.repartitionById(
                partitions, partition_id
            ).sortWithinPartitions("rank", "key")
            self._dealt[partitions] = checkpoint(shuffled_df)
        return self._dealt[partitions]


def get_pickled_size(value: Any) -> int:
    """Return the pickled size of a value in bytes, without copying its arrays."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = pickle.dumps(
        value, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
    )
    return len(pickled) + sum(buffer.raw().nbytes for buffer in buffers)


@cache
def _exclude_imports_from_gc() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers collect garbage after every task, and scanning imported modules costs more than a cheap pass.
    """
    gc.freeze()
