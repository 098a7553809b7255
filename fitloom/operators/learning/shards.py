"""Training with per-slot arrays sharded across barrier tasks, instead of sent through the driver or a shuffle.

Slots, with their weights and optimiser state, are assigned round-robin to workers arranged in a 2D grid. Each
data row goes to the worker in the grid row of one indicator's owner and the grid column of another's, so each
slot of the two highest-cardinality fields is used by only about ``sqrt(num_workers)`` workers. A pass sends
weights to those workers only and returns their results to the owner. Workers spill their rows to a local file
to save memory.
"""

from __future__ import annotations

import logging
import math
import pickle
import tempfile
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import IO, Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.operators import stints
from fitloom.operators.blocks import (
    MESSAGE_SCHEMA,
    PIECE_BYTES,
    CachedBlocks,
    Message,
    matrix_to_arrow,
    map_batches,
    deserialize_messages,
    serialize_messages,
    total,
)
from fitloom.operators.gang import (
    BarrierCommunicator,
    gang_slots,
    map_partitions_with_barrier,
    run_with_retries,
)
from fitloom.operators.hashing import splitmix64
from fitloom.operators.learning.rows import Kernel, RowBlock, row_blocks, sweep_blocks
from fitloom.operators.learning.slots import Arrays, InMemorySlots, Slots
from fitloom.storage import materialize

log = logging.getLogger(__name__)

# Per-worker memory budget, covering its own arrays plus the weights and results of one pass.
WORKER_MEMORY_BYTES = 640 << 20

_PASS_COPIES = 4


@dataclass(frozen=True)
class ShardSlots(InMemorySlots):
    """The arrays for the slots that one worker owns. Totals are all-reduced across workers."""

    gang: BarrierCommunicator

    def total(self, func: Callable[..., Any]) -> Any:
        return self.gang.total(func(**self.arrays))

    def once(self, func: Callable[..., Any], *args: Any) -> Any:
        return self.gang.gather(func(*args) if self.gang.rank == 0 else None)[0]


class Shard:
    """One worker's rows, with collective passes over all shards. ``fetched`` counts the remote slots it uses."""

    def __init__(
        self,
        gang: BarrierCommunicator,
        width: int,
        batches: Iterator[pa.RecordBatch],
        spill_file: IO[bytes],
    ) -> None:
        self.gang = gang
        self._file = spill_file
        self._block_count = 0
        is_used = np.zeros(width, bool)
        while batch_group := list(islice(batches, gang.size)):
            for block in row_blocks(pa.concat_batches(batch_group)):
                pickle.dump(block, spill_file, pickle.HIGHEST_PROTOCOL)
                is_used[block.slots] = True
                self._block_count += 1

        requests = [
            np.flatnonzero(is_used[owner :: gang.size]) for owner in range(gang.size)
        ]
        slots = np.concatenate(
            [owner + gang.size * indices for owner, indices in enumerate(requests)]
        )
        self._asked = self._swapped(requests)
        self._ends = np.cumsum([len(indices) for indices in requests])
        self._places = np.zeros(width, np.int32)
        self.fetched = len(slots) - len(requests[gang.rank])
        self._places[slots] = np.arange(len(slots))

    def aggregate(
        self,
        kernel: Callable[[RowBlock, Any], Any],
        state: Any = None,
        result_bytes: int = 0,
    ) -> Any:
        """See :meth:`Blocks.aggregate`."""
        return self.gang.total(total(kernel(block, state) for block in self._blocks()))

    def sweep(
        self,
        kernel: Kernel,
        slots: ShardSlots,
        state: Any,
        splits: Collection[str],
        into: str | None = None,
    ) -> tuple[ShardSlots, Any]:
        """See :meth:`Design.sweep`. Blocks passed to the kernel use worker-local slot indices."""
        weights = self._used_weights(slots)
        local_blocks = (
            replace(block, slots=self._places[block.slots]) for block in self._blocks()
        )
        per_slot, totals = sweep_blocks(local_blocks, kernel, weights, state, splits)
        if into is not None:
            sums = np.zeros(slots["weights"].shape, weights.dtype)
            for indices, partial_sum in zip(
                self._asked, self._swapped(np.split(per_slot, self._ends[:-1]))
            ):
                sums[indices] += partial_sum
            slots = slots.assign(lambda **_: {into: sums})
        return slots, self.gang.total(totals)

    def apply(
        self, func: Callable[[RowBlock, np.ndarray], Any], slots: ShardSlots
    ) -> Iterator:
        """Apply ``func`` to each of this worker's blocks and the matching rows of the ``weights`` array."""
        weights = self._used_weights(slots)
        return (
            func(block, weights[self._places[block.slots]]) for block in self._blocks()
        )

    def _used_weights(self, slots: ShardSlots) -> np.ndarray:
        return np.concatenate(
            self._swapped([slots["weights"][indices] for indices in self._asked])
        )

    def _swapped(self, payloads: list[np.ndarray]) -> list[np.ndarray]:
        return [payload for _, payload in self.gang.exchange(None, payloads)]

    def _blocks(self) -> Iterator[RowBlock]:
        self._file.seek(0)
        return (pickle.load(self._file) for _ in range(self._block_count))


def can_run_sharded(spark: SparkSession, weight_bytes: int, copies: float) -> bool:
    """Return whether a multi-worker barrier stage can run and fit ``copies`` copies of the weights in memory."""
    grid_rows, grid_cols = _get_worker_grid_shape(spark)
    return (
        grid_cols > 1
        and weight_bytes * (copies / grid_cols + _PASS_COPIES) / grid_rows
        <= WORKER_MEMORY_BYTES
    )


def run_sharded(
    blocks: CachedBlocks,
    width: int,
    work: Callable[[Shard, ShardSlots], tuple[ShardSlots | None, Any]],
    start: Slots,
    template: Slots,
    splits: Collection[str],
) -> tuple[Slots, Any]:
    """See :meth:`Design.sharded`. If a worker is lost, all workers restart from ``start``."""
    (sharded_df, size), schema = _dealt(blocks, start, splits), StructType.fromDDL(
        f"{template.schema()}, piece binary"
    )
    run_worker = partial(_run_shard_worker, work, width, to_arrow_schema(schema))
    output_df = run_with_retries(
        lambda: materialize(
            map_partitions_with_barrier(sharded_df, size, run_worker, schema)
        )
    )

    chunks = (
        output_df.select("slot", "piece").dropna().toArrow().sort_by("slot")["piece"]
    )
    result, num_fetched = pickle.loads(b"".join(chunks.to_pylist()))
    if isinstance(result, ArithmeticError):
        raise result
    log.info(
        "%d members sent each other the weights of %d slots in a pass",
        size,
        num_fetched,
    )
    return template.from_frame(output_df.where("piece IS NULL")), result


def score_sharded(
    blocks: CachedBlocks,
    width: int,
    func: Callable[[RowBlock, np.ndarray], pa.RecordBatch],
    slots: Slots,
    schema: str,
    splits: Collection[str],
) -> DataFrame:
    """Apply ``func`` to each block and its ``weights``. Each worker fetches the weights once for all its blocks."""

    def score_partition(
        payloads: Iterator, gang: BarrierCommunicator
    ) -> Iterator[pa.RecordBatch]:
        with _load_shard(width, payloads, gang) as (shard, take_local_slots):
            yield from shard.apply(func, take_local_slots())

    sharded_df, size = _dealt(blocks, slots.select("weights"), splits)
    return run_with_retries(
        lambda: materialize(
            map_partitions_with_barrier(sharded_df, size, score_partition, schema)
        )
    )


def _get_worker_grid_shape(spark: SparkSession) -> tuple[int, int]:
    num_workers = max(1, min(gang_slots(spark), stints.MAX_BARRIER_TASKS))
    return math.isqrt(num_workers), num_workers // math.isqrt(num_workers)


def _dealt(
    blocks: CachedBlocks, slots: Slots, splits: Collection[str]
) -> tuple[DataFrame, int]:
    """Repartition the arrays and rows into one partition per worker; return the DataFrame and the worker count."""
    size = math.prod(grid := _get_worker_grid_shape(blocks.spark))
    messages_df = slots.to_parcels(
        blocks.spark, partial(_partition_by_owner, size)
    ).union(_distribute_rows(blocks, grid, splits))
    return (
        messages_df.repartitionById(size, col("key").cast("int")).sortWithinPartitions(
            "rank"
        ),
        size,
    )


def _partition_by_owner(size: int, arrays: Arrays) -> Iterator[Message]:
    owners = arrays["slot"] % size
    return (
        (owner, -1, {name: array[owners == owner] for name, array in arrays.items()})
        for owner in range(size)
    )


def _distribute_rows(
    blocks: CachedBlocks, grid: tuple[int, int], splits: Collection[str]
) -> DataFrame:
    """Return the rows in ``splits`` as messages keyed by worker and ranked by source block."""
    size, grid_cols = math.prod(grid), grid[1]
    cardinalities = blocks.aggregate(
        lambda block, _: [
            np.count_nonzero(np.bincount(codes + 1)) for codes in block.codes.T
        ]
    )
    partition_fields = (
        np.resize(np.argsort(cardinalities, kind="stable")[-2:], 2)
        if cardinalities
        else ()
    )

    def assign_workers(block: RowBlock) -> np.ndarray:
        owners = [(splitmix64(block.ids) >> 1).view(np.int64) % size] * 2
        for axis, field in enumerate(partition_fields):
            # Hot keys would skew load onto their owner's grid row or column, so partition those rows by id hash.
            codes = block.codes[:, field]
            is_rare = (codes >= 0) & (
                np.bincount(codes + 1)[codes + 1] <= max(size, len(block) // (4 * size))
            )
            owners[axis] = np.where(is_rare, block.slots[codes] % size, owners[axis])
        return owners[0] // grid_cols * grid_cols + owners[1] % grid_cols

    def partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, _, block in deserialize_messages(batches):
            if block.split in splits:
                indicators, workers = np.append(block.slots, -1)[
                    block.codes
                ], assign_workers(block)
                features = {
                    "features": matrix_to_arrow(block.dense),
                    "slots": matrix_to_arrow(indicators),
                }
                rows = pa.record_batch(block.identity("id") | features)
                messages = (
                    (worker, block_id, rows.filter(workers == worker))
                    for worker in np.unique(workers)
                )
                yield from serialize_messages(messages).to_batches()

    return map_batches(blocks.numbered(), partition_rows, MESSAGE_SCHEMA)


@contextmanager
def _load_shard(
    width: int, dealt: Iterator, gang: BarrierCommunicator
) -> Iterator[tuple[Shard, Callable[[], ShardSlots]]]:
    """Yield a worker's shard and a single-use function that returns its arrays without retaining a reference."""
    chunks: list[Arrays] = []

    def iter_row_batches() -> Iterator[pa.RecordBatch]:
        for payload in dealt:
            if isinstance(payload, dict):
                chunks.append(payload)
            else:
                yield payload

    def take_local_slots() -> ShardSlots:
        order = np.argsort(np.concatenate([chunk["slot"] for chunk in chunks]))
        names = list(chunks[0])
        return ShardSlots(
            {
                name: np.concatenate([chunk.pop(name) for chunk in chunks])[order]
                for name in names
            },
            gang,
        )

    with tempfile.TemporaryFile() as spill_file:
        yield Shard(gang, width, iter_row_batches(), spill_file), take_local_slots


def _run_shard_worker(
    work: Callable,
    width: int,
    schema: pa.Schema,
    dealt: Iterator,
    gang: BarrierCommunicator,
) -> Iterator[pa.RecordBatch]:
    """Run ``work`` and yield this worker's updated arrays. Rank 0 also yields the pickled result in chunks."""
    with _load_shard(width, dealt, gang) as (shard, take_local_slots):
        try:
            slots, result = work(shard, take_local_slots())
        except ArithmeticError as error:
            # A solver failure is deterministic and hits all workers at once, so return it rather than retry.
            if type(error) is not ArithmeticError:
                raise
            slots, result = None, error
    num_fetched = gang.total(shard.fetched)
    for batch in () if slots is None else slots.to_batches():
        yield batch.select(schema.names[:-1]).append_column(
            "piece", pa.nulls(len(batch), pa.binary())
        )
    payload = (
        pickle.dumps((result, num_fetched), pickle.HIGHEST_PROTOCOL)
        if gang.rank == 0
        else b""
    )
    for offset in range(0, len(payload), PIECE_BYTES):
        yield pa.RecordBatch.from_pylist(
            [{"slot": offset, "piece": payload[offset : offset + PIECE_BYTES]}], schema
        )
