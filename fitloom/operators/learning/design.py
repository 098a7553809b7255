"""A labelled design matrix of dense and one-hot features, with distributed passes for training and scoring."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import replace
from functools import partial
from threading import Lock
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from fitloom.operators.blocks import CachedBlocks, map_batches, deserialize_messages
from fitloom.operators.hashing import compute_checksum
from fitloom.operators.learning import shards
from fitloom.operators.learning.rows import (
    Expansion,
    Kernel,
    RowBlock,
    Scorer,
    expanding_blocks,
    row_blocks,
    sweep_blocks,
)
from fitloom.operators.learning.slot_join import SlotJoin
from fitloom.operators.learning.slots import InMemorySlots, Slots, SlotTable
from fitloom.operators.splits import TRAIN

PARTITION_ROWS = 1_000_000
MIN_PARTITION_ROWS = 256
# For scoring, weight tables above this size are sharded across barrier tasks, which hold up to this many copies.
SHARDED_BYTES, _SHARDED_COPIES = 1 << 20, 3

# :meth:`Design.sweep` or an equivalent callable.
SweepFn = Callable[..., tuple[Slots, Any]]
# Runs multiple passes over a design from initial arrays. Returns output arrays (or None) and a model-sized result.
WorkerFn = Callable[["Design", Slots], tuple[Slots | None, Any]]


class Design:
    """A cached design matrix with integer ``key`` and ``label``, ``split``, ``features`` and optional one-hot ``slots``.

    Rows are partitioned by key and sorted, so sums are reproducible regardless of input order. ``centre`` is
    the mean of ``features`` over the training rows. Use as a context manager to release the cache on exit.

    With ``expand``, the ``width`` features are recomputed from ``features`` in each pass and never stored.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        width: int,
        row_count: int,
        partitions: int | None = None,
        expand: Expansion | None = None,
    ) -> None:
        if expand is not None and "slots" in rows.columns:
            raise ValueError("only a design without indicators can be expanded")
        self.spark = rows.sparkSession
        self.key = key
        self.width = width
        if partitions is None:
            usable_cores = min(
                self.spark.sparkContext.defaultParallelism,
                math.ceil(row_count / MIN_PARTITION_ROWS),
            )
            partitions = max(2, usable_cores, math.ceil(row_count / PARTITION_ROWS))
        slots = col("slots") if "slots" in rows.columns else array()
        design_df = rows.select(
            col(key).cast("bigint").alias("id"),
            col("label").cast("int"),
            "split",
            "features",
            slots.cast("array<bigint>").alias("slots"),
        )
        build_blocks = (
            row_blocks if expand is None else partial(expanding_blocks, expand, width)
        )
        self.blocks = CachedBlocks(
            design_df.repartition(partitions, "id").sortWithinPartitions("split", "id"),
            build_blocks,
        )
        self.label_counts, feature_sums = self.blocks.aggregate(
            _compute_block_stats
        ) or ({}, np.zeros(0))
        self.centre = feature_sums / max(self.size(TRAIN), 1)
        self._join: SlotJoin | None = None
        self._join_lock = Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._join is not None:
            self._join.release()
        self.blocks.__exit__(*exc_info)

    def size(self, split: str) -> int:
        """Return the number of rows in a split."""
        return sum(self.label_counts.get(split, {}).values())

    def labels(self, split: str) -> list[int]:
        """Return the sorted distinct labels in a split."""
        return sorted(self.label_counts.get(split, {}))

    def fingerprint(self) -> list[tuple[str, int]]:
        """Return an order-independent checksum of each split's rows."""

        def kernel(block: RowBlock, _: None) -> dict[str, int]:
            indicators = np.append(block.slots, -1)[block.codes]
            return {
                block.split: compute_checksum(
                    block.ids, block.labels, block.dense, indicators
                )
            }

        return sorted(self.blocks.aggregate(kernel).items())

    def with_squares(self, slots: Slots, splits: Collection[str]) -> Slots:
        """Add ``squares``: each feature's sum of squares, repeated across the columns of ``weights``."""

        def kernel(
            block: RowBlock, weights: np.ndarray, _: None
        ) -> tuple[np.ndarray, None]:
            squared_block = replace(block, dense=np.square(block.dense, dtype=float))
            return (
                squared_block.add_transposed(
                    np.ones((len(block), weights.shape[1])), np.zeros(weights.shape)
                ),
                None,
            )

        return self.sweep(kernel, slots, None, splits, into="squares")[0]

    def gram(self, slots: np.ndarray, splits: Collection[str]) -> np.ndarray:
        """Compute the Gram matrix of a small set of features plus a constant column."""

        def kernel(block: RowBlock, _: None) -> np.ndarray | None:
            matrix = block.with_constant(slots) if block.split in splits else None
            return None if matrix is None else matrix.T @ matrix

        return self.blocks.aggregate(kernel, result_bytes=8 * len(slots) ** 2)

    def sweep(
        self,
        kernel: Kernel,
        slots: Slots,
        state: Any,
        splits: Collection[str],
        into: str | None = None,
    ) -> tuple[Slots, Any]:
        """Run ``kernel`` with the ``weights`` array over every block in ``splits``, in a single pass.

        Returns ``slots`` with the kernel's summed per-slot results stored as the array ``into``, and its summed totals.
        """
        if isinstance(slots, SlotTable):
            return self._slot_join().sweep(kernel, slots, state, splits, into)
        return sweep_in_memory(
            self.blocks.aggregate_tasks, kernel, slots, state, splits, into
        )

    def score(self, scorer: Scorer, slots: Slots, schema: str) -> DataFrame:
        """Return each row's key, ``split`` and ``label``, plus the scorer's output columns described by ``schema``."""
        key = self.key
        schema = f"{self.key} bigint, split string, label int, {schema}"

        def score_block(block: RowBlock, block_weights: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(block.identity(key) | scorer(block, block_weights))

        if isinstance(slots, SlotTable):
            template = slots.result["weights"]
            if self.suits_shards(
                template.itemsize * template.shape[1], _SHARDED_COPIES, SHARDED_BYTES
            ):
                return shards.score_sharded(
                    self.blocks,
                    self.width,
                    score_block,
                    slots,
                    schema,
                    list(self.label_counts),
                )
            return self._slot_join().apply(score_block, slots, schema)

        broadcast_weights = self.spark.sparkContext.broadcast(slots["weights"])

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                score_block(block, broadcast_weights.value[block.slots])
                for *_, block in deserialize_messages(batches)
            )

        return map_batches(self.blocks.parcels, score_partition, schema)

    def suits_shards(
        self, row_bytes: int, num_copies: float, threshold_bytes: int
    ) -> bool:
        """Return whether the weights exceed ``threshold_bytes`` and ``num_copies`` of them fit in a barrier stage."""
        return self.width * row_bytes > threshold_bytes and shards.can_run_sharded(
            self.spark, self.width * row_bytes, num_copies
        )

    def sharded(
        self,
        worker_fn: WorkerFn,
        initial_slots: Slots,
        template: Slots,
        splits: Collection[str],
    ) -> tuple[Slots, Any]:
        """Run ``worker_fn`` in a barrier stage, sharding the slots and the rows of ``splits`` across the workers.

        The arrays it returns must match the names and shapes of those in ``template``.
        """
        metadata = self.width, self.label_counts

        def run_worker(
            shard: shards.Shard, local_slots: Slots
        ) -> tuple[Slots | None, Any]:
            return worker_fn(WorkerDesign(shard, *metadata), local_slots)

        return shards.run_sharded(
            self.blocks, self.width, run_worker, initial_slots, template, splits
        )

    def _slot_join(self) -> SlotJoin:
        with self._join_lock:
            self._join = self._join or SlotJoin(self.blocks)
            return self._join


class WorkerDesign(Design):
    """One barrier worker's view of a design. All workers must run the same passes, each covering every worker's rows."""

    def __init__(
        self, shard: shards.Shard, width: int, label_counts: dict[str, dict[int, int]]
    ) -> None:
        self.blocks = shard
        self.gang = shard.gang
        self.width = width
        self.label_counts = label_counts

    def sweep(
        self,
        kernel: Kernel,
        slots: Slots,
        state: Any,
        splits: Collection[str],
        into: str | None = None,
    ) -> tuple[Slots, Any]:
        return self.blocks.sweep(kernel, slots, state, splits, into)


def sweep_in_memory(
    aggregate_tasks: Callable,
    kernel: Kernel,
    slots: InMemorySlots,
    state: Any,
    splits: Collection[str],
    into: str | None,
) -> tuple[InMemorySlots, Any]:
    """Implement :meth:`Design.sweep` for weights that are sent in full to every task."""
    per_slot, totals = aggregate_tasks(
        lambda blocks, payload: sweep_blocks(blocks, kernel, *payload, splits),
        (slots["weights"], state),
    )
    return slots.assign(lambda **_: {into: per_slot} if into else {}), totals


def _compute_block_stats(
    block: RowBlock, _: None
) -> tuple[dict[str, dict[int, int]], np.ndarray]:
    feature_sums = block.dense.sum(axis=0, dtype=float, where=block.split == TRAIN)
    return {block.split: dict(Counter(block.labels.tolist()))}, feature_sums
