"""Named arrays with one row per feature slot: weights, gradients, optimiser state, singular vectors.

With one-hot encoded ids, the number of slots grows with the data. Arrays up to ``BROADCAST_BYTES`` are
kept on the driver and broadcast for each pass. Larger ones are stored as array columns of a DataFrame
keyed by ``slot``. Both backends share one interface, so training code works with either. Callbacks
receive the arrays for an arbitrary subset of slots as keyword arguments, with the slot indices in ``slot``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import blocks
from fitloom.operators.blocks import (
    MESSAGE_SCHEMA,
    Message,
    matrix_to_arrow,
    map_batches,
    arrow_to_matrix,
    serialize_messages,
)
from fitloom.storage import checkpoint

BROADCAST_BYTES = 96 << 20
PARTITION_BYTES = 32 << 20

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class InMemorySlots:
    """Per-slot arrays stored in memory."""

    arrays: Arrays

    def __getitem__(self, name: str) -> np.ndarray:
        return self.arrays[name]

    @staticmethod
    def of(width: int) -> InMemorySlots:
        """Create ``width`` slots with no data arrays."""
        return InMemorySlots({"slot": np.arange(width)})

    def assign(self, func: Callable[..., Arrays]) -> InMemorySlots:
        """Add or replace the arrays that ``func`` returns."""
        return replace(self, arrays=self.arrays | func(**self.arrays))

    def select(self, *names: str) -> InMemorySlots:
        """Keep only ``slot`` and the named arrays."""
        return replace(
            self, arrays={name: self.arrays[name] for name in ("slot", *names)}
        )

    def total(self, func: Callable[..., Any]) -> Any:
        """Sum the model-sized result of ``func`` over all slots."""
        return func(**self.arrays)

    def once(self, func: Callable[..., Any], *args: Any) -> Any:
        """Evaluate ``func`` once so that all slots get a bitwise-identical result, even across machines."""
        return func(*args)

    def stored(self) -> InMemorySlots:
        """Materialise the arrays for reuse; a no-op for in-memory arrays."""
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with a ``slot`` column and one array column per named array."""
        return spark.createDataFrame(pa.table(_to_record_batch(self.arrays)))

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the rows of :meth:`to_frame` as size-limited record batches."""
        batch_size = (
            blocks.PIECE_BYTES
            // max(1, sum(array[:1].nbytes for array in self.arrays.values()))
            + 1
        )
        for start in range(0, len(self["slot"]), batch_size):
            yield _to_record_batch(
                {
                    name: array[start : start + batch_size]
                    for name, array in self.arrays.items()
                }
            )

    def to_parcels(
        self, spark: SparkSession, split: Callable[[Arrays], Iterable[Message]]
    ) -> DataFrame:
        """Partition the arrays with ``split`` and return a DataFrame of the serialised messages."""
        return spark.createDataFrame(
            serialize_messages(split(self.arrays)), MESSAGE_SCHEMA
        )

    def schema(self) -> str:
        """Return the DDL schema of :meth:`to_frame`."""
        return ", ".join(f"{name} {self.type_of(name)}" for name in self.arrays)

    def type_of(self, name: str) -> str:
        """Return the SQL type of an array's column."""
        return (
            "bigint"
            if name == "slot"
            else f"array<{'float' if self[name].itemsize == 4 else 'double'}>"
        )

    def from_frame(self, df: DataFrame) -> InMemorySlots:
        """Load arrays with the same names and shapes from a DataFrame produced by :meth:`to_frame`."""
        table = df.select(*self.arrays).toArrow().sort_by("slot")
        if len(table) != len(self["slot"]):
            raise ValueError(
                f"the saved table has {len(table)} slots, not {len(self['slot'])}"
            )
        return InMemorySlots(_to_arrays(table, self.arrays))


@dataclass(frozen=True)
class SlotTable:
    """Per-slot arrays in a DataFrame, with pending row-wise ``steps``. See :class:`InMemorySlots` for the methods.

    Steps are lazy and trigger no Spark job: they run together when the table is next read. ``layout`` and
    ``result`` are zero-row arrays that record the names, dtypes and shapes before and after the steps.
    """

    frame: DataFrame
    layout: Arrays
    result: InMemorySlots
    steps: tuple[Callable[[InMemorySlots], InMemorySlots], ...] = ()

    def assign(self, func: Callable[..., Arrays]) -> SlotTable:
        return self._then(lambda batch_slots: batch_slots.assign(func))

    def select(self, *names: str) -> SlotTable:
        return self._then(lambda batch_slots: batch_slots.select(*names))

    def total(self, func: Callable[..., Any]) -> Any:
        read_batch = self._reader()
        result_bytes = blocks.get_pickled_size(self.result.total(func))

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Any:
            return blocks.total(read_batch(batch).total(func) for batch in batches)

        return blocks.aggregate_partitions(self.frame, sum_partition, result_bytes)

    def once(self, func: Callable[..., Any], *args: Any) -> Any:
        return func(*args)

    def stored(self) -> SlotTable:
        return self.from_frame(checkpoint(self.to_frame(self.frame.sparkSession)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        if not self.steps:
            return self.frame
        read_batch = self._reader()

        def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_to_record_batch(read_batch(batch).arrays) for batch in batches)

        return map_batches(self.frame, apply_steps, self.schema())

    def to_parcels(
        self, spark: SparkSession, split: Callable[[Arrays], Iterable[Message]]
    ) -> DataFrame:
        read_batch = self._reader()

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for message in (
                message
                for batch in batches
                for message in split(read_batch(batch).arrays)
            ):
                yield from serialize_messages([message]).to_batches()

        return map_batches(self.frame, build_messages, MESSAGE_SCHEMA)

    def schema(self) -> str:
        return self.result.schema()

    def from_frame(self, df: DataFrame) -> SlotTable:
        return SlotTable(
            df.select(*self.result.arrays), self.result.arrays, self.result
        )

    def type_of(self, name: str) -> str:
        return self.result.type_of(name)

    def _then(self, step: Callable[[InMemorySlots], InMemorySlots]) -> SlotTable:
        return replace(self, result=step(self.result), steps=(*self.steps, step))

    def _reader(self) -> Callable[[pa.RecordBatch], InMemorySlots]:
        layout, steps = self.layout, self.steps

        def read_batch(batch: pa.RecordBatch) -> InMemorySlots:
            batch_slots = InMemorySlots(_to_arrays(batch, layout))
            for step in steps:
                batch_slots = step(batch_slots)
            return batch_slots

        return read_batch


Slots = InMemorySlots | SlotTable


def create_slots(spark: SparkSession, width: int, row_bytes: int) -> Slots:
    """Create ``width`` slots with no data arrays: in memory if small enough to broadcast, otherwise as a table."""
    return (
        InMemorySlots.of(width)
        if width * row_bytes <= BROADCAST_BYTES
        else create_slot_table(spark, width, row_bytes)
    )


def create_slot_table(spark: SparkSession, width: int, row_bytes: int) -> SlotTable:
    """Create a table of ``width`` slots with no data arrays, with partitions sized for rows of ``row_bytes``."""
    slots_df = spark.range(
        width, numPartitions=math.ceil(width * row_bytes / PARTITION_BYTES)
    )
    empty_slots = InMemorySlots.of(0)
    return SlotTable(slots_df.toDF("slot"), empty_slots.arrays, empty_slots)


def generate_uniform_rows(slots: np.ndarray, columns: int, *seed: int) -> np.ndarray:
    """Generate uniform random rows in [-1, 1) that depend only on the seed and the slot."""
    rows = np.empty((len(slots), columns))
    run_starts = np.flatnonzero(np.diff(slots, prepend=-2) != 1)
    for start, end in pairwise([*run_starts, len(slots)]):
        np.random.Generator(
            np.random.PCG64(seed).advance(int(slots[start]) * columns)
        ).random(out=rows[start:end])
    return rows * 2 - 1


def get_top_k_slots(slots: Slots, name: str, count: int, width: int) -> np.ndarray:
    """Return the top ``count`` slots below ``width``, ranked by the first column of the array ``name``."""

    def get_local_top_k(slot: np.ndarray, **arrays: np.ndarray) -> _TopKSlots:
        return _TopKSlots.of(count, arrays[name][slot < width, 0], slot[slot < width])

    return slots.total(get_local_top_k).slots


@dataclass(frozen=True)
class _TopKSlots:
    """Up to ``count`` slots in descending order of value. Adding two instances keeps their combined top ``count``."""

    count: int
    values: np.ndarray
    slots: np.ndarray

    @staticmethod
    def of(count: int, values: np.ndarray, slots: np.ndarray) -> _TopKSlots:
        top_indices = np.lexsort((slots, -values))[:count]
        return _TopKSlots(count, values[top_indices], slots[top_indices])

    def __add__(self, other: _TopKSlots) -> _TopKSlots:
        return _TopKSlots.of(
            self.count,
            np.append(self.values, other.values),
            np.append(self.slots, other.slots),
        )


def _to_record_batch(arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch(
        {
            n: a if n == "slot" else matrix_to_arrow(a.reshape(len(a), -1))
            for n, a in arrays.items()
        }
    )


def _to_arrays(rows: pa.RecordBatch | pa.Table, layout: Arrays) -> Arrays:
    def read_column(name: str, template: np.ndarray) -> np.ndarray:
        return arrow_to_matrix(rows[name], template.dtype).reshape(
            len(rows), *template.shape[1:]
        )

    return {
        name: rows[name].to_numpy() if name == "slot" else read_column(name, template)
        for name, template in layout.items()
    }
