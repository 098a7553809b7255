"""Data passes with weights stored in a DataFrame: join each block to the weights it uses, then aggregate by slot."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Collection, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit

from fitloom.operators import blocks
from fitloom.operators.blocks import (
    CachedBlocks,
    matrix_to_arrow,
    arrow_to_matrix,
    deserialize_messages,
)
from fitloom.operators.learning.rows import Kernel, RowBlock
from fitloom.operators.learning.slots import SlotTable
from fitloom.session import get_parallelism
from fitloom.storage import checkpoint

_NARROW_COLUMN_THRESHOLD = 32


class SlotJoin:
    """Caches the design matrix blocks, partitioned by block id, and a block-to-slot mapping, partitioned by slot.

    Both keep their partitioning between passes, so only weights and per-slot results are shuffled.
    """

    def __init__(self, cached_blocks: CachedBlocks) -> None:
        def explode_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, _, block in deserialize_messages(batches):
                yield pa.record_batch(
                    {"block": np.full(len(block.slots), block_id), "slot": block.slots}
                )

        num_partitions = max(
            cached_blocks.partitions, get_parallelism(cached_blocks.spark)
        )
        self.blocks = (
            cached_blocks.numbered()
            .repartition(num_partitions, "key")
            .sortWithinPartitions("key")
            .persist()
        )
        block_slots_df = blocks.map_batches(
            self.blocks, explode_slots, "block bigint, slot bigint"
        )
        self.uses = (
            block_slots_df.repartition(num_partitions, "slot")
            .sortWithinPartitions("slot")
            .persist()
        )
        self.uses.count()

    def release(self) -> None:
        """Unpersist both cached DataFrames."""
        self.uses.unpersist()
        self.blocks.unpersist()

    def apply(
        self,
        func: Callable[[RowBlock, np.ndarray], pa.Table],
        slots: SlotTable,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the matching rows of the ``weights`` array."""

        def apply_to_block(block_table: pa.Table, weights_table: pa.Table) -> pa.Table:
            ((_, _, block),) = deserialize_messages(block_table.to_batches())
            return pa.table(
                func(
                    block,
                    arrow_to_matrix(weights_table.sort_by("slot")["weights"], None),
                )
            )

        weights_df = (
            slots.select("weights").to_frame(self.uses.sparkSession).hint("merge")
        )
        weights_by_block = self.uses.join(weights_df, "slot").groupBy("block")
        return (
            self.blocks.groupBy("key")
            .cogroup(weights_by_block)
            .applyInArrow(apply_to_block, schema)
        )

    def sweep(
        self,
        kernel: Kernel,
        slots: SlotTable,
        state: Any,
        splits: Collection[str],
        into: str | None,
    ) -> tuple[SlotTable, Any]:
        """See :meth:`Design.sweep`. The updated slot table is checkpointed once per pass."""
        sql_type = slots.type_of("weights")
        num_cols = slots.result["weights"].shape[1]

        def run_kernel(block: RowBlock, weights: np.ndarray) -> pa.Table:
            per_slot, totals = (
                kernel(block, weights, state) if block.split in splits else (None, None)
            )
            per_slot = (
                weights[:0]
                if per_slot is None
                else per_slot.astype(weights.dtype, copy=False)
            )
            partials = pa.table(
                {
                    "slot": block.slots[: len(per_slot)],
                    "part": matrix_to_arrow(per_slot),
                }
            )
            return pa.concat_tables(
                [partials, pa.table({"totals": [pickle.dumps(totals)]})],
                promote_options="default",
            )

        def sum_totals(batches: Iterator[pa.RecordBatch]) -> Any:
            return blocks.total(
                pickle.loads(payload.as_buffer())
                for batch in batches
                for payload in batch["totals"]
            )

        results_df = self.apply(
            run_kernel, slots, f"slot bigint, part {sql_type}, totals binary"
        ).persist()
        try:
            totals = blocks.aggregate_partitions(
                results_df.select("totals").dropna(),
                sum_totals,
                blocks.get_pickled_size(state),
            )
            if into is None:
                return slots, totals
            sums_df = (
                results_df.dropna(subset="slot")
                .groupBy("slot")
                .agg(_array_sum("part", num_cols).alias(into))
            )
            joined_df = (
                slots.to_frame(results_df.sparkSession)
                .drop(into)
                .join(sums_df.hint("merge"), "slot", "left")
            )
            filled_df = joined_df.withColumn(
                into, coalesce(into, array_repeat(lit(0.0), num_cols)).cast(sql_type)
            )
            return (
                slots.assign(lambda weights, **_: {into: weights}).from_frame(
                    checkpoint(filled_df)
                ),
                totals,
            )
        finally:
            results_df.unpersist()


def _array_sum(col_name: str, length: int) -> Column:
    if length <= _NARROW_COLUMN_THRESHOLD:
        return array(*(F.sum(col(col_name)[i]) for i in range(length)))
    return vector_to_array(Summarizer.sum(array_to_vector(col(col_name))))
