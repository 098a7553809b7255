"""Run multiple training passes in a single Spark job.

When a pass is short, job scheduling costs more than the pass itself. Blocks that fit in the memory of a barrier
stage are therefore distributed to its tasks for a whole training round. Each task holds the full model, aggregates
its own rows, and applies the same update from the all-reduced sum. The state returns to the driver after each round,
so an executor failure loses only that round. Larger tables, whose passes are long, run one job per pass across the
whole cluster. Both modes compute the same sums.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

from fitloom.operators.blocks import CachedBlocks, total
from fitloom.operators.gang import (
    BarrierCommunicator,
    gang_slots,
    run_with_retries,
    run_barrier_job,
)

MAX_STEPS_PER_ROUND = 250
MAX_SECONDS_PER_ROUND = 240.0
# Each barrier task reads a message from every other task, and holds its rows and the full model in memory.
MAX_BARRIER_TASKS = 64
BYTES_PER_TASK = 256 << 20
WEIGHTS_PER_TASK = 1 << 23

State = TypeVar("State")
Result = TypeVar("Result")


class RoundPasses:
    """Runs the passes of one training round, with the same aggregation methods as :class:`CachedBlocks`.

    On each pass, ``overdue`` is set for all tasks if any of them has passed its deadline.
    """

    def __init__(self, aggregate_tasks: Callable, timeout_seconds: float) -> None:
        self._aggregate_tasks = aggregate_tasks
        self._deadline = time.monotonic() + timeout_seconds
        self.overdue = False

    def aggregate(
        self,
        kernel: Callable[[Any, Any], Any],
        state: Any = None,
        result_bytes: int = 0,
    ) -> Any:
        """Return the sum of ``kernel(block, state)`` over all blocks."""
        return self.aggregate_tasks(
            lambda blocks, task_state: total(kernel(b, task_state) for b in blocks),
            state,
            result_bytes,
        )

    def aggregate_tasks(
        self,
        task: Callable[[Iterator, Any], Any],
        state: Any = None,
        result_bytes: int = 0,
    ) -> Any:
        """Return the sum of ``task(blocks, state)`` over all tasks, or None if there are no tasks."""
        is_overdue = time.monotonic() >= self._deadline
        totals = self._aggregate_tasks(
            lambda blocks, task_state: (task(blocks, task_state), is_overdue),
            state,
            result_bytes,
        )
        result, n_overdue = totals or (None, 0)
        self.overdue = n_overdue > 0
        return result


def run_training_round(
    blocks: CachedBlocks,
    train_func: Callable[[RoundPasses, State], Result],
    state: State,
    weights: float,
) -> Result:
    """Run ``train_func`` on ``state`` for one round and return its result.

    ``weights`` is the number of model weights in ``state``. A long-running ``train_func`` should stop
    once the round is overdue.
    """
    timeout_seconds = MAX_SECONDS_PER_ROUND

    def get_task_count() -> int:
        return min(gang_slots(blocks.spark), MAX_BARRIER_TASKS, blocks.partitions)

    if (
        get_task_count() < 2
        or weights > WEIGHTS_PER_TASK
        or blocks.stored_bytes > get_task_count() * BYTES_PER_TASK
    ):
        return train_func(RoundPasses(blocks.aggregate_tasks, timeout_seconds), state)
    broadcast_state = blocks.spark.sparkContext.broadcast(state)

    def run_barrier_task(
        block_iter: Iterator, communicator: BarrierCommunicator
    ) -> Result:
        local_blocks = list(block_iter)
        return train_func(
            RoundPasses(
                lambda task, task_state, _: communicator.total(
                    task(iter(local_blocks), task_state)
                ),
                timeout_seconds,
            ),
            broadcast_state.value,
        )

    try:
        return run_with_retries(
            lambda: run_barrier_job(blocks, get_task_count(), run_barrier_task)
        )
    finally:
        broadcast_state.destroy()
