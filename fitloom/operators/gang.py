"""Barrier execution: run iterative work in a single barrier stage whose tasks exchange arrays between steps.

Spark launches barrier tasks together and fails them together. Its built-in ``allGather`` takes a second per
call and routes every message through the driver, so arrays are exchanged as files in the shared folder instead.
The folder must be on a filesystem that PyArrow supports: a mounted filesystem, HDFS, S3 or GCS.
"""

from __future__ import annotations

import logging
import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, count
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom import storage
from fitloom.operators.blocks import (
    PIECE_BYTES,
    CachedBlocks,
    extract_large_arrays,
    deserialize_messages,
    restore_large_arrays,
    total,
)
from fitloom.session import ship_library

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4
# Arrays above this size are split into chunks, and each chunk is summed by one worker (reduce-scatter).
SHARED_SUM_BYTES = 128 << 10

_SHORTEST_NAP, _LONGEST_NAP = 1e-4, 0.5

Result = TypeVar("Result")


class BarrierCommunicator:
    """Collective operations among ``size`` barrier tasks. Every worker must make the same calls in the same order."""

    def __init__(self, folder_uri: str, rank: int, size: int) -> None:
        self.rank = rank
        self.size = size
        self._uri = folder_uri
        self._step = 0
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)

    def grid(self, row_size: int) -> tuple[BarrierCommunicator, BarrierCommunicator]:
        """Return this worker's row and column communicators in a grid with ``row_size`` workers per row."""
        row, column = divmod(self.rank, row_size)
        row_comm = BarrierCommunicator(f"{self._uri}/row-{row}", column, row_size)
        return row_comm, BarrierCommunicator(
            f"{self._uri}/column-{column}", row, self.size // row_size
        )

    def gather(self, value: Any) -> list:
        """Return every worker's value, ordered by rank (all-gather)."""
        return [common for common, _ in self.exchange(value, [None] * self.size)]

    def total(self, value: Any) -> Any:
        """Sum all workers' partial results (all-reduce) in rank order, so every worker gets a bit-identical result."""
        chunks: dict[str, np.ndarray] = {}
        structure = extract_large_arrays(value, "", chunks, SHARED_SUM_BYTES)
        # Workers that have large arrays all have the same set, so they agree on which rank sums each chunk.
        chunks_by_rank = [
            dict([*chunks.items()][rank :: self.size]) for rank in range(self.size)
        ]
        (structure, chunk_count), reduced_chunks = total(
            self.exchange((structure, len(chunks)), chunks_by_rank)
        )
        return restore_large_arrays(
            structure, total(self.gather(reduced_chunks)) if chunk_count else {}
        )

    def exchange(self, common: Any, parts: Sequence) -> list[tuple[Any, Any]]:
        """Send ``common`` and ``parts[rank]`` to each worker, and return the received pairs by rank (all-to-all)."""
        if self.size == 1:
            return [(common, parts[0])]
        self._step += 1
        self._post(
            [None if rank == self.rank else part for rank, part in enumerate(parts)]
            + [common]
        )
        received = [
            (common, parts[rank]) if rank == self.rank else self._fetch(rank)
            for rank in range(self.size)
        ]
        # Every worker has written its message for this step, so none is still reading the previous step's.
        if self._step > 1:
            self._files.delete_file(self._path(self._step - 1, self.rank))
        return received

    def _post(self, values: list) -> None:
        """Write an offset header and the pickled values to a temporary file, then rename it once complete."""
        payloads = [pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values]
        offsets = accumulate(map(len, payloads), initial=8 * (len(payloads) + 1))
        path = self._path(self._step, self.rank)
        with self._files.open_output_stream(
            f"{path}-open", compression=None, buffer_size=1 << 16
        ) as file:
            file.writelines([np.array([*offsets], "<i8").tobytes(), *payloads])
        self._files.move(f"{path}-open", path)

    def _fetch(self, sender: int) -> tuple[Any, Any]:
        with self._awaited(self._path(self._step, sender)) as file:
            offsets = np.frombuffer(file.read(8 * (self.size + 2)), "<i8").tolist()
            return tuple(
                pickle.loads(file.read_at(offsets[i + 1] - offsets[i], offsets[i]))
                for i in (self.size, self.rank)
            )

    def _awaited(self, path: str) -> pa.NativeFile:
        """Poll until the file exists and open it. There is no timeout: if the sender fails, Spark kills this task."""
        start_time = time.monotonic()
        while True:
            try:
                return self._files.open_input_file(path)
            except FileNotFoundError:
                time.sleep(
                    min(
                        max((time.monotonic() - start_time) / 16, _SHORTEST_NAP),
                        _LONGEST_NAP,
                    )
                )

    def _path(self, step: int, sender: int) -> str:
        return f"{self._folder}/{step}-{sender}"


def gang_slots(spark: SparkSession) -> int:
    """Return the number of barrier tasks that can currently run concurrently.

    Returns 0 under dynamic allocation or if PyArrow cannot open the shared folder.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    if not scala_sc.isLocal() and scala_sc.conf().getBoolean(
        "spark.dynamicAllocation.enabled", False
    ):
        return 0
    try:
        FileSystem.from_uri(
            storage.qualify_path(spark, storage.get_shared_folder(spark))
        )
    except (OSError, pa.ArrowException):
        return 0
    return max(
        1,
        scala_sc.maxNumConcurrentTasks(
            scala_sc.resourceProfileManager().defaultResourceProfile()
        ),
    )


def map_blocks_with_barrier(
    blocks: CachedBlocks,
    size: int,
    worker_fn: Callable[[Iterator, BarrierCommunicator], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Distribute the blocks over ``size`` barrier tasks and run ``worker_fn`` on each task's blocks.

    The returned DataFrame must be evaluated only once.
    """
    return map_partitions_with_barrier(blocks.dealt(size), size, worker_fn, schema)


def map_partitions_with_barrier(
    blocks_df: DataFrame,
    size: int,
    worker_fn: Callable[[Iterator, BarrierCommunicator], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_blocks_with_barrier`, for serialized blocks that are already in ``size`` partitions."""
    ship_library(spark := blocks_df.sparkSession)
    exchange_dir = storage.qualify_path(
        spark, storage.new_scratch_path(spark, "exchange")
    )

    def run_worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        comm = BarrierCommunicator(
            f"{exchange_dir}/{context.stageId()}-{context.attemptNumber()}",
            context.partitionId(),
            size,
        )
        yield from worker_fn(
            (block for *_, block in deserialize_messages(batches)), comm
        )

    return blocks_df.mapInArrow(run_worker, schema, barrier=True)


def run_barrier_job(
    blocks: CachedBlocks,
    size: int,
    worker_fn: Callable[[Iterator, BarrierCommunicator], Result],
) -> Result:
    """Run ``worker_fn`` as in :func:`map_blocks_with_barrier` and collect the result from rank 0.

    Intended for jobs in which every worker ends with the same model-sized result.
    """

    def run_and_serialize(
        local_blocks: Iterator, comm: BarrierCommunicator
    ) -> Iterator[pa.RecordBatch]:
        result = worker_fn(local_blocks, comm)
        payload = (
            pickle.dumps(result, pickle.HIGHEST_PROTOCOL) if comm.rank == 0 else b""
        )
        return (
            pa.record_batch({"piece": [payload[offset : offset + PIECE_BYTES]]})
            for offset in range(0, len(payload), PIECE_BYTES)
        )

    return pickle.loads(
        b"".join(
            map_blocks_with_barrier(blocks, size, run_and_serialize, "piece binary")
            .toArrow()["piece"]
            .to_pylist()
        )
    )


def run_with_retries(job: Callable[[], Result]) -> Result:
    """Run ``job`` up to ``MAX_ATTEMPTS`` times, retrying on Spark errors other than cancellation.

    Spark aborts a job whose final stage is a barrier stage as soon as one task is lost, so it must be resubmitted.
    """
    for attempt in count(1):
        try:
            return job()
        except (Py4JJavaError, PySparkException) as error:
            if attempt == MAX_ATTEMPTS or "SPARK_JOB_CANCELLED" in str(error):
                raise
            log.warning(
                "a gang failed in attempt %d and starts again from its last state: %.300s",
                attempt,
                error,
            )
