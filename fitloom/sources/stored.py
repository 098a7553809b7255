"""A Parquet table written incrementally in numbered batches, for streaming sinks and repeated merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fitloom import storage
from fitloom.sources.outputs import OutputFolder

BATCHES_PER_SNAPSHOT = 16


class IncrementalTable:
    """A table built from numbered batches, each written to its own partition folder.

    Rewriting a batch overwrites its partition, so replaying it after a failure is idempotent.
    ``merge_fn`` merges rows that share a key, for example by summing them or keeping the latest; it
    must be associative. Write cost therefore scales with the batch, not with the table. The merged
    rows are periodically compacted into a snapshot, sorted by the first column, so that reads
    stay fast and can skip files.

    Any Parquet reader can read the folder ``name``. Without ``merge_fn`` it holds the batch partitions.
    With ``merge_fn`` it holds the last :meth:`publish` output, and the batches are stored in ``<name>_log``.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = output.spark
        self._output = output
        self._name = name
        self._folder = OutputFolder(
            output.spark, output.path(name if merge_fn is None else f"{name}_log")
        )
        self._schema = StructType.fromDDL(schema)
        self._fold = merge_fn

    def put(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Write a batch, cast to the table schema, and return it. Only the latest batch may be rewritten."""
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._fold is not None:
            rows = self._fold(rows)
            prior_partitions = self._parts(before=batch_no)
            if len(prior_partitions) >= BATCHES_PER_SNAPSHOT:
                snapshot = self._read(prior_partitions).orderBy(self._schema.names[0])
                self._folder.write_table(
                    _format_partition_name("snapshot", batch_no - 1), snapshot
                )
        return self._folder.write_table(_format_partition_name("batch", batch_no), rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of its last complete batch, or as it was prior to batch number ``before``."""
        return self._read(
            self._parts(self.next_batch_no() if before is None else before)
        )

    def publish(self, *columns: str, before: int | None = None) -> DataFrame:
        """Write and return the merged table, projected to the SQL expressions in ``columns`` (default: all)."""
        return self._output.write_table(
            self._name, self.read(before).selectExpr(*columns or "*")
        )

    def next_batch_no(self) -> int:
        """Return the batch number that follows the last complete batch."""
        return self._last_complete("batch", self._numbers("batch")) + 1

    def _read(self, partitions: list[str]) -> DataFrame:
        if not partitions:
            return self._spark.createDataFrame([], self._schema).limit(0)
        rows = self._spark.read.schema(self._schema).parquet(
            *map(self._folder.path, partitions)
        )
        return (
            self._fold(rows) if self._fold is not None and len(partitions) > 1 else rows
        )

    def _parts(self, before: int) -> list[str]:
        snapshot_no = self._last_complete(
            "snapshot", [n for n in self._numbers("snapshot") if n < before]
        )
        batch_partitions = [
            _format_partition_name("batch", n)
            for n in self._numbers("batch")
            if snapshot_no < n < before
        ]
        return (
            batch_partitions
            if snapshot_no < 0
            else [_format_partition_name("snapshot", snapshot_no), *batch_partitions]
        )

    def _numbers(self, kind: str) -> list[int]:
        names = storage.list_names(self._spark, self._folder.root, f"{kind}=")
        return [int(name.removeprefix(f"{kind}=")) for name in names]

    def _last_complete(self, kind: str, batch_nos: list[int]) -> int:
        return next(
            (
                n
                for n in reversed(batch_nos)
                if self._folder.has(_format_partition_name(kind, n))
            ),
            -1,
        )


def _format_partition_name(kind: str, batch_no: int) -> str:
    return f"{kind}={batch_no:010d}"
