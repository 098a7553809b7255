"""Running NumPy code over texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.operators.blocks import map_batches

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def iter_chunks(
    batch: pa.RecordBatch, size: int = CHUNK_BYTES, row_bytes: int = _ROW_OVERHEAD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``size`` bytes of ``text``, each row counting ``row_bytes`` more."""
    for start, end in chunk_bounds_by_size(
        pc.binary_length(batch["text"]).to_numpy() + row_bytes, size
    ):
        yield batch.slice(start, end - start)


def chunk_bounds_by_size(sizes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """The bounds of consecutive runs of items that add up to about ``size``."""
    return equal_run_bounds((np.cumsum(sizes, dtype=np.int64) - sizes) // size)


def equal_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal values."""
    changes = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return pairwise([0, *changes, len(values)] if len(values) else [])


def map_arrow_batches(
    frame: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Map each partition's batches to lists of columns in the order of ``schema``."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            if len(columns[0]):
                arrays = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(columns, layout, strict=True)
                ]
                yield pa.record_batch(arrays, names=layout.names)

    return map_batches(frame, run, struct)


def map_text_chunks(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    **limits: int,
) -> DataFrame:
    """Apply ``function`` to the :func:`chunks` of a table whose ``text`` is never null."""
    return map_arrow_batches(
        frame,
        lambda batches: (
            function(c) for b in batches for c in iter_chunks(b, **limits)
        ),
        schema,
    )


def map_keyed(
    frame: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    rows: int = 1,
) -> DataFrame:
    """Apply ``function`` to all rows of each value of the integer ``key``. The caller bounds their number.

    With more ``rows`` than 1, a call gets as many whole keys as have about that many rows.
    """
    return map_prepartitioned_groups(
        frame.repartition(key), key, function, schema, rows
    )


def map_prepartitioned_groups(
    frame: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    rows: int = 1,
) -> DataFrame:
    """Like :func:`map_keyed`, for a table whose rows of each key already lie in one partition."""
    by_key = frame.sortWithinPartitions(key)
    return map_arrow_batches(
        by_key,
        lambda batches: map(function, _align_batches_to_keys(batches, key, rows)),
        schema,
    )


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The named columns, which hold no nulls, as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _align_batches_to_keys(
    batches: Iterator[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys, start = batch[key].to_numpy(), 0
        changes = np.flatnonzero(
            keys != np.append(held[-1][key][-1].as_py() if held else keys[0], keys[:-1])
        )
        for cut in changes[np.diff(changes // rows, prepend=-1) > 0].tolist():
            yield pa.concat_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def _to_arrow_array(
    column: Sequence | np.ndarray | pa.Array, kind: pa.DataType
) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
