"""Row blocks of a design matrix and the task-local linear algebra on them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.operators.blocks import add_up, arrow_to_matrix

_NARROW_COLUMN_THRESHOLD = 16
_BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class RowBlock:
    """A block of rows from one split. It needs only the weight rows for the features listed in ``slots``.

    The ``dense`` columns occupy the first slots. ``codes`` has one column per one-hot field, holding an
    index into ``slots``, or -1 if the value is missing.
    """

    split: str
    ids: np.ndarray
    labels: np.ndarray
    dense: np.ndarray
    codes: np.ndarray
    slots: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __reduce__(self) -> tuple:
        """Pickle binary dense columns, such as flags, as one byte per value when most columns are binary."""
        is_binary = _detect_binary_columns(self.dense[:1])
        is_binary = _detect_binary_columns(self.dense) if is_binary.any() else is_binary
        if 2 * is_binary.sum() <= len(is_binary):
            return RowBlock, (
                self.split,
                self.ids,
                self.labels,
                self.dense,
                self.codes,
                self.slots,
            )
        parts = self.dense == 1, np.flatnonzero(~is_binary), self.dense[:, ~is_binary]
        return _unpack_binary_block, (
            self.split,
            self.ids,
            self.labels,
            parts,
            self.codes,
            self.slots,
        )

    def identity(self, key: str) -> dict[str, Any]:
        """Return the columns that identify a scored row: its id (named ``key``), split and label."""
        return {
            key: self.ids,
            "split": pa.repeat(self.split, len(self)),
            "label": self.labels,
        }

    def slabs(self, max_rows: int) -> Iterator[RowBlock]:
        """Yield chunks of at most ``max_rows`` rows, each sharing this block's slots."""
        for start in range(0, len(self), max_rows):
            parts = (
                values[start : start + max_rows]
                for values in (self.ids, self.labels, self.dense, self.codes)
            )
            yield RowBlock(self.split, *parts, self.slots)

    def shifted(self, origin: np.ndarray) -> RowBlock:
        """Return a copy with ``origin`` subtracted from the dense columns."""
        return replace(self, dense=self.dense - origin)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ W``, given the rows of ``W`` for this block's slots."""
        product = (
            self.dense.astype(weights.dtype, copy=False)
            @ weights[: self.dense.shape[1]]
        )
        for codes in self.codes.T:
            field_weights = weights[codes]
            field_weights[codes < 0] = 0
            product += field_weights
        return product

    def add_transposed(self, values: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Add ``X.T @ values`` in place to ``out``, which has one row per slot in this block, and return it."""
        out[: self.dense.shape[1]] += (
            self.dense.astype(values.dtype, copy=False).T @ values
        )
        if self.codes.size == 0:
            return out
        rows, fields = np.nonzero(self.codes >= 0)
        codes = self.codes[rows, fields]
        if values.shape[1] <= _NARROW_COLUMN_THRESHOLD:
            for index, column in enumerate(values.T):
                out[:, index] += np.bincount(codes, column[rows], len(out))
            return out
        # Group slots by frequency so that each group can be summed with one vectorised gather.
        order = np.argsort(codes, kind="stable")
        unique_codes, starts, counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )
        for count in np.unique(counts):
            mask = counts == count
            out[unique_codes[mask]] += values[
                rows[order[starts[mask, None] + np.arange(count)]]
            ].sum(axis=1)
        return out

    def columns(self, slots: np.ndarray) -> np.ndarray:
        """Return the columns for a small set of slots as a dense matrix."""
        _, output_indices, block_indices = np.intersect1d(
            slots, self.slots, assume_unique=True, return_indices=True
        )
        # Map all other slots, and the missing code -1, to a scratch column that is dropped at the end.
        column_map = np.full(len(self.slots) + 1, len(slots))
        column_map[block_indices] = output_indices
        matrix = np.zeros((len(self), len(slots) + 1))
        matrix[:, column_map[: self.dense.shape[1]]] = self.dense
        np.put_along_axis(matrix, column_map[self.codes], 1, axis=1)
        return matrix[:, :-1]

    def with_constant(self, slots: np.ndarray) -> np.ndarray:
        """Return :meth:`columns` with a column of ones appended for the intercept."""
        return np.column_stack([self.columns(slots), np.ones(len(self))])


# A kernel takes a block, the weights for its slots and a small state object. It returns a per-slot result
# with the same shape as those weights (or None), and small aggregates.
Kernel = Callable[[RowBlock, np.ndarray, Any], tuple[np.ndarray | None, Any]]
Scorer = Callable[[RowBlock, np.ndarray], dict[str, np.ndarray]]
# A row-wise feature expansion. It must be defined in an importable module so that it can be pickled.
Expansion = Callable[[np.ndarray], np.ndarray]


def row_blocks(batch: pa.RecordBatch) -> Iterator[RowBlock]:
    """Convert a batch of ``(id, label, split, features, slots)`` into size-limited blocks of one split each."""
    max_rows = max(1, _BLOCK_VALUES // (1 + len(batch["features"][0])))
    for split in batch["split"].unique():
        rows = batch.filter(pc.equal(batch["split"], split))
        for chunk in (
            rows.slice(start, max_rows) for start in range(0, len(rows), max_rows)
        ):
            dense = arrow_to_matrix(chunk["features"], None)
            indicators = arrow_to_matrix(chunk["slots"], np.int64)
            slots = np.union1d(np.arange(dense.shape[1]), indicators[indicators >= 0])
            codes = np.where(
                indicators >= 0, np.searchsorted(slots, indicators), -1
            ).astype(np.int32)
            yield RowBlock(
                split.as_py(),
                chunk["id"].to_numpy(),
                chunk["label"].to_numpy(),
                dense,
                codes,
                slots,
            )


def _detect_binary_columns(dense: np.ndarray) -> np.ndarray:
    return (((dense == 0) & ~np.signbit(dense)) | (dense == 1)).all(axis=0)


def _unpack_binary_block(
    split: str,
    ids: np.ndarray,
    labels: np.ndarray,
    parts: tuple,
    *indicators: np.ndarray,
) -> RowBlock:
    is_one, non_binary_indices, non_binary_values = parts
    dense = is_one.astype(non_binary_values.dtype)
    dense[:, non_binary_indices] = non_binary_values
    return RowBlock(split, ids, labels, dense, *indicators)


def expanding_blocks(
    expand: Expansion, width: int, batch: pa.RecordBatch
) -> Iterator[_LazyExpandedBlock]:
    """Yield dense blocks that are stored unexpanded and expanded to ``width`` features on every read."""
    for block in row_blocks(batch):
        yield from (
            _LazyExpandedBlock(chunk, expand)
            for chunk in block.slabs(max(1, _BLOCK_VALUES // (1 + width)))
        )


@dataclass(frozen=True)
class _LazyExpandedBlock:
    """Wrapper that pickles the original block and unpickles as the expanded ``RowBlock``."""

    block: RowBlock
    expand: Expansion

    def __reduce__(self) -> tuple:
        return _expand_block, (self.block, self.expand)


def _expand_block(block: RowBlock, expand: Expansion) -> RowBlock:
    dense = expand(block.dense)
    return replace(block, dense=dense, slots=np.arange(dense.shape[1]))


def with_products(matrix: np.ndarray) -> np.ndarray:
    """Return degree-2 polynomial features as doubles: the original values, then ``x[i] * x[j]`` for ``i <= j``."""
    values = np.asarray(matrix, float)
    num_cols = matrix.shape[1]
    expanded = np.empty((len(values), num_cols * (num_cols + 3) // 2))
    end = num_cols
    expanded[:, :num_cols] = values
    for i in range(num_cols):
        np.multiply(
            values[:, i, None],
            values[:, i:],
            out=expanded[:, end : (end := end + num_cols - i)],
        )
    return expanded


def sweep_blocks(
    blocks: Iterable[RowBlock],
    kernel: Kernel,
    weights: np.ndarray,
    state: Any,
    splits: Collection[str],
) -> tuple[np.ndarray, Any]:
    """Run ``kernel`` on one task's blocks in ``splits``, and sum the per-slot results and the totals."""
    per_slot, totals = np.zeros_like(weights), None
    for block in blocks:
        if block.split in splits:
            block_per_slot, block_totals = kernel(block, weights[block.slots], state)
            totals = add_up(totals, block_totals)
            if block_per_slot is not None:
                per_slot[block.slots] += block_per_slot
    return per_slot, totals
