"""Exact range join of vectors of any dimension.

Three lower bounds prune most pairs before their distance is computed. A vector is replicated only to tiles
within range of its projection. Within a tile, it is compared only with bounding boxes that are in range. Full
distances to a box's vectors are computed only if its projection is close enough to one of theirs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fitloom.functions.columns import as_column
from fitloom.operators.blocks import arrow_to_matrix
from fitloom.operators.bounded import create_empty_df
from fitloom.operators.clustering.vector_cells import (
    ROUNDING,
    Departure,
    Layout,
    fit_layout,
    meet,
)
from fitloom.operators.clustering.vector_screen import Screen
from fitloom.session import use_small_batches
from fitloom.storage import materialize, materialize_with_count

_SLAB_VALUES = 1 << 18
_SLAB_VISITORS = 1 << 12
_CHUNK_PAIRS = 1 << 16
# Approximate cost of computing one distance directly, relative to one pair in a matrix product.
_BRUTE_FORCE_COST = 64

# Chunks of pairs within the radius, each given as two arrays of row indices into a batch.
PairChunks = Iterator[tuple[np.ndarray, np.ndarray]]


def find_vector_pairs(
    rows: DataFrame,
    key: str,
    vector: str,
    radius: float,
    measured: Accumulator | None = None,
) -> DataFrame:
    """Return every ordered pair of ``key`` and ``neighbor_id`` within ``radius``, with its ``distance``.

    Keys must be unique integers, and vectors must be finite and of equal length. Self-pairs are included.
    ``measured`` counts the pairs whose full distance was computed.
    """

    def build_pair_batches(
        batch: pa.RecordBatch, pairs: PairChunks
    ) -> Iterator[pa.RecordBatch]:
        ids = batch["id"].to_numpy()
        vectors = arrow_to_matrix(batch["vector"], None)
        for a, b in pairs:
            yield pa.record_batch(
                {
                    "id": ids[a],
                    "neighbor_id": ids[b],
                    "distance": distances(vectors, a, vectors, b),
                }
            )

    columns = as_column(key).cast("bigint").alias("id"), as_column(vector).alias(
        "vector"
    )
    points, count = materialize_with_count(rows.select(*columns))
    neighbor_pairs = map_near_pairs(
        points,
        count,
        radius,
        build_pair_batches,
        "id bigint, neighbor_id bigint, distance double",
        measured,
    )
    symmetric_pairs = neighbor_pairs.union(
        neighbor_pairs.select("neighbor_id", "id", "distance")
    )
    return symmetric_pairs.union(points.select("id", "id", lit(0.0))).withColumnRenamed(
        "id", key
    )


def map_near_pairs(
    rows: DataFrame,
    count: int,
    radius: float,
    function: Callable[[pa.RecordBatch, PairChunks], Iterable[pa.RecordBatch]],
    schema: str,
    measured: Accumulator | None = None,
    prepare: Callable[[pa.RecordBatch, PairChunks], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Pass each unordered pair of rows within ``radius`` to ``function`` once, and materialize the result.

    ``rows`` must be materialized, with columns ``(id, vector, ...)``; ``count`` is its approximate row count.
    Each call receives a size-bounded batch and a subset of the pairs among its rows, in size-bounded chunks.
    If given, ``prepare`` runs first on each tile with all pairs within that tile, and may add columns.
    """
    if not 0 <= radius < math.inf:
        raise ValueError(f"the radius must be finite and not negative, not {radius}")
    if count == 0:
        return create_empty_df(rows.sparkSession, schema)
    layout = fit_layout(rows, col("vector"), count)

    def prepare_tile(tile: pa.RecordBatch) -> Departure:
        if prepare is not None:
            tile = prepare(tile, _TileIndex(layout, tile, radius).near_each_other())
        return Departure(tile, tile, _extract_vectors(tile), np.full(len(tile), radius))

    def join_tile(
        tile: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch | None]
    ) -> Iterator[pa.RecordBatch]:
        index = _TileIndex(layout, tile, radius)
        for queries in query_batches:
            if queries is None:
                yield from function(tile, index.near_each_other())
            else:
                pairs = ((len(tile) + a, b) for a, b in index.near(queries))
                yield from function(pa.concat_batches([tile, queries]), pairs)
        if measured is not None:
            measured.add(index.screen.measured)

    with use_small_batches(rows.sparkSession):
        return materialize(
            meet(
                rows,
                layout,
                _extract_vectors,
                prepare_tile,
                join_tile,
                schema,
                one_way=True,
            )
        )


def distances(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the row-wise Euclidean distances between ``left[a]`` and ``right[b]``.

    Squared differences are summed in sorted order, so the result does not depend on column order.
    """
    result = np.empty(len(a))
    chunk_size = _SLAB_VALUES // left.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(a), chunk_size)
    ):
        diffs = np.subtract(left[a[chunk]], right[b[chunk]], dtype=float)
        result[chunk] = np.sqrt(np.sort(np.square(diffs)).sum(axis=1))
    return result


class _TileIndex:
    """Range-search index over one tile's vectors, using ``screen`` to prune candidates."""

    def __init__(self, layout: Layout, tile: pa.RecordBatch, radius: float) -> None:
        self._vectors = arrow_to_matrix(tile["vector"], None)
        self._radius = radius
        self.screen = Screen(layout.axes, self._vectors, np.zeros(len(tile)))

    def near_each_other(self) -> PairChunks:
        """Self-join the tile, yielding each unordered pair within the radius once."""
        for a, b in _coalesce_pair_chunks(self._near(self._vectors, own=True)):
            keep_mask = (self.screen.box_of[a] != self.screen.box_of[b]) | (a < b)
            yield a[keep_mask], b[keep_mask]

    def near(self, queries: pa.RecordBatch) -> PairChunks:
        """Return the query and tile row indices of all pairs within the radius."""
        return _coalesce_pair_chunks(
            self._near(arrow_to_matrix(queries["vector"], None), own=False)
        )

    def _near(self, queries: np.ndarray, own: bool) -> PairChunks:
        weights = np.ones(len(queries))
        thresholds = np.full(len(queries), self._radius**2, float)
        for query_rows, candidate_rows, excess, tolerance in self.screen.candidates(
            queries, weights, thresholds, _SLAB_VISITORS, own
        ):
            a, b = np.divmod(
                flat_indices := np.flatnonzero(excess <= 0), len(candidate_rows)
            )
            in_range = excess.take(flat_indices) < -tolerance[a]
            a = query_rows[a]
            b = candidate_rows[b]
            borderline = np.flatnonzero(~in_range)
            if _BRUTE_FORCE_COST * len(borderline) > excess.size:
                a, b = self._within(
                    queries[query_rows].astype(float),
                    self._vectors[candidate_rows].astype(float),
                )
                yield query_rows[a], candidate_rows[b]
            else:
                in_range[borderline] = (
                    distances(queries, a[borderline], self._vectors, b[borderline])
                    <= self._radius
                )
                yield a[in_range], b[in_range]

    def _within(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs within the radius with a double-precision matrix product, rechecking borderline pairs directly."""
        squared_distances, tolerance = _compute_squared_distances(queries, candidates)
        b, a = np.nonzero(~(squared_distances > self._radius**2 + tolerance))
        in_range = squared_distances[b, a] < self._radius**2 - tolerance[a]
        in_range[~in_range] = (
            distances(queries, a[~in_range], candidates, b[~in_range]) <= self._radius
        )
        return a[in_range], b[in_range]


def _coalesce_pair_chunks(pairs: PairChunks) -> PairChunks:
    """Concatenate small chunks of pairs into larger ones."""
    buffer, count = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        if (count := count + len(chunk[0])) >= _CHUNK_PAIRS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances with one column per query, and a rounding error bound for each column."""
    queries, candidates = queries - candidates[0], candidates - candidates[0]
    query_sq_norms, candidate_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, candidates)
    )
    squared_distances = (-2 * candidates) @ queries.T
    squared_distances += query_sq_norms
    squared_distances += candidate_sq_norms[:, None]
    return squared_distances, ROUNDING * (query_sq_norms + candidate_sq_norms.max())


def _extract_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return arrow_to_matrix(batch["vector"])
