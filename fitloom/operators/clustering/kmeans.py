"""K-means in any number of dimensions, with multiple runs sharing each pass over the data.

Spark's estimator does not accept initial centres and samples its seeds per partition. Here the initial centres
are an argument, and sampling is based on a hash of the point ids, so results do not depend on partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, get, lit, when

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.functions.vectors import squared_distance
from fitloom.operators.blocks import CachedBlocks, map_batches, arrow_to_matrix
from fitloom.operators.clustering.nearest import find_nearest_neighbors
from fitloom.operators.groups import ensure_parallelism
from fitloom.operators.hashing import compute_checksum, hash_to_uniform
from fitloom.operators.splits import SEED
from fitloom.operators.stints import RoundPasses, run_training_round

log = logging.getLogger(__name__)

_LOW_DIM_THRESHOLD = 8
_SMALL_K_THRESHOLD = 32
_CHUNK_PAIRS = 1 << 22

Transform = Callable[[np.ndarray], np.ndarray]


class Points(NamedTuple):
    """Vectors with unique integer ids, used for both data blocks and a run's seeds."""

    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class Run:
    """State of one k-means run over the selected ``features``, after ``steps`` iterations.

    Once the run has finished, ``sizes`` and ``sse`` hold each cluster's point count and sum of squared errors.
    """

    centres: np.ndarray
    max_steps: int
    features: slice = field(default_factory=lambda: slice(None))
    steps: int = 0
    assignment_hash: int | None = None
    converged: bool = False
    sizes: np.ndarray | None = None
    sse: np.ndarray | None = None


def cache_point_blocks(
    df: DataFrame,
    id_col: str,
    vector_col: ColumnOrName,
    transform: Transform = np.asarray,
) -> CachedBlocks:
    """Cache a column of finite, equal-length arrays for repeated passes."""
    points_df = ensure_parallelism(
        df.select(
            col(id_col).cast("bigint").alias("id"),
            as_column(vector_col).alias("vector"),
        ),
        "id",
    )

    def build_blocks(batch: pa.RecordBatch) -> list[Points]:
        return [
            Points(
                batch["id"].to_numpy(),
                np.asfortranarray(transform(arrow_to_matrix(batch["vector"]))),
            )
        ]

    return CachedBlocks(points_df, build_blocks)


def fingerprint(blocks: CachedBlocks) -> int:
    """Return an order-independent hash of all points."""
    return blocks.aggregate(lambda block, _: compute_checksum(*block))


def init_from_bounding_box(
    low: Sequence[float],
    high: Sequence[float],
    k: int,
    sample_index: int = 0,
    seed: int = SEED,
) -> np.ndarray:
    """Sample ``k`` positions uniformly from a bounding box. Each ``sample_index`` gives a different sample."""
    fractions = np.random.default_rng([seed, sample_index]).random((k, len(low)))
    return np.asarray(low) * (1 - fractions) + np.asarray(high) * fractions


def init_from_sample(blocks: CachedBlocks, k: int, seed: int = SEED) -> Points | None:
    """Sample ``k`` points uniformly without replacement, or return None if there are fewer than ``k``."""
    reservoir = blocks.aggregate(
        lambda block, _: _WeightedReservoir.of(
            k, hash_to_uniform(block.ids, seed), block
        )
    )
    return (
        reservoir.points
        if reservoir is not None and len(reservoir.waits) == k
        else None
    )


def init_kmeans_plus_plus(
    blocks: CachedBlocks,
    k: int,
    count: int = 1,
    seed: int = SEED,
    repeat_if_short: bool = False,
) -> list[Points]:
    """Sample ``count`` independent sets of k-means++ seeds in ``k`` passes.

    The first seed is sampled uniformly and each later one in proportion to its squared distance from the
    nearest previous seed (Arthur and Vassilvitskii, 2007), using weighted reservoir sampling with exponential keys.
    With fewer than ``k`` distinct positions, return an empty list unless ``repeat_if_short`` allows duplicate seeds.
    """

    def sample_next_seed(
        block: Points, previous_seeds: list[Points], set_index: int
    ) -> _WeightedReservoir:
        weights = (
            nearest(block.vectors, np.vstack([p.vectors for p in previous_seeds]))[1]
            if previous_seeds
            else 1.0
        )
        with np.errstate(divide="ignore"):
            sampling_keys = np.log(
                -np.log(
                    hash_to_uniform(block.ids, seed, set_index + 1, len(previous_seeds))
                )
            ) - np.log(weights)
        return _WeightedReservoir.of(1, sampling_keys, block)

    seed_sets: list[list[Points]] = [[] for _ in range(count)]
    for _ in range(k):
        reservoirs = blocks.aggregate(
            lambda block, sets: [
                sample_next_seed(block, seeds, i) for i, seeds in enumerate(sets)
            ],
            seed_sets,
        )
        if reservoirs is None or not (len(reservoirs[0].waits) or repeat_if_short):
            return []
        seed_sets = [
            [*seeds, reservoir.points if len(reservoir.waits) else seeds[-1]]
            for seeds, reservoir in zip(seed_sets, reservoirs)
        ]
    return [Points(*map(np.concatenate, zip(*seeds))) for seeds in seed_sets]


def run_lloyd(
    blocks: CachedBlocks,
    runs: Sequence[Run],
    on_step: Callable[[list[Run]], None] | None = None,
) -> list[Run]:
    """Run Lloyd's algorithm until each run's assignments stop changing or it reaches ``max_steps``.

    Each iteration assigns points to their nearest centre (lowest index on ties) and moves each centre to the mean
    of its points. Empty clusters keep their centre. Iterations are batched into training rounds, unless
    ``on_step`` is given, in which case it is called after every iteration.
    """
    runs = list(runs)
    while any(run.sizes is None for run in runs):
        if on_step is None:
            runs = run_training_round(
                blocks,
                _run_iterations,
                runs,
                weights=sum(run.centres.size for run in runs),
            )
        else:
            on_step(runs := _step(blocks, runs))
    log.info("k-means runs ended after %s steps", [run.steps for run in runs])
    return runs


def _run_iterations(passes: RoundPasses, runs: list[Run]) -> list[Run]:
    while not passes.overdue and any(run.sizes is None for run in runs):
        runs = _step(passes, runs)
    return runs


def _step(blocks: CachedBlocks | RoundPasses, runs: list[Run]) -> list[Run]:
    active_runs = {i: run for i, run in enumerate(runs) if run.sizes is None}
    stats = blocks.aggregate(
        lambda block, runs_by_index: {
            i: _compute_block_stats(block, run) for i, run in runs_by_index.items()
        },
        active_runs,
    )
    if stats is None:
        raise ValueError("k-means needs at least one point")
    return [
        _advance(run, *stats[i]) if i in active_runs else run
        for i, run in enumerate(runs)
    ]


def _compute_block_stats(block: Points, run: Run) -> tuple:
    vectors = block.vectors[:, run.features]
    k = len(run.centres)
    labels, sq_distances = nearest(vectors, run.centres)
    sums = np.column_stack([np.bincount(labels, column, k) for column in vectors.T])
    # The checksum detects whether any point changed cluster without storing the assignments.
    assignment_hash = compute_checksum(block.ids, labels)
    return (
        np.bincount(labels, minlength=k),
        sums,
        np.bincount(labels, sq_distances, k),
        assignment_hash,
    )


def _advance(
    run: Run, sizes: np.ndarray, sums: np.ndarray, sse: np.ndarray, assignment_hash: int
) -> Run:
    if run.steps >= run.max_steps:
        return replace(run, sizes=sizes, sse=sse)
    if assignment_hash == run.assignment_hash:
        return replace(run, steps=run.steps + 1, converged=True, sizes=sizes, sse=sse)
    centres = np.divide(
        sums, sizes[:, None], out=run.centres.astype(float), where=sizes[:, None] > 0
    )
    return replace(
        run, centres=centres, steps=run.steps + 1, assignment_hash=assignment_hash
    )


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre (lowest on ties) and the squared distance to it."""
    with np.errstate(over="ignore"):
        if (
            vectors.shape[1] <= _LOW_DIM_THRESHOLD
            and len(centres) <= _SMALL_K_THRESHOLD
        ):
            return _find_nearest_exact(vectors, centres)
        if vectors.shape[1] <= _LOW_DIM_THRESHOLD:
            labels = find_nearest_neighbors(vectors, centres)[0]
            return labels, np.square(vectors - centres[labels]).sum(axis=1)
        if len(vectors) > 1 and len(vectors) * len(centres) > _CHUNK_PAIRS:
            chunk_results = (
                nearest(chunk, centres) for chunk in np.array_split(vectors, 2)
            )
            return tuple(map(np.concatenate, zip(*chunk_results)))
        # Rank the centres with a fast matrix product, then fall back to exact distances for ambiguous rows.
        sq_norms = np.square(centres).sum(axis=1)
        scores = sq_norms - 2 * vectors @ centres.T
        labels = scores.argmin(axis=1)
        tolerance = 1e-12 * (np.einsum("ij,ij->i", vectors, vectors) + sq_norms.max())
        is_ambiguous = (scores <= (scores.min(axis=1) + tolerance)[:, None]).sum(
            axis=1
        ) != 1
        if is_ambiguous.any():
            labels[is_ambiguous] = _find_nearest_exact(vectors[is_ambiguous], centres)[
                0
            ]
        return labels, np.square(vectors - centres[labels]).sum(axis=1)


def _find_nearest_exact(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(len(vectors), np.intp)
    min_sq_distances = np.full(len(vectors), np.inf)
    for i, centre in enumerate(centres):
        sq_distances = sum(
            np.square(column - value) for column, value in zip(vectors.T, centre)
        )
        labels = np.where(sq_distances < min_sq_distances, i, labels)
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
    return labels, min_sq_distances


def cluster_column(coordinates: Sequence[ColumnOrName], centres: np.ndarray) -> Column:
    """Return a column with the index of the nearest centre (lowest on ties), for low-dimensional points."""
    distances = array(*(squared_distance(coordinates, centre) for centre in centres))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def centre_column(cluster_col: ColumnOrName, centres: np.ndarray, axis: int) -> Column:
    """Return a column with the coordinate of the cluster's centre along ``axis``."""
    return get(lit(centres[:, axis].tolist()), as_column(cluster_col))


def seed_index_column(id_col: ColumnOrName, seeds: Points) -> Column:
    """Return a column with the point's zero-based index in ``seeds``, or null if it is not a seed."""
    position = array_position(
        lit(seeds.ids.tolist()).cast("array<bigint>"), as_column(id_col)
    )
    return when(position > 0, position - 1).cast("int")


def assign_vectors(
    df: DataFrame,
    vector_col: str,
    centres: np.ndarray,
    transform: Transform = np.asarray,
) -> DataFrame:
    """Replace a column of high-dimensional vectors with the nearest ``cluster`` and the ``distance`` to its centre."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sq_distances = nearest(
                transform(arrow_to_matrix(batch[vector_col])), centres
            )
            labelled = batch.drop_columns(vector_col).append_column(
                "cluster", pa.array(labels, pa.int32())
            )
            yield labelled.append_column("distance", pa.array(np.sqrt(sq_distances)))

    return map_batches(
        df,
        assign_batches,
        df.drop(vector_col).schema.add("cluster", "integer").add("distance", "double"),
    )


@dataclass(frozen=True)
class _WeightedReservoir:
    """The ``k`` points with the smallest finite sampling keys (``waits``). Adding two reservoirs merges them."""

    k: int
    waits: np.ndarray
    points: Points

    @staticmethod
    def of(k: int, sampling_keys: np.ndarray, points: Points) -> _WeightedReservoir:
        threshold = (
            np.partition(sampling_keys, k - 1)[k - 1]
            if len(sampling_keys) > k
            else np.inf
        )
        candidates = np.flatnonzero(
            (sampling_keys <= threshold) & (sampling_keys < np.inf)
        )
        selected = candidates[
            np.lexsort((points.ids[candidates], sampling_keys[candidates]))[:k]
        ]
        return _WeightedReservoir(
            k,
            sampling_keys[selected],
            Points(points.ids[selected], points.vectors[selected]),
        )

    def __add__(self, other: _WeightedReservoir) -> _WeightedReservoir:
        combined = Points(*map(np.concatenate, zip(self.points, other.points)))
        return _WeightedReservoir.of(
            self.k, np.concatenate([self.waits, other.waits]), combined
        )
