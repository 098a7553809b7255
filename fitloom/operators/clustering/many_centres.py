"""K-means for thousands of clusters, initialised in a fixed number of passes regardless of k.

Each pass samples twice as many points as there are clusters, with probability proportional to their squared distance
from the nearest earlier sample (k-means||; Bahmani et al., 2012). A further pass weights each candidate by the number
of points nearest to it. Greedy k-means++ then selects the seeds from the candidates, followed by Lloyd iterations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.operators.blocks import (
    CachedBlocks,
    matrix_to_arrow,
    map_batches,
    arrow_to_matrix,
)
from fitloom.operators.clustering.kmeans import Points, Run, run_lloyd, nearest
from fitloom.operators.hashing import hash_to_uniform
from fitloom.operators.splits import SEED

log = logging.getLogger(__name__)

SAMPLING_PASSES = 5
OVERSAMPLING_FACTOR = 2

_CANDIDATE_STEPS = 10
# Cap on squared distances, so that their weighted sums stay finite.
_MAX_DISTANCE = 1e280


class Centres(NamedTuple):
    """Centres of non-empty clusters and their ``numbers``, assigned from 0 in order of lowest point id."""

    positions: np.ndarray
    numbers: np.ndarray

    def label(self, rows: DataFrame, vector: ColumnOrName) -> DataFrame:
        """Add the nearest ``cluster``, its ``centre`` and the ``distance`` to it."""
        broadcast_centres = rows.sparkSession.sparkContext.broadcast(self)

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            positions, cluster_ids = broadcast_centres.value
            for batch in batches:
                labels, sq_distances = nearest(
                    arrow_to_matrix(batch["_vector"]), positions
                )
                new_columns = {
                    "cluster": cluster_ids[labels],
                    "centre": matrix_to_arrow(positions[labels]),
                    "distance": sq_distances**0.5,
                }
                yield pa.record_batch(
                    dict(zip(batch.column_names[:-1], batch.columns)) | new_columns
                )

        new_fields = StructType.fromDDL(
            "cluster int, centre array<double>, distance double"
        )
        return map_batches(
            rows.withColumn("_vector", as_column(vector)),
            assign_clusters,
            StructType([*rows.schema, *new_fields]),
        )


def fit_scalable_kmeans(
    blocks: CachedBlocks, k: int, max_steps: int = 20, seed: int = SEED
) -> Centres | None:
    """Fit ``k`` centres, or one per distinct position if there are fewer. Return None for empty input."""
    if (centres := oversampled_seeds(blocks, k, seed)) is None:
        return None
    if len(centres) == k:
        centres = run_lloyd(blocks, [Run(centres, max_steps)])[0].centres
    # Reseed each empty cluster at a point that coincides with no other centre, which can only lower the error.
    while not (membership := _members(blocks, centres)).counts.all():
        centres = centres[membership.counts > 0]
        centres = np.vstack(
            [centres, _draw(blocks, centres, k - len(centres), seed, SAMPLING_PASSES)]
        )
    return Centres(
        centres, np.argsort(np.argsort(membership.first_ids)).astype(np.int32)
    )


def oversampled_seeds(
    blocks: CachedBlocks, k: int, seed: int = SEED
) -> np.ndarray | None:
    """Return ``k`` seeds in ``SAMPLING_PASSES + 1`` passes, all distinct positions if fewer, or None for empty input."""
    if k < 1:
        raise ValueError(f"k-means needs at least one cluster, not {k}")
    if (
        candidates := _draw(blocks, None, OVERSAMPLING_FACTOR * k, seed, 0)
    ) is None or len(candidates) <= k:
        return candidates
    for pass_index in range(1, SAMPLING_PASSES):
        candidates = np.vstack(
            [
                candidates,
                _draw(blocks, candidates, OVERSAMPLING_FACTOR * k, seed, pass_index),
            ]
        )
    weights = _members(blocks, candidates).counts
    log.info(
        "picking %d seeds among %d candidates for %d points",
        k,
        len(candidates),
        weights.sum(),
    )

    seeds = _select_greedy_seeds(candidates, weights, k, np.random.default_rng(seed))
    for _ in range(_CANDIDATE_STEPS):
        labels = nearest(candidates, seeds)[0]
        cluster_weights = np.bincount(labels, weights, k)[:, None]
        offset_sums = np.column_stack(
            [
                np.bincount(labels, weights * offsets, k)
                for offsets in (candidates - seeds[labels]).T
            ]
        )
        seeds = seeds + offset_sums / np.maximum(cluster_weights, 1)
    return seeds


def _select_greedy_seeds(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: for each seed, sample a few candidates and keep the one that minimises the error."""
    columns = candidates.T.copy()
    num_trials = 2 + int(math.log(k))
    seed_indices = []
    min_sq_distances = np.full(len(candidates), _MAX_DISTANCE)
    for _ in range(k):
        cumulative_weights = np.cumsum(weights * min_sq_distances)
        sampled = np.searchsorted(
            cumulative_weights, rng.random(num_trials) * cumulative_weights[-1]
        )
        with np.errstate(over="ignore"):
            trial_sq_distances = np.minimum(
                min_sq_distances,
                sum(np.square(column[sampled, None] - column) for column in columns),
            )
        best = (trial_sq_distances * weights).sum(axis=1).argmin()
        seed_indices.append(sampled[best])
        min_sq_distances = trial_sq_distances[best]
    return candidates[seed_indices]


def _draw(
    blocks: CachedBlocks, centres: np.ndarray | None, count: int, *hash_seeds: int
) -> np.ndarray | None:
    """Sample up to ``count`` new positions by smallest exponential key; uniformly if ``centres`` is None."""

    def sample_block(
        block: Points, broadcast_centres: np.ndarray | None
    ) -> _DistinctReservoir:
        rates = (
            1.0
            if broadcast_centres is None
            else nearest(block.vectors, broadcast_centres)[1]
        )
        with np.errstate(divide="ignore"):
            keys = np.log(-np.log(hash_to_uniform(block.ids, *hash_seeds))) - np.log(
                np.minimum(rates, _MAX_DISTANCE)
            )
        return _DistinctReservoir.of(count, keys, block.vectors)

    reservoir = blocks.aggregate(sample_block, centres, result_bytes=32 * count)
    return reservoir and reservoir.vectors


@dataclass(frozen=True)
class _DistinctReservoir:
    """The positions with the smallest finite sampling keys (``waits``), deduplicated so each takes only one slot."""

    count: int
    waits: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def of(count: int, keys: np.ndarray, vectors: np.ndarray) -> _DistinctReservoir:
        order = np.lexsort([keys, *vectors.T])
        is_first = np.ones(len(order), bool)
        is_first[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
        distinct_indices = order[is_first & (keys[order] < np.inf)]
        selected = distinct_indices[
            np.argsort(keys[distinct_indices], kind="stable")[:count]
        ]
        return _DistinctReservoir(count, keys[selected], vectors[selected])

    def __add__(self, other: _DistinctReservoir) -> _DistinctReservoir:
        return _DistinctReservoir.of(
            self.count,
            np.append(self.waits, other.waits),
            np.vstack([self.vectors, other.vectors]),
        )


@dataclass(frozen=True)
class _MembershipStats:
    """The number of points assigned to each centre, and their lowest id."""

    counts: np.ndarray
    first_ids: np.ndarray

    def __add__(self, other: _MembershipStats) -> _MembershipStats:
        return _MembershipStats(
            self.counts + other.counts, np.minimum(self.first_ids, other.first_ids)
        )


def _members(blocks: CachedBlocks, centres: np.ndarray) -> _MembershipStats:
    def compute_block_stats(
        block: Points, broadcast_centres: np.ndarray
    ) -> _MembershipStats:
        labels = nearest(block.vectors, broadcast_centres)[0]
        first_ids = np.full(len(broadcast_centres), np.iinfo(np.int64).max)
        np.minimum.at(first_ids, labels, block.ids)
        return _MembershipStats(
            np.bincount(labels, minlength=len(broadcast_centres)), first_ids
        )

    return blocks.aggregate(compute_block_stats, centres)
