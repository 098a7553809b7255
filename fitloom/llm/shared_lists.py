"""Exact maximum inner product search in which each cluster of anchors shares one sorted candidate list.

Every anchor lies within a maximum angle of its cluster's centroid. A candidate's angle to the centroid, minus that
maximum, gives an upper bound on its score with any anchor (Abuzaid, Sethi, Bailis and Zaharia, 2019). Candidates are
sorted by this bound once per cluster. An anchor stops scanning once the bound falls below its top-k threshold.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

ANCHORS_PER_CLUSTER = 64
STEP_CANDIDATES = 1024
# Exclusive upper bound on the absolute value of any score.
SCORE_LIMIT = 1 << 62

_MAX_EXACT_FLOAT_INT = 1 << 53
_KMEANS_ITERATIONS = 8
_BLOCK_ROWS = 4096
# Well above the rounding error of a cosine, so that upper bounds are never underestimated.
_COSINE_TOLERANCE = 1e-6


class EmbeddingBatch(NamedTuple):
    """A batch of rows with unique ``ids``, integer-encoded ``labels`` and integer-valued ``vectors`` stored as doubles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray) -> EmbeddingBatch:
        """Return a batch containing only the given rows."""
        return EmbeddingBatch(*(values[rows] for values in self))


class ScoreBands(NamedTuple):
    """Inclusive score ranges, one row per anchor. A range whose lower bound exceeds its upper bound is unused."""

    lows: np.ndarray
    highs: np.ndarray


def cluster_anchors(vectors: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of each cluster, using spherical k-means with farthest-first initialisation."""
    unit_vectors = _l2_normalize(vectors).astype(np.float32)
    seeds = []
    max_similarity = np.where(unit_vectors.any(axis=1), -2.0, 2.0)
    for _ in range(math.ceil(len(vectors) / ANCHORS_PER_CLUSTER)):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seeds[-1]]
        )
    centroids, blocks = unit_vectors[seeds], np.array_split(
        unit_vectors, math.ceil(len(vectors) / _BLOCK_ROWS)
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = _l2_normalize(sums)
    # Split oversized clusters, such as many identical anchors, to bound the size of each step's score matrix.
    cluster_rows = (
        np.flatnonzero(assignments == cluster_id)
        for cluster_id in np.unique(assignments)
    )
    return [
        part
        for rows in cluster_rows
        for part in np.array_split(
            rows, math.ceil(len(rows) / (8 * ANCHORS_PER_CLUSTER))
        )
    ]


class ClusterSearch:
    """Find the top ``k`` candidates per band for each anchor in a cluster, by descending score, then ascending ID.

    ``same_label`` selects whether candidates must match or differ from the anchor's label. Self-matches are excluded.
    Candidates may arrive in any number of shards. ``scored`` counts the inner products computed.
    """

    def __init__(
        self, anchors: EmbeddingBatch, bands: ScoreBands, k: int, same_label: bool
    ) -> None:
        self._members = anchors
        self._highs = bands.highs
        self._same_label = same_label
        self.scored = 0
        self._lows = np.where(bands.lows <= bands.highs, bands.lows, SCORE_LIMIT)
        # Empty slots hold sentinels: a score just below the band and the minimum ID, which wins every tie.
        self._scores = np.repeat(self._lows[:, :, None] - 1, k, axis=2)
        self._ids = np.full(self._scores.shape, np.iinfo(np.int64).min)

        self._norms = np.linalg.norm(anchors.vectors, axis=1)
        unit_vectors = _l2_normalize(anchors.vectors)
        self._centre = _l2_normalize(unit_vectors.sum(axis=0, keepdims=True))[0]
        self._spread = _cosines_to_angles(
            unit_vectors[self._norms > 0] @ self._centre
        ).max(initial=0)

    def visit(self, shard: EmbeddingBatch, norms: np.ndarray) -> None:
        """Scan one shard, given its vector ``norms``, stopping early once no anchor's results can improve."""
        if (max_score := self._norms.max() * norms.max()) >= SCORE_LIMIT / 2:
            raise ValueError(
                "these vectors' scores may not fit 64 bits; choose a smaller scale"
            )
        exact_dtype = np.float64 if max_score < _MAX_EXACT_FLOAT_INT / 2 else np.int64
        angles = _cosines_to_angles(shard.vectors @ self._centre / np.maximum(norms, 1))
        upper_bounds = norms * (
            np.cos(np.maximum(angles - self._spread, 0)) + _COSINE_TOLERANCE
        )
        order = np.argsort(-upper_bounds)
        active = np.arange(len(self._norms))
        for start in range(0, len(order), STEP_CANDIDATES):
            thresholds = self._scores[:, :, -1].min(axis=1)
            active = active[
                self._norms[active] * upper_bounds[order[start]] >= thresholds[active]
            ]
            if not len(active):
                return
            anchors = self._members.take(active)
            candidates = shard.take(order[start : start + STEP_CANDIDATES])
            scores = (
                anchors.vectors.astype(exact_dtype, copy=False)
                @ candidates.vectors.astype(exact_dtype, copy=False).T
            )
            eligible = (
                anchors.labels[:, None] == candidates.labels
            ) == self._same_label
            rows, columns = np.nonzero(
                eligible & (scores >= thresholds[active, None].astype(exact_dtype))
            )
            not_self = anchors.ids[rows] != candidates.ids[columns]
            rows, columns = rows[not_self], columns[not_self]
            self._offer(
                active[rows],
                scores[rows, columns].astype(np.int64),
                candidates.ids[columns],
            )
            self.scored += scores.size

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor row, band index, candidate ID and score of every filled slot."""
        filled_slots = np.nonzero(self._scores >= self._lows[:, :, None])
        return (
            filled_slots[0],
            filled_slots[1],
            self._ids[filled_slots],
            self._scores[filled_slots],
        )

    def _offer(
        self, anchor_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        new_score = scores[:, None]
        kth_score = self._scores[anchor_rows, :, -1]
        kth_id = self._ids[anchor_rows, :, -1]
        is_better = (new_score > kth_score) | (new_score == kth_score) & (
            ids[:, None] < kth_id
        )
        accepted, bands = np.nonzero(
            is_better & (new_score <= self._highs[anchor_rows])
        )
        if not len(accepted):
            return
        shape = self._scores.shape
        list_ids = np.arange(self._lows.size)
        entry_list_ids = np.append(
            np.repeat(list_ids, shape[2]), anchor_rows[accepted] * shape[1] + bands
        )
        scores = np.append(self._scores, scores[accepted])
        ids = np.append(self._ids, ids[accepted])
        order = np.lexsort((ids, -scores, entry_list_ids))
        top_k = order[
            np.searchsorted(entry_list_ids[order], list_ids)[:, None]
            + np.arange(shape[2])
        ]
        self._scores, self._ids = scores[top_k].reshape(shape), ids[top_k].reshape(
            shape
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
