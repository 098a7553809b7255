"""Test hard-negative mining against brute-force pairwise scoring on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitloom.llm import hard_negatives, jobs, shared_lists
from fitloom.llm.corpus import SCHEMAS
from fitloom.llm.hard_negatives import TripletConfig, mine_hard_negatives
from fitloom.llm.shared_lists import (
    SCORE_LIMIT,
    ScoreBands,
    EmbeddingBatch,
    ClusterSearch,
)
from fitloom.operators.bounded import create_small_df
from tests.support import assert_same_rows, read_rows


def reference_triples(rows, anchor_step, config=TripletConfig()):
    valid_embeddings = {
        vec_id: (
            label,
            [math.floor(config.scale * float(np.float32(value))) for value in vector],
        )
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triples = []
    for anchor, (label, vector) in (
        (vec_id, row)
        for vec_id, row in valid_embeddings.items()
        if vec_id % anchor_step == 0
    ):
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, other))
            for vec_id, (_, other) in valid_embeddings.items()
            if vec_id != anchor
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in ranked_ids if valid_embeddings[vec_id][0] == label
        ][: config.positives]:
            low, high = (
                percent * scores[positive]
                for percent in (config.lowest_percent, config.highest_percent)
            )
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if valid_embeddings[vec_id][0] != label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negative_ids[: config.negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triples


def run_mining(spark, rows, anchor_step, config=TripletConfig()):
    conflicting_columns = {
        name: lit("extra")
        for name in ("row", "anchor", "position", "score", "rank", "id")
    }
    embeddings_df = (
        create_small_df(spark, rows, SCHEMAS["embeddings"])
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    return mine_hard_negatives(embeddings_df, col("vec_id") % anchor_step == 0, config)


def test_job_matches_brute_force(spark, data_root):
    expected = reference_triples(read_rows(data_root / "sf0.1", "embeddings"), 100)
    assert len(expected) > 400
    assert_same_rows(
        jobs.hard_negative_triples(spark, str(data_root / "sf0.1")), expected
    )


def test_handles_ties_duplicates_and_edge_cases_across_blocks_and_partitions(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (400, 3)) / 2
    vectors[::3] = vectors[0]
    rows = [
        (i - 20, vector.tolist(), int(rng.integers(3)))
        for i, vector in enumerate(vectors)
    ]
    rows += rows[:30] + [
        (None, [1.0] * 3, 0),
        (1000, None, 0),
        (1005, [1.0] * 3, None),
        (2**63 - 1, [1.0] * 3, 1),
    ]
    rows += [
        (1010 + 5 * i, [1.0, invalid_value, 1.0], 0)
        for i, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (1100, [], 1),
        (1105, [0.5], 2),
        (1110, [0.0] * 3, 0),
        (1115, [1.0] * 3, 7),
        (1120, [-1.0] * 3, 7),
    ]
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 2000)
    monkeypatch.setattr(
        hard_negatives,
        "store",
        lambda df, store=hard_negatives.store: store(df.repartition(3)),
    )
    assert_same_rows(run_mining(spark, rows, 5), reference_triples(rows, 5))


def test_scores_are_exact_beyond_double_precision(spark):
    rng = np.random.default_rng(1)
    config = TripletConfig(2, 3, 50, 110, scale=1e8 + 1)
    rows = [(vec_id, rng.normal(size=4).tolist(), vec_id % 2) for vec_id in range(60)]
    expected = reference_triples(rows, 7, config)
    assert max(row[4] for row in expected) > 2**54
    assert_same_rows(run_mining(spark, rows, 7, config), expected)


def test_deduplicates_embeddings_by_id(spark):
    rows = [(0, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (2, [1.0], 1), (2, [0.1], 2)]
    assert_same_rows(run_mining(spark, rows, 100), reference_triples(rows[:3], 100))


def test_returns_no_rows_without_anchors_or_candidates(spark, empty_corpus_dir):
    assert jobs.hard_negative_triples(spark, empty_corpus_dir).collect() == []
    assert (
        run_mining(spark, [(1, [1.0], 0)], 100).collect()
        == run_mining(spark, [(0, [1.0], 0)], 100).collect()
        == []
    )


def test_search_stops_early_on_tight_clusters_with_exact_results(monkeypatch):
    monkeypatch.setattr(shared_lists, "STEP_CANDIDATES", 128)
    rng = np.random.default_rng(2)
    vectors = np.floor(
        64
        * (
            rng.normal(size=(12, 32))[np.arange(9000) % 12]
            + rng.normal(0, 0.2, (9000, 32))
        )
    )
    batch = EmbeddingBatch(np.arange(9000), np.zeros(9000, int), vectors)
    num_scored = 0
    for anchor_indices in shared_lists.cluster_anchors(vectors[:1000]):
        limits = np.full((len(anchor_indices), 1), SCORE_LIMIT)
        search = ClusterSearch(
            batch.take(anchor_indices), ScoreBands(-limits, limits), 5, same_label=True
        )
        search.visit(batch, np.linalg.norm(vectors, axis=1))
        scores = np.where(
            anchor_indices[:, None] == batch.ids,
            -np.inf,
            vectors[anchor_indices] @ vectors.T,
        )
        assert np.array_equal(
            search.found()[2].reshape(-1, 5), np.argsort(-scores, kind="stable")[:, :5]
        )
        num_scored += search.scored
    assert num_scored < 0.15 * 1000 * 9000


def test_raises_when_scores_could_overflow():
    batch = EmbeddingBatch(np.arange(2), np.zeros(2, int), np.full((2, 1), 2.0**31))
    limits = np.full((2, 1), SCORE_LIMIT)
    with pytest.raises(ValueError, match="smaller scale"):
        ClusterSearch(batch, ScoreBands(-limits, limits), 1, same_label=True).visit(
            batch, batch.vectors[:, 0]
        )
