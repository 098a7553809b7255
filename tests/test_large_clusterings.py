"""Tests for k-means with many centres, error-bounded linkage, and min/max distances between large clusters."""

import logging
from itertools import combinations

import numpy as np
import pytest

from fitloom.operators.clustering import extremes, many_centres
from fitloom.operators.clustering.bounded_linkage import (
    BOUNDED_LINKAGES,
    fit_bounded_cuts,
)
from fitloom.operators.clustering.kmeans import nearest
from fitloom.plans.points import hierarchies
from fitloom.plans.points.centres import kmeans_many_clusters, point_blocks
from tests import brute_force
from tests.support import (
    assert_same_rows,
    fetched,
    make_points_df,
    make_point_rows,
    write_tables,
)


def kmeans_plus_plus_sse(positions, k, rng):
    seeds, sq_distances = [], np.ones(len(positions))
    for _ in range(k):
        seeds.append(
            positions[rng.choice(len(positions), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            np.square(positions - seeds[-1]).sum(axis=1),
            sq_distances if seeds[1:] else np.inf,
        )
    labels, centres = brute_force.lloyd_kmeans(positions, seeds, 50)
    return np.square(positions - centres[labels]).sum()


def test_sse_with_1000_centres_is_no_worse_than_kmeans_plus_plus(spark, data_root):
    result = fetched(kmeans_many_clusters(spark, str(data_root / "sf0.01")))
    positions = brute_force.finite_points(data_root / "sf0.01")[["x", "y"]].to_numpy()
    centres = result.drop_duplicates(["cluster", "centre_x", "centre_y"])
    distances = brute_force.distances(
        positions, centres[["centre_x", "centre_y"]].to_numpy()
    )
    assert centres.cluster.tolist() == [*range(1000)]
    assert np.allclose(
        [distances.min(axis=1), distances[range(len(result)), result.cluster]],
        result.distance,
    )
    baseline_sses = [
        kmeans_plus_plus_sse(positions, 1000, np.random.default_rng(seed))
        for seed in range(3)
    ]
    assert np.square(result.distance).sum() <= np.median(baseline_sses)


def test_seeding_takes_six_passes_on_skewed_data_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    positions = np.vstack(
        [
            np.random.default_rng(0).normal(size=(4000, 2)),
            np.full((2000, 2), 1e6),
            [[1e200, 0]],
        ]
    )
    with point_blocks(make_points_df(spark, positions)) as blocks:
        passes, aggregate = [], blocks.aggregate
        monkeypatch.setattr(
            blocks,
            "aggregate",
            lambda *args, **kwargs: passes.append(1) or aggregate(*args, **kwargs),
        )
        seeds = many_centres.oversampled_seeds(blocks, 200)
    assert (
        len(passes) == 6
        and len(np.unique(seeds, axis=0)) == 200
        and sorted(seeds[:, 0])[-2:] == [1e6, 1e200]
    )
    monkeypatch.setattr("fitloom.operators.groups.BYTES_PER_CORE", 0)
    with point_blocks(make_points_df(spark, positions).repartition(5)) as blocks:
        assert np.array_equal(many_centres.oversampled_seeds(blocks, 200), seeds)


def test_each_distinct_point_is_a_centre_when_fewer_than_k(spark, tmp_path):
    points = make_point_rows(
        [(0.1, 0.7), (0.0, 1), (0.1, 0.7), (-0.0, 1), (5, 5), (0.1, 0.7)]
    )
    result = fetched(kmeans_many_clusters(spark, write_tables(tmp_path, points=points)))
    assert result.cluster.tolist() == [0, 1, 0, 1, 2, 0] and not result.distance.any()


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        many_centres,
        "oversampled_seeds",
        lambda *_: np.array([[0.0, 0], [900, 0], [0, 900]]),
    )
    positions = np.random.default_rng(0).normal(size=(50, 2))
    with point_blocks(make_points_df(spark, positions)) as blocks:
        centres = many_centres.fit_scalable_kmeans(blocks, 3)
    assert set(brute_force.distances(positions, centres.positions).argmin(axis=1)) == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize("width", [1, 3, 12])
def test_nearest_of_many_centres_breaks_ties_by_lowest_index(width):
    vectors, centres = (
        np.random.default_rng(0).integers(0, 9, (2, 2100, width)).astype(float)
    )
    assert np.array_equal(
        nearest(vectors, centres)[0],
        brute_force.distances(vectors, centres).argmin(axis=1),
    )


def test_merge_costs_stay_within_reported_bounds_for_overlapping_clusters(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    positions = rng.normal(size=(500, 2)) + rng.integers(0, 3, (500, 2)) * 2
    result = fetched(
        hierarchies.agglomerative_large(
            spark, write_tables(tmp_path, points=make_point_rows(positions)), 6, 90
        )
    )
    with point_blocks(make_points_df(spark, positions)) as blocks:
        summary, cuts = fit_bounded_cuts(blocks, 6, BOUNDED_LINKAGES, 90)
        finer_cuts, exact_cuts = (
            fit_bounded_cuts(blocks, 6, BOUNDED_LINKAGES, n_cells)[1]
            for n_cells in (300, 2000)
        )

    leaves = summary.tree.leaves(positions)
    for linkage, cut in cuts.items():
        members = dict(
            enumerate(np.flatnonzero(leaves == leaf) for leaf in dict.fromkeys(leaves))
        )

        def merge_cost(left_ids, right_ids):
            return brute_force.linkage_cost(
                positions[left_ids], positions[right_ids], linkage
            )

        heights = [
            merge_cost(ids[:i], ids[i : i + 1])
            for ids in members.values()
            for i in range(1, len(ids))
        ]
        excess, costs = list(heights), {
            (a, b): merge_cost(members[a], members[b])
            for a, b in combinations(members, 2)
        }
        for a, b in zip(cut.merges.a, cut.merges.b):
            heights.append(costs[a, b])
            excess.append(costs[a, b] - min(costs.values()))
            members[a] = np.append(members[a], members.pop(b))
            costs = {
                p: merge_cost(*map(members.get, p)) if a in p else cost
                for p, cost in costs.items()
                if b not in p
            }
        assert [set(result[f"{linkage}_cluster"][ids]) for ids in members.values()] == [
            {i} for i in range(6)
        ]
        assert (
            max(heights)
            <= result[f"{linkage}_height"][0] * (1 + 1e-9)
            < 1.5 * max(heights)
        )
        assert (
            0
            < max(excess)
            <= result[f"{linkage}_slack"][0] * (1 + 1e-9)
            < 3 * max(excess)
        )
        assert (
            exact_cuts[linkage].slack == 0 < finer_cuts[linkage].slack < 0.6 * cut.slack
        )


def test_min_max_distances_prune_most_pairs_for_rings_and_blobs(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(extremes, "LEAF_POINTS", 8)
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 7, 1500)
    ring = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(
        9, 10, (1500, 1)
    )
    blob = rng.normal(size=(1500, 2))
    lattice = rng.integers(-3, 4, (900, 2))
    clusters = [ring, np.vstack([blob, [[1e7, 3]]]), blob + 0.5, lattice, lattice[:1]]
    points_df = make_points_df(
        spark, np.vstack(clusters), np.repeat(range(5), list(map(len, clusters)))
    )
    with caplog.at_level(logging.INFO, extremes.__name__):
        result_df = extremes.compute_min_max_distances(
            points_df.selectExpr("'a' AS file", "set_id AS label", "x", "y"), ["file"]
        )
    distances = {
        (a, b): brute_force.distances(clusters[a], clusters[b])
        for a, b in combinations(range(5), 2)
    }
    assert_same_rows(
        result_df,
        [
            ("a", *pair, matrix.min(), matrix.max())
            for pair, matrix in distances.items()
        ],
        tolerance=0,
    )
    assert caplog.records[-1].args[0] * 8**2 < 0.02 * sum(
        matrix.size for matrix in distances.values()
    )


def test_ward_cluster_gaps_match_brute_force(spark, tiny_dir):
    positions = brute_force.finite_points(tiny_dir)[["x", "y"]].to_numpy()
    labels = fetched(hierarchies.ward_clusters(spark, tiny_dir)).cluster
    distances = {
        pair: brute_force.distances(*(positions[labels == i] for i in pair))
        for pair in combinations(range(6), 2)
    }
    expected = [
        (*pair, matrix.min(), matrix.max()) for pair, matrix in distances.items()
    ]
    assert_same_rows(hierarchies.ward_cluster_gaps(spark, tiny_dir), expected)
