"""Tests for DBSCAN, connected components and distance searches against brute-force references."""

import numpy as np
import pytest

from fitloom.operators.bounded import create_small_df
from fitloom.operators.clustering import components, dbscan, dense_spots, nearest
from fitloom.operators.clustering.dbscan import get_cluster_members, density_clusters
from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.distances import (
    compute_pairwise_distances,
    find_pairs_within_radius,
)
from fitloom.plans.points import density as jobs
from fitloom.plans.points.inputs import STANDARD_DENSITY, TIGHT_DENSITY
from fitloom.plans.proteins.embeddings import dbscan_embeddings
from tests import brute_force
from tests.support import assert_same_rows, fetched, make_points_df


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case points.

    Covers dense regions, duplicates, a lattice spaced at the radius, a chain, a shared border point and huge
    coordinates.
    """
    rng = np.random.default_rng(0)
    point_groups = [
        rng.normal(0, 4, (500, 2)),
        rng.normal(40, 1e-6, (100, 2)),
        np.tile([(-30.0, -30.0)], (400, 1)),
        [(100 + 5 * i, -100 + 5 * j) for i in range(6) for j in range(6)],
        [(-200 - 2.4 * i, 7.0) for i in range(150)],
        [(x, 500.0) for x in (0, 0.5, 1, 4, 9, 14, 17, 17.5, 18)],
        [
            (x, y)
            for x in (1e300, -1e19, 2.0**53, 2.0**53 + 4)
            for y in (0, 1, 2, 3, 99)
        ],
        [(2.4 * i, 1.0) for i in range(-60, 60)],
        rng.uniform(-60, 60, (150, 2)),
    ]
    return rng.permutation(np.vstack(point_groups))


@pytest.mark.parametrize("tile_work", [10**6, 5000])
@pytest.mark.parametrize(
    ("density", "counted"),
    [(Density(5, 4), True), (Density(4, 30, inclusive=False), False)],
)
def test_dbscan_is_exact_across_tile_boundaries_and_dense_regions(
    spark, awkward, monkeypatch, density, counted, tile_work
):
    monkeypatch.setattr(dbscan, "TILE_BITS", 3)
    monkeypatch.setattr(dbscan, "TILE_WORK", tile_work)
    monkeypatch.setattr(dense_spots, "LEAF_SITES", 12)
    actual = fetched(density_clusters(make_points_df(spark, awkward), density, counted))
    counts, roles, clusters = brute_force.dbscan(awkward, density)
    assert (
        actual.role.tolist() == roles.tolist()
        and actual.cluster.tolist() == clusters.tolist()
    )
    assert not counted or actual.n_neighbors.tolist() == counts.tolist()


@pytest.mark.parametrize("tile_work", [10**6, 1500])
def test_border_points_find_core_points_in_adjacent_tiles(
    spark, monkeypatch, tile_work
):
    monkeypatch.setattr(dbscan, "TILE_BITS", 3)
    monkeypatch.setattr(dbscan, "TILE_WORK", tile_work)
    rng = np.random.default_rng(5)
    duplicates = rng.uniform(-150, 150, (25, 2)).repeat(40, axis=0)
    positions = rng.permutation(
        np.vstack([rng.integers(-150, 150, (3000, 2)), duplicates])
    )
    actual = fetched(density_clusters(make_points_df(spark, positions), Density(5, 5)))
    _, roles, clusters = brute_force.dbscan(positions, Density(5, 5))
    assert (
        actual.role.tolist() == roles.tolist()
        and actual.cluster.tolist() == clusters.tolist()
    )


def test_dbscan_job(spark, odd_dir, no_broadcast):
    points = brute_force.finite_points(odd_dir)
    expected = zip(
        points.point_id,
        *brute_force.dbscan(points[["x", "y"]].to_numpy(), STANDARD_DENSITY),
    )
    assert_same_rows(jobs.dbscan(spark, odd_dir), expected)


def test_cluster_profile_and_members(spark, tiny_dir, tmp_path):
    positions = brute_force.finite_points(tiny_dir)[["x", "y"]].to_numpy()
    _, roles, clusters = brute_force.dbscan(positions, TIGHT_DENSITY)
    expected = []
    for cluster in np.unique(clusters).tolist():
        members = positions[clusters == cluster]
        name = "Noise" if cluster < 0 else f"Cluster {cluster}"
        n_core_points = int((roles[clusters == cluster] == "core").sum())
        expected.append(
            (
                cluster,
                name,
                len(members),
                n_core_points,
                *members.mean(axis=0),
                brute_force.sse(members),
            )
        )
    assert_same_rows(
        jobs.dbscan_cluster_profile(spark, tiny_dir, str(tmp_path)), expected
    )
    assert (
        get_cluster_members(spark.read.parquet(str(tmp_path / "members")), -1).count()
        == (clusters == -1).sum()
    )


def test_dbscan_parameter_sweep(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(dbscan, "TILE_BITS", 4)
    monkeypatch.setattr(dbscan, "TILE_WORK", 1500)
    positions = brute_force.finite_points(odd_dir)[["x", "y"]].to_numpy()
    expected = []
    for eps, min_points in ((8, 20), (15, 4), (22, 6)):
        for rule in ("inclusive", "strict", "strict_more"):
            params = Density(
                eps, min_points + (rule == "strict_more"), rule == "inclusive"
            )
            _, roles, clusters = brute_force.dbscan(positions, params)
            counts = [(roles == role).sum() for role in ("core", "border", "noise")]
            expected.append((eps, min_points, rule, clusters.max(), *counts))
    assert_same_rows(jobs.dbscan_setting_scan(spark, odd_dir), expected)


def test_dbscan_params_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Density(0, 4)


def test_connected_components_handles_long_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 200)
    chain = np.random.default_rng(0).permutation(1000).tolist()
    edges = (
        [(0, a, b) for a, b in zip(chain, chain[1:])]
        + [(0, 5000, 5000)]
        + [(1, 999, b) for b in range(3, 900)]
    )
    actual_df = components.connected_components(
        create_small_df(spark, edges, "graph int, a bigint, b bigint"), ["graph"]
    )
    expected = (
        [(0, node, 0) for node in chain]
        + [(0, 5000, 5000)]
        + [(1, node, 3) for node in (*range(3, 900), 999)]
    )
    assert_same_rows(actual_df, expected)


def test_radius_search_finds_all_pairs(spark, awkward, no_broadcast):
    distances = brute_force.distances(awkward, awkward)
    actual = fetched(
        find_pairs_within_radius(make_points_df(spark, awkward), 4),
        "point_id",
        "neighbor_id",
    )
    assert np.array_equal(
        actual[["point_id", "neighbor_id"]], np.argwhere(distances <= 4)
    )
    assert np.array_equal(actual.distance, distances[distances <= 4])


def test_tiled_pairwise_distances_return_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr("fitloom.operators.clustering.distances.TILE_POINTS", 7)
    positions = np.random.default_rng(0).integers(0, 5, (60, 2)).astype(float)
    actual = fetched(
        compute_pairwise_distances(make_points_df(spark, positions), ["set_id"]),
        "point_a",
        "point_b",
    )
    assert np.array_equal(
        actual.distance,
        brute_force.distances(positions, positions)[np.triu_indices(60, 1)],
    )


@pytest.mark.parametrize("broadcast_centres", [10_000, 30])
def test_nearest_centre_with_ties_and_outliers(spark, monkeypatch, broadcast_centres):
    for name, value in (
        ("BROADCAST_CENTRES", broadcast_centres),
        ("TILE_CENTRES", 20),
        ("TASK_POINTS", 300),
    ):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 40, (700, 2)) * 2.0
    positions = np.vstack(
        [
            rng.integers(-9, 90, (2000, 2)),
            np.zeros((1000, 2)),
            rng.normal(0, 1e7, (20, 2)),
        ]
    )
    centres_df = make_points_df(spark, centres).withColumnRenamed(
        "point_id", "centre_id"
    )
    actual = fetched(
        nearest.join_nearest_centre(make_points_df(spark, positions), centres_df)
    )
    distances = brute_force.distances(positions, centres)
    assert np.array_equal(
        actual.centre_id, distances.argmin(axis=1)
    ) and np.array_equal(actual.distance, distances.min(axis=1))
