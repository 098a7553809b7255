"""Tests for agglomerative clustering against a brute-force reference that merges one pair at a time."""

import logging

import numpy as np
import pytest

from fitloom.operators.clustering import (
    hierarchy,
    microclusters,
    single_linkage,
    spanning,
)
from fitloom.operators.clustering.linkage import LINKAGES, Clusters
from fitloom.plans.points import hierarchies as jobs
from fitloom.plans.proteins.embeddings import ward_embeddings
from fitloom.session import run_concurrently
from tests import brute_force
from tests.support import (
    assert_same_rows,
    fetched,
    make_points_df,
    make_point_rows,
    write_tables,
    read_parquet_output,
)


@pytest.fixture(scope="module")
def sets():
    """Return four point sets.

    In order: scattered points with duplicates far from the origin, mostly duplicates, exactly six points, and too
    few points for six clusters.
    """
    rng = np.random.default_rng(0)
    scattered = rng.normal(4e5, 10, (44, 2))
    return [
        rng.permutation(np.vstack([scattered, scattered[:3], scattered[:2]])),
        rng.permutation(np.repeat(rng.normal(size=(3, 2)), 12, axis=0)),
        rng.normal(size=(6, 2)),
        rng.normal(size=(5, 2)),
    ]


def to_point_rows(point_sets):
    return make_point_rows(
        np.vstack(point_sets),
        np.repeat(range(len(point_sets)), [len(positions) for positions in point_sets]),
    )


@pytest.fixture(params=["in one task", "in tiles"])
def either_way(request, monkeypatch):
    if request.param == "in tiles":
        monkeypatch.setattr(hierarchy, "TASK_CLUSTERS", 28)
        monkeypatch.setattr(hierarchy, "TILE_SITES", 10)


@pytest.mark.parametrize("linkage", LINKAGES)
@pytest.mark.parametrize("k", [1, 4, 30])
def test_merge_order(linkage, k):
    for seed in range(4):
        positions = np.random.default_rng(seed).normal(size=(30, 2)) ** 3
        labels = hierarchy.compute_cut_labels(
            Clusters.of_points(np.arange(30), positions), k, linkage
        )
        assert np.array_equal(
            labels, brute_force.agglomerative_clustering(positions, k, linkage)[0]
        )


def make_lattice_point_sets():
    return [
        np.random.default_rng(seed).integers(0, 6, (30, 2)).astype(float)
        for seed in range(40)
    ]


def squared_error(positions, labels):
    return sum(brute_force.sse(positions[labels == label]) for label in set(labels))


@pytest.mark.parametrize("linkage", LINKAGES)
def test_merge_cost_ties_are_broken_by_cluster_name(linkage):
    for positions in make_lattice_point_sets():
        labels = hierarchy.compute_cut_labels(
            Clusters.of_points(np.arange(30), positions + 4e5), 6, linkage
        )
        assert np.array_equal(
            labels,
            brute_force.agglomerative_clustering(
                positions, 6, linkage, brute_force.lattice_cost
            )[0],
        )


@pytest.mark.parametrize("task_clusters", [30, 18], ids=["in one task", "in tiles"])
def test_lattice_dendrograms_match_exact_arithmetic(spark, monkeypatch, task_clusters):
    monkeypatch.setattr(hierarchy, "TASK_CLUSTERS", task_clusters)
    monkeypatch.setattr(hierarchy, "TILE_SITES", 15)
    points_df = make_points_df(
        spark, np.vstack(make_lattice_point_sets()), np.repeat(range(40), 30)
    )

    def check_linkage(linkage):
        dendrograms = [
            brute_force.agglomerative_clustering(
                positions, 1, linkage, brute_force.lattice_cost
            )[1]
            for positions in make_lattice_point_sets()
        ]
        expected = [
            (set_id, step, 30 * set_id + a, 30 * set_id + b, size, cost)
            for set_id, dendrogram in enumerate(dendrograms)
            for step, (a, b, size, cost) in enumerate(dendrogram, start=1)
        ]
        assert_same_rows(hierarchy.build_dendrograms(points_df, linkage), expected)

    run_concurrently(
        spark, lambda: check_linkage("ward"), lambda: check_linkage("merged_sse")
    )


def test_long_evenly_spaced_chain_merges_in_few_rounds(spark, caplog):
    chain = np.column_stack([np.arange(6000.0), np.zeros(6000)])
    with caplog.at_level(logging.INFO, hierarchy.log.name):
        actual = fetched(
            hierarchy.build_dendrograms(make_points_df(spark, chain), "ward"), "step"
        )
    assert (
        caplog.text.count("a round of") <= 4
        and len(actual) == 5999
        and actual.n_points.iloc[-1] == 6000
    )
    assert actual.name_a[:4500].tolist() == [*range(0, 6000, 2), *range(0, 6000, 4)]
    assert actual.cost.sum() == pytest.approx(brute_force.sse(chain))


def test_sets_are_clustered_independently(spark, sets, either_way, tmp_path):
    data_dir = write_tables(tmp_path, points=to_point_rows(sets))
    actual = fetched(jobs.agglomerative_per_set(spark, data_dir, str(tmp_path / "out")))
    for linkage in ("single", "complete", "average", "merged_sse"):
        expected = np.concatenate(
            [
                brute_force.agglomerative_clustering(positions, 6, linkage)[0]
                for positions in sets[:3]
            ]
        )
        assert np.array_equal(actual[f"{linkage}_cluster"], expected), linkage
    assert read_parquet_output(tmp_path / "out" / "small_sets").to_numpy().tolist() == [
        [3, 5]
    ]


def test_ward_dendrograms(spark, sets, either_way, tmp_path):
    expected, id_offset = [], 0
    for set_id, positions in enumerate(sets):
        for step, (a, b, size, cost) in enumerate(
            brute_force.agglomerative_clustering(positions, 1, "ward")[1], start=1
        ):
            expected.append(
                (set_id, step, id_offset + a, id_offset + b, size, (2 * cost) ** 0.5)
            )
        id_offset += len(positions)
    assert_same_rows(
        jobs.ward_merge_tree(spark, write_tables(tmp_path, points=to_point_rows(sets))),
        expected,
        1e-8,
    )


def test_cutting_dendrogram_matches_direct_clustering(spark, sets, tmp_path):
    data_dir = write_tables(tmp_path, points=to_point_rows(sets[:3]))
    clusters_df = hierarchy.cut_dendrograms(
        jobs.read_finite_points(spark, data_dir),
        jobs.ward_merge_tree(spark, data_dir),
        4,
    )
    assert_same_rows(
        clusters_df.select("point_id", "set_id", "cluster"),
        jobs.ward_per_set(spark, data_dir, k=4),
    )


def test_single_linkage_job(spark, tiny_dir):
    labels = brute_force.kruskal_single_linkage(
        brute_force.finite_points(tiny_dir)[["x", "y"]].to_numpy(), 6
    )
    assert np.array_equal(
        fetched(jobs.single_linkage_clusters(spark, tiny_dir)).cluster, labels
    )


def test_single_linkage_handles_edge_case_layers(spark, sets, monkeypatch):
    monkeypatch.setattr(spanning, "TASK_EDGES", 1500)
    monkeypatch.setattr(single_linkage, "LEAF_SITES", 12)
    rng = np.random.default_rng(0)
    layers = [
        rng.uniform(-1, 1, (200, 2)),
        rng.permutation([(i, j) for i in range(9) for j in range(9)]).astype(float),
        np.repeat(rng.uniform(0, 1e4, (9, 2)), 40, axis=0) + rng.normal(size=(360, 2)),
        np.vstack([rng.normal(0, 1e-3, (50, 2)), [(1e30, 0), (0, -1e12)]]),
        np.array(
            [(t + 300 * line, t) for line in range(7) for t in rng.uniform(0, 20, 40)]
        ),
        np.ones((7, 2)),
        *sets[1:],
    ]
    points_df = make_points_df(
        spark,
        np.vstack(layers),
        np.repeat(range(len(layers)), [len(positions) for positions in layers]),
    )
    actual = fetched(
        single_linkage.single_linkage(
            points_df.withColumnRenamed("set_id", "layer"), 6
        ),
        "point_id",
    )
    assert actual.layer.max() == len(layers) - 2
    for layer, layer_rows in actual.groupby("layer"):
        assert np.array_equal(
            layer_rows.cluster, brute_force.kruskal_single_linkage(layers[layer], 6)
        ), layer


def test_single_linkage_can_break_ties_by_cluster_name(spark):
    lattice = (
        np.random.default_rng(0)
        .permutation([(i, j) for i in range(6) for j in range(6)])
        .astype(float)
    )
    points_df = make_points_df(spark, lattice).withColumnRenamed("set_id", "layer")
    actual = fetched(
        single_linkage.single_linkage(points_df, 6, ties_by_name=True), "point_id"
    )
    assert np.array_equal(
        actual.cluster, brute_force.agglomerative_clustering(lattice, 6, "single")[0]
    )


def test_clustering_is_exact_for_few_distinct_positions(spark, sets, tmp_path):
    data_dir = write_tables(tmp_path / "many", points=to_point_rows(sets[:1]))
    actual = fetched(jobs.agglomerative_large(spark, data_dir))
    actual["ward_cluster"] = fetched(jobs.ward_clusters(spark, data_dir)).cluster
    for linkage in ("complete", "average", "merged_sse", "ward"):
        assert np.array_equal(
            actual[f"{linkage}_cluster"],
            brute_force.agglomerative_clustering(sets[0], 6, linkage)[0],
        )
    duplicates_result = fetched(
        jobs.ward_clusters(
            spark, write_tables(tmp_path / "few", points=to_point_rows(sets[1:2]))
        )
    )
    assert np.array_equal(
        duplicates_result.cluster,
        brute_force.agglomerative_clustering(sets[1], 3, "ward")[0],
    )


def test_microcluster_ward_has_near_exact_sse_and_is_partition_independent(
    spark, monkeypatch
):
    def compute_ward_labels(points_df):
        return fetched(
            microclusters.agglomerate(
                points_df, "point_id", jobs.position(), 6, ["ward"], 200
            )
        ).ward_cluster

    positions = np.random.default_rng(0).normal(size=(1500, 2)) * [1, 3]
    actual = compute_ward_labels(make_points_df(spark, positions))
    monkeypatch.setattr("fitloom.operators.groups.BYTES_PER_CORE", 0)
    exact_labels = hierarchy.compute_cut_labels(
        Clusters.of_points(np.arange(1500), positions), 6, "ward"
    )
    assert squared_error(positions, actual) <= 1.1 * squared_error(
        positions, exact_labels
    )
    assert actual.equals(
        compute_ward_labels(make_points_df(spark, positions).repartition(5))
    ) and actual.unique().tolist() == [*range(6)]


def test_two_heavily_duplicated_points_stay_separate_among_sparse_points(spark):
    positions = np.vstack(
        [
            np.random.default_rng(0).uniform(0, 60_000, (4000, 2)),
            [(28_700, 28_700), (30_700, 30_700)],
        ]
    )
    counts = np.append(np.ones(4000, int), [250_000, 250_000])
    duplicates_df = spark.range(4000, 504_000).selectExpr(
        "id", "0L", *["if(id < 254000, 28700d, 30700d)"] * 2
    )
    points_df = make_points_df(spark, positions[:4000]).union(duplicates_df)
    actual = fetched(
        microclusters.agglomerate(points_df, "point_id", jobs.position(), 6, ["ward"])
    )
    exact_labels = hierarchy.compute_cut_labels(
        Clusters.of_points(np.arange(4002), positions, counts), 6, "ward"
    )
    assert (actual.ward_distance**2).sum() <= 1.1 * squared_error(
        np.repeat(positions, counts, 0), np.repeat(exact_labels, counts)
    )


def test_microcluster_linkages_are_exact_for_well_separated_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    positions = rng.normal(size=(900, 2)) + 40 * rng.choice(
        [(0, 0), (0, 1), (1, 0), (2, 2), (5, 0), (9, 9)], 900
    )
    actual = fetched(
        jobs.agglomerative_large(
            spark, write_tables(tmp_path, points=make_point_rows(positions)), cells=60
        )
    )
    for linkage in ("complete", "average", "merged_sse"):
        exact_labels = hierarchy.compute_cut_labels(
            Clusters.of_points(np.arange(900), positions), 6, linkage
        )
        assert np.array_equal(actual[f"{linkage}_cluster"], exact_labels)


def test_ward_clusters_of_embeddings(spark, odd_dir):
    records, vectors = brute_force.load_embedding_matrix(odd_dir)
    exact_labels = hierarchy.compute_cut_labels(
        Clusters.of_points(np.arange(len(vectors)), vectors), 6, "ward"
    )
    actual = fetched(ward_embeddings(spark, odd_dir))
    assert np.array_equal(
        actual[["record_id", "cluster"]],
        np.column_stack([records.record_id, exact_labels]),
    )

    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    approx = fetched(
        microclusters.agglomerate(vectors_df, "id", "vector", 6, ["ward"], cells=50)
    )
    means = np.array(
        [vectors[approx.ward_cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert np.allclose(
        approx.ward_distance,
        np.linalg.norm(vectors - means[approx.ward_cluster], axis=1),
    )
    assert (approx.ward_distance**2).sum() <= 1.1 * squared_error(vectors, exact_labels)
    assert approx.ward_cluster.unique().tolist() == [*range(6)]
