"""Tests for k-means and the comparison jobs against a NumPy reference with the same initial centres."""

import numpy as np
import pytest

from fitloom.operators import blocks
from fitloom.operators.clustering import grouped_kmeans, kmeans
from fitloom.plans.points import comparisons
from fitloom.plans.points import centres as jobs
from fitloom.plans.points.inputs import STANDARD_DENSITY, TIGHT_DENSITY, WIDE_DENSITY
from fitloom.plans.proteins.embeddings import kmeans_embeddings
from fitloom.sources.progress import CheckpointStore
from tests import brute_force
from tests.support import (
    fetched,
    make_points_df,
    make_point_rows,
    write_tables,
    read_csv_output,
    read_parquet_output,
)

CENTRE_COLUMNS = ["centre_x", "centre_y"]


@pytest.fixture(scope="module")
def points(tiny_dir):
    return brute_force.finite_points(tiny_dir).set_index("point_id")[["x", "y"]]


def test_interrupted_run_resumes_from_checkpoint_with_same_result(
    spark, tmp_path, monkeypatch
):
    positions = np.random.default_rng(0).normal(size=(150, 2))
    data_dir = write_tables(tmp_path / "data", points=make_point_rows(positions))
    saved_steps = []
    original_save = CheckpointStore.save

    def save_then_interrupt(store, step, state):
        original_save(store, step, state)
        saved_steps.append(step)
        if step == 3:
            raise InterruptedError

    monkeypatch.setattr(CheckpointStore, "save", save_then_interrupt)
    with pytest.raises(InterruptedError):
        jobs.kmeans_given_start(spark, data_dir, str(tmp_path / "out"))
    actual = fetched(jobs.kmeans_given_start(spark, data_dir, str(tmp_path / "out")))
    labels, centres = brute_force.lloyd_kmeans(positions, positions[:6], 100)
    assert len(saved_steps) > 3 and saved_steps == list(range(1, len(saved_steps) + 1))
    assert np.array_equal(actual.cluster, labels) and np.allclose(
        actual[CENTRE_COLUMNS], centres[labels]
    )


def test_ties_use_lowest_centre_index_and_empty_cluster_keeps_its_centre(spark):
    with jobs.point_blocks(make_points_df(spark, [(0, 0), (1, 0), (2, 0)])) as cached:
        (run,) = kmeans.run_lloyd(
            cached, [kmeans.Run(np.array([(0.0, 0), (2, 0), (50, 50)]), 10)]
        )
    assert run.centres.tolist() == [
        [0.5, 0],
        [2, 0],
        [50, 50],
    ] and run.sizes.tolist() == [2, 1, 0]
    assert run.converged and run.steps == 2


def test_kmeans_plus_plus_samples_by_squared_distance_with_tree_reduce(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 2)
    with jobs.point_blocks(
        make_points_df(spark, [(0, 0)] * 198 + [(1, 0), (0, 3)])
    ) as cached:
        seed_sets = kmeans.init_kmeans_plus_plus(cached, 2, count=400)
        assert kmeans.init_kmeans_plus_plus(cached, 4) == []
    assert np.mean([seeds.ids[1] == 199 for seeds in seed_sets]) == pytest.approx(
        0.9, abs=0.05
    )
    assert len({seeds.ids[0] for seeds in seed_sets}) > 150


def test_restarts(spark, tiny_dir, points, tmp_path):
    actual = fetched(
        jobs.kmeans_restarts(spark, tiny_dir, str(tmp_path)), "run", "cluster"
    )
    for _, run in actual.groupby("run"):
        labels, centres = brute_force.lloyd_kmeans(
            points.to_numpy(), points.loc[run.seed_point_id], 300
        )
        assert np.allclose(run[CENTRE_COLUMNS], centres) and np.array_equal(
            run.n_points, np.bincount(labels)
        )
        assert np.allclose(
            run.sse,
            [
                brute_force.sse(points.to_numpy()[labels == cluster])
                for cluster in range(6)
            ],
        )
        if run.is_best.all():
            assert np.array_equal(
                read_parquet_output(tmp_path / "labels")
                .sort_values("point_id")
                .cluster,
                labels,
            )
    sse_by_run = actual.groupby("run").sse.sum()
    assert len(actual) == 60 and actual.is_best.sum() == 6
    assert actual[actual.is_best].sse.sum() == pytest.approx(sse_by_run.min())


@pytest.mark.parametrize("task_points", [1000, 25])
def test_sets_are_clustered_independently_regardless_of_size(
    spark, monkeypatch, task_points
):
    monkeypatch.setattr(grouped_kmeans, "TASK_POINTS", task_points)
    rng = np.random.default_rng(0)
    two_positions = np.tile([(1.0, 1.0), (0.0, 2.0)], (20, 1))
    point_sets = [
        rng.normal(size=(40, 2)),
        two_positions,
        rng.normal(size=(9, 2)),
        np.ones((1, 2)),
    ]
    set_ids = np.repeat(
        range(len(point_sets)), [len(positions) for positions in point_sets]
    )
    actual = fetched(
        grouped_kmeans.kmeans_by_set(
            make_points_df(spark, np.vstack(point_sets), set_ids), 6
        )
    )
    for set_id, positions in enumerate(point_sets):
        labels, centres = brute_force.lloyd_kmeans(
            positions, list(dict.fromkeys(map(tuple, positions)))[:6], 100
        )
        rows = actual[actual.set_id == set_id]
        assert np.array_equal(rows.cluster, labels) and np.allclose(
            rows[CENTRE_COLUMNS], centres[labels]
        )


def test_embeddings_are_standardised_before_clustering(spark, odd_dir):
    actual, (records, vectors) = fetched(
        kmeans_embeddings(spark, odd_dir)
    ), brute_force.load_embedding_matrix(odd_dir)
    vectors = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)
    labels, centres = brute_force.lloyd_kmeans(
        vectors, vectors[actual.seed_no.dropna().sort_values().index], 50
    )
    assert np.array_equal(actual.record_id, records.record_id) and np.array_equal(
        actual.cluster, labels
    )
    assert np.allclose(
        actual.distance, np.linalg.norm(vectors - centres[labels], axis=1)
    )


def test_cluster_points_job_runs_dbscan_and_three_kmeans_scalings(
    spark, tiny_dir, points, tmp_path
):
    actual = fetched(comparisons.cluster_points_job(spark, tiny_dir, str(tmp_path)))
    raw = points.to_numpy()
    assert np.array_equal(
        actual.density_cluster, brute_force.dbscan(raw, TIGHT_DENSITY)[2]
    )
    scaled_by_name = {
        "raw": raw,
        "range": (raw - raw.min(0)) / np.ptp(raw, 0),
        "zscore": (raw - raw.mean(0)) / raw.std(0),
    }
    saved_centres = read_parquet_output(tmp_path / "centres")
    for run_index, (name, scaled) in enumerate(scaled_by_name.items()):
        labels, centres = brute_force.lloyd_kmeans(
            scaled,
            kmeans.init_from_bounding_box(scaled.min(0), scaled.max(0), 6, run_index),
            10,
        )
        assert np.array_equal(actual[f"cluster_{name}"], labels)
        assert np.allclose(
            saved_centres[saved_centres.run == name][CENTRE_COLUMNS], centres
        )
    for name, column in (
        ("density_clusters", "density_cluster"),
        ("kmeans_clusters", "cluster_raw"),
    ):
        header, records = read_csv_output(tmp_path / name)
        assert header == ["X", "Y", "Cluster"]
        assert sorted(np.array(records, float).tolist()) == sorted(
            actual[["x", "y", column]].to_numpy().tolist()
        )


def test_comparison_job_runs_dbscan_and_two_kmeans_initialisations(
    spark, tiny_dir, points
):
    actual = fetched(comparisons.kmeans_density_comparison_job(spark, tiny_dir))
    raw = points.to_numpy()
    assert np.array_equal(
        actual.density_cluster, brute_force.dbscan(raw, STANDARD_DENSITY)[2]
    )
    for name in ("sample", "seeded"):
        means = points.groupby(actual[f"{name}_cluster"].to_numpy()).mean()
        nearest = means.index[
            brute_force.distances(raw, means.to_numpy()).argmin(axis=1)
        ]
        assert actual[f"{name}_converged"].all() and np.array_equal(
            actual[f"{name}_cluster"], nearest
        )


def test_kmeans_plus_plus_job_runs_dbscan_and_kmeans(spark, tiny_dir, points):
    actual = fetched(comparisons.kmeans_plus_plus_job(spark, tiny_dir))
    raw = points.to_numpy()
    labels, centres = brute_force.lloyd_kmeans(
        raw, raw[actual.seed_no.dropna().sort_values().index], 50
    )
    assert np.array_equal(
        actual.density_cluster, brute_force.dbscan(raw, WIDE_DENSITY)[2]
    )
    assert np.array_equal(actual.cluster, labels) and np.allclose(
        actual[CENTRE_COLUMNS], centres[labels]
    )


def test_clustering_methods_recover_synthetic_blobs(spark, tmp_path):
    true_labels = np.arange(120) % 6
    positions = np.column_stack(
        [true_labels // 2, true_labels % 2]
    ) * 1000 + np.random.default_rng(0).normal(size=(120, 2))
    data_dir = write_tables(
        tmp_path / "data", points=[*make_point_rows(positions), (999, 0, None, 1.0)]
    )
    actual = fetched(comparisons.clustering_methods_job(spark, data_dir, str(tmp_path)))
    for method in ("plus_plus", "best_of_ten", "ward", "seeded_mixture"):
        assert (
            len(set(zip(true_labels, actual[f"{method}_cluster"])))
            == actual[f"{method}_cluster"].nunique()
            == 6
        )
    assert actual.mixture_cluster.between(0, 5).all()
    assert read_parquet_output(tmp_path / "rejected_points").point_id.tolist() == [999]
