"""Test neighbor search and Ward clustering on vectors of any dimension against brute-force pairwise distances."""

import logging

import numpy as np
import pyarrow as pa
import pytest

from fitloom.operators.blocks import matrix_to_arrow
from fitloom.operators.clustering import vector_density, vector_ward
from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.vector_pairs import find_vector_pairs
from fitloom.operators.clustering.vector_ward import build_ward_dendrogram
from fitloom.plans.proteins.embeddings import embedding_merge_tree, embedding_neighbors
from tests import brute_force
from tests.support import assert_same_rows, fetched, read_parquet_output


def make_vector_df(spark, vectors):
    return spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(vectors)),
                "vector": matrix_to_arrow(np.array(vectors)),
            }
        )
    )


def find_pairs_within_radius(ids, vectors, radius):
    distances = brute_force.distances(vectors, vectors)
    a, b = np.nonzero(distances <= radius)
    return list(zip(ids[a].tolist(), ids[b].tolist(), distances[a, b].tolist()))


def assert_same_dendrogram(actual, expected_merges):
    assert (
        actual.step.tolist() == [*range(1, len(expected_merges) + 1)]
        and actual.iloc[:, 4].is_monotonic_increasing
    )
    assert actual.iloc[:, 1:4].to_numpy().tolist() == [
        list(merge[:3]) for merge in expected_merges
    ]
    assert np.allclose(
        actual.iloc[:, 4], [merge[3] for merge in expected_merges], rtol=1e-9, atol=0
    )


@pytest.fixture(scope="module")
def embeddings(data_root):
    return brute_force.load_embedding_matrix(data_root / "sf0.1")[1]


def test_embedding_neighbors_match_brute_force(spark, odd_dir):
    records, vectors = brute_force.load_embedding_matrix(odd_dir)
    assert_same_rows(
        embedding_neighbors(spark, odd_dir, 4.0),
        find_pairs_within_radius(records.record_id.to_numpy(), vectors, 4.0),
    )


def test_pair_search_prunes_candidates_and_is_invariant_to_dimension_order(
    spark, embeddings
):
    vectors = embeddings[:5000]
    comparison_count = spark.sparkContext.accumulator(0)
    actual = fetched(
        find_vector_pairs(
            make_vector_df(spark, vectors), "id", "vector", 3.0, comparison_count
        ),
        "id",
        "neighbor_id",
    )
    reordered_df = find_vector_pairs(
        make_vector_df(spark, vectors[:, ::-1]), "id", "vector", 3.0
    )
    assert len(actual) > 5000 and actual.equals(
        fetched(reordered_df, "id", "neighbor_id")
    )
    assert 0 < comparison_count.value < 0.25 * 5000**2 / 2


def test_ward_merges_chain_with_one_mutual_nearest_pair_in_few_rounds(spark, caplog):
    chain = np.cumsum(1 + np.arange(1500) / 1e4)[:, None] * [0.6, 0.8, 0]
    with caplog.at_level(logging.INFO, vector_ward.__name__):
        actual = fetched(
            build_ward_dendrogram(make_vector_df(spark, chain), "id", "vector")
        )
    assert_same_dendrogram(actual, brute_force.ward_merges(chain))
    assert len(caplog.records) <= 10


def test_embedding_dendrogram_and_cluster_labels_match_brute_force(
    spark, odd_dir, tmp_path
):
    records, vectors = brute_force.load_embedding_matrix(odd_dir)
    ids = records.record_id.to_numpy()
    merges = brute_force.ward_merges(vectors)
    actual = fetched(embedding_merge_tree(spark, odd_dir, str(tmp_path), k=9))
    assert_same_dendrogram(
        actual,
        [(ids[a], ids[b], size, (2 * cost) ** 0.5) for a, b, size, cost in merges],
    )
    cluster_ids = np.arange(len(ids))
    for a, b, *_ in merges[:-8]:
        cluster_ids[cluster_ids == b] = a
    labels = read_parquet_output(tmp_path / "labels").sort_values("record_id")
    assert np.array_equal(
        labels, np.column_stack([ids, np.unique_inverse(cluster_ids)[1]])
    )


def test_single_vector_has_no_merges_and_duplicates_merge_at_zero_cost(spark):
    assert build_ward_dendrogram(
        make_vector_df(spark, [[1.0]]), "id", "vector"
    ).isEmpty()
    dendrogram_df = build_ward_dendrogram(
        make_vector_df(spark, [[0.0], [-0.0], [0.0]]), "id", "vector"
    )
    assert_same_rows(dendrogram_df, [(1, 0, 1, 2, 0.0), (2, 0, 2, 3, 0.0)])


def test_dbscan_joins_dense_data_once_and_emits_fewer_edges_than_vectors(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(3000, 4))
    join_sizes = []
    edge_counts = []
    original_join = vector_density.map_near_pairs
    original_clusters = vector_density._clusters
    monkeypatch.setattr(
        vector_density,
        "map_near_pairs",
        lambda *args, **kwargs: join_sizes.append(args[1])
        or original_join(*args, **kwargs),
    )
    monkeypatch.setattr(
        vector_density,
        "_clusters",
        lambda *args: edge_counts.append(args[0].count()) or original_clusters(*args),
    )
    actual = fetched(
        vector_density.cluster_vectors(
            make_vector_df(spark, vectors), "id", "vector", Density(1.5, 4)
        )
    )
    is_neighbor = brute_force.distances(vectors, vectors) <= 1.5
    assert np.array_equal(actual.n_neighbors, is_neighbor.sum(axis=1))
    assert np.array_equal(
        actual.cluster,
        np.where(is_neighbor[:, is_neighbor.sum(axis=1) >= 4].any(axis=1), 1, -1),
    )
    assert sum(join_sizes) == 3000 and edge_counts[0] < 3000
