"""Tests for reports on result files against plain Python reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from fitloom.plans.census.fields import FIELD_NAMES, distinct_profile
from fitloom.plans.points.geometry import linkage_distances
from tests import brute_force
from tests.brute_force import read_csv_files, number
from tests.support import assert_same_rows, fetched, read_csv_output

METRIC_HEADERS = [
    "Train Acc",
    "Val Acc",
    "Test Acc",
    "Train RMSE",
    "Val RMSE",
    "Test RMSE",
]


def read_saved_clusters(data_dir):
    clusters = defaultdict(list)
    for path, header, records in read_csv_files(data_dir, "_clusters.csv"):
        by_position = not {"x", "y", "label"} <= set(header)
        column_indices = (
            range(3)
            if by_position
            else [header.index(name) for name in ("x", "y", "label")]
        )
        for fields in records:
            if len(fields) == len(header) >= 3:
                x, y, label = (fields[i] for i in column_indices)
                if label and None not in (number(x), number(y)):
                    clusters[path, label, by_position].append((number(x), number(y)))
    return {key: np.array(points) for key, points in sorted(clusters.items())}


def test_linkage_distances(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("fitloom.operators.clustering.distances.TILE_POINTS", 16)
    clusters = [
        (path, label, points)
        for (path, label, _), points in read_saved_clusters(odd_dir).items()
        if label != "-1"
    ]
    linkages = ("single", "complete", "average", "merged_sse")
    expected = [
        (
            path,
            label,
            other_label,
            *(
                float(brute_force.linkage_cost(points, other_points, linkage))
                for linkage in linkages
            ),
        )
        for (path, label, points), (
            other_path,
            other_label,
            other_points,
        ) in combinations(clusters, 2)
        if path == other_path
    ]
    assert_same_rows(linkage_distances(spark, odd_dir), expected)


def test_profile_is_written_in_order(spark, tiny_dir, tmp_path):
    profile = fetched(distinct_profile(spark, tiny_dir, str(tmp_path)))
    assert read_csv_output(tmp_path / "distinct_profile") == (
        FIELD_NAMES,
        profile[FIELD_NAMES].fillna("").to_numpy().tolist(),
    )
