"""Tests that jobs handle empty tables and that model fits return no rows when there is too little data."""

import pytest

from fitloom.cli import discover_jobs
from fitloom.sources.tables import SCHEMAS
from tests.support import make_point_rows, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize(
    "name",
    [
        "kmeans_given_start",
        "kmeans_density_comparison_job",
        "single_linkage_clusters",
        "gaussian_mixture",
    ],
)
def test_fewer_points_than_clusters_returns_empty_result(spark, tmp_path, name):
    points = make_point_rows([(0, 0), (1, 0), (0, 1), (5, 5), (9, 2)])
    assert discover_jobs()[name](spark, write_tables(tmp_path, points=points)).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("kmeans_restarts", 0),
        ("gaussian_mixture_kmeans", 0),
        ("kmeans_density_comparison_job", 12),
    ],
)
def test_seeding_requires_distinct_positions_unless_duplicates_are_allowed(
    spark, tmp_path, name, rows
):
    points = make_point_rows([(0, 0), (1, 0), (0, 1)] * 4)
    assert (
        discover_jobs()[name](spark, write_tables(tmp_path, points=points)).count()
        == rows
    )
