"""Input readers and shared parameters for the point clustering jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from fitloom.functions.numeric import is_finite
from fitloom.operators.clustering.density import Density
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

COORDINATE_COLUMNS = ("x", "y")
NUM_CLUSTERS = 6

# DBSCAN presets: radius (eps), minimum neighbours of a core point, and whether the radius is inclusive.
TIGHT_DENSITY = Density(8, 20, inclusive=False)
STANDARD_DENSITY = Density(15, 4, inclusive=True)
WIDE_DENSITY = Density(22, 6, inclusive=False)


def has_finite_coordinates() -> Column:
    """Return a predicate that is true when both coordinates are finite."""
    return is_finite("x") & is_finite("y")


def position() -> Column:
    """Return both coordinates as an array column."""
    return array(*COORDINATE_COLUMNS)


def read_finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points with finite coordinates."""
    return read_table(spark, data_dir, "points").filter(has_finite_coordinates())


def read_validated_points(
    spark: SparkSession, data_dir: str, output: OutputFolder
) -> DataFrame:
    """Read the points with finite coordinates and write the rest to ``rejected_points``."""
    return output.set_aside(
        "rejected_points",
        read_table(spark, data_dir, "points"),
        has_finite_coordinates(),
    )


def collect_first_positions(points: DataFrame, count: int = NUM_CLUSTERS) -> np.ndarray:
    """Collect the coordinates of up to ``count`` points with the lowest IDs."""
    return np.array(
        points.orderBy("point_id").limit(count).select(*COORDINATE_COLUMNS).collect()
    ).reshape(-1, len(COORDINATE_COLUMNS))
