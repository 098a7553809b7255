"""Streaming cluster assignment for points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.vectors import squared_distance
from fitloom.plans.points.centres import with_nearest_centre
from fitloom.plans.points.inputs import (
    COORDINATE_COLUMNS,
    read_finite_points,
    collect_first_positions,
    has_finite_coordinates,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.progress import CheckpointStore
from fitloom.sources.stored import IncrementalTable
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import run_available_now, make_sum_aggregator

__all__ = ["stream_cluster_assignment"]


def stream_cluster_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centres: np.ndarray | None = None,
) -> DataFrame:
    """Assign incoming points to fixed centres and return each cluster's running size, mean and SSE.

    The first run saves the centres for all later runs: ``centres`` if given, otherwise the six points
    with the lowest ids. Updates the ``assignments`` and ``cluster_totals`` tables.
    """
    output = OutputFolder(spark, output_dir)
    assignments_schema = (
        "point_id bigint, x double, y double, cluster int, squared_distance double"
    )
    totals_schema = (
        "cluster int, n_points bigint, sum_x double, sum_y double, sse double"
    )
    assignments_table = IncrementalTable(output, "assignments", assignments_schema)
    totals_table = IncrementalTable(
        output, "cluster_totals", totals_schema, make_sum_aggregator(["cluster"])
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = (
            "1 AS n_points",
            "x AS sum_x",
            "y AS sum_y",
            "squared_distance AS sse",
        )
        totals_table.put(
            batch_id,
            assignments_table.put(batch_id, batch_df).selectExpr("cluster", *sum_exprs),
        )

    centre_store = CheckpointStore(output, "centres", "fixed")
    if saved := centre_store.latest():
        centres = np.array(saved.state)
    elif centres is None:
        centres = collect_first_positions(read_finite_points(spark, data_dir))
    if len(centres):
        if not saved:
            centre_store.save(0, centres.tolist())
        assigned_df = with_nearest_centre(
            stream_table(spark, data_dir, "points").filter(has_finite_coordinates()),
            centres,
        )
        run_available_now(
            assigned_df.withColumn(
                "squared_distance",
                squared_distance(COORDINATE_COLUMNS, ["centre_x", "centre_y"]),
            ),
            output,
            write_batch,
        )
    mean_exprs = "sum_x / n_points AS mean_x", "sum_y / n_points AS mean_y"
    return totals_table.publish("cluster", "n_points", *mean_exprs, "sse")
