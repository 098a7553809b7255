"""K-means applied independently to many groups of 2D points."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from fitloom.functions.vectors import squared_distance
from fitloom.operators.blocks import map_groups
from fitloom.operators.clustering.kmeans import nearest
from fitloom.operators.groups import repartition_by_keys, split_by_group_size
from fitloom.operators.joins import lookup_join
from fitloom.storage import materialize, materialize_with_metrics

TASK_POINTS = 250_000
_RESULT_SCHEMA = (
    "point_id bigint, set_id bigint, cluster int, centre_x double, centre_y double"
)


def kmeans_by_set(points: DataFrame, k: int, max_steps: int = 100) -> DataFrame:
    """Run k-means per ``set_id``, initialized with the set's first ``k`` distinct positions by ``point_id``.

    A set of up to ``TASK_POINTS`` points runs all its iterations in one task, after a single shuffle.
    Larger sets stay distributed and iterate together, with one aggregation per iteration.
    """
    small_sets, large_sets = split_by_group_size(
        points.select("point_id", "set_id", "x", "y"), ["set_id"], TASK_POINTS
    )
    cluster_fn = partial(_cluster_set, k=k, max_steps=max_steps)
    labelled = map_groups(
        repartition_by_keys(small_sets, ["set_id"]),
        ["set_id"],
        cluster_fn,
        _RESULT_SCHEMA,
    )
    return (
        labelled
        if large_sets is None
        else labelled.unionByName(
            _cluster_large_sets(materialize(large_sets), k, max_steps)
        )
    )


def _cluster_set(table: pa.Table, k: int, max_steps: int) -> pa.Table:
    table = table.sort_by("point_id")
    vectors = np.array([table["x"].to_numpy(), table["y"].to_numpy()]).T
    unique_indices = np.unique(vectors[:, 0] + 1j * vectors[:, 1], return_index=True)[1]
    centres = vectors[np.sort(unique_indices)[:k]]
    labels = nearest(vectors, centres)[0]
    for _ in range(max_steps):
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, len(centres)) for column in vectors.T]
        )
        np.divide(sums, sizes, out=centres, where=sizes > 0)
        previous_labels, labels = labels, nearest(vectors, centres)[0]
        if np.array_equal(previous_labels, labels):
            break
    columns = [
        table["point_id"],
        table["set_id"],
        labels.astype(np.int32),
        centres[labels, 0],
        centres[labels, 1],
    ]
    return pa.table(
        columns, names=["point_id", "set_id", "cluster", "centre_x", "centre_y"]
    )


def _cluster_large_sets(points: DataFrame, k: int, max_steps: int) -> DataFrame:
    # Spark pushes the row_number limit down into each task, before shuffling a set to one partition.
    positions = points.groupBy("set_id", "x", "y").agg(
        F.min("point_id").alias("first_id")
    )
    row_number = F.row_number().over(Window.partitionBy("set_id").orderBy("first_id"))
    initial_centres = positions.withColumn("place", row_number).filter(
        col("place") <= k
    )
    centre = struct((col("place") - 1).alias("cluster"), "x", "y")
    state = materialize(
        initial_centres.groupBy("set_id").agg(
            sort_array(collect_list(centre)).alias("centres"),
            lit(None).cast("bigint").alias("assignment_hash"),
            lit(True).alias("moving"),
        )
    )
    for _ in range(max_steps):
        state, metrics = materialize_with_metrics(
            _step(points, state, k), moving=bool_or("moving")
        )
        if not metrics["moving"]:
            break
    labelled = lookup_join(points, state, "set_id").withColumn(
        "cluster", _nearest_centre_column(k)
    )
    assigned_centre = get("centres", "cluster")
    return labelled.select(
        "point_id",
        "set_id",
        "cluster",
        assigned_centre["x"].alias("centre_x"),
        assigned_centre["y"].alias("centre_y"),
    )


def _step(points: DataFrame, state: DataFrame, k: int) -> DataFrame:
    assigned = lookup_join(points, state.filter("moving"), "set_id").withColumn(
        "cluster", _nearest_centre_column(k)
    )
    clusters = assigned.groupBy("set_id", "cluster").agg(
        avg("x").alias("x"),
        avg("y").alias("y"),
        bit_xor(xxhash64("point_id", "cluster")).alias("hash"),
    )
    means = map_from_entries(
        collect_list(struct("cluster", struct("cluster", "x", "y")))
    )
    updates = clusters.groupBy("set_id").agg(
        means.alias("means"), bit_xor("hash").alias("hash")
    )
    centres = transform(
        "centres",
        lambda centre: coalesce(try_element_at("means", centre["cluster"]), centre),
    )
    return state.join(updates, "set_id", "left").select(
        "set_id",
        centres.alias("centres"),
        col("hash").alias("assignment_hash"),
        (col("moving") & ~col("hash").eqNullSafe(col("assignment_hash"))).alias(
            "moving"
        ),
    )


def _nearest_centre_column(k: int) -> Column:
    centres = [get("centres", i) for i in range(k)]
    distances = array(
        *(
            squared_distance(["x", "y"], [centre["x"], centre["y"]])
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
