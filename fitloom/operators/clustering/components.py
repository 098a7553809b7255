"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, row_number, struct, xxhash64

from fitloom.operators.blocks import map_groups
from fitloom.operators.joins import lookup_join, measured, star_join
from fitloom.storage import materialize, materialize_with_count

TASK_EDGES = 1_000_000


def connected_components(
    edges_df: DataFrame, by: Sequence[str], max_task_edges: int | None = None
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the smallest node ID in its ``component``.

    Each group of the ``by`` columns is a separate graph. While the graphs are large, each node is contracted
    into the neighbour with the lowest hash, which shrinks a graph by a constant factor regardless of its
    diameter. Once at most ``max_task_edges`` edges remain (default ``TASK_EDGES``), they are solved in memory.
    """
    return materialize(
        _compute_components(
            edges_df.select(*by, "a", "b"),
            list(by),
            max_task_edges or TASK_EDGES,
            depth=0,
        )
    )


def assign_cluster_ids(df: DataFrame, by: str, member_col: str) -> DataFrame:
    """Replace ``name``, a cluster's smallest ``member_col`` value, with a zero-based ``cluster`` ID per group.

    Each group is expected to have few clusters.
    """
    cluster_id = row_number().over(Window.partitionBy(by).orderBy("name")) - 1
    cluster_ids_df = df.filter(col(member_col) == col("name")).select(
        by, "name", cluster_id.alias("cluster")
    )
    return materialize(
        lookup_join(df, measured(cluster_ids_df), [by, "name"]).drop("name")
    )


def _compute_components(
    edges_df: DataFrame, by: list[str], max_task_edges: int, depth: int
) -> DataFrame:
    edges_df, num_edges = materialize_with_count(edges_df)
    if num_edges <= max_task_edges:
        schema = edges_df.selectExpr(*by, "a AS node", "b AS component").schema
        return map_groups(edges_df, by, _compute_local_components, schema)

    adjacency_df = edges_df.selectExpr(
        *by,
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))",
    )
    candidates = [
        struct(xxhash64(lit(depth), end), col(end).alias("hub"))
        for end in ("node", "other")
    ]
    hubs_df = materialize(
        adjacency_df.groupBy(*by, "node").agg(
            F.min(least(*candidates))["hub"].alias("hub")
        )
    )

    hub_lookups = [
        (hubs_df.selectExpr(*by, f"node AS {end}", f"hub AS hub_{end}"), [*by, end])
        for end in "ab"
    ]
    hub_edges_df = star_join(edges_df, hub_lookups, "inner").filter("hub_a != hub_b")
    contracted_df = hub_edges_df.selectExpr(
        *by, "least(hub_a, hub_b) AS a", "greatest(hub_a, hub_b) AS b"
    ).distinct()
    hub_components_df = materialize(
        _compute_components(contracted_df, by, max_task_edges, depth + 1)
    ).withColumnRenamed("node", "hub")

    joined_df = lookup_join(hubs_df, hub_components_df, [*by, "hub"], "left")
    membership_df = materialize(
        joined_df.selectExpr(*by, "node", "coalesce(component, hub) AS hub")
    )
    component_ids_df = membership_df.groupBy(*by, "hub").agg(
        F.min("node").alias("component")
    )
    return lookup_join(membership_df, component_ids_df, [*by, "hub"]).select(
        *by, "node", "component"
    )


def _compute_local_components(table: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [table["a"].to_numpy(), table["b"].to_numpy()], return_inverse=True
    )
    keys = table.take(np.zeros(len(nodes), np.intp)).drop_columns(["a", "b"])
    components = nodes[find_component_roots(len(nodes), *endpoints)]
    return keys.append_column("node", pa.array(nodes)).append_column(
        "component", pa.array(components)
    )


def find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of the nodes ``0 .. size - 1``, given edges ``(a[i], b[i])``."""
    parent = np.arange(size)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent
