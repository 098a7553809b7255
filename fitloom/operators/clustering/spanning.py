"""Distributed Kruskal's algorithm that stops after a given number of merges."""

from __future__ import annotations

import bisect
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fitloom.operators.blocks import map_groups
from fitloom.operators.clustering.components import (
    connected_components,
    find_component_roots,
)
from fitloom.operators.groups import split_by_group_size
from fitloom.operators.joins import lookup_join, star_join
from fitloom.operators.ranking import get_first_per_group, add_group_row_number
from fitloom.operators.reshape import union_all
from fitloom.storage import materialize

TASK_EDGES = 1_000_000
# Edges are sorted by distance, with ties broken by the lower and then the higher endpoint id.
EDGE_ORDER = ["distance", "low", "high"]


def select_spanning_edges(edges: DataFrame, ties_by_name: bool) -> DataFrame:
    """Return edges ``(layer, a, b)`` that perform exactly the first ``needed`` merges, shortest first.

    A layer with too many edges for one task is repeatedly halved by distance. If the shorter half
    produces too many merges, the longer half is dropped. Otherwise the shorter half is accepted and
    contracted, and the search continues in the longer half.
    """
    schema = edges.select("layer", "a", "b").schema
    selected_dfs = []
    while True:
        small_groups, large_groups = split_by_group_size(
            materialize(edges), ["layer"], TASK_EDGES
        )
        selected_dfs.append(
            map_groups(
                small_groups,
                ["layer"],
                partial(_select_edges_in_memory, ties_by_name=ties_by_name),
                schema,
            )
        )
        if large_groups is None:
            return union_all(selected_dfs)

        flagged_edges = materialize(_mark_shorter_half(large_groups))
        merged_nodes = connected_components(
            flagged_edges.filter("short"), ["layer"]
        ).filter("node != component")
        merge_counts = materialize(
            merged_nodes.groupBy("layer").agg(count("*").alias("merges"))
        )
        edges_with_counts = lookup_join(flagged_edges, merge_counts, "layer")
        accepted_layers = materialize(
            edges_with_counts.filter("merges <= needed").select("layer").distinct()
        )
        selected_dfs.append(
            lookup_join(merged_nodes, accepted_layers, "layer").selectExpr(
                "layer", "component AS a", "node AS b"
            )
        )

        endpoint_lookups = [
            (
                merged_nodes.selectExpr(
                    "layer", f"node AS {endpoint}", f"component AS new_{endpoint}"
                ),
                ["layer", endpoint],
            )
            for endpoint in "ab"
        ]
        longer_edges = star_join(
            edges_with_counts.filter("merges < needed AND NOT short"), endpoint_lookups
        )
        a, b = "coalesce(new_a, a)", "coalesce(new_b, b)"
        contracted_edges = longer_edges.filter(f"{a} != {b}").selectExpr(
            "layer",
            f"least({a}, {b}) AS a",
            f"greatest({a}, {b}) AS b",
            *EDGE_ORDER,
            "needed - merges AS needed",
        )
        shorter_edges = edges_with_counts.filter("merges > needed AND short").select(
            *contracted_edges.columns
        )
        edges = shorter_edges.unionByName(
            get_first_per_group(contracted_edges, ["layer", "a", "b"], EDGE_ORDER)
        )


def _mark_shorter_half(edges: DataFrame) -> DataFrame:
    """Flag edges below their layer's median distance as ``short``.

    Tied edges are split between the two halves only when the median equals the minimum distance.
    """
    ranked = add_group_row_number(edges, EDGE_ORDER, by=["layer"])
    layer_stats = ranked.groupBy("layer").agg(
        expr("count(*) div 2 AS middle"), F.min("distance").alias("least")
    )
    ranked = materialize(lookup_join(ranked, materialize(layer_stats), "layer"))
    medians = materialize(
        ranked.filter("position = middle").selectExpr("layer", "distance AS median")
    )
    is_short = expr("if(median = least, position <= middle, distance < median)")
    return lookup_join(ranked, medians, "layer").select(
        *edges.columns, is_short.alias("short")
    )


def _select_edges_in_memory(table: pa.Table, ties_by_name: bool) -> pa.Table:
    table = table.sort_by([(name, "ascending") for name in EDGE_ORDER])
    nodes, (a, b) = np.unique(
        [table["a"].to_numpy(), table["b"].to_numpy()], return_inverse=True
    )
    node_indices = np.arange(len(nodes))
    required_merges = table["needed"][0].as_py()

    def find_prefix_roots(edge_count: int) -> np.ndarray:
        return find_component_roots(len(nodes), a[:edge_count], b[:edge_count])

    prefix_length = bisect.bisect_left(
        range(len(table)),
        required_merges,
        key=lambda edge_count: (find_prefix_roots(edge_count) != node_indices).sum(),
    )
    roots = find_prefix_roots(prefix_length)
    if ties_by_name and prefix_length:
        distances = table["distance"].to_numpy()
        tied_edges = np.flatnonzero(distances == distances[prefix_length - 1])
        roots = find_prefix_roots(tied_edges[0])
        merges = _iter_tied_merges(
            roots[a[tied_edges]].tolist(), roots[b[tied_edges]].tolist()
        )
        for root, child in islice(
            merges, required_merges - int((roots != node_indices).sum())
        ):
            roots[child] = root
    return pa.table(
        {
            "layer": table["layer"].take(np.zeros_like(node_indices)),
            "a": nodes[roots],
            "b": nodes,
        }
    )


def _iter_tied_merges(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Yield ``(root, child)`` merges for edges of equal length.

    The cluster with the lowest name repeatedly merges with its lowest-named neighbour.
    """
    adjacency = defaultdict(list)
    for src, dst in zip(a + b, b + a):
        adjacency[src].append(dst)
    for root in sorted(adjacency):
        frontier = [root]
        while frontier:
            node = heapq.heappop(frontier)
            if node in adjacency:
                if node != root:
                    yield root, node
                for neighbor in adjacency.pop(node):
                    heapq.heappush(frontier, neighbor)
