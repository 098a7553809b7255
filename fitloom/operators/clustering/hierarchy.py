"""Exact agglomerative clustering applied independently to many sets of 2D points.

A set of up to ``TASK_CLUSTERS`` points is clustered in one task. A larger set is first reduced to that
many clusters over several rounds. For these linkages, mutual nearest neighbours can merge in any order
(Murtagh, 1983), so one task per compact tile performs all merges that clusters outside the tile cannot
affect. If a round makes too little progress, the next compares all tile pairs, which always finds a merge.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from fitloom.operators.blocks import (
    MESSAGE_SCHEMA,
    map_groups,
    deserialize_messages,
    serialize_messages,
)
from fitloom.operators.clustering.components import (
    connected_components,
    find_component_roots,
    assign_cluster_ids,
)
from fitloom.operators.clustering.grid import deduplicate_points
from fitloom.operators.clustering.linkage import (
    Clusters,
    validate_linkage,
    quantize_costs,
    compute_cost_lower_bounds,
    compute_member_costs,
    compute_merges,
)
from fitloom.operators.clustering.neighbourhoods import (
    TILE_KEYS,
    compute_boundary_distances,
    assign_compact_tiles,
)
from fitloom.operators.clustering.single_linkage import single_linkage
from fitloom.operators.groups import (
    repartition_by_keys,
    split_by_group_size,
    replicate_for_tile_pairs,
)
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import get_first_per_group, add_group_row_number
from fitloom.operators.reshape import tagged_union, union_all
from fitloom.session import run_concurrently
from fitloom.storage import materialize, materialize_with_count

log = logging.getLogger(__name__)

TASK_CLUSTERS = 3000
TILE_SITES = 2000

_GOLDEN_SECTION = 0.382
_TREE_SCHEMA = "set_id bigint, step int, name_a bigint, name_b bigint, n_points bigint, cost double"
_TILE_KEYS = ["set_id", "tile_a", "tile_b"]


def build_dendrograms(points: DataFrame, linkage: str) -> DataFrame:
    """Return the merges for each set of finite ``(point_id, set_id, x, y)`` points, numbered by ``step``.

    A cluster's name is its lowest point id. Ties in cost are broken by ``name_a``, then ``name_b``.
    """
    validate_linkage(linkage)
    small_sets, large_sets = split_by_group_size(
        points.select("point_id", "set_id", "x", "y"), ["set_id"], TASK_CLUSTERS
    )

    def build_dendrogram(table: pa.Table) -> pa.Table:
        return _build_dendrogram_table(
            table["set_id"][0].as_py(),
            _table_to_clusters(table.sort_by("point_id"), "point_id"),
            linkage,
        )

    dendrograms = map_groups(
        repartition_by_keys(small_sets, ["set_id"]),
        ["set_id"],
        build_dendrogram,
        _TREE_SCHEMA,
    )
    return (
        dendrograms
        if large_sets is None
        else dendrograms.unionByName(
            _build_large_dendrograms(materialize(large_sets), linkage)
        )
    )


def cut_dendrograms(points: DataFrame, dendrograms: DataFrame, k: int) -> DataFrame:
    """Drop the last ``k - 1`` merges of each dendrogram and return each point's ``cluster``, numbered from 0 by name."""
    dendrograms = materialize(dendrograms)
    last_steps = dendrograms.groupBy("set_id").agg(F.max("step").alias("last_step"))
    retained_merges = lookup_join(dendrograms, last_steps, "set_id").filter(
        col("step") <= col("last_step") - (k - 1)
    )
    components = connected_components(
        retained_merges.selectExpr("set_id", "name_a AS a", "name_b AS b"), ["set_id"]
    )
    joined = points.join(
        components.withColumnRenamed("node", "point_id"), ["set_id", "point_id"], "left"
    )
    assignments = materialize(
        joined.selectExpr("set_id", "point_id", "coalesce(component, point_id) AS name")
    )
    return assign_cluster_ids(assignments, "set_id", "point_id")


def agglomerate_sets(points: DataFrame, k: int, linkages: Sequence[str]) -> DataFrame:
    """Split each set into ``k`` clusters per linkage and return the labels in ``<linkage>_cluster`` columns.

    Clusters are numbered from 0 by their lowest point id. Sets with fewer than ``k`` points produce no rows.
    """
    for linkage in linkages:
        validate_linkage(linkage)
    small_sets, large_sets = split_by_group_size(
        points.select("point_id", "set_id", "x", "y"), ["set_id"], max(TASK_CLUSTERS, k)
    )
    schema = "point_id bigint, set_id bigint, " + ", ".join(
        f"{linkage}_cluster int" for linkage in linkages
    )
    cut_fn = partial(_cut_set, k=k, linkages=linkages)
    labelled = map_groups(
        repartition_by_keys(small_sets, ["set_id"]), ["set_id"], cut_fn, schema
    )
    if large_sets is None:
        return labelled

    large_sets = materialize(large_sets)
    cuts = run_concurrently(
        points.sparkSession,
        *(partial(_cut_large_sets, large_sets, k, linkage) for linkage in linkages),
    )
    stacked = tagged_union(dict(zip(linkages, cuts)), "linkage")
    pivot_columns = [
        F.max(when(col("linkage") == name, col("cluster"))).alias(f"{name}_cluster")
        for name in linkages
    ]
    return labelled.unionByName(
        stacked.groupBy("point_id", "set_id").agg(*pivot_columns)
    )


def _cut_set(table: pa.Table, k: int, linkages: Sequence[str]) -> pa.Table:
    table = table.sort_by("point_id")
    clusters = _table_to_clusters(table, "point_id")
    labelled = table.select(["point_id", "set_id"])
    for linkage in linkages:
        labelled = labelled.append_column(
            f"{linkage}_cluster", pa.array(compute_cut_labels(clusters, k, linkage))
        )
    return labelled if len(table) >= k else labelled.slice(0, 0)


def compute_cut_labels(clusters: Clusters, k: int, linkage: str) -> np.ndarray:
    """Merge a bounded number of clusters down to ``k`` and return each one's final label, numbered from 0 by name."""
    merges = compute_merges(clusters, linkage, k)
    roots = find_component_roots(len(clusters.names), merges.a, merges.b)
    return np.unique(roots, return_inverse=True)[1].astype(np.int32)


def _cut_large_sets(points: DataFrame, k: int, linkage: str) -> DataFrame:
    if linkage != "single":
        return cut_dendrograms(points, _build_large_dendrograms(points, linkage), k)
    labelled = single_linkage(
        points.withColumnRenamed("set_id", "layer"), k, ties_by_name=True
    )
    return labelled.withColumnRenamed("layer", "set_id")


def _build_large_dendrograms(points: DataFrame, linkage: str) -> DataFrame:
    sites = deduplicate_points(
        points.withColumnRenamed("set_id", "layer")
    ).withColumnRenamed("layer", "set_id")
    members = materialize(sites.withColumn("name", col("site")))

    # Duplicate points merge into the first point at their position, one at a time and at zero cost.
    duplicates = lookup_join(points, members, ["set_id", "x", "y"]).filter(
        "point_id != site"
    )
    ranked_duplicates = add_group_row_number(
        duplicates.select("set_id", "site", "point_id"),
        ["point_id"],
        by=["set_id", "site"],
    )
    name_exprs = "site AS name_a", "point_id AS name_b"
    merges = [
        ranked_duplicates.selectExpr(
            "set_id", *name_exprs, "position + 1 AS n_points", "0d AS cost"
        )
    ]

    stalled, shift = False, 0.0
    while True:
        cluster_counts = members.filter("site = name").groupBy("set_id").count()
        oversized_sets, set_count = materialize_with_count(
            cluster_counts.filter(col("count") > TASK_CLUSTERS)
        )
        if set_count == 0:
            break
        find_merges = (
            _find_mutual_nearest_pairs
            if stalled or linkage == "single"
            else partial(_find_intra_tile_merges, shift=shift)
        )
        new_merges, merge_count = materialize_with_count(
            find_merges(
                lookup_join(members, oversized_sets, "set_id", "left_semi"), linkage
            )
        )
        log.info("a round of %s linkage made %d merges", linkage, merge_count)
        merges.append(new_merges.drop("new_name"))
        # Shift the tile boundaries so that clusters blocked by a boundary can merge in a later round.
        stalled = not stalled and merge_count < set_count * TILE_SITES / 4
        shift = (shift + _GOLDEN_SECTION) % 1
        renames = new_merges.selectExpr("set_id", "name_b AS name", "new_name")
        renamed = lookup_join(members, renames, ["set_id", "name"], "left")
        members = materialize(
            renamed.withColumn("name", coalesce("new_name", "name")).drop("new_name")
        )

    def compute_cost_block(table: pa.Table) -> pa.Table:
        tile_costs = _compute_tile_costs(table, linkage)
        return serialize_messages(
            [(table["set_id"][0].as_py(), 0, tile_costs)] if tile_costs else []
        )

    cost_blocks = map_groups(
        _build_tile_pairs(members), _TILE_KEYS, compute_cost_block, MESSAGE_SCHEMA
    )
    merges.append(
        map_groups(
            cost_blocks,
            ["key"],
            partial(_finish_dendrogram, linkage=linkage),
            _TREE_SCHEMA,
        ).drop("step")
    )
    ordered = add_group_row_number(
        materialize(union_all(merges)),
        ["cost", "name_a", "name_b"],
        by=["set_id"],
        name="step",
    )
    return ordered.withColumn("step", col("step").cast("int"))


def _find_intra_tile_merges(
    members: DataFrame, linkage: str, shift: float
) -> DataFrame:
    """Return the merges within each tile. Merges may chain; ``new_name`` is the cluster's name after the round."""

    def merge_tile(table: pa.Table) -> pa.Table:
        sites = _table_to_clusters(
            table.sort_by([(column, "ascending") for column in ("name", "x", "y")]),
            "name",
        )
        with np.errstate(over="ignore", invalid="ignore"):
            clusters, _, costs = compute_member_costs(sites, sites, linkage)
            limits = compute_cost_lower_bounds(
                clusters,
                compute_boundary_distances(clusters.means, table["around"][0].as_py()),
                linkage,
            )
        dendrogram = _build_dendrogram_table(
            table["set_id"][0].as_py(),
            clusters,
            linkage,
            np.fmin(costs, costs.T),
            limits,
        )
        a, b = (
            np.searchsorted(clusters.names, dendrogram[column])
            for column in ("name_a", "name_b")
        )
        return dendrogram.append_column(
            "new_name",
            pa.array(clusters.names[find_component_roots(len(limits), a, b)[a]]),
        )

    tiles = repartition_by_keys(
        assign_compact_tiles(members, TILE_SITES, shift), TILE_KEYS
    )
    return map_groups(
        tiles, TILE_KEYS, merge_tile, f"{_TREE_SCHEMA}, new_name bigint"
    ).drop("step")


def _build_tile_pairs(members: DataFrame) -> DataFrame:
    left, right = replicate_for_tile_pairs(
        members.drop("site"), ["set_id"], ["name"], TILE_SITES
    )
    return repartition_by_keys(tagged_union({0: left, 1: right}, "side"), _TILE_KEYS)


def _compute_tile_costs(
    table: pa.Table, linkage: str
) -> tuple[Clusters, Clusters, np.ndarray] | None:
    table = table.sort_by([(column, "ascending") for column in ("name", "x", "y")])
    sides = [table.filter(table["side"].to_numpy() == side) for side in (0, 1)]
    if not all(map(len, sides)):
        return None
    with np.errstate(over="ignore", invalid="ignore"):
        left, right, costs = compute_member_costs(
            *(_table_to_clusters(side, "name") for side in sides), linkage
        )
    costs = np.fmin(costs, np.finfo(float).max)
    if table["tile_a"][0] == table["tile_b"][0]:
        costs = np.minimum(costs, costs.T)
        np.fill_diagonal(costs, np.inf)
    return left, right, costs


def _find_mutual_nearest_pairs(members: DataFrame, linkage: str) -> DataFrame:
    """Return the pairs of clusters that are mutual nearest neighbours by linkage cost."""
    schema = "set_id bigint, name bigint, other bigint, n_points bigint, cost double"
    columns = ["set_id", "name", "other", "n_points", "cost"]

    def find_candidates(table: pa.Table) -> pa.Table:
        candidates = [
            pa.table([np.empty(0, np.int64)] * 4 + [np.empty(0)], names=columns)
        ]
        if tile_costs := _compute_tile_costs(table, linkage):
            left, right, cost_matrix = *tile_costs[:2], quantize_costs(
                tile_costs[2], linkage
            )
            for sources, targets, costs in (
                (left, right, cost_matrix),
                (right, left, cost_matrix.T),
            ):
                neighbours = targets.take(costs.argmin(axis=1))
                set_ids = np.full(len(costs), table["set_id"][0].as_py())
                sizes = (sources.sizes + neighbours.sizes).astype(np.int64)
                candidates.append(
                    pa.table(
                        [
                            set_ids,
                            sources.names,
                            neighbours.names,
                            sizes,
                            costs.min(axis=1),
                        ],
                        names=columns,
                    )
                )
        return pa.concat_tables(candidates)

    nearest_neighbours = get_first_per_group(
        map_groups(_build_tile_pairs(members), _TILE_KEYS, find_candidates, schema),
        columns[:2],
        ["cost", "other"],
    )
    pairs = nearest_neighbours.groupBy(
        "set_id",
        expr("least(name, other) AS name_a"),
        expr("greatest(name, other) AS name_b"),
    )
    pair_counts = pairs.agg(
        F.max("n_points").alias("n_points"),
        F.max("cost").alias("cost"),
        count("*").alias("votes"),
    )
    return (
        pair_counts.filter("votes = 2")
        .drop("votes")
        .withColumn("new_name", col("name_a"))
    )


def _finish_dendrogram(table: pa.Table, linkage: str) -> pa.Table:
    """Assemble the cost matrix of a set's remaining clusters (at most ``TASK_CLUSTERS``) and merge them."""
    cost_blocks = [
        payload for _, _, payload in deserialize_messages(table.to_batches())
    ]
    unique_tiles = {left.names[0]: left for left, _, _ in cost_blocks}
    clusters = Clusters(*map(np.concatenate, zip(*unique_tiles.values())))
    clusters = clusters.take(np.argsort(clusters.names))
    cost_matrix = np.empty((len(clusters.names),) * 2)
    for left, right, costs in cost_blocks:
        rows, columns = (
            np.searchsorted(clusters.names, side.names) for side in (left, right)
        )
        cost_matrix[np.ix_(rows, columns)], cost_matrix[np.ix_(columns, rows)] = (
            costs,
            costs.T,
        )
    return _build_dendrogram_table(
        table["key"][0].as_py(), clusters, linkage, cost_matrix
    )


def _table_to_clusters(table: pa.Table, name: str) -> Clusters:
    positions = np.column_stack([table["x"].to_numpy(), table["y"].to_numpy()])
    weights = table["weight"].to_numpy() if "weight" in table.column_names else None
    return Clusters.of_points(table[name].to_numpy(), positions, weights)


def _build_dendrogram_table(
    set_id: int,
    clusters: Clusters,
    linkage: str,
    costs: np.ndarray | None = None,
    limits: np.ndarray | None = None,
) -> pa.Table:
    merges = compute_merges(clusters, linkage, costs=costs, limits=limits)
    return pa.table(
        {
            "set_id": np.full(len(merges.a), set_id),
            "step": np.arange(1, len(merges.a) + 1, dtype=np.int32),
            "name_a": clusters.names[merges.a],
            "name_b": clusters.names[merges.b],
            "n_points": merges.sizes.astype(np.int64),
            "cost": merges.costs,
        }
    )
