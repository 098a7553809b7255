"""Exact DBSCAN clustering of 2D points, with a single shuffle of the points.

The plane is partitioned into square tiles, each with a margin of two radii, so that a task can identify the
core points among its tile's points and their neighbours. Each local cluster is labelled with its smallest core
point ID, and the few core points with a neighbour across a tile boundary link the local clusters into global
ones (He et al., 2011). Tiles too dense for one task are handled by :mod:`fitloom.operators.clustering.dense_spots`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
    shiftright,
)

from fitloom.functions.labels import NOISE
from fitloom.operators.blocks import map_groups
from fitloom.operators.bounded import create_small_df
from fitloom.operators.clustering.components import (
    connected_components,
    find_component_roots,
)
from fitloom.operators.clustering.dense_spots import cluster_dense_regions
from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.grid import cell_index_sql
from fitloom.operators.groups import repartition_by_keys, split_by_group_membership
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import get_first_per_group, add_global_row_number
from fitloom.operators.reshape import union_all
from fitloom.storage import materialize

TILE_BITS = 7
# Maximum work per tile, measured as the sum of its cells' squared point counts. Also bounds the points per task.
TILE_WORK = 1_000_000

_TILE_KEYS = ["tile_x", "tile_y"]
_TILE_RESULT_SCHEMA = "setting int, n_neighbors bigint, core boolean, name bigint, shared boolean, links boolean"
_CHUNK_PAIRS = 1 << 18


def density_clusters(
    points: DataFrame, params: Density, count_neighbors: bool = False
) -> DataFrame:
    """Add ``role``, ``cluster`` and optionally ``n_neighbors`` to finite points ``(point_id, x, y, ...)``.

    Clusters are numbered from 1 in order of their smallest core point ID. A border point gets the lowest
    cluster ID among its neighbouring core points, and noise gets -1.
    """
    members_df, components_df = _compute_local_clusters(
        points, [params], count_neighbors
    )
    cluster_ids_df, _ = add_global_row_number(
        components_df.filter("node = component").select("component"),
        ["component"],
        "cluster",
    )
    clusters_df = materialize(
        lookup_join(components_df, cluster_ids_df, "component").selectExpr(
            "node AS name", "cluster"
        )
    )
    labelled_df = lookup_join(members_df, clusters_df, "name", "left")
    deduplicated_df = labelled_df.filter("NOT shared").unionByName(
        get_first_per_group(labelled_df.filter("shared"), ["point_id"], ["cluster"])
    )
    return deduplicated_df.select(
        *points.columns,
        *(["n_neighbors"] if count_neighbors else []),
        expr(
            "CASE WHEN core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role"
        ),
        coalesce("cluster", lit(NOISE)).alias("cluster"),
    )


def summarize_dbscan_settings(
    points: DataFrame, densities: Sequence[Density]
) -> DataFrame:
    """Count the clusters and the core, border and noise points for each ``setting``, sharing one shuffle."""
    members_df, components_df = _compute_local_clusters(
        points.select("point_id", "x", "y"), densities, count_all=False
    )
    role_exprs = (
        "core AS n_cores",
        "NOT core AND name IS NOT NULL AS n_borders",
        "name IS NULL AS n_noise",
    )
    indicator_dfs = [
        create_small_df(points.sparkSession, zip(range(len(densities))), "setting int"),
        components_df.selectExpr("setting", "node = component AS n_clusters"),
        members_df.filter("NOT shared").selectExpr("setting", *role_exprs),
        members_df.filter("shared")
        .select("setting", "point_id")
        .distinct()
        .selectExpr("setting", "true AS n_borders"),
    ]
    counts = [
        count_if(name).alias(name)
        for name in ("n_clusters", "n_cores", "n_borders", "n_noise")
    ]
    return union_all(indicator_dfs).groupBy("setting").agg(*counts)


def get_cluster_members(labelled_df: DataFrame, cluster: int) -> DataFrame:
    """Return the points in one cluster. Pass -1 for the noise points."""
    return labelled_df.filter(col("cluster") == cluster)


def _compute_local_clusters(
    points: DataFrame, densities: Sequence[Density], count_all: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each point with its local cluster label (``name``), and the connected components of those labels.

    Noise has a null label. A border point in several local clusters has one row for each, flagged ``shared``.
    """
    widest = max(densities, key=lambda params: params.eps)
    tiled_df = _replicate_to_tiles(points, widest)
    work_df = (
        tiled_df.groupBy(*_TILE_KEYS, "cx", "cy")
        .count()
        .groupBy(*_TILE_KEYS)
        .agg(F.sum(F.pow("count", 2)).alias("work"))
    )
    sparse_df, dense_df = split_by_group_membership(
        tiled_df, work_df.filter(col("work") > TILE_WORK).select(*_TILE_KEYS)
    )

    cluster_func = partial(_cluster_tile, densities=densities, widest=widest)
    schema = f"{points.schema.toDDL()}, home boolean, {_TILE_RESULT_SCHEMA}"
    clustered_df = materialize(
        map_groups(
            repartition_by_keys(sparse_df, _TILE_KEYS), _TILE_KEYS, cluster_func, schema
        )
    )
    members_df = clustered_df.filter("home").drop("links")
    edges_df = clustered_df.filter("links").selectExpr(
        "setting", "point_id AS a", "name AS b"
    )
    if dense_df is not None:
        dense_members_df, edges_df = _cluster_dense_tiles(
            dense_df, edges_df, densities, count_all
        )
        members_df = members_df.unionByName(dense_members_df)
    return members_df, connected_components(edges_df, ["setting"])


def _cluster_dense_tiles(
    crowded: DataFrame,
    tile_edges_df: DataFrame,
    densities: Sequence[Density],
    count_all: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the dense tiles' members and all edges: among sparse tiles, among dense tiles, and between the two."""
    columns = crowded.drop(*_TILE_KEYS, "cx", "cy", "home").columns
    region_df = materialize(
        crowded.groupBy(*columns).agg(bool_or("home").alias("home"))
    )
    labelled_df, cell_edges_df = cluster_dense_regions(region_df, densities, count_all)
    label_columns = {
        "name": explode_outer("names"),
        "shared": expr("coalesce(size(names) > 1, false)"),
    }
    members_df = materialize(labelled_df.withColumns(label_columns).drop("names"))

    cores_df = members_df.filter("core").selectExpr(
        "setting", "point_id AS a", "name AS b", "home"
    )
    boundary_edges_df = cores_df.drop("home").join(
        tile_edges_df, ["setting", "a"], "left_semi"
    )
    # Cells in the margin belong to other tiles, so they must not form separate clusters here.
    home_edges_df = cell_edges_df.join(
        cores_df.filter("home AND a = b"), ["setting", "a"], "left_semi"
    )
    return members_df.filter("home"), union_all(
        [tile_edges_df, home_edges_df, boundary_edges_df]
    )


def _replicate_to_tiles(points: DataFrame, widest: Density) -> DataFrame:
    """Replicate each point to its ``home`` tile and to every other tile whose margin contains it."""
    margin = 2 * widest.reach
    tiled_df = points.selectExpr(
        "*",
        *(
            f"{cell_index_sql(f'{axis} * {widest.scale!r}d')} AS c{axis}"
            for axis in "xy"
        ),
    )
    for axis in "xy":
        first, last = (
            shiftright(col(f"c{axis}") + offset, TILE_BITS)
            for offset in (-margin, margin)
        )
        tiled_df = tiled_df.withColumn(f"tile_{axis}", explode(sequence(first, last)))
    return tiled_df.withColumn(
        "home", expr(f"tile_x = cx >> {TILE_BITS} AND tile_y = cy >> {TILE_BITS}")
    )


def _cluster_tile(
    table: pa.Table, densities: Sequence[Density], widest: Density
) -> pa.Table:
    table = table.sort_by("point_id")
    ids = table["point_id"].to_numpy()
    is_home = table["home"].to_numpy()
    size = len(table)
    left_rows, right_rows, distances = _find_neighbor_pairs(table, widest)
    table = table.drop_columns([*_TILE_KEYS, "cx", "cy"])
    results = []
    for setting, params in enumerate(densities):
        in_radius = distances <= params.radius
        a, b = left_rows[in_radius], right_rows[in_radius]
        neighbor_counts = (
            1 + np.bincount(a, minlength=size) + np.bincount(b, minlength=size)
        )
        is_core = neighbor_counts >= params.min_points
        both_core = is_core[a] & is_core[b]
        one_core = is_core[a] != is_core[b]
        roots = find_component_roots(size, a[both_core], b[both_core])

        # Link each root to itself, so it appears in the graph, and to its core points with a cross-tile neighbour.
        emits_edge = is_home & (roots == np.arange(size))
        crosses_boundary = is_home[a] != is_home[b]
        emits_edge[a[crosses_boundary]] = emits_edge[b[crosses_boundary]] = True
        emits_edge &= is_core

        a, b = a[one_core], b[one_core]
        border_rows, border_roots = np.divmod(
            np.unique(np.where(is_core[a], b * size + roots[a], a * size + roots[b])),
            size,
        )
        label_counts = np.bincount(border_rows, minlength=size)
        rows = np.append(np.flatnonzero(label_counts == 0), border_rows)
        labels = np.append(roots[label_counts == 0], border_roots)
        rows, labels = (
            rows[output_mask := (is_home | emits_edge)[rows]],
            labels[output_mask],
        )
        new_columns = {
            "setting": np.full(len(rows), setting, np.int32),
            "n_neighbors": neighbor_counts[rows],
            "core": is_core[rows],
            "name": pa.array(ids[labels], mask=~is_core[labels]),
            "shared": label_counts[rows] > 1,
            "links": emits_edge[rows],
        }
        results.append(
            pa.table(
                [*table.take(rows).columns, *new_columns.values()],
                [*table.column_names, *new_columns],
            )
        )
    return pa.concat_tables(results)


def _find_neighbor_pairs(
    table: pa.Table, params: Density
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the distance for each unordered pair of a tile's points within ``eps``."""
    reach = params.reach
    cx, cy = (
        indices - indices.min()
        for indices in (table["cx"].to_numpy(), table["cy"].to_numpy())
    )
    height = cy.max() + reach + 1
    order = np.argsort(cell_ids := cx * height + cy)
    cell_ids = cell_ids[order]
    x = table["x"].to_numpy()[order]
    y = table["y"].to_numpy()[order]

    # After sorting by cell, a point's candidate neighbours in each grid column form a contiguous row range.
    query_cells = (cell_ids + height * np.arange(reach + 1)[:, None]).ravel()
    starts = np.searchsorted(cell_ids, query_cells - reach)
    stops = np.searchsorted(cell_ids, query_cells + reach, "right")
    starts[: len(cell_ids)] = np.arange(1, len(cell_ids) + 1)
    lengths = stops - starts
    split_indices = np.searchsorted(
        lengths.cumsum(), np.arange(_CHUNK_PAIRS, lengths.sum(), _CHUNK_PAIRS)
    )

    pair_chunks = []
    for range_ids in np.split(np.arange(len(lengths)), split_indices):
        range_lengths = lengths[range_ids]
        a = np.repeat(range_ids % len(cell_ids), range_lengths)
        b = np.arange(len(a)) + np.repeat(
            starts[range_ids] - (range_lengths.cumsum() - range_lengths), range_lengths
        )
        distances = np.sqrt(np.square(x[a] - x[b]) + np.square(y[a] - y[b]))
        in_radius = distances <= params.eps
        pair_chunks.append(
            (order[a[in_radius]], order[b[in_radius]], distances[in_radius])
        )
    return tuple(map(np.concatenate, zip(*pair_chunks)))
