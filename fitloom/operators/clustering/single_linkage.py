"""Exact single-linkage clustering of 2D points at any scale.

Only the last few merges determine the result, so the full spanning tree is never built. Progressively
finer grids bound the distance at which ``k`` clusters remain. Points much closer than that are merged
by grid adjacency into connected components (the ``piece`` column), and exact distances are computed
only between nearby components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    row_number,
)

from fitloom.operators.blocks import map_batches
from fitloom.operators.clustering.components import (
    connected_components,
    assign_cluster_ids,
)
from fitloom.operators.clustering.grid import (
    CellIndex,
    bounding_box_aggregates,
    cell_index_sql,
    cells_in_radius_sql,
    deduplicate_points,
    vector_norm_sql,
)
from fitloom.operators.clustering.spanning import EDGE_ORDER, select_spanning_edges
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import get_first_per_group
from fitloom.operators.reshape import union_all
from fitloom.storage import materialize, materialize_with_metrics

LEAF_SITES = 2048

_LEVELS_PER_PASS = 12
_MIN_LEVEL = -1000
# Components are built two levels below the coarsest grid with at least k groups of adjacent cells.
# In cell units at that level, the last merge is longer than 4, any merge within a component is shorter
# than 2 * sqrt(2), and all required merges are shorter than 16 * sqrt(2), the maximum distance across
# adjacent cells in a grid with too few groups.
_COMPONENT_LEVELS = 2
_SEARCH_RADIUS_CELLS = 23


def single_linkage(points: DataFrame, k: int, ties_by_name: bool = False) -> DataFrame:
    """Assign a ``cluster`` to each finite point ``(layer, point_id, x, y)``.

    Each layer is split into ``k`` clusters, numbered from 0 in order of their lowest point id. Layers
    with fewer than ``k`` points produce no rows. Distance ties are broken by the lowest point ids, or
    by the lowest cluster names if ``ties_by_name`` is set.
    """
    points = points.select("layer", "point_id", "x", "y")
    layers = (
        points.groupBy("layer")
        .agg(count("*").alias("size"), *bounding_box_aggregates())
        .where(col("size") >= k)
    )
    cells, levels, degenerate_layers = _find_grid_components(points, layers, k)

    edges = select_spanning_edges(
        _compute_component_distances(points, cells, levels, k), ties_by_name
    )
    self_loops = cells.where("node = piece").selectExpr(
        "layer", "piece AS a", "piece AS b"
    )
    clusters = connected_components(edges.unionByName(self_loops), ["layer"])
    cluster_ids = assign_cluster_ids(
        clusters.selectExpr("layer", "node AS piece", "component AS name"),
        "layer",
        "piece",
    )
    cell_clusters = materialize(
        lookup_join(cells, cluster_ids, ["layer", "piece"]).select(
            "layer", "cx", "cy", "cluster"
        )
    )
    labelled = lookup_join(
        _assign_grid_cells(points, levels), cell_clusters, ["layer", "cx", "cy"]
    )
    labelled = labelled.select("layer", "point_id", "cluster")
    return (
        labelled
        if degenerate_layers is None
        else labelled.unionByName(
            _split_duplicate_points(lookup_join(points, degenerate_layers, "layer"), k)
        )
    )


def _split_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Cluster layers that have fewer than ``k`` distinct positions.

    Each position forms a cluster, and the duplicates that would merge last become singleton clusters.
    """
    with_sites = lookup_join(
        points, materialize(deduplicate_points(points)), ["layer", "x", "y"]
    )
    reverse_rank = row_number().over(
        Window.partitionBy("layer").orderBy(desc("site"), desc("point_id"))
    )
    last_duplicates = (
        with_sites.where("point_id != site")
        .withColumn("from_end", reverse_rank)
        .where(col("from_end") <= k)
    )
    singletons = materialize(
        last_duplicates.where(f"from_end <= {k} - n_sites").selectExpr(
            "layer", "point_id", "true AS alone"
        )
    )
    flagged = lookup_join(with_sites, singletons, ["layer", "point_id"], "left")
    cluster_names = materialize(
        flagged.selectExpr("layer", "point_id", "if(alone, point_id, site) AS name")
    )
    return assign_cluster_ids(cluster_names, "layer", "point_id")


def _assign_grid_cells(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Rescale ``x`` and ``y`` by the layer's cell size, ``2 ** level``, and add cell indices ``cx`` and ``cy``."""
    scaled = lookup_join(
        rows, levels.selectExpr("layer", "level", "pow(2, -level) AS scale"), "layer"
    )
    scaled = scaled.withColumns({axis: col(axis) * col("scale") for axis in "xy"}).drop(
        "scale"
    )
    return scaled.selectExpr(
        "*", f"{cell_index_sql('x')} AS cx", f"{cell_index_sql('y')} AS cy"
    )


def _find_grid_components(
    points: DataFrame, layers: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Search progressively finer grids for the first with at least ``k`` groups of adjacent cells.

    Each pass evaluates ``_LEVELS_PER_PASS`` levels. Returns the occupied cells with their component
    (``piece``); each layer's ``level`` and ``n_pieces``; and the layers with fewer than ``k`` distinct
    positions with their ``n_sites``, or ``None`` if there are no such layers.
    """
    half_span = "greatest(x1 / 2 - x0 / 2, y1 / 2 - y0 / 2)"
    initial_level_sql = (
        f"int(coalesce(ceil(log2({half_span})), 0)) + 2 - {_LEVELS_PER_PASS} AS level"
    )
    pending_layers = materialize(layers.selectExpr("layer", initial_level_sql))
    cell_dfs = []
    level_dfs = []
    degenerate_dfs = []
    while True:
        pyramid = _group_adjacent_cells(_assign_grid_cells(points, pending_layers))
        layer_status, metrics = materialize_with_metrics(
            _select_grid_levels(pyramid, k),
            short=bool_or("short"),
            lowest=expr("min(if(settled OR short, null, finest))"),
        )
        level_sql = f"enough - {_COMPONENT_LEVELS}"
        resolved_layers = layer_status.where("settled").selectExpr(
            "layer", f"{level_sql} AS level", f"counts[{level_sql}] AS n_pieces"
        )
        level_dfs.append(resolved_layers)
        cell_dfs.append(
            lookup_join(pyramid, resolved_layers, ["layer", "level"], "left_semi")
        )
        if metrics["short"]:
            degenerate_dfs.append(
                layer_status.where("short").selectExpr(
                    "layer", "counts[finest] AS n_sites"
                )
            )
        if metrics["lowest"] is None:
            return (
                union_all(cell_dfs),
                union_all(level_dfs),
                union_all(degenerate_dfs) if degenerate_dfs else None,
            )
        if metrics["lowest"] < _MIN_LEVEL:
            raise ValueError("the points lie too close together to be told apart")
        next_level_sql = f"coalesce(enough, unsplit) + 1 - {_LEVELS_PER_PASS} AS level"
        pending_layers = layer_status.where("NOT (settled OR short)").selectExpr(
            "layer", next_level_sql
        )


def _select_grid_levels(pyramid: DataFrame, k: int) -> DataFrame:
    """Find each layer's coarsest level with at least ``k`` components (``enough``).

    The fallback, ``unsplit``, is the finest level guaranteed not to split any existing component.
    """
    span = expr("greatest(max(x1) - min(x0), max(y1) - min(y0)) AS span")
    component_spans = pyramid.groupBy("layer", "level", "piece").agg(span)
    level_stats = component_spans.groupBy("layer", "level").agg(
        count("*").alias("n_pieces"), F.max("span").alias("span")
    )
    layer_stats = level_stats.groupBy("layer").agg(
        expr(f"max(if(n_pieces >= {k}, level, null)) AS enough"),
        expr("min(level) AS finest"),
        expr("min_by(span, level) AS widest"),
        expr("map_from_entries(collect_list(struct(level, n_pieces))) AS counts"),
    )
    return layer_stats.selectExpr(
        "*",
        "finest + int(least(0, ceil(log2(widest)))) AS unsplit",
        f"coalesce(enough - {_COMPONENT_LEVELS} >= finest, false) AS settled",
        "enough IS NULL AND widest = 0 AS short",
    )


def _group_adjacent_cells(gridded_points: DataFrame) -> DataFrame:
    """Return the occupied cells at the input level and coarser levels, labelled by connected component."""
    cell_keys = ["layer", "level", "cx", "cy"]
    bbox_aggs = {"x0": "min", "x1": "max", "y0": "min", "y1": "max"}
    finest_cells = gridded_points.groupBy(*cell_keys).agg(
        F.min("point_id").alias("node"),
        count("*").alias("size"),
        *bounding_box_aggregates(),
    )
    rescaled_cells = finest_cells.selectExpr(
        "*", f"explode(sequence(0, {_LEVELS_PER_PASS - 1})) AS up"
    ).selectExpr(
        "layer",
        "level + up AS level",
        "node",
        "size",
        *(f"{bound} / pow(2, up) AS {bound}" for bound in bbox_aggs),
    )
    grouped = rescaled_cells.selectExpr(
        "*", f"{cell_index_sql('x0')} AS cx", f"{cell_index_sql('y0')} AS cy"
    ).groupBy(*cell_keys)
    cell_aggs = {"node": "min", "size": "sum", **bbox_aggs}
    cells = materialize(
        grouped.agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in cell_aggs.items()
            )
        )
    )

    offsets_sql = "inline(array(struct(0, 0), struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))) AS (dx, dy)"
    neighbors = cells.selectExpr("*", offsets_sql).selectExpr(
        "layer", "level", "cx + dx AS cx", "cy + dy AS cy", "node AS a"
    )
    components = connected_components(
        neighbors.join(cells.withColumnRenamed("node", "b"), cell_keys),
        ["layer", "level"],
    )
    return materialize(
        cells.join(
            components.withColumnRenamed("component", "piece"),
            ["layer", "level", "node"],
        )
    )


def _compute_component_distances(
    points: DataFrame, cells: DataFrame, levels: DataFrame, k: int
) -> DataFrame:
    """Return the shortest edge between each pair of components ``a < b`` within the search radius.

    The ``needed`` column holds the number of merges the layer still requires.
    """
    pair_keys = ["layer", "a", "b"]

    def prune_candidates(bounds: DataFrame) -> DataFrame:
        upper_bounds = materialize(
            bounds.groupBy(*pair_keys).agg(F.min("within").alias("best"))
        )
        candidates = lookup_join(bounds, upper_bounds, pair_keys).where("near <= best")
        return candidates.withColumn("radius", least("radius", "best")).drop("best")

    gridded_points = _assign_grid_cells(points, levels).select(
        "layer", "cx", "cy", "point_id", "x", "y"
    )
    sites = deduplicate_points(_filter_boundary_points(gridded_points)).selectExpr(
        "*", f"{cell_index_sql('x')} AS cx", f"{cell_index_sql('y')} AS cy"
    )
    sites = materialize(
        _filter_boundary_points(sites.sortWithinPartitions("layer", "cx", "cy"))
    )
    index = CellIndex(sites.drop("cx", "cy").withColumn("radius", lit(0.0)), LEAF_SITES)

    cell_pairs = materialize(
        prune_candidates(
            _find_candidate_cell_pairs(cells).withColumn(
                "radius", lit(float(_SEARCH_RADIUS_CELLS))
            )
        ).drop("near", "within")
    )
    queries = lookup_join(sites, cell_pairs, ["layer", "cx", "cy"])
    matches = index.inside(
        queries.selectExpr(
            *pair_keys, "x", "y", "site", "radius", "to_cx AS cx", "to_cy AS cy"
        ),
        prune_candidates,
    )
    distance_sql = vector_norm_sql("x - site_x", "y - site_y")
    within_radius = matches.selectExpr(
        *pair_keys, "x", "y", "site", "radius", "inline(sites)"
    ).where(f"{distance_sql} <= radius")
    endpoint_exprs = ["least(site, site_id) AS low", "greatest(site, site_id) AS high"]
    shortest_edges = get_first_per_group(
        within_radius.selectExpr(
            *pair_keys, f"{distance_sql} AS distance", *endpoint_exprs
        ),
        pair_keys,
        EDGE_ORDER,
    )
    return lookup_join(
        shortest_edges, levels.selectExpr("layer", f"n_pieces - {k} AS needed"), "layer"
    )


def _filter_boundary_points(gridded_points: DataFrame) -> DataFrame:
    return map_batches(
        gridded_points,
        lambda batches: map(_drop_interior_points, batches),
        gridded_points.schema,
    )


def _drop_interior_points(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop points that have another point from the same cell in each of the eight octants around them.

    Any position farther away than the cell's diameter is closer to one of those eight points, so an
    interior point cannot be the endpoint of an edge that affects the result. This reduces dense cells
    to their boundary points before any shuffle.
    """
    x, y = (batch[axis].to_numpy() - np.floor(batch[axis].to_numpy()) for axis in "xy")
    cell_ids = (
        batch.select(["layer", "cx", "cy"])
        .to_pandas()
        .groupby(["layer", "cx", "cy"])
        .ngroup()
        .to_numpy()
    )
    is_boundary = np.zeros(len(batch), bool)
    for u, v in (
        (x, y),
        (x, -y),
        (-x, y),
        (-x, -y),
        (y, x),
        (y, -x),
        (-y, x),
        (-y, -x),
    ):
        # Another point lies in this octant if it has both a larger v and a larger u - v.
        order = np.argsort(8 * cell_ids - v)
        diagonal = (8 * cell_ids + u - v)[order]
        is_boundary[
            order[
                np.append(
                    True, diagonal[1:] >= np.maximum.accumulate(diagonal)[:-1] - 1e-9
                )
            ]
        ] = True
    return batch.filter(is_boundary)


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return pairs of cells from different components that are within the search radius.

    Each pair is directed from the cell with fewer points, ``(cx, cy)``, to the other, ``(to_cx, to_cy)``.
    """
    cell_struct = "struct(piece, size, cx, cy, x0, x1, y0, y1)"
    bucket_size = 8
    x = f"x0 / {bucket_size}"
    y = f"y0 / {bucket_size}"
    radius = f"{_SEARCH_RADIUS_CELLS + 1} / {bucket_size}"
    left = cells.selectExpr(
        "layer",
        f"{cell_struct} AS p",
        f"{cell_index_sql(x)} AS gx",
        f"{cells_in_radius_sql(y, y, radius)} AS gy",
    )
    right = cells.selectExpr(
        "layer",
        f"{cell_struct} AS q",
        f"{cells_in_radius_sql(x, x, radius)} AS gx",
        f"{cell_index_sql(y)} AS gy",
    )
    min_distance_sql = vector_norm_sql(
        "greatest(p.x0 - q.x1, q.x0 - p.x1, 0d)",
        "greatest(p.y0 - q.y1, q.y0 - p.y1, 0d)",
    )
    max_distance_sql = vector_norm_sql(
        "greatest(p.x1 - q.x0, q.x1 - p.x0)", "greatest(p.y1 - q.y0, q.y1 - p.y0)"
    )
    pairs = left.join(right, ["layer", "gx", "gy"]).where(
        f"p.piece < q.piece AND {min_distance_sql} <= {_SEARCH_RADIUS_CELLS}"
    )
    return pairs.selectExpr(
        "layer",
        "p.piece AS a",
        "q.piece AS b",
        f"{min_distance_sql} AS near",
        f"{max_distance_sql} AS within",
        *(
            f"if(p.size <= q.size, p.{axis}, q.{axis}) AS {axis}"
            for axis in ("cx", "cy")
        ),
        *(
            f"if(p.size <= q.size, q.{axis}, p.{axis}) AS to_{axis}"
            for axis in ("cx", "cy")
        ),
    )
