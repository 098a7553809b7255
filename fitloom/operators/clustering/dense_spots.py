"""Grid-based DBSCAN for regions that are too dense for one task (Gan and Tao, 2015).

Cells are small enough that any two points in the same cell are neighbours. If a cell has at least ``min_points``
points, all are core points, and a cell's core points belong to the same cluster. A dense region can therefore
be clustered cell by cell, from counts and bounding boxes, without enumerating its point pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    struct,
)

from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.grid import (
    CellIndex,
    cell_index_sql,
    deduplicate_points,
    vector_norm_sql,
)
from fitloom.operators.groups import repartition_by_keys
from fitloom.operators.joins import lookup_join
from fitloom.storage import materialize

LEAF_SITES = 256

_SITE_COLUMNS = ("layer", "radius", "x", "y", "site", "weight")
# Core sites in the same cell share a grouping key; each non-core site has its own.
_CONTACT_SOURCE_EXPRS = {
    "own_cx": cell_index_sql("x"),
    "own_cy": cell_index_sql("y"),
    "alone": "if(core, array(), array(site))",
}


def cluster_dense_regions(
    points: DataFrame, densities: Sequence[Density], count_all: bool
) -> tuple[DataFrame, DataFrame]:
    """Find the core points among ``(point_id, x, y, ...)`` and the connected core cells for each ``setting``.

    The first DataFrame has every point with ``n_neighbors``, ``core`` and ``names``, the labels of its own core
    cell or of those it borders. A cell's label is its smallest core point ID. Unless ``count_all`` is set, a core
    point's count may be a lower bound. The second DataFrame has the edges ``(setting, a, b)`` between those labels.
    """
    positions_df = materialize(
        repartition_by_keys(
            deduplicate_points(points.withColumn("layer", lit(0))), ["site"]
        )
    )
    sites_df = _classify_sites(positions_df, densities, count_all)
    reachable_df = _find_reachable_core_cells(sites_df)

    joined_df = lookup_join(
        sites_df, reachable_df.drop("core"), ["layer", *_CONTACT_SOURCE_EXPRS], "left"
    )
    labels_expr = "if(core, array(node), roots) AS names"
    site_labels_df = materialize(
        joined_df.selectExpr(
            "layer AS setting", "site", "n_neighbors", "core", labels_expr
        )
    )
    point_sites_df = lookup_join(
        points, positions_df.select("x", "y", "site"), ["x", "y"]
    )
    edges_df = reachable_df.filter("core").selectExpr(
        "layer AS setting", "node AS a", "explode(roots) AS b"
    )
    return lookup_join(point_sites_df, site_labels_df, "site").drop(
        "site"
    ), edges_df.filter("a <= b")


def _classify_sites(
    positions_df: DataFrame, densities: Sequence[Density], count_all: bool
) -> DataFrame:
    """Replicate the sites (distinct positions) into one layer per setting and add ``n_neighbors`` and ``core``."""
    layers = [
        struct(
            lit(setting).alias("layer"),
            lit(params.radius * params.scale).alias("radius"),
            *((col(axis) * params.scale).alias(axis) for axis in "xy"),
        )
        for setting, params in enumerate(densities)
    ]
    sites_df = materialize(
        positions_df.select("site", "weight", inline(array(*layers)))
    )
    index = CellIndex(sites_df, LEAF_SITES)
    min_points = get(lit([params.min_points for params in densities]), col("layer"))
    if count_all:
        counts_df = _count_neighbors(sites_df, index)
    else:
        dense_cells_df = (
            index.cells()
            .filter(col("mass") >= min_points)
            .selectExpr("layer", "cx", "cy", "mass AS n_neighbors")
        )
        site_cells_df = sites_df.selectExpr(
            "*", f"{cell_index_sql('x')} AS cx", f"{cell_index_sql('y')} AS cy"
        )
        joined_df = lookup_join(
            site_cells_df, dense_cells_df, ["layer", "cx", "cy"], "left"
        ).select(*_SITE_COLUMNS, "n_neighbors")
        sparse_df = joined_df.filter("n_neighbors IS NULL").select(*_SITE_COLUMNS)
        counts_df = joined_df.filter("n_neighbors IS NOT NULL").unionByName(
            _count_neighbors(sparse_df, index)
        )
    classified_df = counts_df.withColumn("core", col("n_neighbors") >= min_points)
    return materialize(
        classified_df.withColumns(
            {name: expr(sql) for name, sql in _CONTACT_SOURCE_EXPRS.items()}
        )
    )


def _count_neighbors(sites_df: DataFrame, index: CellIndex) -> DataFrame:
    candidates_df = index.around(
        sites_df, lambda dense_nodes_df: dense_nodes_df.filter("far > radius")
    )
    # Treat an index node entirely within the radius as a single weighted site at the query position.
    collapsed_node_expr = (
        "array(struct(x AS site_x, y AS site_y, mass AS site_weight, root AS site_id))"
    )
    pairs_df = candidates_df.selectExpr(
        *_SITE_COLUMNS, f"inline(if(far <= radius, {collapsed_node_expr}, sites))"
    )
    neighbors_df = pairs_df.filter(
        f"{vector_norm_sql('x - site_x', 'y - site_y')} <= radius"
    )
    return neighbors_df.groupBy(*_SITE_COLUMNS).agg(
        F.sum("site_weight").alias("n_neighbors")
    )


def _find_reachable_core_cells(sites_df: DataFrame) -> DataFrame:
    """Find the core cells within the radius (at most 49 ``roots``) of each cell's core sites and each non-core site."""
    keys = ["layer", *_CONTACT_SOURCE_EXPRS]

    def filter_unresolved(dense_nodes_df: DataFrame) -> DataFrame:
        linked_df = (
            dense_nodes_df.filter("within <= radius").select(*keys, "root").distinct()
        )
        return lookup_join(
            dense_nodes_df, materialize(linked_df), [*keys, "root"], "left_anti"
        )

    core_index = CellIndex(sites_df.filter("core").select(*_SITE_COLUMNS), LEAF_SITES)
    candidates_df = core_index.around(
        sites_df.drop("weight", "n_neighbors"), filter_unresolved
    )
    distance_expr = vector_norm_sql("x - other.site_x", "y - other.site_y")
    reachable_df = candidates_df.filter(
        f"within <= radius OR exists(sites, other -> {distance_expr} <= radius)"
    )
    grouped_df = reachable_df.groupBy(*keys, "core").agg(
        F.min("site").alias("node"), collect_set("root").alias("roots")
    )
    return materialize(grouped_df)
