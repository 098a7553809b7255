"""2D radius searches, implemented as equi-joins on grid cells.

Points with equal coordinates are first deduplicated into one weighted *site*. Sites are then grouped by
cell, with their bounding box. Oversized cells are split recursively, so no single row or task holds an
entire dense region, and a search can resolve most of such a region from the bounding boxes alone.

Coordinates are in cell units. Callers scale them by a power of two, which is exact, so scaling does not
affect comparisons between a distance and its radius. Each ``layer`` is an independent plane.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from fitloom.operators.joins import lookup_join
from fitloom.operators.reshape import union_all
from fitloom.storage import materialize, materialize_with_count

_SPLIT_FACTOR = 8


def cell_index_sql(coordinate: str) -> str:
    """Return SQL for a coordinate's cell index. Values that could overflow a long are hashed to their own cell."""
    return f"if(abs({coordinate}) < 4e18, floor({coordinate}), xxhash64({coordinate}))"


def cells_in_radius_sql(low: str, high: str, radius: str) -> str:
    """Return SQL that explodes a coordinate range into one row per cell within ``radius`` of it."""
    padded_radius = f"({radius}) * 1.000001d"
    return f"explode(sequence({cell_index_sql(f'{low} - {padded_radius}')}, {cell_index_sql(f'{high} + {padded_radius}')}))"


def vector_norm_sql(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean norm. Both bounds and distances use it so that they round consistently."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Return one row per ``layer`` and position, with the lowest point id as ``site`` and the count as ``weight``."""
    return points.groupBy("layer", "x", "y").agg(
        F.min("point_id").alias("site"), F.count("*").alias("weight")
    )


def bounding_box_aggregates() -> list[Column]:
    """Return the bounding box aggregates ``x0, x1, y0, y1`` over ``x`` and ``y``."""
    return [
        F.expr(f"{agg_fn}({axis}) AS {axis}{suffix}")
        for axis in "xy"
        for suffix, agg_fn in enumerate(("min", "max"))
    ]


class CellIndex:
    """Spatial index over sites ``(layer, x, y, site, weight, radius)``, with at most ``max_leaf_size`` per leaf.

    The nodes at depth 0 are the grid cells. A node's id is its lowest site id, and ``radius`` is the
    maximum search radius that :meth:`around` supports in that layer.
    """

    def __init__(self, sites: DataFrame, max_leaf_size: int) -> None:
        self._leaves: list[DataFrame] = []
        self._crowded: list[DataFrame] = []
        first_site_aggs = [
            F.min("site").alias("node"),
            *(min_by(axis, "site").alias(f"node_{axis}") for axis in "xy"),
        ]
        node_aggs = [
            *first_site_aggs,
            F.sum("weight").alias("mass"),
            *bounding_box_aggregates(),
        ]
        site_list = F.expr(
            "collect_list(struct(x AS site_x, y AS site_y, weight AS site_weight, site AS site_id))"
        )

        keys = ["layer", "radius", "cx", "cy"]
        binned = sites.selectExpr(
            "*", f"{cell_index_sql('x')} AS cx", f"{cell_index_sql('y')} AS cy"
        )
        while True:
            node_stats = binned.groupBy(*keys).agg(
                *node_aggs, F.count("*").alias("size")
            )
            internal_nodes, count = materialize_with_count(
                node_stats.filter(col("size") > max_leaf_size).drop("size")
            )
            if count == 0:
                self._leaves.append(
                    materialize(
                        binned.groupBy(*keys).agg(*node_aggs, site_list.alias("sites"))
                    )
                )
                return
            flagged = materialize(
                lookup_join(
                    binned,
                    internal_nodes.withColumnRenamed("node", "crowd"),
                    keys,
                    "left",
                )
            )
            self._crowded.append(internal_nodes)
            self._leaves.append(
                flagged.filter("crowd IS NULL")
                .groupBy(*keys)
                .agg(*node_aggs, site_list.alias("sites"))
            )

            keys = ["layer", "parent", "cx", "cy"]
            scaled_exprs = {
                axis: f"({axis} - {axis}0) / greatest(x1 - x0, y1 - y0)"
                for axis in "xy"
            }
            subcell_exprs = [
                f"least(floor({expr} * {_SPLIT_FACTOR}), {_SPLIT_FACTOR - 1}) AS c{axis}"
                for axis, expr in scaled_exprs.items()
            ]
            sites_to_split = flagged.filter("crowd IS NOT NULL")
            binned = sites_to_split.selectExpr(
                "layer", "x", "y", "site", "weight", "crowd AS parent", *subcell_exprs
            )

    def cells(self) -> DataFrame:
        """Return every non-empty cell ``(layer, cx, cy)`` with its ``node`` and ``mass``."""
        root_nodes = [self._leaves[0], *self._crowded[:1]]
        return union_all(
            nodes.select("layer", "cx", "cy", "node", "mass") for nodes in root_nodes
        )

    def around(
        self, queries: DataFrame, select_to_expand: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join each query ``(layer, x, y, radius, ...)`` to the nodes within its radius.

        Queries are replicated along y and cells along x, so both sides grow by the width of the
        neighbourhood instead of one side by its area. See :meth:`inside` for the output columns.
        """
        cy_expr = cells_in_radius_sql("y", "y", "radius")
        replicated_queries = queries.selectExpr(
            "*", f"{cell_index_sql('x')} AS cx", f"{cy_expr} AS cy"
        )
        cx_expr = F.expr(cells_in_radius_sql("x0", "x1", "radius"))
        return self._search(
            replicated_queries,
            lambda cells: cells.withColumn("cx", cx_expr),
            select_to_expand,
        )

    def inside(
        self, queries: DataFrame, select_to_expand: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join each query to the nodes within its radius, searching only the query's cell ``(cx, cy)``.

        Each match has the query's columns, the node's ``mass`` and the node id of its cell (``root``).
        ``near`` and ``far`` bound the distance to all of the node's sites, and at least one site is no
        farther than ``within``. Leaf nodes list their ``sites``. Internal nodes do not; ``select_to_expand``
        selects the matches whose children are searched next.
        """
        return self._search(queries, lambda cells: cells, select_to_expand)

    def _search(
        self, queries: DataFrame, replicate_cells: Callable, select_to_expand: Callable
    ) -> DataFrame:
        query_columns = [name for name in queries.columns if name not in ("cx", "cy")]
        min_distance = vector_norm_sql(
            "greatest(x0 - x, x - x1, 0d)", "greatest(y0 - y, y - y1, 0d)"
        )
        max_distance = vector_norm_sql(
            "greatest(x - x0, x1 - x)", "greatest(y - y0, y1 - y)"
        )
        bounds = (
            f"{min_distance} AS near",
            f"{max_distance} AS far",
            f"{vector_norm_sql('x - node_x', 'y - node_y')} AS within",
        )

        def join_nodes(nodes: DataFrame, depth: int, extra_column: str) -> DataFrame:
            join_keys = ["layer", "parent"] if depth else ["layer", "cx", "cy"]
            columns = [
                *join_keys,
                "x0",
                "x1",
                "y0",
                "y1",
                "node_x",
                "node_y",
                "mass",
                extra_column,
            ]
            lookup = (
                nodes.select(*columns)
                if depth
                else replicate_cells(nodes).selectExpr(*columns, "node AS root")
            )
            joined = lookup_join(queries, lookup, join_keys).filter(
                f"{min_distance} <= radius"
            )
            return joined.selectExpr(
                *query_columns, "root", "mass", *bounds, extra_column
            )

        matches = [join_nodes(self._leaves[0], 0, "sites")]
        for depth, internal_nodes in enumerate(self._crowded):
            frontier = join_nodes(internal_nodes, depth, "node")
            matches.append(frontier.drop("node"))
            queries, count = materialize_with_count(
                select_to_expand(frontier).selectExpr(
                    *query_columns, "root", "node AS parent"
                )
            )
            if count == 0:
                break
            matches.append(join_nodes(self._leaves[depth + 1], depth + 1, "sites"))
        return union_all(matches)
