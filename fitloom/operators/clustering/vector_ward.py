"""Exact Ward dendrogram for vectors of any dimension, built from a nearest-neighbour graph stored as a DataFrame.

Under Ward's cost, a merge never moves a cluster closer to a third one. All mutual nearest neighbours can therefore
merge in parallel, and only the links pointing to them need to be recomputed (Sumengen et al., 2021).
In each round, a cluster with no known nearest neighbour searches its own tile, then only the tiles that could contain
a cheaper one. If no other tile could, it merges locally. The result is identical to merging one pair at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fitloom import storage
from fitloom.functions.columns import as_column
from fitloom.operators.blocks import matrix_to_arrow, map_groups, arrow_to_matrix
from fitloom.operators.clustering import vector_cells
from fitloom.operators.clustering.components import connected_components
from fitloom.operators.clustering.vector_cells import (
    ROUNDING,
    Departure,
    Layout,
    fit_layout,
    meet,
)
from fitloom.operators.clustering.vector_screen import Screen
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import add_global_row_number, add_group_row_number
from fitloom.operators.reshape import union_all
from fitloom.session import session_setting

log = logging.getLogger(__name__)

# A cluster is identified by its lowest member id. ``sums`` holds the summed offsets from ``anchor``, one of its
# vectors, so that rounding does not break cost ties. ``cost`` is the cost of merging with ``nearest``, or infinity
# while that is unknown. The ``level`` columns hold the cost and the two cluster ids of its last merge. A row with
# ``gone`` set is a tombstone that records a merge.
_CLUSTER_SCHEMA = (
    "id bigint, size bigint, anchor array<double>, sums array<double>, nearest bigint, cost double, "
    "level double, level_a bigint, level_b bigint, gone boolean"
)
_LEVEL_COLUMNS = ["level", "level_a", "level_b"]
_SLAB_PAIRS, _SLAB_ASKERS = 1 << 18, 1 << 14
# Each round is materialized, so its shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_ward_dendrogram(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one row ``(step, name_a, name_b, size, cost)`` per Ward merge.

    Keys must be unique integers, and vectors must be finite and of equal length. A cluster's name is its lowest
    key, and ``name_a < name_b``. Cost ties are broken by the lowest names.
    """
    anchor_col = as_column(vector).cast("array<double>").alias("anchor")
    points = df.select(as_column(key).cast("bigint").alias("member"), anchor_col)
    sites, cluster_count = storage.materialize_with_count(
        points.groupBy("anchor").agg(
            F.min("member").alias("id"), count("*").alias("size")
        )
    )
    # Duplicate vectors merge one at a time, at zero cost, into the copy with the lowest key.
    duplicates = (
        lookup_join(points, sites.filter("size > 1"), "anchor")
        .filter("member != id")
        .select("id", "member")
    )
    level_exprs = "0d AS level", "id AS level_a", "member AS level_b"
    ranked_duplicates = add_group_row_number(duplicates, ["member"], by=["id"])
    merge_dfs = [
        ranked_duplicates.selectExpr(
            "id AS name_a", "member AS name_b", "position + 1 AS size", *level_exprs
        )
    ]

    initial_state_exprs = (
        "array_repeat(0d, size(anchor)) AS sums",
        "id AS nearest",
        "double('inf') AS cost",
        "0d AS level",
    )
    clusters = sites.selectExpr(
        "*", *initial_state_exprs, "id AS level_a", "id AS level_b", "false AS gone"
    )
    count_at_last_fit = np.inf
    while cluster_count > 1:
        if cluster_count <= max(count_at_last_fit / 2, vector_cells.FEWEST_VECTORS):
            centroid = zip_with(
                "anchor", "sums", lambda anchor, sums: anchor + sums / col("size")
            )
            layout = fit_layout(clusters.filter("NOT gone"), centroid, cluster_count)
            count_at_last_fit = cluster_count
        clusters, cluster_count = _run_merge_round(clusters, layout)
        merge_dfs.append(
            clusters.filter("gone").selectExpr(
                "nearest AS name_a", "id AS name_b", "size", *_LEVEL_COLUMNS
            )
        )
        log.info(
            "round %d in %d tiles leaves %d clusters",
            len(merge_dfs) - 1,
            layout.parts.sum(),
            cluster_count,
        )
    ordered_merges, _ = add_global_row_number(
        union_all(merge_dfs), [*_LEVEL_COLUMNS, "size"], "step"
    )
    return ordered_merges.selectExpr(
        "step", "name_a", "name_b", "size", "level AS cost"
    )


def cut_dendrogram(dendrogram: DataFrame, df: DataFrame, key: str, k: int) -> DataFrame:
    """Undo the last ``k - 1`` merges and assign each ``key`` a ``cluster``, numbered from 0 by lowest key."""
    if k < 1:
        raise ValueError(f"a tree cannot be cut into {k} clusters")
    edges = dendrogram.filter(col("step") <= dendrogram.count() - (k - 1)).selectExpr(
        "name_a AS a", "name_b AS b"
    )
    node_components = df.select(as_column(key).alias("node")).join(
        connected_components(edges, []), "node", "left"
    )
    cluster_names = storage.materialize(
        node_components.selectExpr("node", "coalesce(component, node) AS name")
    )
    cluster_ids, _ = add_global_row_number(
        cluster_names.filter("node = name").select("name"), ["name"]
    )
    return lookup_join(cluster_names, cluster_ids, "name").select(
        col("node").alias(key), expr("int(position - 1) AS cluster")
    )


def _run_merge_round(clusters: DataFrame, layout: Layout) -> tuple[DataFrame, int]:
    """Run one round and return the updated clusters, including tombstones, and the approximate number still active."""
    merged_ids = (
        clusters.filter("gone")
        .selectExpr("explode(array(id, nearest)) AS nearest", "true AS broken")
        .distinct()
    )
    active_clusters = lookup_join(
        clusters.filter("NOT gone"), merged_ids, "nearest", "left"
    )
    active_clusters = active_clusters.withColumn(
        "cost", expr("if(broken, double('inf'), cost)")
    ).drop("broken")
    merge_locally = partial(_merge_within_tile, layout)
    answer_queries = partial(_answer_neighbor_queries, layout)
    candidates = meet(
        active_clusters,
        layout,
        lambda batch: _compute_centroids(_to_structured_array(batch)),
        merge_locally,
        answer_queries,
        _CLUSTER_SCHEMA,
    )

    state_aggs = [
        first(name, ignorenulls=True).alias(name)
        for name in candidates.drop("id", "cost", "nearest").columns
    ]
    best_links = (
        candidates.groupBy("id")
        .agg(F.min(struct("cost", "nearest")).alias("link"), *state_aggs)
        .select("*", "link.*")
    )
    bucket = pmod(
        xxhash64(least("id", "nearest"), greatest("id", "nearest")),
        int(layout.parts.sum()),
    )
    updated_clusters = map_groups(
        best_links.drop("link").withColumn("bucket", bucket),
        ["bucket"],
        _merge_bucket,
        _CLUSTER_SCHEMA,
    )

    active_id = when(~col("gone"), col("id"))
    metric_exprs = {
        "left": count(active_id),
        "several": F.min(active_id) < F.max(active_id),
        "merges": count_if("gone"),
    }
    with session_setting(clusters.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        materialized, metrics = storage.materialize_with_metrics(
            updated_clusters, **metric_exprs
        )
    if metrics["several"] and not metrics["merges"]:
        raise ArithmeticError(
            "the vectors lie too far apart for their squared distances to be compared"
        )
    return materialized, metrics["left"] if metrics["several"] else 1


def _merge_within_tile(layout: Layout, tile: pa.RecordBatch) -> Departure:
    """Apply the merges that no other tile can affect.

    Clusters whose nearest neighbour may be in another tile are sent there as queries.
    """
    clusters = _to_structured_array(tile)
    index = _ClusterIndex(layout, clusters)
    is_resolved = clusters["cost"] < np.inf
    pending_rows = np.flatnonzero(~is_resolved)
    while len(pending_rows):
        clusters["cost"][pending_rows] = np.inf
        clusters[pending_rows] = relinked = index.linked(
            clusters.take(pending_rows), pending_rows
        )
        is_resolved[pending_rows] = _reach(relinked) < layout.clearance(
            _compute_centroids(relinked)
        )
        a, b = _merge_mutual_nearest(clusters, is_resolved)
        index.update(np.append(a, b))
        has_stale_link = np.isin(clusters["nearest"], clusters["id"][np.append(a, b)])
        pending_rows = np.flatnonzero(has_stale_link & ~clusters["gone"])
    unresolved = clusters[~is_resolved & ~clusters["gone"]]
    return Departure(
        clusters, unresolved, _compute_centroids(unresolved), _reach(unresolved)
    )


def _answer_neighbor_queries(
    layout: Layout, clusters: np.ndarray, arrivals: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the tile's clusters, then a link-only row for each query that finds a better neighbour in this tile."""
    index = _ClusterIndex(layout, clusters)
    local_batch = _to_record_batch(clusters)
    yield local_batch
    for queries in arrivals:
        relinked = index.linked(queries)
        improved = relinked[relinked["nearest"] != queries["nearest"]]
        null_columns = {
            field.name: pa.nulls(len(improved), field.type)
            for field in local_batch.schema
        }
        yield pa.record_batch(
            null_columns | {name: improved[name] for name in ("id", "nearest", "cost")}
        )


def _merge_bucket(table: pa.Table) -> pa.Table:
    clusters = _to_structured_array(table.sort_by("id"))
    _merge_mutual_nearest(clusters, clusters["cost"] < np.inf)
    return pa.table(_to_record_batch(clusters))


def _merge_mutual_nearest(
    clusters: np.ndarray, is_resolved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge, in place, all resolved clusters that are mutual nearest neighbours at the same cost.

    ``clusters`` must be sorted by id. Returns the row indices of the surviving and the absorbed clusters.
    """
    ids = clusters["id"]
    nearest = clusters["nearest"]
    is_eligible = is_resolved & ~clusters["gone"]
    a = np.flatnonzero(is_eligible & (ids < nearest))
    b = np.searchsorted(ids, nearest[a]).clip(max=len(ids) - 1)
    is_mutual = (
        is_eligible[b]
        & (ids[b] == nearest[a])
        & (nearest[b] == ids[a])
        & (clusters["cost"][a] == clusters["cost"][b])
    )
    a, b = a[is_mutual], b[is_mutual]
    survivors, absorbed = clusters[a], clusters[b]

    # A merge must never sort before its child merges, even if rounding makes its cost appear lower.
    merge_levels = np.rec.fromarrays(
        [survivors["cost"], survivors["id"], absorbed["id"]], names=_LEVEL_COLUMNS
    )
    survivors[_LEVEL_COLUMNS] = absorbed[_LEVEL_COLUMNS] = np.sort(
        np.stack(
            [merge_levels, survivors[_LEVEL_COLUMNS], absorbed[_LEVEL_COLUMNS]],
            dtype=merge_levels.dtype,
        ),
        axis=0,
    )[-1]
    survivors["sums"] += absorbed["sums"] + absorbed["size"][:, None] * (
        absorbed["anchor"] - survivors["anchor"]
    )
    survivors["size"] = absorbed["size"] = survivors["size"] + absorbed["size"]
    absorbed["gone"] = True
    clusters[a], clusters[b] = survivors, absorbed
    return a, b


class _ClusterIndex:
    """Nearest-neighbour index over a tile's clusters, which may be modified in place."""

    def __init__(self, layout: Layout, clusters: np.ndarray) -> None:
        self._clusters = clusters
        self._origin = np.median(
            clusters["anchor"][:: len(clusters) // 512 + 1], axis=0
        )
        self._offsets, self._floors = self._prepared(clusters)
        self._screen = Screen(layout.axes, self._offsets, 1 / clusters["size"])

    def update(self, rows: np.ndarray) -> None:
        """Refresh the index entries of the modified clusters at ``rows``."""
        self._offsets[rows], self._floors[rows] = self._prepared(self._clusters[rows])
        self._screen.update(rows, self._offsets[rows], 1 / self._clusters["size"][rows])

    def linked(
        self, queries: np.ndarray, local_rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a copy of ``queries``, with each link replaced if this tile contains a better neighbour.

        For queries from this tile, ``local_rows`` gives their row indices. They search their own bounding box
        first, because its best match prunes most other boxes.
        """
        queries = queries.copy()
        offsets, min_sq_norms = self._prepared(queries)

        def update_links(query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
            chunk_size = _SLAB_PAIRS // len(candidate_rows) + 1
            for chunk in (
                query_rows[start : start + chunk_size]
                for start in range(0, len(query_rows), chunk_size)
            ):
                links = self._best_links(
                    queries.take(chunk),
                    offsets[chunk],
                    min_sq_norms[chunk],
                    candidate_rows,
                )
                queries["cost"][chunk], queries["nearest"][chunk] = links

        screen = self._screen
        query_boxes = np.full(len(queries), -1)
        if local_rows is not None:
            query_boxes = screen.box_of[local_rows]
            for query_rows, candidate_rows in screen.at_home(local_rows):
                update_links(query_rows, candidate_rows)
        for query_rows, candidate_rows, *_ in screen.candidates(
            offsets, 1 / queries["size"], queries["cost"], _SLAB_ASKERS
        ):
            update_links(
                query_rows[query_boxes[query_rows] != screen.box_of[candidate_rows[0]]],
                candidate_rows,
            )
        return queries

    def _best_links(
        self,
        queries: np.ndarray,
        offsets: np.ndarray,
        min_sq_norms: np.ndarray,
        candidate_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and id of each query's best neighbour among its current link and the candidates.

        A matrix product gives a lower bound on every cost. Only costs that could be the minimum are computed exactly.
        """
        clusters = self._clusters
        candidate_ids = self._clusters["id"][candidate_rows]
        lower_bounds = (-2 * offsets) @ self._offsets[candidate_rows].T
        lower_bounds += self._floors[candidate_rows]
        lower_bounds += min_sq_norms[:, None]
        lower_bounds /= (
            1 / queries["size"][:, None] + 1 / clusters["size"][candidate_rows]
        )
        lower_bounds[queries["id"][:, None] == candidate_ids] = np.inf
        upper_bounds = np.minimum(
            queries["cost"],
            _compute_ward_costs(
                queries, clusters.take(candidate_rows[lower_bounds.argmin(axis=1)])
            ),
        )
        rows, columns = np.divmod(
            np.flatnonzero(
                lower_bounds <= upper_bounds.clip(max=np.finfo(float).max)[:, None]
            ),
            len(candidate_rows),
        )

        costs = np.empty(len(rows))
        chunk_size = _SLAB_PAIRS // offsets.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            costs[chunk] = _compute_ward_costs(
                queries.take(rows[chunk]), clusters.take(candidate_rows[columns[chunk]])
            )
        query_indices = np.append(np.arange(len(queries)), rows)
        costs = np.append(queries["cost"], costs)
        neighbor_ids = np.append(queries["nearest"], candidate_ids[columns])
        order = np.lexsort((neighbor_ids, costs, query_indices))
        best = order[np.searchsorted(query_indices[order], np.arange(len(queries)))]
        return costs[best], np.where(
            costs[best] < np.inf, neighbor_ids[best], queries["id"]
        )

    def _prepared(self, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return centroids relative to the tile's origin, and lower bounds on their squared norms.

        The bounds allow for rounding error and are infinite for tombstones.
        """
        mean_offsets = clusters["sums"] / clusters["size"][:, None]
        offsets = (clusters["anchor"] - self._origin) + mean_offsets
        min_sq_norms = (
            np.vecdot(offsets, offsets) * (1 - ROUNDING)
            - np.vecdot(mean_offsets, mean_offsets) * ROUNDING
        )
        return offsets, np.where(clusters["gone"], np.inf, min_sq_norms)


def _compute_ward_costs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Ward's cost for each row-aligned pair of clusters.

    The formula is symmetric and divides only once, so it is exact for points on a lattice.
    """
    size_a, size_b = (clusters["size"].astype(float)[:, None] for clusters in (a, b))
    scaled_diffs = size_a * size_b * (a["anchor"] - b["anchor"]) + (
        size_b * a["sums"] - size_a * b["sums"]
    )
    return (
        np.square(scaled_diffs).sum(axis=1)
        / (size_a * size_b * (size_a + size_b))[:, 0]
    )


def _reach(clusters: np.ndarray) -> np.ndarray:
    """Return each cluster's search radius, beyond which even a singleton would cost more than its current link."""
    return np.sqrt(clusters["cost"] * (1 + 1 / clusters["size"]))


def _compute_centroids(clusters: np.ndarray) -> np.ndarray:
    return clusters["anchor"] + clusters["sums"] / clusters["size"][:, None]


def _to_structured_array(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert Arrow rows matching ``_CLUSTER_SCHEMA`` to a NumPy structured array."""
    columns = {
        name: (
            arrow_to_matrix(batch[name])
            if sql_type.startswith("array")
            else batch[name].to_numpy(zero_copy_only=False)
        )
        for name, sql_type in map(str.split, _CLUSTER_SCHEMA.split(", "))
    }
    dtype = np.dtype(
        [(name, values.dtype, values.shape[1:]) for name, values in columns.items()],
        align=True,
    )
    return np.rec.fromarrays(columns.values(), dtype).view(dtype, np.ndarray)


def _to_record_batch(clusters: np.ndarray) -> pa.RecordBatch:
    columns = {name: clusters[name] for name in clusters.dtype.names}
    return pa.record_batch(
        {
            name: matrix_to_arrow(values) if values.ndim > 1 else values
            for name, values in columns.items()
        }
    )
