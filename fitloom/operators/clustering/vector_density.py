"""Exact density clustering (DBSCAN) of vectors of any dimension.

Vectors are deduplicated before distances are computed. Each tile first identifies the core points it can confirm
locally and represents each connected group of them by its lowest id, the root. A single range join then counts
neighbours and keeps the edges between roots where there are few of them. Only vectors in regions that still have too
many edges (``crowded``) are joined a second time, once all core points are known, to produce a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, expr, lit

from fitloom.functions.labels import NOISE
from fitloom.operators.clustering.components import (
    connected_components,
    find_component_roots,
)
from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.vector_pairs import PairChunks, map_near_pairs
from fitloom.operators.joins import lookup_join, star_join
from fitloom.operators.ranking import add_global_row_number
from fitloom.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# When two tiles are joined, keep their pairs only if there are at most this many per vector with a match.
PAIRS_PER_VECTOR = 16


def cluster_vectors(
    rows: DataFrame, key: str, vector: str, params: Density
) -> DataFrame:
    """Run DBSCAN and return ``n_neighbors``, ``role`` and ``cluster`` for each unique integer ``key``.

    Vectors must be finite and of equal length. Clusters are numbered from 1 in order of their lowest core
    point. A border point gets the lowest cluster among its neighbouring core points, and noise gets -1.
    """
    points = rows.select(key, col(vector).alias("vector"))
    distinct_vectors = points.groupBy("vector").agg(
        F.min(key).cast("bigint").alias("id"), count("*").alias("weight")
    )
    sites, site_count = materialize_with_count(distinct_vectors)
    count_neighbors = partial(_count, PAIRS_PER_VECTOR)
    schema = "a bigint, b bigint, n bigint, crowded boolean"
    add_roots = partial(_add_root_column, params.min_points)
    counts_and_edges = map_near_pairs(
        sites, site_count, params.radius, count_neighbors, schema, prepare=add_roots
    )

    aggregates = (
        F.sum("n").alias("n"),
        F.min("b").alias("root"),
        bool_or("crowded").alias("crowded"),
    )
    neighbor_stats = (
        counts_and_edges.filter("n > 0").groupBy(col("a").alias("id")).agg(*aggregates)
    )
    site_stats = sites.join(neighbor_stats, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    n_neighbors = col("weight") + coalesce("n", lit(0))
    site_stats = site_stats.withColumns(
        {"n_neighbors": n_neighbors, "core": n_neighbors >= params.min_points}
    )
    site_stats, metrics = materialize_with_metrics(
        site_stats, crowded=count_if("crowded")
    )
    crowded_sites = site_stats.filter("crowded").select("id", "vector", "core", "root")
    spanning_forest = map_near_pairs(
        crowded_sites,
        metrics["crowded"],
        params.radius,
        _link_core_points,
        "a bigint, b bigint",
    )
    pairs = counts_and_edges.filter("n = 0").select("a", "b").union(spanning_forest)

    clusters = _clusters(pairs, site_stats.filter("core AND id = root").select("id"))
    labelled = site_stats.join(clusters.withColumnRenamed("id", "root"), "root", "left")
    return lookup_join(
        points, labelled.select("vector", "n_neighbors", "core", "cluster"), "vector"
    ).select(
        key,
        "n_neighbors",
        expr(
            "CASE WHEN core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role"
        ),
        coalesce("cluster", lit(NOISE)).alias("cluster"),
    )


def _clusters(pairs: DataFrame, cores: DataFrame) -> DataFrame:
    """Return the ``cluster`` of every ``id`` that is a core point or adjacent to one."""
    pairs = pairs.union(cores.select("id", "id"))
    components = connected_components(
        star_join(
            pairs, [(cores.toDF(endpoint), endpoint) for endpoint in "ab"], "left_semi"
        ),
        [],
    )
    cluster_ids, _ = add_global_row_number(
        components.filter("node = component").select("component"),
        ["component"],
        "cluster",
    )
    core_clusters = materialize(
        lookup_join(components, cluster_ids, "component").selectExpr(
            "node AS b", "cluster"
        )
    )
    adjacent_clusters = lookup_join(
        pairs.union(pairs.select("b", "a")), core_clusters, "b"
    )
    return adjacent_clusters.groupBy(col("a").alias("id")).agg(
        F.min("cluster").alias("cluster")
    )


def _add_root_column(
    min_points: int, sites: pa.RecordBatch, pairs: PairChunks
) -> pa.RecordBatch:
    """Add ``root``, the lowest id reachable through pairs of sites already confirmed as core points.

    ``sites`` must be sorted by id.
    """
    weights = sites["weight"].to_numpy()
    roots = np.arange(len(sites))
    counts = weights.copy()
    for a, b in pairs:
        np.add.at(counts, a, weights[b])
        np.add.at(counts, b, weights[a])
        is_core_pair = np.minimum(counts[a], counts[b]) >= min_points
        roots = find_component_roots(
            len(sites), roots[a[is_core_pair]], roots[b[is_core_pair]]
        )[roots]
    return sites.append_column("root", sites["id"].take(roots))


def _count(
    pairs_per_vector: int, sites: pa.RecordBatch, pairs: PairChunks
) -> Iterator[pa.RecordBatch]:
    """Yield each matched site with its root and its neighbour count ``n`` within ``pairs``.

    Unless the batch is ``crowded``, also yield the deduplicated edges between roots, with ``n = 0``.
    """
    weights = sites["weight"].to_numpy()
    site_count = len(sites)
    roots, root_indices = np.unique(sites["root"].to_numpy(), return_inverse=True)
    counts, edge_keys = np.zeros(site_count, np.int64), np.zeros(0, np.int64)
    for a, b in pairs:
        np.add.at(counts, a, weights[b])
        np.add.at(counts, b, weights[a])
        if len(edge_keys) <= pairs_per_vector * site_count:
            a, b = root_indices[a], root_indices[b]
            edge_keys = np.sort(
                np.append(edge_keys, (a * site_count + b)[a != b]), kind="stable"
            )
            edge_keys = edge_keys[np.diff(edge_keys, prepend=-1) > 0]
    matched_rows = np.flatnonzero(counts)
    crowded = len(edge_keys) > pairs_per_vector * len(matched_rows)
    yield _build_result_batch(
        sites["id"].take(matched_rows),
        sites["root"].take(matched_rows),
        counts[matched_rows],
        crowded,
    )
    if not crowded:
        a, b = (
            pa.array(roots[indices]) for indices in np.divmod(edge_keys, site_count)
        )
        yield _build_result_batch(a, b, np.zeros(len(edge_keys), np.int64), crowded)


def _build_result_batch(
    a: pa.Array, b: pa.Array, counts: np.ndarray, crowded: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {"a": a, "b": b, "n": counts, "crowded": np.full(len(a), crowded)}
    )


def _link_core_points(
    sites: pa.RecordBatch, pairs: PairChunks
) -> Iterator[pa.RecordBatch]:
    """Yield the few core-to-border edges and a spanning forest of the core points, as pairs of root ids."""
    root_ids = sites["root"]
    is_core = sites["core"].to_numpy(zero_copy_only=False)
    roots = np.arange(len(sites))
    for a, b in pairs:
        is_core_pair = is_core[a] & is_core[b]
        is_border_pair = is_core[a] != is_core[b]
        roots = find_component_roots(
            len(sites), roots[a[is_core_pair]], roots[b[is_core_pair]]
        )[roots]
        yield pa.record_batch(
            {
                "a": root_ids.take(a[is_border_pair]),
                "b": root_ids.take(b[is_border_pair]),
            }
        )
    yield pa.record_batch({"a": root_ids, "b": root_ids.take(roots)}).filter(
        roots != np.arange(len(sites))
    )
