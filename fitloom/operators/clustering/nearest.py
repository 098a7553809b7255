"""An exact 2D nearest-neighbour join, for tables of centres that grow with the data."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from fitloom.functions.numeric import uniform_hash
from fitloom.operators.blocks import map_batches
from fitloom.operators.clustering.grid import bounding_box_aggregates
from fitloom.operators.groups import ensure_parallelism
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import get_first_per_group
from fitloom.storage import materialize, materialize_with_count

BROADCAST_CENTRES = 200_000
TILE_CENTRES = 4096
TASK_POINTS = 500_000
_BRUTE_FORCE_PAIRS = 1 << 15


def join_nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Join points ``(point_id, x, y, ...)`` to centres ``(centre_id, x, y)``, adding the nearest ``centre_id`` and its ``distance``.

    Ties are broken by the lowest id. Up to ``BROADCAST_CENTRES`` centres are broadcast. Larger tables are
    partitioned into tiles around pivots sampled from the centres. The distance to the nearest pivot is an
    upper bound for each point, so only the tiles within that distance are searched.
    """
    centres, count = materialize_with_count(
        centres.groupBy("x", "y").agg(F.min("centre_id").alias("centre_id"))
    )
    if count <= BROADCAST_CENTRES:
        return _join_nearest_broadcast(ensure_parallelism(points, "point_id"), centres)

    tile_count = min(BROADCAST_CENTRES, count // TILE_CENTRES + 1)
    pivots = materialize(
        centres.orderBy(uniform_hash(0, "centre_id")).limit(tile_count)
    )
    pivot_assignments = _join_nearest_broadcast(
        centres.withColumnRenamed("centre_id", "member"), pivots
    )
    tiled_centres = materialize(
        pivot_assignments.selectExpr(
            "centre_id AS tile", "member AS centre_id", "x", "y"
        )
    )
    point_tiles = materialize(
        _find_candidate_tiles(
            _join_nearest_broadcast(points, pivots),
            tiled_centres.groupBy("tile").agg(*bounding_box_aggregates()),
        )
    )

    # Salt skewed tiles: spread their points over several buckets ("lanes") and replicate their centres to each.
    salt_counts = materialize(
        point_tiles.groupBy("tile").agg(ceil(F.count("*") / TASK_POINTS).alias("lanes"))
    )
    salted_points = lookup_join(point_tiles, salt_counts, "tile").withColumn(
        "lane", pmod(xxhash64("point_id"), col("lanes"))
    )
    salted_centres = lookup_join(tiled_centres, salt_counts, "tile").withColumn(
        "lane", expr("explode(sequence(0L, lanes - 1))")
    )
    columns = points.columns
    cogrouped = (
        salted_points.drop("lanes")
        .groupBy("tile", "lane")
        .cogroup(salted_centres.drop("lanes").groupBy("tile", "lane"))
    )
    matches = cogrouped.applyInArrow(
        lambda tile_points, tile_centres: _append_nearest_centre(
            tile_points.select(columns), tile_centres
        ),
        _schema(points),
    )
    return get_first_per_group(matches, ["point_id"], ["distance", "centre_id"]).select(
        *matches.columns
    )


def _schema(points: DataFrame) -> StructType:
    return (
        StructType([*points.schema]).add("centre_id", "long").add("distance", "double")
    )


def _join_nearest_broadcast(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Run the join by broadcasting the centres. The caller must ensure there are at most ``BROADCAST_CENTRES``."""
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres.toArrow())

    def assign_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(broadcast_centres.value):
            for table in _coalesce_batches(batches, len(broadcast_centres.value)):
                yield from _append_nearest_centre(
                    table, broadcast_centres.value
                ).to_batches()

    return map_batches(points, assign_nearest, _schema(points))


def _find_candidate_tiles(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return a row per point and ``tile`` whose bounding box is within the point's ``distance``. Each pivot has one box."""
    broadcast_boxes = points.sparkSession.sparkContext.broadcast(boxes.toArrow())

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = _extract_coordinates(broadcast_boxes.value, "x0", "y0")
        high = _extract_coordinates(broadcast_boxes.value, "x1", "y1")
        for table in _coalesce_batches(batches, len(low)):
            queries = _extract_coordinates(table)
            radii = table["distance"].to_numpy()
            for rows, tiles in _iter_candidate_boxes(queries, low, high, radii):
                coords = queries[rows, None]
                row_indices, tile_indices = np.nonzero(
                    _box_distance(coords, coords, low[tiles], high[tiles])
                    <= radii[rows, None]
                )
                matched_points = table.drop_columns(["centre_id", "distance"]).take(
                    rows[row_indices]
                )
                yield from matched_points.append_column(
                    "tile", broadcast_boxes.value["tile"].take(tiles[tile_indices])
                ).to_batches()

    return map_batches(
        points,
        route_to_tiles,
        points.drop("centre_id", "distance").schema.add("tile", "long"),
    )


def find_nearest_neighbors(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest target index (first on ties) and distance. Most pairs are pruned in low dimensions."""
    nearest_indices = np.zeros(len(queries), np.intp)
    distances = np.zeros(len(queries))
    for rows, candidates in _iter_candidate_boxes(queries, targets, targets):
        pair_distances = _euclidean_norm(queries[rows, None] - targets[candidates])
        nearest_indices[rows], distances[rows] = candidates[
            pair_distances.argmin(axis=1)
        ], pair_distances.min(axis=1)
    return nearest_indices, distances


def _append_nearest_centre(points: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("centre_id")
    nearest_indices, distances = find_nearest_neighbors(
        _extract_coordinates(points), _extract_coordinates(centres)
    )
    with_centre_id = points.append_column(
        "centre_id", centres["centre_id"].take(nearest_indices)
    )
    return with_centre_id.append_column("distance", pa.array(distances))


def _iter_candidate_boxes(
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    radii: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect the queries until each subset has few candidate boxes: those that could be nearest, or within ``radii``."""
    stack = [(np.arange(len(queries)), np.arange(len(low)))] if len(queries) else []
    while stack:
        rows, boxes = stack.pop()
        subset = queries[rows]
        query_low = subset.min(axis=0)
        query_high = subset.max(axis=0)
        if radii is None:
            upper_bound = _euclidean_norm(
                np.maximum(query_high - low[boxes], high[boxes] - query_low)
            ).min()
        else:
            upper_bound = radii[rows].max()
        boxes = boxes[
            _box_distance(query_low, query_high, low[boxes], high[boxes]) <= upper_bound
        ]
        if len(rows) == 1 or len(rows) * len(boxes) <= _BRUTE_FORCE_PAIRS:
            yield rows, boxes
        else:
            mid = len(rows) // 2
            rows = rows[
                np.argpartition(subset[:, np.argmax(query_high - query_low)], mid)
            ]
            stack += [(rows[:mid], boxes), (rows[mid:], boxes)]


def _box_distance(
    low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray
) -> np.ndarray:
    return _euclidean_norm(np.maximum(np.maximum(low_b - high_a, low_a - high_b), 0))


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(reduce(add, map(np.square, np.moveaxis(offsets, -1, 0))))


def _extract_coordinates(table: pa.Table, x: str = "x", y: str = "y") -> np.ndarray:
    return np.column_stack([table[x].to_numpy(), table[y].to_numpy()])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``rows`` rows (except the last) to amortise the cost of pruning centres."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
