"""Near-duplicate clustering: LSH candidates, pruned with Bayesian bounds and verified on full shingle sets.

Only the connected components are needed, not every edge, so the cost stays linear for large duplicate groups:

1. Documents with identical shingle sets are collapsed into the one with the lowest id.
2. Each member of an LSH bucket is compared with the bucket's hub, the document with the lowest id.
3. If a hub's buckets still span several components, their members are compared across components.
   For large buckets, an exact prefix filter on the rarest shingles first narrows down the candidates.

Comparisons run in tiles of bounded size. A document is shuffled to a tile once, regardless of how many
candidates and shared bands it has there, and a tile emits only edges that merge two components.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from fitloom.llm.batches import Columns, map_keyed, map_text_chunks, numbers
from fitloom.llm.bloom import prefilter_by_keys, sift
from fitloom.llm.corpus import doc_id, store, pack_document, sanitized_text
from fitloom.llm.minhash import NUM_HASHES, SimilarityConfig
from fitloom.llm.prefix_filter import find_prefix_candidates
from fitloom.llm.words import lengths_to_offsets, concat_ranges, get_utf8_bytes
from fitloom.operators.clustering.components import connected_components
from fitloom.operators.joins import lookup_join, with_group_aggregates
from fitloom.session import use_small_batches

# Members per hub tile, and per side of a cross-component tile.
HUB_TILE, TILE_SIDE = 32, 128
# Prefix filtering applies to hubs with more than this many members outside their largest component.
CROWD = 128
EDGES_PER_TASK = 10_000
# Bytes of text whose shingle sets a task caches at a time; the sets are about 25 times as large.
_CACHED_BYTES = 2 << 20
# Most tiles have two or three rows, so small tiles are pruned together in batches of about this many rows.
_TILE_BATCH_ROWS = 64
# Width of the band bitmask. With more bands than bits, some pairs are compared twice, which is harmless.
_BAND_BITS = 63
_CANDIDATES_SCHEMA = (
    "tile bigint, doc_id bigint, component bigint, partners array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` (the row has that id) per row.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words match
    nothing. Rows with the same id are treated as versions of one document and share its component. A row
    without an id only matches documents with an identical shingle set; if there are none, its component
    is null and it is kept. Other columns are ignored.

    Empty input returns no rows. Long texts are not split; verifying a pair holds two shingle sets in memory,
    each about 25 times the size of its text.
    """
    texts = docs.select(doc_id(), sanitized_text())
    rows = _collapse_exact_duplicates(texts, similarity)
    sketches = rows.filter(col("signature").isNotNull()).select(
        "doc_id", "n_shingles", "signature"
    )
    members = _assign_bucket_hubs(sketches, similarity.band_width)
    candidates = store(
        members.select(explode(array("doc_id", "hub")).alias("doc_id")).distinct()
    )
    with use_small_batches(docs.sparkSession):
        sketches, texts = (
            store(prefilter_by_keys(df, candidates, "doc_id"))
            for df in (sketches, texts)
        )
    if texts.count() > texts.select("doc_id").distinct().count():
        # Deduplicate first: all copies of a row would land in the same tiles and be compared with every copy of its candidates.
        sketches, texts = store(sketches.distinct()), store(texts.distinct())

    def find_components(assignments: DataFrame) -> DataFrame:
        with_sketches = assignments.join(sketches, "doc_id")
        pruned_candidates = store(
            map_keyed(
                with_sketches,
                "tile",
                partial(_prune_candidates, similarity),
                _CANDIDATES_SCHEMA,
                _TILE_BATCH_ROWS,
            )
        )
        with_texts = pruned_candidates.join(
            prefilter_by_keys(texts, pruned_candidates, "doc_id"), "doc_id"
        )
        edges = map_keyed(
            with_texts,
            "tile",
            partial(_verify_candidates, similarity),
            "a bigint, b bigint",
        )
        return connected_components(edges, [], EDGES_PER_TASK)

    with use_small_batches(docs.sparkSession):
        hub_components = find_components(_build_hub_tiles(members))
        merged_components = find_components(
            _build_cross_component_tiles(members, hub_components, texts, similarity)
        )
    labelled = _relabel_nodes(
        _relabel_nodes(rows.select("doc_id", "n_shingles", "node"), hub_components),
        merged_components,
    )
    is_representative = col("doc_id").eqNullSafe(col("node"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("node").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, preserving all columns.

    Null texts, texts without words and rows without an id are all retained. If several rows share
    a retained id, only the one whose text sorts first is kept.
    """
    duplicate_ids = store(
        cluster_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    rows = docs.select(doc_id(), pack_document(docs))
    representatives = rows.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("document.text"))
    )
    deduplicated = (
        representatives.withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    return deduplicated.union(rows.filter(col("doc_id").isNull())).select("document.*")


def _collapse_exact_duplicates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each row a ``node``, the lowest id with the same shingle set. Only that id keeps its signature."""
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
    sketches = store(
        map_text_chunks(
            texts,
            lambda chunk: (chunk["doc_id"], *similarity.sketch(chunk["text"])),
            schema,
        )
    )
    fingerprint_groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("fingerprint").alias("copies")
    )
    duplicate_groups = store(fingerprint_groups.filter("copies > 1").drop("copies"))
    possible_duplicates, unique_rows = sift(sketches, duplicate_groups, "fingerprint")
    joined = lookup_join(possible_duplicates, duplicate_groups, "fingerprint", "left")
    if unique_rows is not None:
        joined = joined.unionByName(unique_rows, allowMissingColumns=True)
    node = coalesce("node", "doc_id")
    signature = when(node == col("doc_id"), col("signature"))
    return store(
        joined.select(
            "doc_id", "n_shingles", node.alias("node"), signature.alias("signature")
        )
    )


def _assign_bucket_hubs(sketches: DataFrame, band_width: int) -> DataFrame:
    """Pair each document with every lower-id ``hub`` of its buckets, with the max ``size`` and a ``bands`` bitmask."""
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(NUM_HASHES // band_width - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_width + 1, band_width)
    )
    bands = bands.select(bucket.alias("bucket"), "doc_id", "band")
    members = with_group_aggregates(
        bands, "bucket", hub=F.min("doc_id"), size=count("*")
    ).filter("doc_id != hub")
    band_mask = expr(f"bit_or(shiftleft(1L, band % {_BAND_BITS})) AS bands")
    return store(
        members.groupBy("hub", "doc_id").agg(F.max("size").alias("size"), band_mask)
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tile assignments with each hub on the left side and its members on the right."""
    tiled = members.withColumn(
        "tile", xxhash64("hub", _assign_block(col("size"), HUB_TILE))
    )
    assignments = tiled.selectExpr(
        "tile", "stack(2, hub, true, doc_id, false) AS (doc_id, on_left)"
    ).distinct()
    return assignments.selectExpr(
        "*", "doc_id AS component", "false AS only_right", "-1L AS bands"
    )


def _build_cross_component_tiles(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tile assignments covering every pair of a hub's members that are in different components and could match."""
    member_nodes = members.filter("size > 2").selectExpr(
        "hub", "bands", "doc_id", "doc_id AS node"
    )
    labelled = store(
        _relabel_nodes(member_nodes, components).withColumnRenamed("node", "component")
    )
    largest_component = F.max(struct("count", "component")).alias("top")
    hub_stats = (
        labelled.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(F.sum("count").alias("n"), largest_component)
    )
    mixed_hubs = hub_stats.selectExpr(
        "hub", "n - top.count AS n_left", "n AS n_right", "top.component AS largest"
    )
    mixed_hubs = store(mixed_hubs.filter("n_left > 0"))
    candidates = lookup_join(labelled, mixed_hubs, "hub").withColumn(
        "outside", col("component") != col("largest")
    )
    candidates = candidates.withColumns({"left": col("outside"), "right": lit(True)})
    if mixed_hubs.filter(col("n_left") > CROWD).isEmpty():
        return _build_grid_tiles(candidates)

    # The prefix filter also covers smaller buckets, provided all their members belong to a large bucket too.
    large_bucket_docs = store(
        candidates.filter(col("n_left") > CROWD)
        .select("doc_id", "component")
        .distinct()
    )
    uncovered_hubs = store(
        candidates.join(large_bucket_docs, "doc_id", "left_anti")
        .select("hub")
        .distinct()
    )
    grid_candidates, prefix_candidates = (
        lookup_join(candidates, uncovered_hubs, "hub", how)
        for how in ("left_semi", "left_anti")
    )
    return _build_grid_tiles(grid_candidates).unionByName(
        _build_large_bucket_tiles(
            prefix_candidates, large_bucket_docs, texts, similarity
        )
    )


def _build_large_bucket_tiles(
    seats: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tile assignments for the prefix filter's pairs, plus grid tiles for the members it cannot separate."""
    with_components = prefilter_by_keys(texts, components, "doc_id").join(
        components, "doc_id"
    )
    pairs, unresolved_docs = find_prefix_candidates(with_components, similarity)

    # Each pair needs a member with `leads` set and a member outside the largest component.
    # Case 0: the same member meets both conditions. Case 1: each member meets one.
    pairing_cases = expr(
        "stack(2, 0, leads AND outside, true, 1, outside AND NOT leads, leads AND NOT outside)"
    )
    members = seats.select("hub", "bands", "doc_id", "component", "outside").join(
        unresolved_docs, "doc_id"
    )
    with_sides = members.select("*", pairing_cases.alias("way", "left", "right"))
    with_sides = store(
        with_sides.filter("left OR right").withColumn("hub", xxhash64("hub", "way"))
    )
    side_counts = store(
        with_sides.groupBy("hub").agg(
            *(count_if(side).alias(f"n_{side}") for side in ("left", "right"))
        )
    )
    grid_tiles = _build_grid_tiles(
        lookup_join(with_sides, side_counts.filter("n_left > 0 AND n_right > 0"), "hub")
    )

    pairs_with_counts = lookup_join(
        pairs, store(pairs.groupBy("doc_id").count()), "doc_id"
    )
    hub_tiles = _build_hub_tiles(
        pairs_with_counts.selectExpr(
            "doc_id AS hub", "partner AS doc_id", "count AS size"
        )
    )
    pair_tiles = lookup_join(
        hub_tiles.drop("component"), components, "doc_id"
    ).withColumn("only_right", lit(True))
    return grid_tiles.unionByName(pair_tiles)


def _build_grid_tiles(seats: DataFrame) -> DataFrame:
    """Build tile assignments for a blocked cross join of each hub's ``left`` members with its ``right`` members."""
    n_left = col("n_left")
    n_right = col("n_right")
    left = seats.filter("left").select(
        "*", _assign_block(n_left), _explode_blocks(n_right), lit(True)
    )
    right = seats.filter("right").select(
        "*", _explode_blocks(n_left), _assign_block(n_right), lit(False)
    )
    both_sides = left.union(right).toDF(*seats.columns, "row", "column", "on_left")
    tile = xxhash64("hub", "row", "column").alias("tile")
    return both_sides.select(
        tile,
        "doc_id",
        "on_left",
        "component",
        (~col("left")).alias("only_right"),
        "bands",
    )


def _assign_block(size: Column, block_size: int | None = None) -> Column:
    return pmod(xxhash64("doc_id"), ceil(size / (block_size or TILE_SIDE)))


def _explode_blocks(size: Column) -> Column:
    return explode(sequence(lit(0), ceil(size / TILE_SIDE) - 1))


def _relabel_nodes(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``node`` in ``rows`` with its component id, if it has one."""
    joined = lookup_join(rows, components, "node", "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")


def _prune_candidates(similarity: SimilarityConfig, seats: pa.RecordBatch) -> Columns:
    """Return the documents in pairs that pass pruning, with a list of candidate ids for those on the left side.

    The batch must contain complete tiles, sorted by tile.
    """
    tiles, ids, components, sizes = numbers(
        seats, "tile", "doc_id", "component", "n_shingles"
    )
    on_left, only_right, bands = numbers(seats, "on_left", "only_right", "bands")
    signatures = np.frombuffer(get_utf8_bytes(seats["signature"])[0], np.uint8).reshape(
        len(seats), NUM_HASHES
    )

    left = np.flatnonzero(on_left)
    right = np.flatnonzero(~on_left)
    starts, ends = (
        np.searchsorted(tiles[right], tiles[left], side) for side in ("left", "right")
    )
    a = np.repeat(left, ends - starts)
    b = right[concat_ranges(starts, ends - starts)]
    passes_size_filter = similarity.reaches(
        np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    )
    is_eligible = passes_size_filter & (only_right[b] | (components[a] < components[b]))
    a, b = a[is_eligible], b[is_eligible]
    # A pair is a candidate if it shares a band, and is evaluated under the hub of the first shared band.
    band = similarity.first_shared_band(signatures, a, b)
    belongs_to_hub = (band >= 0) & (bands[a] >> band % _BAND_BITS & 1 == 1)
    a, b = similarity.survivors(signatures, a[belongs_to_hub], b[belongs_to_hub])

    paired_rows = np.union1d(a, b)
    partners = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(a, minlength=len(seats))[paired_rows]), ids[b]
    )
    return tiles[paired_rows], ids[paired_rows], components[paired_rows], partners


def _verify_candidates(similarity: SimilarityConfig, tile: pa.RecordBatch) -> Columns:
    """Return edges between components, verified on full shingle sets. Already merged components are skipped."""
    ids = tile["doc_id"].to_pylist()
    texts = tile["text"].cast(pa.binary())
    components = dict(zip(ids, tile["component"].to_pylist()))
    rows_by_id = defaultdict(list)
    for row, document_id in enumerate(ids):
        rows_by_id[document_id].append(row)

    # Intern shingles when all sets fit in the cache and are compared often, so they match by identity, not word by word.
    should_intern = texts.nbytes <= _CACHED_BYTES and len(
        tile["partners"].flatten()
    ) > len(tile)
    interned: dict[tuple, tuple] = {}

    @lru_cache(max(2, len(tile) * _CACHED_BYTES // texts.nbytes))
    def get_shingles(row: int) -> set:
        shingles = similarity.shingles(texts[row].as_py())
        return (
            {interned.setdefault(shingle, shingle) for shingle in shingles}
            if should_intern
            else shingles
        )

    def is_similar(left: set, right: set) -> bool:
        intersection_size = len(left) - len(left - right)
        return similarity.reaches(
            intersection_size, len(left) + len(right) - intersection_size
        )

    parents: dict[int, int] = {}

    def find_root(document_id: int) -> int:
        while components[document_id] in parents:
            components[document_id] = parents[components[document_id]]
        return components[document_id]

    for a, partners in zip(ids, tile["partners"].to_pylist()):
        for b in partners:
            low, high = sorted((find_root(a), find_root(b)))
            if low != high and any(
                is_similar(get_shingles(i), get_shingles(j))
                for i, j in product(rows_by_id[a], rows_by_id[b])
            ):
                parents[high] = low
    return list(parents.values()), list(parents)
