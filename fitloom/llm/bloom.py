"""A blocked Bloom filter of 64-bit hashes (Putze, Sanders and Singler, 2007), built with Spark and sized for broadcast.

The filter size is capped. Beyond the cap the false positive rate rises, but there are never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, xxhash64

from fitloom.llm.batches import Columns, map_arrow_batches
from fitloom.operators.blocks import map_batches
from fitloom.operators.bounded import fits_broadcast

# A join prefilter uses at most 32 MB. Beyond SIFT_KEYS keys its false positive rate would be about 25% or more.
SIFT_BLOCKS, SIFT_KEYS = 1 << 22, 1 << 26
_PREFILTER_KEYS_PER_BLOCK = 4
_BLOCKS_PER_HASH = 4
_BITS_PER_HASH = 6
# Filtering copies the rows that pass, so limit how many are processed at a time.
_PREFILTER_ROWS = 512


def build_bloom_filter(hashes_df: DataFrame, count: int, max_blocks: int) -> np.ndarray:
    """Build a Bloom filter of at most ``max_blocks`` 8-byte blocks from the ``count`` values in the ``hash`` column."""
    size = min(_BLOCKS_PER_HASH * count + 1, max_blocks)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _block_indices_and_masks(batch["hash"].to_numpy(), size)
            for batch in batches
        )

    masks_df = map_arrow_batches(
        hashes_df.select("hash"), compute_masks, "block int, bits bigint"
    )
    block_indices, masks = (
        masks_df.groupBy("block").agg(bit_or("bits")).toArrow().columns
    )
    blocks = np.zeros(size, np.int64)
    blocks[block_indices.to_numpy()] = masks.to_numpy()
    return blocks


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed hashes that may be in the filter."""
    block_indices, masks = _block_indices_and_masks(hashes, len(blocks))
    return (blocks[block_indices] & masks) == masks


def sift(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into candidates whose ``key`` may be in ``lookup_df`` and non-matches that can skip the shuffle.

    ``lookup_df`` must be materialized, and the join key must have the same type on both sides. Return
    ``(rows, None)`` if the lookup can be broadcast or is too large for a Bloom filter.
    """
    if fits_broadcast(lookup_df) or (count := lookup_df.count()) > SIFT_KEYS:
        return rows, None
    key_hash = xxhash64(key)
    size = min(count // _PREFILTER_KEYS_PER_BLOCK + 1, SIFT_BLOCKS)
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(
        build_bloom_filter(lookup_df.select(key_hash.alias("hash")), count, size)
    )

    def filter_batches(
        keep_matches: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, _PREFILTER_ROWS)
            for batch in batches
            for start in range(0, len(batch), _PREFILTER_ROWS)
        ):
            yield chunk.drop_columns("_hash").filter(
                might_contain(broadcast_filter.value, chunk["_hash"].to_numpy())
                == keep_matches
            )

    hashed_df = rows.withColumn("_hash", key_hash)
    candidates_df, unmatched_df = (
        map_batches(hashed_df, partial(filter_batches, keep_matches), rows.schema)
        for keep_matches in (True, False)
    )
    return candidates_df, unmatched_df


def prefilter_by_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in the materialized ``lookup_df``, allowing false positives if that avoids a shuffle."""
    keys_df = lookup_df.select(key)
    candidates_df, unmatched_df = sift(rows, keys_df, key)
    return (
        rows.join(keys_df, key, "left_semi") if unmatched_df is None else candidates_df
    )


def _block_indices_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and bitmask for a filter of ``size`` blocks."""
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    )
    return (hashes >> 6 * _BITS_PER_HASH) % size, masks
