"""Route documents to only those shards of a large benchmark with which they share a word window (n-gram).

A blocked Bloom filter (Putze, Sanders and Singler, 2007) of the benchmark windows rules out most documents
without a shuffle. The remaining candidates are joined on the hashes that passed and sent to the matching shards.
False positives can cause extra shuffling but never hide contamination; the automata do the exact matching.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitloom.llm.batches import Columns, iter_chunks, map_arrow_batches, map_text_chunks
from fitloom.llm.bloom import build_bloom_filter, might_contain
from fitloom.llm.corpus import store
from fitloom.llm.words import (
    LOWER_CASE,
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    compute_rolling_hashes,
)
from fitloom.operators.joins import lookup_join

# Maximum number of 8-byte Bloom filter blocks. Saturation only raises the false positive rate.
FILTER_BLOCKS = 1 << 23
# Target bytes of document text per shard replica. Shards that receive more are replicated.
MEETING_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 64


def split_normalized_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return TokenizedBatch(texts, NOT_ALPHANUMERIC, LOWER_CASE)


class ShardedBenchmark:
    """Deduplicated benchmark items ``(item_id, text)``, hash-partitioned into shards, with each shard's window hashes.

    ``window`` maps an item's word count to its window size in words.
    """

    def __init__(
        self, items_df: DataFrame, num_shards: int, window: Callable[[int], int]
    ) -> None:
        self.items = store(
            items_df.distinct().withColumn(
                "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
            )
        )
        windows_df = map_arrow_batches(
            self.items,
            partial(_hash_item_windows, window),
            "shard bigint, width int, hash bigint",
        )
        self.windows = store(windows_df.distinct())

    def sift(self, rows: DataFrame) -> DataFrame:
        """Add a ``hashes`` column of the ``text`` window hashes that pass the Bloom filter, without shuffling ``rows``."""
        widths = [
            row.width for row in self.windows.select("width").distinct().collect()
        ]
        bloom_filter = build_bloom_filter(
            self.windows, self.windows.count(), FILTER_BLOCKS
        )
        filter_fn = partial(
            _filter_window_hashes,
            rows.sparkSession.sparkContext.broadcast(bloom_filter),
            widths,
        )
        return map_text_chunks(
            rows,
            filter_fn,
            StructType([*rows.schema, *StructType.fromDDL("hashes array<bigint>")]),
        )

    def meetings(self, candidates_df: DataFrame) -> DataFrame:
        """Assign each candidate from :meth:`sift` to one replica of every shard containing any of its hashes.

        Candidates need a unique row ID in ``seat``. Each replica, keyed by ``meeting``, holds the ``text`` of a bounded
        subset of the shard's candidates and of all its benchmark items, which have an ``item_id`` and a null ``seat``.
        """
        hashes_df = candidates_df.select(
            "seat", octet_length("text").alias("bytes"), explode("hashes").alias("hash")
        )
        routes_df = store(
            lookup_join(hashes_df, self.windows, "hash")
            .select("seat", "bytes", "shard")
            .distinct()
        )
        num_replicas = ceil(
            F.sum(col("bytes") + _ROW_OVERHEAD_BYTES) / MEETING_BYTES
        ).alias("copies")
        replica_counts_df = store(routes_df.groupBy("shard").agg(num_replicas))

        docs_df = lookup_join(routes_df, replica_counts_df, "shard").join(
            candidates_df.select("seat", "text"), "seat"
        )
        docs_df = docs_df.withColumn("copy", pmod(xxhash64("seat"), "copies"))
        items_df = lookup_join(self.items, replica_counts_df, "shard")
        items_df = items_df.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        combined_df = docs_df.unionByName(items_df, allowMissingColumns=True)
        return combined_df.select(
            xxhash64("shard", "copy").alias("meeting"), "seat", "item_id", "text"
        )


def _hash_windows(
    words: TokenizedBatch, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the row indices and hashes of all windows of that width."""
    word_hashes = words.hashes()
    for width in widths:
        starts = words.window_starts(width)
        yield width, words.owners[starts], compute_rolling_hashes(
            word_hashes, width
        ).view(np.int64)[starts]


def _hash_item_windows(
    window: Callable[[int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
        words = split_normalized_words(chunk["text"])
        widths = np.array([window(word_count) for word_count in words.counts.tolist()])
        for width, row_indices, hashes in _hash_windows(
            words, np.unique(widths[widths > 0]).tolist()
        ):
            matches_width = widths[row_indices] == width
            yield chunk["shard"].take(row_indices[matches_width]), widths[
                row_indices[matches_width]
            ], hashes[matches_width]


def _filter_window_hashes(
    sent: Broadcast, widths: list[int], chunk: pa.RecordBatch
) -> Columns:
    bloom_filter = sent.value
    candidate_hashes = [set() for _ in range(len(chunk))]
    for _, row_indices, hashes in _hash_windows(
        split_normalized_words(chunk["text"]), widths
    ):
        is_candidate = might_contain(bloom_filter, hashes)
        for row_index, window_hash in zip(
            row_indices[is_candidate].tolist(), hashes[is_candidate].tolist()
        ):
            candidate_hashes[row_index].add(window_hash)
    return *chunk.columns, list(map(list, candidate_hashes))
