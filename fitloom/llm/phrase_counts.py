"""Exact phrase (n-gram) counts per language.

A phrase is a sequence of words, with A-Z lowercased, that does not cross a punctuation mark or line break.
Tasks pre-aggregate counts within text chunks and hash-partition the distinct phrases into buckets. A chunk's partial
counts are packed into one row per bucket and language, so the shuffle carries little more than the phrase text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

from fitloom.llm.batches import (
    Columns,
    iter_chunks,
    map_arrow_batches,
    map_prepartitioned_groups,
)
from fitloom.llm.bloom import build_bloom_filter, might_contain
from fitloom.llm.corpus import store, sanitized_text
from fitloom.llm.words import LOWER_CASE, TokenizedBatch, compute_rolling_hashes
from fitloom.session import get_parallelism

UNKNOWN_LANGUAGE = "und"
# Phrase delimiters, and delimiters that only separate words.
STOPS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"

# Bytes of input text per hash bucket.
BUCKET_BYTES = 4 << 20
FILTER_BLOCKS = 1 << 22

_CHUNK_BYTES = 4 << 20
_BUCKETS_PER_TASK, _TASKS_PER_SLOT = 2, 64
_STOP_BYTE_TABLE = bytes(byte in STOPS for byte in range(256))
_SPACE, _LINE_FEED = (pa.scalar(text, pa.large_string()) for text in " \n")


class PhraseChunk:
    """The phrases in a chunk of ``(lang, text)`` rows, each identified by its word count and starting word index."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        self.words = words = TokenizedBatch(chunk["text"], STOPS + GAPS, LOWER_CASE)
        encoded = chunk["lang"].dictionary_encode()
        self._languages = encoded.dictionary
        self._language_of = encoded.indices.to_numpy()[words.owners]
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.raw.translate(_STOP_BYTE_TABLE), bool)
        )
        self._piece_of = np.searchsorted(delimiter_offsets, words.starts) + words.owners
        salts = np.array(
            [
                xxhash.xxh3_64_intdigest(name.encode())
                for name in self._languages.to_pylist()
            ],
            np.uint64,
        )
        self._word_hashes = words.hashes() ^ salts[self._language_of]

    def starts(self, n_words: int) -> np.ndarray:
        """Return the start indices of phrases of ``n_words`` words. The empty phrase occurs once before each word."""
        end_segments = self._piece_of[max(n_words - 1, 0) :]
        return np.flatnonzero(self._piece_of[: len(end_segments)] == end_segments)

    def hashes(self, n_words: int) -> np.ndarray:
        """Hash the language and the ``n_words`` words starting at each index. Hashes are consistent across chunks."""
        return compute_rolling_hashes(self._word_hashes, n_words).view(np.int64)

    def tallies(self, starts: np.ndarray, n_words: int, buckets: int) -> Columns:
        """Count the phrases at ``starts``, returning newline-delimited phrases and counts per bucket and language."""
        codes = self._language_of[starts]
        vocabulary = self.words.vocabulary
        for shift in range(n_words):
            extended_codes = (
                codes.astype(np.int64) * len(vocabulary)
                + self.words.codes[starts + shift]
            )
            codes = pa.array(extended_codes).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        positions = np.empty(len(counts), np.intp)
        positions[codes] = starts

        bucket = self.hashes(n_words)[positions] % buckets if n_words else 0
        groups = bucket * len(self._languages) + self._language_of[positions]
        order = np.argsort(groups)
        groups, positions = groups[order], positions[order]
        bounds = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
        words = [
            vocabulary.take(self.words.codes[positions + shift])
            for shift in range(n_words)
        ]
        phrase_texts = (
            pc.binary_join_element_wise(*words, _SPACE)
            if n_words
            else pa.array([""] * len(positions), _SPACE.type)
        )
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, phrase_texts), _LINE_FEED
        )
        bucket, language = np.divmod(groups[bounds[:-1]], len(self._languages))
        return (
            bucket,
            self._languages.take(language),
            lines,
            pa.LargeListArray.from_arrays(bounds, counts[order]),
        )


# Selects the phrases to count in a chunk, yielding (word count, start indices) for each phrase length.
PhraseSelector = Callable[[PhraseChunk], Iterator[tuple[int, np.ndarray]]]


class PhraseCounter:
    """Counts phrases in ``docs``, returning ``(lang, phrase, n_words, count)`` for those with at least ``min_count``."""

    def __init__(self, docs: DataFrame, min_count: int) -> None:
        language = make_valid_utf8(
            coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        )
        self._texts = docs.select(language.alias("lang"), sanitized_text())
        self._min_count = min_count
        text_bytes = self._texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        self._buckets = math.ceil(text_bytes / BUCKET_BYTES)

    def short_phrases(self) -> DataFrame:
        """Count all unigrams and bigrams, plus the empty phrase, whose count is the language's total word count."""
        return self._count(
            lambda phrases: ((n_words, phrases.starts(n_words)) for n_words in range(3))
        )

    def extensions(self, stems: DataFrame, max_words: int) -> DataFrame:
        """Count every phrase that extends one of the materialized ``stems (lang, phrase)`` by a word at either end.

        Stems are broadcast as a Bloom filter, so a few false positives may be included. Their counts are also exact.
        """
        hashes = map_arrow_batches(
            stems.selectExpr("lang", "phrase AS text"),
            _hash_full_phrases,
            "hash bigint",
        )
        broadcast_filter = stems.sparkSession.sparkContext.broadcast(
            build_bloom_filter(hashes, stems.count(), FILTER_BLOCKS)
        )
        counts = self._count(
            partial(_select_stem_extensions, broadcast_filter, max_words)
        )
        broadcast_filter.destroy()
        return counts

    def _count(self, choose: PhraseSelector) -> DataFrame:
        count_phrases = partial(_compute_partial_counts, choose, self._buckets)
        partial_counts = map_arrow_batches(
            self._texts,
            count_phrases,
            "bucket bigint, lang string, lines string, counts array<int>",
        )
        # Buckets are equally sized, so round-robin assignment balances partitions better than hashing.
        num_partitions = min(
            math.ceil(self._buckets / _BUCKETS_PER_TASK),
            _TASKS_PER_SLOT * get_parallelism(partial_counts.sparkSession),
        )
        partitioned = partial_counts.repartitionById(
            num_partitions, (col("bucket") % num_partitions).cast("int")
        )
        merge_counts = partial(_merge_partial_counts, self._min_count)
        counts = map_prepartitioned_groups(
            partitioned,
            "bucket",
            merge_counts,
            "lang string, phrase string, count bigint",
        )
        return store(
            counts.withColumn(
                "n_words", expr("if(phrase = '', 0, size(split(phrase, ' ')))")
            )
        )


def _compute_partial_counts(
    choose: PhraseSelector, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in (
        chunk for batch in batches for chunk in iter_chunks(batch, _CHUNK_BYTES)
    ):
        phrases = PhraseChunk(chunk)
        yield from (
            phrases.tallies(starts, n_words, buckets)
            for n_words, starts in choose(phrases)
            if len(starts)
        )


def _merge_partial_counts(min_count: int, bucket: pa.RecordBatch) -> Columns:
    languages = bucket["lang"].take(pc.list_parent_indices(bucket["counts"]))
    phrases = pc.split_pattern(bucket["lines"], "\n").flatten()
    counts = bucket["counts"].flatten()
    partial_counts = pa.table({"lang": languages, "phrase": phrases, "count": counts})
    totals = partial_counts.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
    return [frequent[name].combine_chunks() for name in ("lang", "phrase", "count_sum")]


def _hash_full_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for phrases in map(PhraseChunk, batches):
        word_counts, starts = phrases.words.counts, phrases.words.offsets[:-1]
        yield from (
            [phrases.hashes(n_words)[starts[word_counts == n_words]]]
            for n_words in np.unique(word_counts).tolist()
        )


def _select_stem_extensions(
    stems: Broadcast, max_words: int, phrases: PhraseChunk
) -> Iterator[tuple[int, np.ndarray]]:
    for n_words in range(3, max_words + 1):
        is_stem = might_contain(stems.value, phrases.hashes(n_words - 1))
        starts = phrases.starts(n_words)
        yield n_words, starts[is_stem[starts] | is_stem[starts + 1]]
