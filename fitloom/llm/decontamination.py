"""Detect and redact leaked benchmark passages by streaming documents through a suffix automaton of the test items.

A benchmark that fits in one automaton is broadcast, so the documents are read once with no shuffle. A larger one
is sharded: the documents are read twice regardless of its size, and only candidate matches are shuffled to the shards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    isnotnull,
    length,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fitloom.functions.columns import as_column
from fitloom.llm.batches import (
    Columns,
    iter_chunks,
    map_arrow_batches,
    map_keyed,
    map_text_chunks,
)
from fitloom.llm.benchmark_shards import ShardedBenchmark, split_normalized_words
from fitloom.llm.corpus import doc_id, store, sanitized_text
from fitloom.llm.suffix_automaton import SuffixAutomaton
from fitloom.llm.words import TokenizedBatch, replace_spans, find_true_runs

# Bytes of benchmark text per automaton. An automaton uses about 100 times as much memory.
SHARD_BYTES = 2 << 20
# The ellipsis is tokenized as a word, so the text on either side of a redaction cannot form a new match.
REDACTION_MARKER = "[…]"

_LEAKS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint, longest: bigint, item_ids: array<string>>>"
_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_REPORT_SCHEMA = f"text string, n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it has at least ``words`` words or covers the fraction ``item_coverage`` of a test item."""

    words: int = 10
    item_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "a leak needs at least one word, and a coverage above 0 and at most 1"
            )

    def window(self, item_length: int) -> int:
        """Return the minimum number of consecutive words that count as a leak for an item of ``item_length`` words."""
        return min(self.words, math.ceil(self.item_coverage * item_length))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, limits: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Report ``n_words``, ``n_hit`` (words inside leaks), ``longest_match``, ``item_ids`` and ``spans`` per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``longest_match`` is the longest leak from a single item, in words; ``item_ids`` are distinct and
    sorted as strings. A null or empty text has no words and no leaks. Items without words match
    nothing, duplicate items count once, and an item with a null id still matches but is not listed.
    Each input row produces one output row, regardless of its id and other columns.

    Empty input returns no rows. Very long texts are not split, and take time and memory linear in their length.
    """
    rows = docs.select(struct(doc_id()).alias("document"), sanitized_text())
    report = _scan_for_leaks(rows, benchmark, limits, cut=False)
    return report.select(
        "document.doc_id", "n_words", "n_hit", "longest_match", "item_ids", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace leaks with ``REDACTION_MARKER`` and drop documents with over ``max_coverage`` of their words in leaks.

    ``n_chars``, if present, is recomputed when the text changes. Rows without a leak, including null and
    empty texts and duplicate rows, are returned unchanged with all their columns.
    """
    # The text is passed outside the struct, which keeps only a not-null flag for it so that nulls can be restored.
    struct_fields = [
        (isnotnull(name) if name == "text" else as_column(name)).alias(name)
        for name in docs.columns
    ]
    rows = docs.select(struct(*struct_fields).alias("document"), sanitized_text())
    retained = _scan_for_leaks(rows, benchmark, limits, cut=True).filter(
        col("n_hit") <= max_coverage * col("n_words")
    )
    document = col("document")
    updates = {
        "text": when(document["text"], col("text")),
        "n_chars": when(col("n_hit") > 0, length("text")).otherwise(
            document["n_chars"]
        ),
    }
    return retained.select(
        *(updates.get(name, document[name]).alias(name) for name in docs.columns)
    )


class _Leak(NamedTuple):
    """A span of matched words. ``longest`` is the length of its longest match from a single item."""

    first_word: int
    end_word: int
    longest: int
    item_ids: Iterable[str | None]


def _scan_for_leaks(
    rows: DataFrame, benchmark: DataFrame, limits: LeakThresholds, cut: bool
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), sanitized_text())
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)).first()[0]
        or 0
    )
    schema = StructType([rows.schema["document"], *StructType.fromDDL(_REPORT_SCHEMA)])
    if total_bytes > SHARD_BYTES:
        shards = ShardedBenchmark(
            items, math.ceil(total_bytes / SHARD_BYTES), limits.window
        )
        return map_text_chunks(
            _attach_shard_leaks(rows, shards, limits),
            partial(_report_precomputed_leaks, cut),
            schema,
        )
    broadcast_items = rows.sparkSession.sparkContext.broadcast(
        tuple(map(tuple, items.distinct().collect()))
    )
    return map_arrow_batches(
        rows, partial(_scan_partition, broadcast_items, limits, cut), schema
    )


def _scan_partition(
    items: Broadcast,
    limits: LeakThresholds,
    cut: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
        words = split_normalized_words(chunk["text"])
        yield _build_leak_report(
            chunk, words, _get_cached_index(items.value, limits).leaks_in(words), cut
        )


@lru_cache(maxsize=1)
def _get_cached_index(items: tuple, limits: LeakThresholds) -> _ItemIndex:
    """Return the index of a broadcast benchmark, cached so that tasks on the same worker reuse it."""
    return _ItemIndex(items, limits)


def _attach_shard_leaks(
    rows: DataFrame, shards: ShardedBenchmark, limits: LeakThresholds
) -> DataFrame:
    """Add the possibly overlapping ``leaks`` found by all shards. The column is null for rows not routed to any shard."""
    prefiltered = shards.sift(rows)
    is_candidate = size("hashes") > 0
    candidates = store(
        prefiltered.filter(is_candidate).withColumn(
            "seat", monotonically_increasing_id()
        )
    )
    scan = partial(_scan_shard_group, limits)
    shard_leaks = map_keyed(
        shards.meetings(candidates),
        "meeting",
        scan,
        f"seat bigint, leaks {_LEAKS_SCHEMA}",
    )
    leaks = store(
        shard_leaks.groupBy("seat").agg(flatten(collect_list("leaks")).alias("leaks"))
    )
    all_rows = candidates.join(leaks, "seat", "left").unionByName(
        prefiltered.filter(~is_candidate), allowMissingColumns=True
    )
    return all_rows.select("document", "text", "leaks")


def _scan_shard_group(limits: LeakThresholds, meeting: pa.RecordBatch) -> Columns:
    items = meeting.filter(meeting["seat"].is_null())
    docs = meeting.filter(meeting["seat"].is_valid())
    index = _ItemIndex(
        list(zip(items["item_id"].to_pylist(), items["text"].to_pylist())), limits
    )
    return docs["seat"], [
        doc_leaks
        for chunk in iter_chunks(docs)
        for doc_leaks in index.leaks_in(split_normalized_words(chunk["text"]))
    ]


def _report_precomputed_leaks(cut: bool, chunk: pa.RecordBatch) -> Columns:
    leaks = [
        _merged(_Leak(**leak) for leak in doc_leaks or [])
        for doc_leaks in chunk["leaks"].to_pylist()
    ]
    return _build_leak_report(chunk, split_normalized_words(chunk["text"]), leaks, cut)


def _build_leak_report(
    chunk: pa.RecordBatch, words: TokenizedBatch, leaks: list[list[_Leak]], cut: bool
) -> Columns:
    spans = [
        [
            (start, end, *words.character_span(offset + start, offset + end))
            for start, end, _, _ in doc_leaks
        ]
        for doc_leaks, offset in zip(leaks, words.offsets)
    ]
    text = pa.nulls(len(chunk))
    if cut:
        replacements = (
            [(start, end, REDACTION_MARKER) for _, _, start, end in doc_spans]
            for doc_spans in spans
        )
        text = list(map(replace_spans, chunk["text"].to_pylist(), replacements))
    n_hit = [
        sum(leak.end_word - leak.first_word for leak in doc_leaks)
        for doc_leaks in leaks
    ]
    longest = [
        max((leak.longest for leak in doc_leaks), default=0) for doc_leaks in leaks
    ]
    item_ids = [
        sorted({item_id for leak in doc_leaks for item_id in leak.item_ids} - {None})
        for doc_leaks in leaks
    ]
    return chunk["document"], text, words.counts, n_hit, longest, item_ids, spans


def _merged(leaks: Iterable[_Leak]) -> list[_Leak]:
    """Merge overlapping or adjacent leaks and return them sorted by position."""
    groups: list[list[_Leak]] = []
    max_end = -1
    for leak in sorted(leaks, key=attrgetter("first_word")):
        if leak.first_word > max_end:
            groups.append([])
        groups[-1].append(leak)
        max_end = max(max_end, leak.end_word)
    return [
        _Leak(starts[0], max(ends), max(lengths), list(set().union(*item_ids)))
        for starts, ends, lengths, item_ids in (zip(*group) for group in groups)
    ]


class _ItemIndex:
    """A suffix automaton over test items, with each state annotated with the item windows (n-grams) it accepts."""

    def __init__(
        self, items: list[tuple[str | None, str]], limits: LeakThresholds
    ) -> None:
        words = split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self.vocabulary = words.vocabulary
        self.automaton = SuffixAutomaton(sequences)
        self.full_window = limits.words
        self.shortest = min(
            (limits.window(len(sequence)) for sequence in sequences if sequence),
            default=1,
        )

        windows_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for (item_id, _), sequence in zip(items, sequences):
            window = limits.window(len(sequence))
            for state, match_length in self.automaton.stream(sequence, window):
                if match_length == window:
                    windows_by_state[state][window].add(item_id)
        # Each state inherits the windows along its suffix links, since those are suffixes of the same match.
        self.windows: list[tuple] = [()] * len(self.automaton.link)
        for state in np.argsort(self.automaton.length)[1:].tolist():
            self.windows[state] = self.windows[self.automaton.link[state]] + tuple(
                windows_by_state.get(state, {}).items()
            )

    def leaks_in(self, words: TokenizedBatch) -> list[list[_Leak]]:
        """Return the merged leaks of each text, sorted by position."""
        leaks: list[list[_Leak]] = [[] for _ in words.counts]
        for row, leak in self._windows_in(words):
            leaks[row].append(leak)
        return list(map(_merged, leaks))

    def _windows_in(self, words: TokenizedBatch) -> Iterator[tuple[int, _Leak]]:
        """Yield ``(text index, leak)`` for each matching window.

        An out-of-vocabulary word resets the automaton, so only sufficiently long runs of known words are scanned.
        """
        symbols = words.places_in(self.vocabulary)
        starts, ends = find_true_runs(symbols >= 0)
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            for row in range(words.owners[start], words.owners[end - 1] + 1):
                doc_start, doc_end = words.offsets[row : row + 2].tolist()
                scan_start = max(start, doc_start)
                steps = self.automaton.stream(
                    symbols[scan_start : min(end, doc_end)].tolist()
                )
                for position, (state, match_length) in enumerate(
                    steps, scan_start - doc_start + 1
                ):
                    for window, item_ids in self.windows[state]:
                        if window <= match_length:
                            longest = (
                                match_length
                                if match_length >= self.full_window
                                else window
                            )
                            yield row, _Leak(
                                position - window, position, longest, item_ids
                            )
