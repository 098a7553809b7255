"""Remove passages that already occur earlier in the corpus, using sharded Aho-Corasick automata.

1. Assign each word window an anchor: the minimum hash of its n-grams (winnowing; Schleimer, Wilkerson
   and Aiken, 2003). Identical windows have the same anchor, so only segments (runs of consecutive windows)
   with a repeated anchor can contain a duplicate. This shuffles a fraction of the windows and no text.
2. Group the candidate segments by anchor and verify repeated passages by exact word comparison.
3. Hash-partition the documents into shards. Each shard builds automata from the passages repeated in it
   and scans all its documents with them. Automaton size is independent of corpus size, and a passage that
   occurs throughout the corpus is sent to each shard once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from fitloom.functions.columns import evaluate_once
from fitloom.llm.batches import (
    Columns,
    map_keyed,
    map_text_chunks,
    numbers,
    chunk_bounds_by_size,
)
from fitloom.llm.corpus import (
    MAX_DOC_ID,
    doc_id,
    store,
    pack_document,
    sanitized_text,
    apply_text_updates,
    split_on_whitespace,
)
from fitloom.llm.words import (
    TokenizedBatch,
    lengths_to_offsets,
    build_string_array,
    compute_rolling_hashes,
)
from fitloom.operators.joins import lookup_join

SHARD_BYTES = 1 << 19
AUTOMATON_WORDS = 250_000
STRETCHES_AT_ONCE = 4_000
# Segments whose anchor count exceeds this are split into single windows and verified by aggregation to avoid skew.
HOT_ANCHOR = 1_000
# Duplicate rows hash to the same shard. If any ID has more rows than this, only distinct rows are cleaned
# and the results are joined back.
ROWS_PER_ID = 16

_ROW_OVERHEAD_BYTES = 64
_PASSAGES_SCHEMA = "shard bigint, doc_id bigint, text string, first_word bigint"


def find_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return each row's ``n_words``, ``n_removed`` and ``text`` with previously seen word windows removed.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by ID,
    then by word position, so duplicate rows do not remove each other's words. Null IDs sort last. Windows
    are matched against the original input. Each word is removed with its trailing whitespace, and a null
    text is returned as an empty string. Other columns are ignored.

    Empty input returns no rows. Long texts are not split; one shard scans the whole text with each automaton.
    """
    rows = docs.select(doc_id(), sanitized_text())
    if (
        rows.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    ) <= ROWS_PER_ID:
        return _clean(rows.withColumn("digest", lit(None).cast("string")), window).drop(
            "digest"
        )
    rows = rows.withColumn("digest", _document_hash())
    indexed_rows = store(
        rows.select("digest", monotonically_increasing_id().alias("seat"))
    )
    return lookup_join(
        indexed_rows, store(_clean(store(rows.distinct()), window)), "digest"
    ).drop("digest", "seat")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Replace texts with those from :func:`find_repeated_passages`. Other columns and rows without repeats are unchanged."""
    rows = docs.select(doc_id(), sanitized_text(), pack_document(docs)).withColumn(
        "digest", _document_hash()
    )
    cleaned = _clean(store(rows.drop("document").distinct()), window).filter(
        "n_removed > 0"
    )
    indexed_rows = store(
        rows.select("digest", "document", monotonically_increasing_id().alias("seat"))
    )
    return apply_text_updates(
        lookup_join(
            indexed_rows,
            store(cleaned.selectExpr("digest", "text AS new_text")),
            "digest",
            "left",
        )
    )


def _document_hash() -> Column:
    return sha2(format_string("%s %s", "doc_id", "text"), 256)


def _clean(rows: DataFrame, window: int) -> DataFrame:
    """Remove repeated passages from each row, passing its ``digest`` through."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = rows.withColumn("row_key", xxhash64("doc_id", "text"))
    total_bytes = (
        rows.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    rows = rows.withColumn(
        "shard", pmod("row_key", lit(math.ceil(total_bytes / SHARD_BYTES)))
    )

    passages = _find_repeated_segments(_find_candidate_segments(rows, window), window)
    documents = rows.selectExpr("shard", "doc_id", "text", "-1 AS first_word", "digest")
    combined = documents.unionByName(passages, allowMissingColumns=True)
    schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, text string, digest string"
    )
    return map_keyed(
        combined, "shard", partial(_deduplicate_shard, AUTOMATON_WORDS), schema
    )


def _find_candidate_segments(rows: DataFrame, window: int) -> DataFrame:
    """Return the ``text`` and position of every segment whose ``anchor`` occurs more than once."""
    schema = "row_key bigint, anchor bigint, start int, windows int"
    anchored = store(
        map_text_chunks(
            rows.select("row_key", "text"), partial(_segment_by_anchor, window), schema
        )
    )
    anchor_counts = anchored.groupBy("anchor").count().filter("count > 1")
    repeated_anchors = store(
        anchor_counts.select("anchor", (col("count") > HOT_ANCHOR).alias("hot"))
    )
    candidates_by_row = lookup_join(anchored, repeated_anchors, "anchor").groupBy(
        "row_key"
    )
    sorted_candidates = sort_array(
        collect_set(struct("start", "windows", "anchor", "hot"))
    )
    candidate_lists = store(candidates_by_row.agg(sorted_candidates.alias("suspects")))

    tokenized = rows.join(candidate_lists, "row_key").withColumn(
        "words", evaluate_once(split_on_whitespace(col("text")))
    )
    segments = tokenized.select("shard", "doc_id", "words", inline(col("suspects")))
    text = _slice_text(col("start"), col("windows") + window - 1)
    non_null_id = coalesce("doc_id", lit(MAX_DOC_ID)).alias("doc_id")
    return store(
        segments.select(
            "shard",
            non_null_id,
            text,
            col("start").alias("first_word"),
            "anchor",
            "hot",
        )
    )


def _slice_text(start: Column, length: Column | int) -> Column:
    return concat_ws(" ", F.slice("words", start + 1, length)).alias("text")


def _segment_by_anchor(window: int, chunk: pa.RecordBatch) -> Columns:
    """Group consecutive windows that share an anchor occurrence. Identical windows are never in the same segment."""
    words = TokenizedBatch(chunk["text"])
    starts = words.window_starts(window)
    if not len(starts):
        return [[]]
    ngram_size = math.ceil(0.4 * window)
    ngram_hashes = compute_rolling_hashes(words.hashes(), ngram_size).view(np.int64)
    max_offset = window - ngram_size
    anchor_positions = (
        starts
        + sliding_window_view(ngram_hashes, max_offset + 1).argmin(axis=1)[starts]
    )
    boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    anchors = ngram_hashes[anchor_positions[boundaries]]
    segment_starts = starts[boundaries]
    window_counts = np.diff(boundaries, append=len(starts))
    row_indices = words.owners[segment_starts]

    # Keep at most two copies of a segment per text: two prove it repeats, and the automaton finds the rest.
    covering_hashes = [
        ngram_hashes[edge + shift]
        for edge in (segment_starts, segment_starts + window_counts - 1)
        for shift in (0, max_offset // 2, max_offset)
    ]
    segment_codes = _factorize_rows(
        np.column_stack([row_indices, window_counts, *covering_hashes])
    )
    order = np.argsort(segment_codes, kind="stable")
    selected = np.delete(
        np.arange(len(segment_codes)),
        order[2:][segment_codes[order[2:]] == segment_codes[order[:-2]]],
    )
    positions = segment_starts - words.offsets[row_indices]
    return (
        chunk["row_key"].take(row_indices[selected]),
        anchors[selected],
        positions[selected],
        window_counts[selected],
    )


def _find_repeated_segments(segments: DataFrame, window: int) -> DataFrame:
    """Return each passage with a ``shard`` it repeats in and the ``doc_id`` and ``first_word`` of its first occurrence."""
    non_hot_passages = map_keyed(
        segments.filter("NOT hot"),
        "anchor",
        partial(_verify_repeats, window),
        _PASSAGES_SCHEMA,
        STRETCHES_AT_ONCE,
    )
    return store(non_hot_passages).union(
        store(_find_repeated_windows(segments.filter("hot"), window))
    )


def _find_repeated_windows(segments: DataFrame, window: int) -> DataFrame:
    """Find repeated passages for hot anchors, which have too many segments for a single task.

    Segments are deduplicated within each shard before being exploded into windows.
    """
    first_occurrence = F.min(struct("doc_id", "first_word")).alias("at")
    distinct_segments = segments.groupBy("shard", "text").agg(
        first_occurrence, count("*").alias("n")
    )
    tokenized = distinct_segments.select(
        "shard", "at.*", "n", evaluate_once(split("text", " ")).alias("words")
    )
    exploded = tokenized.withColumn(
        "shift", explode(sequence(lit(0), size("words") - window))
    )
    position = (col("first_word") + col("shift")).alias("first_word")
    windows = store(
        exploded.select(
            "shard", "doc_id", position, "n", _slice_text(col("shift"), window)
        )
    )

    repeated_windows = store(
        windows.groupBy("text")
        .agg(first_occurrence, F.sum("n").alias("n"))
        .filter("n > 1")
    )
    repeats_by_shard = lookup_join(
        store(windows.select("shard", "text").distinct()), repeated_windows, "text"
    )
    return repeats_by_shard.select("shard", "at.doc_id", "text", "at.first_word")


def _verify_repeats(window: int, group: pa.RecordBatch) -> Columns:
    """Return each segment's maximal runs of windows whose first occurrences are earlier and also consecutive."""
    words = TokenizedBatch(group["text"])
    starts = words.window_starts(window)
    row_indices = words.owners[starts]
    doc_ids, positions = (
        column[row_indices] for column in numbers(group, "doc_id", "first_word")
    )
    positions = positions + starts - words.offsets[row_indices]

    window_codes = _factorize_rows(sliding_window_view(words.codes, window)[starts])
    order = np.lexsort((positions, doc_ids))
    min_ranks = np.full(len(window_codes), len(window_codes))
    np.minimum.at(min_ranks, window_codes[order], np.arange(len(window_codes)))
    first_seen = order[min_ranks[window_codes]]
    is_repeat = (doc_ids != doc_ids[first_seen]) | (positions != positions[first_seen])

    continues_run = (
        is_repeat[:-1]
        & is_repeat[1:]
        & (np.diff(row_indices) == 0)
        & (np.diff(first_seen) == 1)
        & (np.diff(row_indices[first_seen]) == 0)
    )
    is_run_start = is_repeat & ~np.append(False, continues_run)
    is_run_end = is_repeat & ~np.append(continues_run, False)
    byte_ranges = zip(
        words.starts[starts[is_run_start]].tolist(),
        words.ends[starts[is_run_end] + window - 1].tolist(),
    )
    texts = [words.raw[start:end] for start, end in byte_ranges]
    return (
        group["shard"].take(row_indices[is_run_start]),
        doc_ids[first_seen[is_run_start]],
        texts,
        positions[first_seen[is_run_start]],
    )


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return an integer code for each matrix row, with identical rows sharing a code."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _deduplicate_shard(automaton_words: int, shard: pa.RecordBatch) -> Columns:
    """Remove later occurrences of a shard's passages from its documents (the rows where ``first_word`` is -1)."""
    words = TokenizedBatch(shard["text"])
    doc_ids = shard["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
    first_words = shard["first_word"].to_numpy()
    documents = np.flatnonzero(first_words < 0)
    passages = np.flatnonzero(first_words >= 0)

    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    for matched_passages, ends in _find_occurrences(
        words, passages, documents, automaton_words
    ):
        starts = ends - words.counts[matched_passages]
        row_indices = words.owners[starts]
        is_later_in_doc = (doc_ids[row_indices] == doc_ids[matched_passages]) & (
            starts - words.offsets[row_indices] > first_words[matched_passages]
        )
        is_repeat = (doc_ids[row_indices] > doc_ids[matched_passages]) | is_later_in_doc
        np.add.at(coverage_deltas, starts[is_repeat], 1)
        np.add.at(coverage_deltas, ends[is_repeat], -1)
    removed_indices = np.flatnonzero(np.cumsum(coverage_deltas))

    n_removed = np.bincount(words.owners[removed_indices], minlength=len(shard))
    texts = _remove_words(words, removed_indices).take(documents)
    digests = shard["digest"].take(documents)
    return (
        shard["doc_id"].take(documents),
        words.counts[documents],
        n_removed[documents],
        texts,
        digests,
    )


def _find_occurrences(
    words: TokenizedBatch,
    passages: np.ndarray,
    documents: np.ndarray,
    automaton_words: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each automaton, yield the passages matched in the documents and the word offsets where the matches end.

    Each word is encoded as two symbols from small, disjoint alphabets, because the automaton searches
    a node's children linearly and a match must not start in the middle of a word.
    """
    base = math.isqrt(len(words.vocabulary)) + 1
    symbols = np.column_stack([1 + words.codes // base, 1 + base + words.codes % base])
    encoded = symbols.astype("<u4").tobytes().decode("utf-32-le")
    offsets = (2 * words.offsets).tolist()
    encoded_docs = [
        (offsets[row], encoded[offsets[row] : offsets[row + 1]])
        for row in documents.tolist()
    ]
    for start, end in chunk_bounds_by_size(words.counts[passages], automaton_words):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for row in passages[start:end].tolist():
            automaton.add_word(encoded[offsets[row] : offsets[row + 1]], row)
        automaton.make_automaton()
        matches = (
            (row, doc_offset + end_index)
            for doc_offset, text in encoded_docs
            for end_index, row in automaton.iter(text)
        )
        matched_passages, end_indices = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        yield matched_passages, (end_indices + 1) // 2


def _remove_words(words: TokenizedBatch, word_indices: np.ndarray) -> pa.Array:
    """Return all texts with the given words and their trailing whitespace removed."""
    row_indices = words.owners[word_indices]
    starts = words.starts[word_indices]
    ends = np.minimum(
        np.append(words.starts, len(words.raw))[word_indices + 1],
        words.text_offsets[row_indices + 1],
    )
    coverage_deltas = np.zeros(len(words.raw) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[ends] -= 1
    remaining_bytes = np.frombuffer(words.raw, np.uint8)[
        np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0
    ]
    removed_byte_counts = np.bincount(
        row_indices, ends - starts, len(words.counts)
    ).astype(np.int64)
    return build_string_array(
        remaining_bytes, words.text_offsets - lengths_to_offsets(removed_byte_counts)
    )
