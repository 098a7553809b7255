"""PII detection and masking using validated patterns, plus a conditional random field (CRF) for what they miss."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.llm.batches import Columns, map_text_chunks
from fitloom.llm.corpus import (
    doc_id,
    store,
    sample_by_hash,
    pack_document,
    sanitized_text,
    apply_text_updates,
)
from fitloom.llm.cue_words import has_cue
from fitloom.llm.identifier_patterns import (
    LABELING_PATTERNS,
    VALIDATED_PATTERNS,
    pattern_spans,
)
from fitloom.llm.shape_tagger import ShapeTagger, Span
from fitloom.llm.words import WHITE_SPACE, replace_spans, find_true_runs

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
LABELLED_SCHEMA = f"text string, spans {SPANS_SCHEMA}"

_CONTEXT_WORDS = 3
_PII_HINT_PATTERN = "[0-9@]"


def label_by_patterns(docs: DataFrame, max_docs: int = 5_000) -> DataFrame:
    """Build weakly labelled training data (``text``, ``spans``) from a sample of ``max_docs`` unlabelled documents.

    Rows are excerpts around words containing a digit or an @, labelled with loose patterns. Excerpts around
    the longest word of the same documents are also included, and mostly serve as negative examples. Excerpts
    with a cue word are excluded, because the patterns would mislabel their names and addresses as non-PII.
    """

    def label_excerpts(chunk: pa.RecordBatch) -> Columns:
        texts = [
            excerpt
            for text in chunk["text"].to_pylist()
            for excerpt in _extract_candidate_excerpts(text)
            if not has_cue(excerpt)
        ]
        return texts, [pattern_spans(text, LABELING_PATTERNS) for text in texts]

    sample = sample_by_hash(
        docs.select(doc_id(), sanitized_text()), col("doc_id"), max_docs
    )
    return store(map_text_chunks(sample, label_excerpts, LABELLED_SCHEMA))


def train_tagger(
    labelled: DataFrame,
    max_rows: int = 4_000,
    max_characters: int = 1_000,
    penalty: float = 0.1,
    epochs: int = 80,
) -> ShapeTagger:
    """Train the CRF on a table of ``text`` and ``spans`` (kind, start, end in code points). Any kind is allowed.

    Training uses a sample of ``max_rows`` rows. A text longer than ``max_characters`` is split into rows of
    about that length, at word boundaries outside spans. Null ``spans`` are treated as empty. If the data has
    no spans at all, the resulting model tags nothing.
    """

    def split_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist())
        return list(
            zip(
                *(
                    window
                    for text, spans in rows
                    for window in _split_into_windows(text, spans or [], max_characters)
                )
            )
        )

    windows = store(
        map_text_chunks(
            labelled.select(sanitized_text(), col("spans").cast(SPANS_SCHEMA)),
            split_chunk,
            LABELLED_SCHEMA,
        )
    )
    rows = sorted(
        sample_by_hash(windows, col("text"), max_rows).collect(),
        key=lambda row: row.text,
    )
    return ShapeTagger.fit(
        [row.text for row in rows], [row.spans for row in rows], penalty, epochs
    )


def find_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Return each row's ``pattern_spans``, all ``spans``, and ``text`` with spans masked by kind, e.g. ``<EMAIL>``.

    Pattern spans are email and IPv4 addresses, card numbers that pass the Luhn check, and international
    phone numbers. They are always kept; tagger spans are added unless pattern spans already cover them. Spans
    are sorted by start, with offsets in code points and an exclusive end. A null text has no spans and is
    returned as an empty string. Each row is processed independently, regardless of its id and other columns.

    Empty input returns no rows. Long texts are not split; time and memory are linear in text length.
    """
    detect_pii = partial(
        _detect_pii_in_chunk, docs.sparkSession.sparkContext.broadcast(tagger)
    )
    schema = f"doc_id bigint, pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, text string"
    return map_text_chunks(docs.select(doc_id(), sanitized_text()), detect_pii, schema)


def mask_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Mask texts as in :func:`find_personal_data`, preserving all columns. Rows without a span are unchanged."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    rows = docs.select(pack_document(docs), doc_id(), sanitized_text())

    def mask_chunk(chunk: pa.RecordBatch) -> Columns:
        *_, spans, texts = _detect_pii_in_chunk(broadcast_tagger, chunk)
        return chunk["document"], [
            text if row_spans else None for row_spans, text in zip(spans, texts)
        ]

    return apply_text_updates(
        map_text_chunks(
            rows, mask_chunk, rows.select("document").schema.add("new_text", "string")
        )
    )


def _split_into_windows(
    text: str, annotations: list[dict | None], window_size: int
) -> Iterator[tuple[str, list[Span]]]:
    spans = [
        tuple(span.values())
        for span in annotations
        if span and None not in span.values()
    ]
    can_split = np.isin(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), list(WHITE_SPACE)
    )
    for _, start, end in spans:
        can_split[start:end] = False
    split_points = np.flatnonzero(can_split)
    window_starts = [
        0,
        *split_points[np.diff(split_points // window_size, prepend=0) > 0].tolist(),
    ]
    spans_by_window: list[list[Span]] = [[] for _ in window_starts]
    for kind, start, end in spans:
        index = bisect(window_starts, start, lo=1) - 1
        spans_by_window[index].append(
            (kind, start - window_starts[index], end - window_starts[index])
        )
    return zip(
        (text[start:end] for start, end in pairwise([*window_starts, len(text)])),
        spans_by_window,
    )


def _extract_candidate_excerpts(text: str) -> Iterator[str]:
    if re.search(_PII_HINT_PATTERN, text):
        words = text.split()
        in_excerpt = np.zeros(len(words), bool)
        hint_indices = [
            index
            for index, word in enumerate(words)
            if re.search(_PII_HINT_PATTERN, word)
        ]
        for index in [*hint_indices, words.index(max(words, key=len))]:
            in_excerpt[max(index - _CONTEXT_WORDS, 0) : index + _CONTEXT_WORDS + 1] = (
                True
            )
        yield from (
            " ".join(words[start:end])
            for start, end in zip(*find_true_runs(in_excerpt))
        )


def _detect_pii_in_chunk(tagger: Broadcast, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    hint_flags = pc.match_substring_regex(chunk["text"], _PII_HINT_PATTERN).to_pylist()
    validated_spans = [
        pattern_spans(text) if has_hint else []
        for text, has_hint in zip(texts, hint_flags)
    ]
    tagger_spans: list[list[Span]] = [[] for _ in texts]
    for row, span in tagger.value.tag(chunk["text"]):
        tagger_spans[row].append(span)
    spans = list(map(_merge_spans, texts, validated_spans, tagger_spans))
    replacements = (
        [(start, end, f"<{kind.upper()}>") for kind, start, end in row_spans]
        for row_spans in spans
    )
    return (
        chunk["doc_id"],
        validated_spans,
        spans,
        list(map(replace_spans, texts, replacements)),
    )


def _merge_spans(text: str, certain: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return certain
    covered = np.zeros(len(text), bool)
    for _, start, end in certain:
        covered[start:end] = True
    new_spans = [span for span in tagged if not covered[span[1] : span[2]].all()]
    return sorted(
        certain + new_spans,
        key=lambda span: (span[1], [*VALIDATED_PATTERNS, span[0]].index(span[0])),
    )
