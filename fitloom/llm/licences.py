"""Detect licence notices anywhere in a text, using the Dice coefficient of word bigrams against templates.

A passage with ``a`` distinct bigrams, ``o`` of which are among a template's ``b`` bigrams, scores ``2o / (a + b)``.
Reaching threshold ``t`` requires ``o >= b t / (2 - t)`` and ``a <= b (2 - t) / t``. The first bound prunes nearly
all templates for a document up front, and the second limits how far a passage is extended.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from fitloom.llm.batches import map_text_chunks
from fitloom.llm.corpus import doc_id, sanitized_text
from fitloom.llm.licence_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    LicenceTemplate,
    build_default_templates,
)
from fitloom.llm.words import (
    LOWER_CASE,
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    compute_rolling_hashes,
)

MAX_TEMPLATE_CHARACTERS = 16 << 20

# Spelling variants that are normalized before matching.
_SPELLING_VARIANTS = {"licence": "license", "Licence": "License", "LICENCE": "LICENSE"}
_MATCH_SCHEMA = "struct<licence: string, category: string, dice: double, start: bigint, end: bigint>"
_EPSILON = 1e-9

# (start word index, exclusive end word index, Dice coefficient, template index)
_Passage = tuple[int, int, float, int]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's ``matches`` in text order, and the ``licence``, ``category`` and ``dice`` of the most restrictive.

    Many free licences begin with "All rights reserved", so that notice is selected only if no other licence matches.
    Case, punctuation, line breaks and the spelling of "licence" are ignored. Overlapping matches are resolved by
    highest score, then longest template, then earliest template. Span offsets are in code points.
    A text with no match, including a null or empty one, has empty ``matches`` and null in the other
    three columns. Each input row produces one output row, regardless of its id and other columns.

    Empty input returns no rows. Long texts are scanned in full, once per template that passes the bigram prefilter.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates or build_default_templates(), threshold)
    )
    matches_df = map_text_chunks(
        docs.select(doc_id(), sanitized_text()),
        lambda chunk: (chunk["doc_id"], broadcast_index.value.matches(chunk["text"])),
        f"doc_id bigint, matches array<{_MATCH_SCHEMA}>",
    )

    def build_sort_key(match: Column) -> Column:
        restrictiveness = array_position(lit(list(CATEGORIES)), match.category)
        return struct(
            match.licence != ALL_RIGHTS_RESERVED,
            restrictiveness,
            match.dice,
            match.alias("match"),
        )

    most_restrictive = array_max(transform("matches", build_sort_key))["match"]
    return matches_df.select(
        "doc_id",
        *(most_restrictive[c].alias(c) for c in ("licence", "category", "dice")),
        "matches",
    )


class TemplateIndex:
    """The bigram set of each template, plus an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenceTemplate], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "the templates are too large to send to every executor; scan for them in parts"
            )
        words = _normalize_and_split(
            pa.array([template.text for template in templates], pa.string())
        )
        if words.counts.min() < 2:
            raise ValueError("a template needs at least two words")
        bigrams = compute_rolling_hashes(words.hashes(), 2)
        self.names = [template[:2] for template in templates]
        self.threshold = threshold - _EPSILON
        self.sets = [
            np.unique(bigrams[start : end - 1])
            for start, end in pairwise(words.offsets)
        ]
        self.sizes = np.array([len(bigram_set) for bigram_set in self.sets])
        self.known, bigram_ids = np.unique(
            np.concatenate(self.sets), return_inverse=True
        )
        self.holders = np.repeat(np.arange(len(templates)), self.sizes)[
            np.argsort(bigram_ids)
        ]
        self.holder_offsets = lengths_to_offsets(np.bincount(bigram_ids))

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the highest-scoring non-overlapping matches for each text."""
        words = _normalize_and_split(texts)
        bigrams = compute_rolling_hashes(words.hashes(), 2)
        matches_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        is_candidate = self._shared_bigrams(
            words, bigrams
        ) >= self.sizes * self.threshold / (2 - self.threshold)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            row_start, row_end = words.offsets[row : row + 2]
            row_bigrams = bigrams[row_start : row_end - 1]
            previous_indices = _previous_occurrence_indices(row_bigrams)
            passages = [
                p
                for template_id in np.flatnonzero(is_candidate[row])
                for p in self._passages(row_bigrams, previous_indices, template_id)
            ]
            for start, end, dice, template_id in self._best_disjoint(passages):
                matches_by_row[row].append(
                    (
                        *self.names[template_id],
                        dice,
                        *words.character_span(row_start + start, row_start + end),
                    )
                )
        return matches_by_row

    def _shared_bigrams(self, words: TokenizedBatch, bigrams: np.ndarray) -> np.ndarray:
        """Count the distinct bigrams that each text shares with each template."""
        starts = words.window_starts(2)
        bigram_ids = (
            pc.index_in(bigrams[starts], pa.array(self.known)).fill_null(-1).to_numpy()
        )
        is_indexed = bigram_ids >= 0
        distinct_pairs = np.unique(
            words.owners[starts[is_indexed]] * len(self.known) + bigram_ids[is_indexed]
        )
        rows, bigram_ids = np.divmod(distinct_pairs, len(self.known))
        posting_lengths = np.diff(self.holder_offsets)[bigram_ids]
        flat_indices = (
            np.repeat(rows, posting_lengths) * len(self.sets)
            + self.holders[
                concat_ranges(self.holder_offsets[bigram_ids], posting_lengths)
            ]
        )
        return np.bincount(
            flat_indices, minlength=len(words.counts) * len(self.sets)
        ).reshape(-1, len(self.sets))

    def _passages(
        self, bigrams: np.ndarray, previous_indices: np.ndarray, template_id: int
    ) -> Iterator[_Passage]:
        """Yield the best passage from each run of shared bigrams if it meets the threshold. Starting mid-run never scores higher."""
        template_size = self.sizes[template_id]
        is_shared = np.isin(bigrams, self.sets[template_id])
        max_passage_size = int(template_size * (2 - self.threshold) / self.threshold)
        run_starts, run_ends = find_true_runs(is_shared)
        for start in run_starts.tolist():
            # Repeated bigrams do not count towards a passage's size, so the search window may need to grow.
            is_first_occurrence = (
                previous_indices[start : start + max_passage_size] < start
            )
            while is_first_occurrence.sum() <= max_passage_size and start + len(
                is_first_occurrence
            ) < len(bigrams):
                is_first_occurrence = (
                    previous_indices[start : start + 2 * len(is_first_occurrence)]
                    < start
                )
            dice = (
                2
                * np.cumsum(
                    is_first_occurrence
                    & is_shared[start : start + len(is_first_occurrence)]
                )
                / (np.cumsum(is_first_occurrence) + template_size)
            )
            if dice[best_offset := dice.argmax()] >= self.threshold:
                yield start, run_ends[
                    np.searchsorted(run_ends, start + best_offset, "right")
                ] + 1, float(dice[best_offset]), template_id

    def _best_disjoint(self, passages: list[_Passage]) -> list[_Passage]:
        selected: list[_Passage] = []
        for passage in sorted(
            passages, key=lambda p: (-p[2], -self.sizes[p[3]], p[3], p[0])
        ):
            insert_index = bisect(selected, passage)
            if all(
                other[1] <= passage[0] or passage[1] <= other[0]
                for other in selected[max(insert_index - 1, 0) : insert_index + 1]
            ):
                selected.insert(insert_index, passage)
        return selected


def _normalize_and_split(texts: pa.Array) -> TokenizedBatch:
    """Normalize and tokenize texts, preserving code point counts so that spans index into the original text."""
    texts = pc.replace_substring_regex(texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " ")
    for variant, canonical in _SPELLING_VARIANTS.items():
        texts = pc.replace_substring(texts, variant, canonical)
    return TokenizedBatch(texts, NOT_ALPHANUMERIC, LOWER_CASE)


def _previous_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    duplicate_positions = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous_indices = np.full(len(values), -1)
    previous_indices[order[duplicate_positions + 1]] = order[duplicate_positions]
    return previous_indices
