"""A conditional random field (CRF) tagger using word shapes, neighbouring word shapes and cue words as features."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fitloom.llm.crf import token_indices_by_step, decode, compute_marginals
from fitloom.llm.cue_words import encode_cue_features
from fitloom.llm.words import ALL_BYTES, WHITE_SPACE, TokenizedBatch

Span = tuple[str, int, int]

# Word shapes map ASCII uppercase letters to "A", digits to "9", and lowercase or non-ASCII bytes to "a".
_SHAPE_TABLE = re.sub(
    rb"[0-9]",
    b"9",
    re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", ALL_BYTES)),
)
# Leading and trailing punctuation, which is stripped from spans.
_BEFORE, _AFTER = "\"'<[{*", "\"'>]}*.,;:!?#$%&|"
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_CUE_FEATURE_NAMES = ("cue", "after", "before")
_FEATURES_PER_WORD = 13
_UNKNOWN, _NO_WORD = 0, 1


@dataclass(frozen=True)
class ShapeTagger:
    """A linear-chain CRF with BIO labels that treats each line of text as one sequence.

    Label 0 is outside any span. Labels ``2k + 1`` and ``2k + 2`` begin and continue a span of ``kinds[k]``.
    ``weights`` has a row of label scores for each neighbour offset and feature.
    """

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        l2_penalty: float,
        epochs: int,
    ) -> ShapeTagger:
        """Maximise the L2-regularised likelihood of the labelled spans using AdaGrad with momentum."""
        entity_types = sorted(
            {entity_type for text_spans in spans for entity_type, _, _ in text_spans}
        )
        sequences = _EncodedSequences(pa.array(texts, pa.string()))
        feature_names = sorted(
            {
                name
                for word_features in map(
                    _extract_features, sequences.shapes, sequences.cues
                )
                for name in word_features
            }
        )
        feature_index = {
            name: index for index, name in enumerate(feature_names, _NO_WORD + 1)
        }
        n_labels = 2 * len(entity_types) + 1
        tagger = cls(
            entity_types,
            feature_index,
            np.zeros((len(_NEIGHBOUR_OFFSETS), len(feature_names) + 2, n_labels)),
            np.zeros((n_labels, n_labels)),
        )

        feature_ids = tagger._feature_ids(sequences)
        targets = np.eye(n_labels)[
            _spans_to_bio_labels(sequences.words, spans, entity_types)
        ]
        non_initial = np.flatnonzero(~sequences.opens_line)
        steps = token_indices_by_step(sequences.lengths)
        observed_transitions = targets[non_initial - 1].T @ targets[non_initial]
        parameters = tagger.weights, tagger.transitions
        optimizer_states = [
            (np.full_like(parameter, 1e-8), np.zeros_like(parameter))
            for parameter in parameters
        ]
        for _ in range(epochs if entity_types else 0):
            marginals, expected_transitions = compute_marginals(
                tagger._emissions(sequences, feature_ids), tagger.transitions, steps
            )
            gradients = (
                tagger._weight_gradient(sequences, feature_ids, marginals - targets),
                expected_transitions - observed_transitions,
            )
            for parameter, gradient, (sum_squares, velocity) in zip(
                parameters, gradients, optimizer_states
            ):
                # Clip so that large initial gradients do not shrink the step size for the rest of training.
                gradient = np.clip(gradient + l2_penalty * parameter, -1, 1)
                sum_squares += gradient**2
                velocity += 0.2 * (gradient / np.sqrt(sum_squares) - velocity)
                parameter -= 0.6 * velocity
        return tagger

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each span in the most likely labelling, with offsets in code points."""
        sequences = _EncodedSequences(texts)
        emissions = self._emissions(sequences, self._feature_ids(sequences), np.float32)
        labels = decode(
            emissions, self.transitions.astype(np.float32), sequences.opens_line
        )
        type_ids = (labels + 1) // 2
        continues_span = (
            (labels > 0)
            & (labels % 2 == 0)
            & (type_ids == np.roll(type_ids, 1))
            & ~sequences.opens_line
        )
        first_words, last_words = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues_span, np.roll(continues_span, -1))
        )
        words = sequences.words
        for first, last in zip(first_words, last_words):
            start, end = words.character_span(first, last + 1)
            first_shape = sequences.shapes[sequences.codes[first]]
            last_shape = sequences.shapes[sequences.codes[last]]
            start += len(first_shape) - len(first_shape.lstrip(_BEFORE))
            end -= len(last_shape) - len(last_shape.rstrip(_AFTER))
            if start < end:
                yield words.owners[first], (self.kinds[type_ids[first] - 1], start, end)

    def _feature_ids(self, sequences: _EncodedSequences) -> np.ndarray:
        """Return a row of feature IDs per distinct shape, plus a final padding row for line boundaries."""
        # Treat cue paths not seen in training as no cue.
        known_cues = (
            [
                path * (f"{cue_name} {path}" in self.features)
                for cue_name, path in zip(_CUE_FEATURE_NAMES, cues)
            ]
            for cues in sequences.cues
        )
        feature_names = map(_extract_features, sequences.shapes, known_cues)
        rows = [
            [self.features.get(name, _UNKNOWN) for name in names]
            for names in feature_names
        ]
        return np.array([*rows, [_NO_WORD] + [_UNKNOWN] * (_FEATURES_PER_WORD - 1)])

    def _emissions(
        self,
        sequences: _EncodedSequences,
        feature_ids: np.ndarray,
        dtype: type = np.float64,
    ) -> np.ndarray:
        scores_by_shape = (
            weights[feature_ids].sum(axis=1, dtype=dtype) for weights in self.weights
        )
        return sum(
            scores.take(shape_codes, axis=0)
            for scores, shape_codes in zip(scores_by_shape, sequences.neighbours)
        )

    def _weight_gradient(
        self, sequences: _EncodedSequences, feature_ids: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        gradient = np.zeros_like(self.weights)
        for neighbour_gradient, shape_codes in zip(gradient, sequences.neighbours):
            errors_by_shape = np.column_stack(
                [
                    np.bincount(shape_codes, column, len(feature_ids))
                    for column in errors.T
                ]
            )
            np.add.at(neighbour_gradient, feature_ids, errors_by_shape[:, None])
        gradient[:, _UNKNOWN] = 0
        return gradient


class _EncodedSequences:
    """Texts as one word sequence per line, with each word encoded by shape and cues alongside its neighbours' codes."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedBatch(texts, WHITE_SPACE, _SHAPE_TABLE)
        is_line_start = np.zeros(len(words.codes) + 1, bool)
        is_line_start[
            np.searchsorted(
                words.starts,
                np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n")),
            )
        ] = True
        is_line_start[words.offsets] = True
        self.opens_line = is_line_start[:-1]
        self.lengths = np.diff(np.flatnonzero(is_line_start))

        # Most words have no nearby cue, so they reuse the code of their shape.
        cue_paths = encode_cue_features(texts, np.cumsum(self.opens_line))
        cued_indices = np.flatnonzero(cue_paths @ np.ones(3, np.int32))
        base_shapes = words.vocabulary.to_pylist()
        shape_cue_combos, combo_ids = np.unique(
            np.column_stack([words.codes[cued_indices], cue_paths[cued_indices]]),
            axis=0,
            return_inverse=True,
        )
        self.shapes = base_shapes + [
            base_shapes[code] for code in shape_cue_combos[:, 0]
        ]
        self.cues = [[0, 0, 0]] * len(base_shapes) + shape_cue_combos[:, 1:].tolist()
        self.codes = words.codes.copy()
        self.codes[cued_indices] = len(base_shapes) + combo_ids
        prev_codes = np.where(
            is_line_start[:-1], len(self.shapes), np.roll(self.codes, 1)
        )
        next_codes = np.where(
            is_line_start[1:], len(self.shapes), np.roll(self.codes, -1)
        )
        self.neighbours = prev_codes, self.codes, next_codes


def _extract_features(shape: str, cues: list[int]) -> list[str]:
    stripped = shape.lstrip(_BEFORE).rstrip(_AFTER)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    return [
        "bias",
        f"cued {any(cues)} {short_shape[:1]}",
        *(f"{cue_name} {path}" for cue_name, path in zip(_CUE_FEATURE_NAMES, cues)),
        f"marks {shape[0] * (shape[0] in _BEFORE)} {shape[-1] * (shape[-1] in _AFTER)}",
        f"shape {stripped if len(stripped) <= 12 else 'long'}",
        f"brief {short_shape[:8]}",
        f"classes {''.join(sorted(set(stripped)))}",
        f"signs {''.join(sorted(set(stripped) - set('Aa9')))}",
        f"length {(len(stripped) ** 2).bit_length()}",
        f"digits {min(stripped.count('9'), 20)}",
        f"changes {min(len(short_shape), 64).bit_length()}",
    ]


def _spans_to_bio_labels(
    words: TokenizedBatch, spans: Sequence[Sequence[Span]], entity_types: list[str]
) -> np.ndarray:
    """Return a BIO label for each word. A word belongs to a span if they overlap."""
    starts, ends = (
        words.characters_before(byte_offsets, words.owners)
        for byte_offsets in (words.starts, words.ends)
    )
    labels = np.zeros(len(starts), np.int64)
    for text_spans, text_start, text_end in zip(
        spans, words.offsets, words.offsets[1:]
    ):
        for entity_type, start, end in text_spans:
            word_indices = text_start + np.flatnonzero(
                (starts[text_start:text_end] < end)
                & (ends[text_start:text_end] > start)
            )
            labels[word_indices] = 2 * entity_types.index(entity_type) + 2
            labels[word_indices[:1]] -= 1
    return labels
