"""Batched inference for linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001).

The tokens of all sequences are concatenated. ``emissions`` has one row of label scores per token, and
``transitions[a, b]`` is the score of label ``a`` followed by label ``b``.
"""

from __future__ import annotations

import numpy as np


def token_indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each time step after the first, the token indices of all sequences that reach that step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts.tolist(), 1)
    ]


def decode(
    emissions: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Return the same labels as :func:`viterbi`, using pruning to keep the step count low on long sequences.

    If a token's emission score for label 0 beats every other label even with the most favourable transitions, it
    has label 0 on the best path. Only the segments between such tokens are decoded, each as a separate sequence.
    """
    max_gain = (transitions - transitions[:, :1]).max(axis=0, initial=0)
    max_gain += (transitions - transitions[:1]).max(axis=1, initial=0)
    ambiguous = np.flatnonzero(
        (emissions[:, 1:] + max_gain[1:] >= emissions[:, :1]).any(axis=1)
    )
    is_start = is_sequence_start[ambiguous]
    is_end = np.append(is_sequence_start, True)[ambiguous + 1]
    scores = emissions[ambiguous]
    after_gap = np.diff(ambiguous, prepend=-1) > 1
    before_gap = np.diff(ambiguous, append=len(emissions)) > 1
    scores[after_gap & ~is_start] += transitions[0]
    scores[before_gap & ~is_end] += transitions[:, 0]
    labels = np.zeros(len(emissions), np.intp)
    lengths = np.diff(np.flatnonzero(after_gap | is_start), append=len(ambiguous))
    labels[ambiguous] = viterbi(scores, transitions, token_indices_by_step(lengths))
    return labels


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> np.ndarray:
    """Return each token's label on the highest-scoring path of its sequence. Ties go to the lower label."""
    path_scores = emissions.copy()
    for tokens in steps:
        incoming = (
            np.ascontiguousarray(path_scores[tokens - 1].T)[:, None]
            + transitions[:, :, None]
        ).max(axis=0)
        # Only score differences matter, so shift the scores to avoid losing precision on long sequences.
        path_scores[tokens] += (incoming - incoming[0]).T
    labels = path_scores.argmax(axis=1)
    for tokens in reversed(steps):
        labels[tokens - 1] = (
            path_scores[tokens - 1] + transitions.T[labels[tokens]]
        ).argmax(axis=1)
    return labels


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = _normalize_rows(exp_emissions)
    backward = np.ones_like(exp_emissions)
    expected = np.zeros_like(exp_transitions)
    for tokens in steps:
        forward[tokens] = _normalize_rows(
            forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
        )
    for tokens in reversed(steps):
        weighted_backward = exp_emissions[tokens] * backward[tokens]
        prev_backward = weighted_backward @ exp_transitions.T
        expected += (
            forward[tokens - 1] / np.vecdot(forward[tokens - 1], prev_backward)[:, None]
        ).T @ weighted_backward
        backward[tokens - 1] = _normalize_rows(prev_backward)
    return _normalize_rows(forward * backward), expected * exp_transitions


def _normalize_rows(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=1, keepdims=True)
