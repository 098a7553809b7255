"""Hessian-free Newton-CG solver for L2-regularised linear models whose Hessian is too large to form.

Each Newton step is solved by conjugate gradients (CG), with one data pass per Hessian-vector product. The
gradient pass also multiplies the Hessian by a block of random vectors. That sketch, plus its residual diagonal,
preconditions CG (after Frangella, Tropp and Udell, 2023), so unscaled and correlated features need few passes.
The sketch rank grows while CG converges slowly. Any number of models can share each pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import Any, NamedTuple

import numpy as np

from fitloom.operators.learning.rows import RowBlock
from fitloom.operators.learning.solvers import (
    TOLERANCE,
    Loss,
    compute_initial_cost,
    is_final_cost,
    compute_next_cost,
)

log = logging.getLogger(__name__)

INITIAL_SKETCH_RANK = 128
# Limit on the combined size of all models' sketches, which every task returns.
SKETCH_BYTES = 96 << 20

_QUICK_STEPS, _MOST_STEPS = 8, 250
# CG stops once the squared preconditioned residual norm has shrunk by the first factor. This can miss a
# low-curvature direction, so a step with negligible predicted decrease is confirmed by one using the second.
_FORCING_TERMS = (1e-4, 1e-8)
_STEP_SIZES = 2.0 ** np.arange(-15, 2.5, 0.5)
_LINE_SEARCH_REFINEMENTS = 6

# A request is a function that one model needs summed over all blocks. A pass evaluates several, keyed by model index.
BlockRequest = Callable[[RowBlock], Any]
PassRunner = Callable[[dict[int, BlockRequest], int], dict[int, Any]]
SolverCoroutine = Generator[BlockRequest, Any, Any]


class BinaryProblem(NamedTuple):
    """One-vs-rest objective for label ``positive``: half the squared weight norm plus ``cost`` times the total ``loss``."""

    loss: Loss
    cost: float
    positive: int

    def terms(
        self, block: RowBlock, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cost-weighted per-row losses and their first and second derivatives with respect to ``scores``.

        The last axis of ``scores`` indexes the rows.
        """
        signs = np.where(block.labels == self.positive, 1.0, -1.0)
        losses, gradients, curvatures = self.loss(signs * scores)
        return self.cost * losses, self.cost * signs * gradients, self.cost * curvatures


@dataclass
class _FitState:
    """Solver state for one model. ``cost`` is the target cost; ``calm`` counts consecutive steps within tolerance."""

    problem: BinaryProblem
    cost: float
    weights: np.ndarray
    rank: int
    intercept: float = 0.0
    calm: int = 0


def newton_cg(
    run_pass: PassRunner,
    width: int,
    problems: list[BinaryProblem],
    use_continuation: bool,
) -> Iterator[np.ndarray]:
    """Yield the weights and intercepts, one column per problem, after each iteration until all have converged.

    ``run_pass`` also receives the approximate size of its result in bytes. For ``use_continuation``, see
    :func:`compute_next_cost`.
    """
    row_count, sums, squared_sums = run_pass(
        {0: partial(_compute_feature_sums, width)}, 16 * width
    )[0]
    scatter = np.maximum(
        squared_sums - np.pad(np.square(sums) / row_count, (0, width - len(sums))), 0
    )
    scales = 1 / np.sqrt(1 + scatter)
    variance = scatter.sum() / row_count if use_continuation else 0
    max_rank = max(1, min(width, SKETCH_BYTES // (8 * width * len(problems))))
    states = [
        _FitState(
            problem._replace(cost=compute_initial_cost(problem.cost, variance)),
            problem.cost,
            np.zeros(width),
            min(INITIAL_SKETCH_RANK, max_rank),
        )
        for problem in problems
    ]

    num_passes = 1
    while active := {
        i: _run_newton_iteration(state, scales, max_rank)
        for i, state in enumerate(states)
        if state.calm < 2
    }:
        results, result_bytes = dict.fromkeys(active), sum(
            8 * width * states[i].rank for i in active
        )
        while requests := {
            i: request
            for i, result in results.items()
            if (request := _resume_coroutine(active[i], result))
        }:
            results = run_pass(requests, result_bytes)
            result_bytes = 8 * width * len(requests)
            num_passes = num_passes + 1
        yield np.array([[*state.weights, state.intercept] for state in states]).T
    log.info("%d models of %d features took %d passes", len(states), width, num_passes)


def _resume_coroutine(coroutine: SolverCoroutine, result: Any) -> BlockRequest | None:
    try:
        return coroutine.send(result)
    except StopIteration:
        return None


def _run_newton_iteration(
    state: _FitState, scales: np.ndarray, max_rank: int
) -> SolverCoroutine:
    """Update ``state`` by one Newton step. The intercept is eliminated first, which centres the Hessian exactly."""
    model_args = state.problem, state.weights, state.intercept
    loss, intercept_grad, weight_grad, intercept_hess, cross_hess, hess_diag, sketch = (
        yield partial(_compute_loss_derivatives, *model_args, scales, state.rank)
    )
    intercept_hess = max(intercept_hess, 1e-12)
    probes = scales[:, None] * _generate_random_signs(len(scales), state.rank)
    mean = cross_hess / intercept_hess
    reduced_grad = weight_grad - mean * intercept_grad + state.weights
    precondition = _build_preconditioner(
        probes,
        sketch - np.outer(mean, cross_hess @ probes),
        hess_diag - mean * cross_hess,
    )

    hessian_product = partial(_hessian_vector_product, *model_args, mean)
    moves, cg_iterations = yield from _solve_conjugate_gradient(
        hessian_product, precondition, -reduced_grad, _FORCING_TERMS[state.calm]
    )
    shift = -intercept_grad / intercept_hess - mean @ moves
    decrement_sq = intercept_grad**2 / intercept_hess - reduced_grad @ moves
    within_tolerance = cg_iterations < _MOST_STEPS and decrement_sq <= 2 * TOLERANCE * (
        loss + state.weights @ state.weights / 2
    )
    step_size = (
        1.0
        if within_tolerance
        else (yield from _line_search(state, moves, shift, decrement_sq))
    )
    state.weights, state.intercept = (
        state.weights + step_size * moves,
        state.intercept + step_size * shift,
    )
    at_final_cost = is_final_cost(
        state.cost, state.problem.cost, loss / state.problem.cost
    )
    state.calm = state.calm + 1 if within_tolerance and at_final_cost else 0
    if not at_final_cost:
        state.problem = state.problem._replace(
            cost=compute_next_cost(state.cost, state.problem.cost, step_size)
        )
    if cg_iterations > _QUICK_STEPS:
        state.rank = min(2 * state.rank, max_rank)


def _build_preconditioner(
    probes: np.ndarray, sketch: np.ndarray, diagonal: np.ndarray
) -> Callable:
    """Return a function applying the inverse of (L2 penalty + Nystrom Hessian approximation + residual diagonal)."""
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
    is_significant = eigenvalues > 1e-13 * max(eigenvalues[-1], 0)
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    sqrt_diag = np.sqrt(1 + np.maximum(diagonal - np.vecdot(factor, factor), 0))
    basis, singular_values, _ = np.linalg.svd(
        factor / sqrt_diag[:, None], full_matrices=False
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        projection = (residual / sqrt_diag) @ basis
        return (
            residual / sqrt_diag
            - basis @ projection
            + basis @ (projection / (1 + np.square(singular_values)))
        ) / sqrt_diag

    return precondition


def _solve_conjugate_gradient(
    hessian_product: Callable,
    precondition: Callable,
    rhs: np.ndarray,
    forcing_term: float,
) -> SolverCoroutine:
    """Solve ``(I + H) x = rhs`` by preconditioned CG, returning the solution and the number of passes used."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = precondition(rhs)
    norm_sq = initial_norm_sq = residual @ direction
    for iteration in range(_MOST_STEPS):
        if norm_sq <= forcing_term * initial_norm_sq:
            return solution, iteration
        product = direction + (yield partial(hessian_product, direction))
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution, _MOST_STEPS


def _line_search(
    state: _FitState, moves: np.ndarray, shift: float, initial_slope: float
) -> SolverCoroutine:
    """Find a step size at which the objective's slope is near zero. One pass tries dozens, which usually suffices."""
    lengths = np.append(0, _STEP_SIZES)
    for _ in range(_LINE_SEARCH_REFINEMENTS):
        slopes, curvatures = yield partial(
            _compute_directional_derivatives,
            state.problem,
            state.weights,
            state.intercept,
            moves,
            shift,
            lengths,
        )
        slopes = slopes + state.weights @ moves + lengths * (moves @ moves)
        curvatures = curvatures + moves @ moves
        best_idx = np.abs(slopes).argmin()
        upper_idx = (slopes > 0).argmax()
        if abs(slopes[best_idx]) <= 0.2 * initial_slope or upper_idx == 0:
            break
        low, high = lengths[upper_idx - 1 : upper_idx + 1]
        newton_estimate = max(low, high - slopes[upper_idx] / curvatures[upper_idx])
        lengths = np.union1d(
            np.linspace(low, high, len(_STEP_SIZES)), [newton_estimate]
        )
        best_idx = np.searchsorted(lengths, newton_estimate)
    return lengths[best_idx]


def _compute_weighted_feature_sums(
    block: RowBlock, row_weights: np.ndarray, width: int, squared: bool = False
) -> np.ndarray:
    """Sum each feature (or its square) over the block's rows, weighted by each column of ``row_weights``."""
    input_block = (
        replace(block, dense=np.square(block.dense, dtype=float)) if squared else block
    )
    sums = np.zeros((width, row_weights.shape[1]))
    sums[block.slots] = input_block.add_transposed(row_weights, sums[block.slots])
    return sums


def _compute_feature_sums(width: int, block: RowBlock) -> tuple:
    squared_sums = _compute_weighted_feature_sums(
        block, np.ones((len(block), 1)), width, squared=True
    )[:, 0]
    return len(block), block.dense.sum(axis=0, dtype=float), squared_sums


def _compute_loss_derivatives(
    problem: BinaryProblem,
    weights: np.ndarray,
    intercept: float,
    scales: np.ndarray,
    rank: int,
    block: RowBlock,
) -> tuple:
    """Return the loss, its intercept and weight gradients, and four Hessian terms.

    The Hessian terms are the intercept entry, the intercept-weight cross terms, the diagonal and the sketch.
    """
    width, slots = len(weights), block.slots
    losses, gradients, curvatures = problem.terms(
        block, block.times(weights[slots]) + intercept
    )
    projections = block.times(
        scales[slots, None] * _generate_random_signs(width, rank)[slots]
    )
    sums = _compute_weighted_feature_sums(
        block,
        np.column_stack([gradients, curvatures, curvatures[:, None] * projections]),
        width,
    )
    hess_diag = _compute_weighted_feature_sums(
        block, curvatures[:, None], width, squared=True
    )[:, 0]
    return (
        losses.sum(),
        gradients.sum(),
        sums[:, 0],
        curvatures.sum(),
        sums[:, 1],
        hess_diag,
        sums[:, 2:],
    )


def _hessian_vector_product(
    problem: BinaryProblem,
    weights: np.ndarray,
    intercept: float,
    mean: np.ndarray,
    vector: np.ndarray,
    block: RowBlock,
) -> np.ndarray:
    scores, score_deltas = block.times(
        np.column_stack([weights, vector])[block.slots]
    ).T
    row_weights = problem.terms(block, scores + intercept)[2] * (
        score_deltas - mean @ vector
    )
    return (
        _compute_weighted_feature_sums(block, row_weights[:, None], len(weights))[:, 0]
        - mean * row_weights.sum()
    )


def _compute_directional_derivatives(
    problem: BinaryProblem,
    weights: np.ndarray,
    intercept: float,
    moves: np.ndarray,
    shift: float,
    lengths: np.ndarray,
    block: RowBlock,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss's first and second derivatives along the search direction, at each step size in ``lengths``."""
    scores, score_deltas = (
        block.times(np.column_stack([weights, moves])[block.slots]) + [intercept, shift]
    ).T
    _, gradients, curvatures = problem.terms(
        block, scores + lengths[:, None] * score_deltas
    )
    return gradients @ score_deltas, curvatures @ np.square(score_deltas)


@lru_cache(maxsize=4)
def _generate_random_signs(width: int, rank: int) -> np.ndarray:
    """Generate a random sign matrix from a fixed seed, so each task can rebuild it locally without a broadcast."""
    return np.random.default_rng(0).integers(0, 2, (width, rank), np.int8) * 2 - 1
