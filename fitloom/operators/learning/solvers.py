"""Optimisers that update model weights between passes over the data.

Each solver minimises several regularised convex problems at once, one per column. It calls ``evaluate``
to compute the loss at trial weights, which takes one pass, and yields the best weights after every
iteration until all problems have converged.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np

from fitloom.operators.blocks import total
from fitloom.operators.learning.slots import Arrays, Slots

TOLERANCE = 1e-9
LBFGS_HISTORY_SIZE = 10
LEARNING_RATE = 0.001
# Gradients and moving averages below this cannot change a weight. Left to decay, they become subnormal floats,
# which are very slow.
EPSILON = 1e-20

_COST_GROWTH = 3.0
_MIN_STEP_SIZE = 1e-9
_MAX_LASSO_STEPS = 20_000
_CHUNK_SLOTS = 1024

# A loss function maps margins to loss values and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Yields the solver state after each iteration; its ``best`` array holds the best weights so far. The caller
# sends the state back and may add its own arrays, which are preserved across iterations.
Path = Generator[Slots, Slots, None]


def newton(
    evaluate: Callable[[dict], dict],
    n_weights: int,
    costs: np.ndarray,
    lasso: bool,
    eased: bool,
) -> Iterator[np.ndarray]:
    """Run Newton's method with step halving. The last of the ``n_weights`` weights is an unpenalised intercept.

    ``evaluate`` maps ``{problem: weights}`` to ``{problem: (loss, gradient, hessian)}``, and each problem's
    loss is scaled by its entry in ``costs``. ``eased`` enables cost continuation; see :func:`compute_next_cost`.
    """
    weights, directions = np.zeros((2, len(costs), n_weights))
    objectives = np.full(len(costs), np.inf)
    step_lengths = np.ones(len(costs))
    current_costs = costs.astype(float)
    stall_counts = np.zeros(len(costs), int)
    active = set(range(len(costs)))
    is_first_pass = True
    while active:
        trial_weights = {
            i: weights[i] + step_lengths[i] * directions[i] for i in sorted(active)
        }
        for i, (loss, gradient, hessian) in evaluate(trial_weights).items():
            penalty = _penalty(trial_weights[i][:-1], lasso)
            if stall_counts[i] or current_costs[i] * loss + penalty < objectives[i]:
                if eased and is_first_pass:
                    current_costs[i] = compute_initial_cost(
                        costs[i], _total_variance(hessian)
                    )
                elif not is_final_cost(costs[i], current_costs[i], loss):
                    current_costs[i] = compute_next_cost(
                        costs[i], current_costs[i], step_lengths[i]
                    )
                weights[i], objectives[i], step_lengths[i] = (
                    trial_weights[i],
                    current_costs[i] * loss + penalty,
                    1,
                )
                directions[i], predicted_decrease = _newton_step(
                    trial_weights[i],
                    current_costs[i] * gradient,
                    current_costs[i] * hessian,
                    lasso,
                )
                stall_counts[i] = (
                    stall_counts[i] + 1
                    if predicted_decrease <= TOLERANCE * objectives[i]
                    else 0
                )
            else:
                step_lengths[i] /= 2
                stall_counts[i] = step_lengths[i] < _MIN_STEP_SIZE
            if stall_counts[i] > eased and is_final_cost(
                costs[i], current_costs[i], loss
            ):
                weights[i] += step_lengths[i] * directions[i]
                active.remove(i)
        if not is_first_pass or not active:
            yield weights.T.copy()
        is_first_pass = False


def compute_initial_cost(target_cost: float, total_variance: float) -> float:
    """Return the starting cost for continuation, low enough that one row has about as much influence as the penalty."""
    return target_cost / max(1.0, target_cost * total_variance)


def compute_next_cost(
    target_cost: float, current_cost: float, step_length: float
) -> float:
    """Return the next cost in the continuation schedule after a step of the given length.

    On separable data, the squared hinge loss at a high cost cuts Newton steps short at each row in turn,
    which takes about a thousand passes. Raising the cost gradually takes a few dozen. A tiny step can still
    remove a row from the hinge's active set and allow a long step, so convergence requires two consecutive tiny steps.
    """
    return (
        min(target_cost, _COST_GROWTH * current_cost)
        if step_length >= 0.5
        else current_cost
    )


def is_final_cost(target_cost: float, current_cost: float, loss: float) -> bool:
    """Return whether the target cost is reached, or ``loss`` is so small that a higher cost would only fit rounding error."""
    return current_cost == target_cost or loss <= TOLERANCE**2


def _total_variance(hessian: np.ndarray) -> float:
    """Compute the total feature variance from a Hessian in which all rows have equal weight."""
    means = hessian[:-1, -1] / hessian[-1, -1]
    return np.trace(hessian[:-1, :-1]) / hessian[-1, -1] - means @ means


def _penalty(weights: np.ndarray, lasso: bool) -> np.ndarray:
    return np.abs(weights).sum(axis=0) if lasso else np.square(weights).sum(axis=0) / 2


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: bool
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the penalised quadratic model, and the predicted decrease in the objective.

    If the inner solver did not converge, the predicted decrease is infinite so that the caller keeps iterating.
    """
    # Eliminating the intercept first centres the features.
    pivot = max(hessian[-1, -1], 1e-12)
    cross_terms = hessian[:-1, -1]
    reduced_hessian = hessian[:-1, :-1] - np.outer(cross_terms, cross_terms) / pivot
    reduced_gradient = gradient[:-1] - cross_terms * gradient[-1] / pivot
    if lasso:
        scale = 1 / np.sqrt(np.maximum(np.diag(reduced_hessian), 0) + 1)
        scaled_hessian = reduced_hessian * np.outer(scale, scale)
        solution, converged = _solve_lasso_fista(
            scaled_hessian, scale * reduced_gradient, weights[:-1] / scale, scale
        )
        coef_step = scale * solution - weights[:-1]
    else:
        coef_step = -invert_positive_definite(
            reduced_hessian + np.eye(len(reduced_gradient))
        ) @ (reduced_gradient + weights[:-1])
        converged = True
    step = np.append(coef_step, -(gradient[-1] + cross_terms @ coef_step) / pivot)
    penalty_decrease = _penalty(weights[:-1], lasso) - _penalty(
        weights[:-1] + coef_step, lasso
    )
    return step, (
        penalty_decrease - gradient @ step - step @ hessian @ step / 2
        if converged
        else np.inf
    )


def invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix whose rows may differ widely in scale.

    ``np.linalg.inv`` must not be used here: in OpenBLAS 0.3.30 its threaded LU factorisation can deadlock
    in a process that has forked, which every PySpark application does to start its JVM.
    """
    scale = np.sqrt(np.maximum(np.diag(matrix), 1e-12))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    return (
        (eigenvectors / np.maximum(eigenvalues, 1e-14))
        @ eigenvectors.T
        / np.outer(scale, scale)
    )


def _solve_lasso_fista(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Solve the lasso subproblem by FISTA with restarts (Beck and Teboulle, 2009; O'Donoghue and Candès, 2015)."""
    step_size = 1 / max(np.linalg.eigvalsh(hessian)[-1], 1e-6)
    current = initial
    lookahead = initial
    momentum_steps = 0
    for _ in range(_MAX_LASSO_STEPS):
        unthresholded = lookahead - step_size * (
            gradient + hessian @ (lookahead - initial)
        )
        updated = np.sign(unthresholded) * np.maximum(
            np.abs(unthresholded) - step_size * l1_penalties, 0
        )
        if np.abs(updated - lookahead).max() < 1e-10:
            return updated, True
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    return current, False


class Preconditioner(NamedTuple):
    """An approximate inverse Hessian for each problem, with dense ``inverses`` over the sorted ``head`` slots.

    All other slots use their entry in the state's ``diagonal`` array, which is 0 for head slots.
    """

    head: np.ndarray
    inverses: np.ndarray


def lbfgs(
    evaluate: Callable[[Slots, np.ndarray], tuple[Slots, np.ndarray]],
    state: Slots,
    preconditioner: Preconditioner,
    lasso: bool,
) -> Path:
    """Run L-BFGS from a ``state`` whose ``weights`` are zero.

    The state also holds ``diagonal`` and the mask ``penalised``, which is 0 for the intercept. ``evaluate`` takes
    the state and the intercepts, and returns the state with the loss ``gradient`` at ``weights``, plus the losses.

    Apart from that pass, each iteration reads the state only twice, because the search direction is computed
    from inner products (Chen, Wang and Zhou, 2014). The L1 penalty is handled orthant-wise (Andrew and
    Gao, 2007). A rejected trial still yields a valid curvature pair for a convex problem, so no pass
    is spent on line search alone.

    Each curvature pair is stored as two separate arrays in a ring buffer, so the full history is never copied.
    """
    state, objectives = evaluate(state, np.zeros(len(preconditioner.inverses)))
    state = state.assign(_init_lbfgs_state)
    step_lengths = np.ones(len(objectives))
    history_indices = ()
    while True:
        state = state.assign(partial(_compute_pseudo_gradient, lasso))
        products = state.total(
            partial(
                _sum_over_chunks,
                history_indices,
                partial(_inner_products, preconditioner.head),
            )
        )
        direction, predicted_decreases = _two_loop_recursion(*products, preconditioner)
        step_lengths = np.where(
            (predicted_decreases <= TOLERANCE * objectives)
            | (step_lengths < _MIN_STEP_SIZE),
            0,
            step_lengths,
        )
        if not step_lengths.any():
            yield state
            return
        state = state.assign(
            partial(
                _concat_over_chunks,
                history_indices,
                partial(
                    _compute_trial_weights,
                    direction,
                    preconditioner.head,
                    step_lengths,
                    lasso,
                ),
            )
        )
        intercepts, penalties = state.total(partial(_intercepts_and_penalties, lasso))
        state, losses = evaluate(state, intercepts)
        improved = losses + penalties < objectives
        objectives = np.where(improved, losses + penalties, objectives)
        step_lengths = np.where(improved, 1, step_lengths / 2)
        history_indices = (
            (*history_indices, len(history_indices))
            if len(history_indices) < LBFGS_HISTORY_SIZE
            else (*history_indices[1:], history_indices[0])
        )
        state = yield state.assign(
            partial(_update_history, history_indices[-1], improved, lasso)
        )


class _SearchDirection(NamedTuple):
    """A search direction expressed as coefficients over the L-BFGS history.

    ``guessed`` weights the preconditioned gradient differences and pseudo-gradient, and ``in_head`` is that
    combination evaluated on the head slots. ``of_moves`` weights the previous steps, which are added to it.
    """

    guessed: np.ndarray
    in_head: np.ndarray
    of_moves: np.ndarray


def _init_lbfgs_state(
    weights: np.ndarray, gradient: np.ndarray, **_: np.ndarray
) -> Arrays:
    return {"best": weights, "best_gradient": gradient}


def _iter_state_chunks(places: tuple[int, ...], state: Arrays) -> Iterator[Arrays]:
    """Yield the state in chunks of slots, with the history stacked in the order of the indices in ``places``.

    ``moves`` holds the previous steps and ``changes`` the corresponding gradient differences.
    """
    for start in range(0, len(state["slot"]) or 1, _CHUNK_SLOTS):
        chunk = {
            name: array[start : start + _CHUNK_SLOTS] for name, array in state.items()
        }
        for name in "moves", "changes":
            chunk[name] = np.dstack(
                [
                    np.zeros((*chunk["best"].shape, 0)),
                    *(chunk[f"{name}_{index}"] for index in places),
                ]
            )
        yield chunk


def _sum_over_chunks(
    places: tuple[int, ...], function: Callable[..., Any], **state: np.ndarray
) -> Any:
    return total(function(**chunk) for chunk in _iter_state_chunks(places, state))


def _concat_over_chunks(
    places: tuple[int, ...], function: Callable[..., Arrays], **state: np.ndarray
) -> Arrays:
    results = [function(**chunk) for chunk in _iter_state_chunks(places, state)]
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def _compute_pseudo_gradient(
    lasso: bool,
    best: np.ndarray,
    best_gradient: np.ndarray,
    penalised: np.ndarray,
    **_: np.ndarray,
) -> Arrays:
    if not lasso:
        return {"slope": best_gradient}
    subgradient_at_zero = np.sign(best_gradient) * np.maximum(
        np.abs(best_gradient) - penalised, 0
    )
    return {
        "slope": np.where(
            best != 0, best_gradient + penalised * np.sign(best), subgradient_at_zero
        )
    }


def _inner_products(
    head: np.ndarray,
    slot: np.ndarray,
    moves: np.ndarray,
    changes: np.ndarray,
    slope: np.ndarray,
    **state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the inputs to the two-loop recursion from the gradient differences and the pseudo-gradient.

    Returns their inner products with the previous steps, their Gram matrix weighted by ``diagonal``,
    and their rows for the head slots.
    """
    columns = np.dstack([changes, slope]).transpose(1, 0, 2).copy()
    is_head = np.isin(slot, head)
    head_rows = np.zeros((len(columns), len(head), columns.shape[2]))
    head_rows[:, np.searchsorted(head, slot[is_head])] = columns[:, is_head]
    return (
        moves.transpose(1, 2, 0) @ columns,
        (state["diagonal"].T[:, :, None] * columns).mT @ columns,
        head_rows,
    )


def _two_loop_recursion(
    step_products: np.ndarray,
    diagonal_gram: np.ndarray,
    head_rows: np.ndarray,
    preconditioner: Preconditioner,
) -> tuple[_SearchDirection, np.ndarray]:
    """Return the search direction and the first-order predicted decrease along it."""
    preconditioned_head = preconditioner.inverses @ head_rows
    gram = diagonal_gram + head_rows.mT @ preconditioned_head
    curvatures = np.einsum("kii->ki", step_products[:, :, :-1])
    rho = np.divide(
        1, curvatures, out=np.zeros_like(curvatures), where=curvatures > 1e-300
    )
    alpha = np.zeros_like(curvatures)
    step_coefs = np.zeros_like(curvatures)
    gamma = np.ones(len(curvatures))
    for i in reversed(range(curvatures.shape[1])):
        alpha[:, i] = rho[:, i] * (
            step_products[:, i, -1] - np.vecdot(step_products[:, i, :-1], alpha)
        )
    if curvatures.size:
        np.divide(curvatures[:, -1], gram[:, -2, -2], out=gamma, where=rho[:, -1] > 0)
    gradient_coefs = gamma[:, None] * np.column_stack(
        [-alpha, np.ones(len(curvatures))]
    )
    projections = np.matvec(gram, gradient_coefs)
    for i in range(curvatures.shape[1]):
        step_coefs[:, i] = alpha[:, i] - rho[:, i] * (
            projections[:, i] + np.vecdot(step_products[:, :, i], step_coefs)
        )
    return _SearchDirection(
        -gradient_coefs, -np.matvec(preconditioned_head, gradient_coefs), -step_coefs
    ), projections[:, -1] + np.vecdot(step_products[:, :, -1], step_coefs)


def _compute_trial_weights(
    direction: _SearchDirection,
    head: np.ndarray,
    lengths: np.ndarray,
    lasso: bool,
    **state: np.ndarray,
) -> Arrays:
    best = state["best"]
    pseudo_gradient = state["slope"]
    is_head = np.isin(state["slot"], head)
    preconditioned = state["diagonal"] * np.vecdot(
        np.dstack([state["changes"], pseudo_gradient]), direction.guessed
    )
    preconditioned[is_head] = direction.in_head.T[
        np.searchsorted(head, state["slot"][is_head])
    ]
    trial_weights = best + lengths * (
        preconditioned + np.vecdot(state["moves"], direction.of_moves)
    )
    leaves_orthant = (state["penalised"] > 0) & (
        np.sign(trial_weights) != np.sign(np.where(best != 0, best, -pseudo_gradient))
    )
    return {
        "weights": (
            np.where(leaves_orthant, 0, trial_weights) if lasso else trial_weights
        )
    }


def _intercepts_and_penalties(
    lasso: bool, weights: np.ndarray, penalised: np.ndarray, **_: np.ndarray
) -> tuple:
    return (weights * (1 - penalised)).sum(axis=0), _penalty(weights * penalised, lasso)


def _update_history(
    place: int,
    better: np.ndarray,
    lasso: bool,
    weights: np.ndarray,
    best: np.ndarray,
    **state: np.ndarray,
) -> Arrays:
    gradient = (
        state["gradient"] if lasso else state["gradient"] + state["penalised"] * weights
    )
    return {
        f"moves_{place}": weights - best,
        f"changes_{place}": gradient - state["best_gradient"],
        "best": np.where(better, weights, best),
        "best_gradient": np.where(better, gradient, state["best_gradient"]),
    }


def update_adam_moments(moments: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return Adam's updated first and second moment estimates, stacked on the first axis (Kingma and Ba, 2015)."""
    updated = np.empty_like(moments)
    np.add(0.9 * moments[0], 0.1 * gradient, out=updated[0])
    np.add(0.999 * moments[1], 0.001 * np.square(gradient), out=updated[1])
    updated[0] *= np.abs(updated[0]) > EPSILON
    return updated


def update_adam_weights(
    weights: np.ndarray, moments: np.ndarray, step: int
) -> np.ndarray:
    """Return the weights after one Adam update. ``step`` is the 1-based step number."""
    denominator = np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8
    return weights - LEARNING_RATE / (1 - 0.9**step) * moments[0] / denominator
