"""Regularised linear classifiers: logistic regression and the squared-hinge support vector machine.

Each model minimises its penalty plus ``c`` times the total loss; the intercept is not regularised.
Multiple models are trained in the same pass over the data. The caller chooses the solver, which
determines the cost of an iteration. ``newton`` needs at most a few dozen iterations, even for unscaled
features, but builds the full Hessian in each. ``newton_cg`` needs a similar number, each taking a few
passes, and never builds the Hessian. ``lbfgs`` scales to any number of features because its weights
can be stored in a DataFrame, and works better on one-hot features than on dense ones.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.blocks import matrix_to_arrow
from fitloom.operators.learning import hessian_free, solvers
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.rows import RowBlock
from fitloom.operators.learning.slots import (
    Arrays,
    InMemorySlots,
    Slots,
    get_top_k_slots,
    create_slots,
)
from fitloom.operators.learning.solvers import Loss, Path
from fitloom.operators.splits import TRAIN

log = logging.getLogger(__name__)

# The L-BFGS preconditioner uses the exact Hessian for this many features, ranked by sum of squares.
HEAD_SLOTS = 256
MAX_HESSIAN_BYTES = 512 << 20
# Maximum feature counts for choosing ``newton`` and ``newton_cg`` when training to convergence.
NEWTON_WIDTH, NEWTON_CG_WIDTH = 1 << 10, 1 << 20
# Training to convergence fails after this many iterations.
MOST_ITERATIONS = 10_000
# L-BFGS stores about 30 weight-sized arrays, so weights move to a DataFrame at a quarter of the usual threshold.
BYTES_PER_WEIGHT = 4 * 8
# Larger weights are sharded across barrier tasks for the whole L-BFGS fit, which needs up to this many copies of them.
SHARDED_BYTES, _SHARDED_COPIES = 1 << 20, 36


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``log(1 + exp(-margin))`` and its first and second derivatives."""
    losses = np.logaddexp(0, -margins)
    gradients = np.expm1(-losses)
    return losses, gradients, -gradients * (1 + gradients)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``max(0, 1 - margin) ** 2`` and its first and second derivatives."""
    hinge = np.maximum(1 - margins, 0)
    return np.square(hinge), -2 * hinge, 2.0 * (hinge > 0)


@dataclass(frozen=True)
class LinearSetting:
    """Hyperparameters for one model: the loss weight ``c``, the iteration limit and the one-vs-rest positive label.

    If ``max_iter`` is None, training either converges or raises ``ArithmeticError``.
    """

    c: float = 1.0
    max_iter: int | None = 500
    positive: int = 1

    def __post_init__(self) -> None:
        if self.c <= 0 or (self.max_iter is not None and self.max_iter < 1):
            raise ValueError(f"c and max_iter must be positive: {self}")


@dataclass(frozen=True)
class LinearModels:
    """Fitted linear models. The ``weights`` array has one column per model, with the intercept in the last slot."""

    settings: Sequence[LinearSetting]
    slots: Slots
    intercepts: np.ndarray

    @staticmethod
    def of(settings: Sequence[LinearSetting], slots: Slots, width: int) -> LinearModels:
        """Create models with ``width`` features from the weights in ``slots``."""
        return LinearModels(
            settings,
            slots,
            slots.total(lambda slot, weights: weights[slot == width].sum(axis=0)),
        )

    @staticmethod
    def load(
        settings: Sequence[LinearSetting], weights_df: DataFrame, width: int
    ) -> LinearModels:
        """Load models from a DataFrame of their saved ``slots``."""
        slots = create_slots(
            weights_df.sparkSession, width + 1, BYTES_PER_WEIGHT * len(settings)
        )
        return LinearModels.of(
            settings,
            _with_zero_weights(slots, len(settings)).from_frame(weights_df),
            width,
        )

    def margins(self, design: Design) -> DataFrame:
        """Return each row's key, ``split``, ``label`` and per-model ``margins``; above zero is the positive class."""
        intercepts = self.intercepts

        def score_block(block: RowBlock, weights: np.ndarray) -> dict:
            return {"margins": matrix_to_arrow(block.times(weights) + intercepts)}

        return design.score(score_block, self.slots, "margins array<double>")

    def named_weights(self, names: DataFrame, model: int = 0) -> DataFrame:
        """Return one model's ``weight`` for each ``feature`` in ``names (slot, feature)``, plus its intercept."""
        joined_df = self.slots.to_frame(names.sparkSession).join(names, "slot", "left")
        return joined_df.selectExpr(
            "coalesce(feature, 'intercept') AS feature", f"weights[{model}] AS weight"
        )

    def accuracies(
        self, design: Design, splits: Collection[str]
    ) -> dict[str, list[float | None]]:
        """Return each model's accuracy per split, or None where the split is empty."""
        intercepts = self.intercepts
        positives = np.array([setting.positive for setting in self.settings])

        def count_correct(block: RowBlock, weights: np.ndarray, _: None) -> tuple:
            is_correct = (block.times(weights) + intercepts > 0) == (
                block.labels[:, None] == positives
            )
            return None, {block.split: is_correct.sum(axis=0)}

        num_correct = design.sweep(count_correct, self.slots, None, splits)[1] or {}
        missing = [None] * len(positives)
        return {
            s: (
                (num_correct[s] / design.size(s)).tolist()
                if s in num_correct
                else missing
            )
            for s in splits
        }


def fit_linear(
    design: Design,
    settings: Sequence[LinearSetting],
    solver: str,
    loss: Loss = logistic_loss,
    penalty: str = "l2",
    splits: Collection[str] = (TRAIN,),
) -> LinearModels:
    """Fit one model per setting on ``splits``, with an ``l2`` (half the squared norm) or ``l1`` penalty.

    Settings that differ only in ``max_iter`` share one solver run, with a weight snapshot taken at each limit.
    """
    solver_fns = {
        "newton": _newton_path,
        "newton_cg": _newton_cg_path,
        "lbfgs": _lbfgs_path,
    }
    if (
        penalty not in ("l1", "l2")
        or solver not in solver_fns
        or (solver, penalty) == ("newton_cg", "l1")
    ):
        raise ValueError(
            f"l2 goes with all of {list(solver_fns)} and l1 with all but newton_cg: not {penalty}, {solver}"
        )
    problems = list(
        dict.fromkeys((setting.c, setting.positive) for setting in settings)
    )
    columns = [problems.index((setting.c, setting.positive)) for setting in settings]
    max_iters = np.array([setting.max_iter or MOST_ITERATIONS for setting in settings])
    costs, positives = map(np.array, zip(*problems))

    def run_solver(data: Design, slots: Slots) -> tuple[Slots, int | None]:
        path = solver_fns[solver](
            data, slots, loss, penalty == "l1", costs, positives, splits
        )
        state = None
        converged_at = None
        for iteration in range(1, max_iters.max() + 1):
            try:
                state = path.send(state).assign(
                    partial(_checkpoint_best_weights, columns, max_iters >= iteration)
                )
            except StopIteration:
                converged_at = iteration - 1
                break
        return (
            state.assign(lambda kept, **_: {"weights": kept})
            .select("weights")
            .stored(),
            converged_at,
        )

    num_slots = design.width + 1
    is_lbfgs = solver == "lbfgs"
    start = (
        create_slots(design.spark, num_slots, BYTES_PER_WEIGHT * len(costs))
        if is_lbfgs
        else InMemorySlots.of(num_slots)
    )
    if is_lbfgs and design.suits_shards(8 * len(costs), _SHARDED_COPIES, SHARDED_BYTES):
        fitted, iterations = design.sharded(
            run_solver, start, _with_zero_weights(start, len(settings)), splits
        )
    else:
        fitted, iterations = run_solver(design, start)
    if iterations is not None:
        log.info(
            "%d linear models converged in %d iterations", len(settings), iterations
        )
    elif any(setting.max_iter is None for setting in settings):
        raise ArithmeticError(
            f"the solver {solver} has not converged in {max_iters.max()} iterations"
        )
    else:
        log.info(
            "%d linear models ended at their cap of %d iterations",
            len(settings),
            max_iters.max(),
        )
    return LinearModels.of(settings, fitted, design.width)


def quickest_solver(width: int, penalty: str = "l2") -> str:
    """Choose the fastest solver for training to convergence, where all solvers produce the same model."""
    if width <= NEWTON_WIDTH:
        return "newton"
    return "newton_cg" if width <= NEWTON_CG_WIDTH and penalty == "l2" else "lbfgs"


def _checkpoint_best_weights(
    columns: list[int],
    going: np.ndarray,
    best: np.ndarray,
    kept: np.ndarray = 0.0,
    **_: np.ndarray,
) -> Arrays:
    return {"kept": np.where(going, best[:, columns], kept)}


def _with_zero_weights(slots: Slots, count: int) -> Slots:
    return slots.assign(lambda slot: {"weights": np.zeros((len(slot), count))})


def _newton_path(
    design: Design,
    start: Slots,
    loss: Loss,
    lasso: bool,
    costs: np.ndarray,
    positives: np.ndarray,
    splits: Collection[str],
) -> Path:
    num_slots = design.width + 1
    if 8 * num_slots * num_slots * len(costs) > MAX_HESSIAN_BYTES:
        raise ValueError(
            f"{design.width} features are too many for Newton's method; choose newton_cg or lbfgs"
        )

    centre = design.centre

    def evaluate_block(block: RowBlock, weights: dict[int, np.ndarray]) -> dict | None:
        if block.split not in splits:
            return None
        matrix = block.shifted(centre).with_constant(np.arange(num_slots - 1))
        results = {}
        for problem, coefficients in weights.items():
            signs = np.where(block.labels == positives[problem], 1.0, -1.0)
            losses, gradients, curvatures = loss(signs * (matrix @ coefficients))
            weighted = matrix * np.sqrt(curvatures)[:, None]
            results[problem] = (
                losses.sum(),
                matrix.T @ (signs * gradients),
                weighted.T @ weighted,
            )
        return results

    def evaluate(weights: dict[int, np.ndarray]) -> dict:
        return design.blocks.aggregate(
            evaluate_block,
            weights,
            result_bytes=8 * num_slots * num_slots * len(weights),
        )

    return _in_memory_path(
        design,
        start,
        solvers.newton(
            evaluate, num_slots, costs, lasso, eased=loss is squared_hinge_loss
        ),
    )


def _newton_cg_path(
    design: Design,
    start: Slots,
    loss: Loss,
    lasso: bool,
    costs: np.ndarray,
    positives: np.ndarray,
    splits: Collection[str],
) -> Path:
    centre = design.centre

    def evaluate_block(
        block: RowBlock, requests: dict[int, hessian_free.BlockRequest]
    ) -> dict | None:
        centred = block.shifted(centre) if block.split in splits else None
        return centred and {
            problem: request(centred) for problem, request in requests.items()
        }

    problems = [
        hessian_free.BinaryProblem(loss, *params) for params in zip(costs, positives)
    ]
    run_pass = partial(design.blocks.aggregate, evaluate_block)
    iterates = hessian_free.newton_cg(
        run_pass, design.width, problems, loss is squared_hinge_loss
    )
    return _in_memory_path(design, start, iterates)


def _in_memory_path(
    design: Design, state: InMemorySlots, iterates: Iterator[np.ndarray]
) -> Path:
    """Yield a solver's iterates with the intercept adjusted to undo feature centring.

    Centring avoids precision loss when a feature's mean is large relative to its variance.
    """
    for best in iterates:
        if not np.isfinite(best).all():
            raise ArithmeticError(
                "the features are too large for their squares to be summed"
            )
        best[-1] -= design.centre @ best[: len(design.centre)]
        state = yield InMemorySlots(state.arrays | {"best": best})


def _lbfgs_path(
    design: Design,
    start: Slots,
    loss: Loss,
    lasso: bool,
    costs: np.ndarray,
    positives: np.ndarray,
    splits: Collection[str],
) -> Path:
    """Run L-BFGS preconditioned with the inverse Hessian at zero, exact for the top features and the intercept.

    Frequent one-hot features are nearly collinear with each other and with the intercept. With a purely
    diagonal preconditioner, the number of iterations would grow with the number of rows.
    """
    width = design.width
    initial_curvatures = costs * loss(np.zeros(1))[2]
    state = design.with_squares(_with_zero_weights(start, len(costs)), splits)
    top_slots = np.append(
        np.sort(get_top_k_slots(state, "squares", 0 if lasso else HEAD_SLOTS, width)),
        width,
    )
    gram = design.gram(top_slots[:-1], splits)
    inverses = np.array(
        [
            solvers.invert_positive_definite(scale * gram + np.eye(len(top_slots)))
            for scale in initial_curvatures
        ]
    )

    def init_solver_arrays(
        slot: np.ndarray, squares: np.ndarray, **_: np.ndarray
    ) -> Arrays:
        uses_diagonal = ~np.isin(slot, top_slots)[:, None]
        return {
            "diagonal": uses_diagonal / (1 + initial_curvatures * squares),
            "penalised": (slot < width).astype(float)[:, None],
        }

    def evaluate_block(
        block: RowBlock, weights: np.ndarray, intercepts: np.ndarray
    ) -> tuple:
        signs = np.where(block.labels[:, None] == positives, 1.0, -1.0)
        losses, gradients, _ = loss(signs * (block.times(weights) + intercepts))
        row_grads = costs * signs * gradients
        return block.add_transposed(row_grads, np.zeros_like(weights)), (
            costs * losses.sum(axis=0),
            row_grads.sum(axis=0),
        )

    def evaluate(iterate: Slots, intercepts: np.ndarray) -> tuple[Slots, np.ndarray]:
        result, (losses, intercept_grad) = design.sweep(
            evaluate_block, iterate, intercepts, splits, into="gradient"
        )
        return (
            result.assign(
                lambda gradient, penalised, **_: {
                    "gradient": gradient + (1 - penalised) * intercept_grad
                }
            ),
            losses,
        )

    start = state.assign(init_solver_arrays).select("weights", "diagonal", "penalised")
    return solvers.lbfgs(
        evaluate, start, solvers.Preconditioner(top_slots, inverses), lasso
    )
