"""Tests for L-BFGS memory usage, which decides whether a wide fit runs gang-scheduled or shuffles on every pass."""

from itertools import count

import numpy as np

from fitloom.operators.learning import linear, shards, solvers
from fitloom.operators.learning.slots import InMemorySlots
from tests.support import measure_peak_memory


def test_lbfgs_converges_within_memory_budget():
    rng = np.random.default_rng(0)
    shape = (30_000, 5)
    step_counter = count()
    curvatures = rng.uniform(1, 30, shape)
    targets = rng.normal(size=shape)

    def evaluate(slots, _):
        errors = slots["weights"] - targets
        return (
            slots.assign(lambda **_: {"gradient": curvatures * errors}),
            (curvatures * errors**2).sum(axis=0) / 2,
        )

    def fit():
        ones, state = np.ones((shape[0], 1)), None
        initial_slots = InMemorySlots(
            {
                "slot": np.arange(shape[0]),
                "weights": 0 * curvatures,
                "diagonal": ones,
                "penalised": ones,
            }
        )
        optimiser = solvers.lbfgs(
            evaluate,
            initial_slots,
            solvers.Preconditioner(np.zeros(0, int), np.zeros((5, 0, 0))),
            False,
        )
        for state in iter(lambda: optimiser.send(state), None):
            next(step_counter)
        assert np.allclose(
            state["best"], curvatures * targets / (1 + curvatures), atol=0.001
        )

    assert measure_peak_memory(fit) < linear._SHARDED_COPIES * targets.nbytes
    assert next(step_counter) > 2 * solvers.LBFGS_HISTORY_SIZE


def test_five_models_with_3_5_million_features_can_run_sharded_on_12_cores(monkeypatch):
    monkeypatch.setattr(shards, "gang_slots", lambda _: 12)
    assert shards.can_run_sharded(None, 3_500_000 * 5 * 8, linear._SHARDED_COPIES)
