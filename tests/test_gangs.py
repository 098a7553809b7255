"""Tests that multi-epoch barrier jobs and sharded networks give the same results as one job per epoch."""

import uuid

import numpy as np
import pytest
from pyspark import TaskContext

from fitloom.operators import gang, stints
from fitloom.operators.bounded import create_small_df
from fitloom.operators.learning.design import Design
from tests.support import fetched


@pytest.fixture(scope="module")
def design(spark):
    features = np.random.default_rng(0).normal(size=(900, 6))
    splits = np.repeat(["train", "val", "test"], [700, 150, 50])
    rows = zip(range(900), 1 + (features[:, :2] > 0).sum(axis=1), splits, features)
    df = create_small_df(
        spark, rows, "id bigint, label int, split string, features array<double>"
    )
    with Design(df, "id", 6, 900, partitions=3) as design_matrix:
        yield design_matrix


@pytest.fixture
def four_slots(spark):
    if gang.gang_slots(spark) < 4:
        pytest.skip("the layouts under test need four cores")


def test_barrier_tasks_gather_exchange_and_all_reduce(design, four_slots):
    def run_collectives(_, group):
        payload = None if group.rank == 1 else np.arange(100_000.0) * group.rank
        exchanged = group.exchange(group.rank, range(group.size))
        return group.gather(
            (
                exchanged,
                [subgroup.gather(group.rank) for subgroup in group.grid(2)],
                group.total([payload]),
            )
        )

    for rank, (exchanged, grid, (total,)) in enumerate(
        gang.run_barrier_job(design.blocks, 4, run_collectives)
    ):
        assert exchanged == [(peer, rank) for peer in range(4)] and np.array_equal(
            total, 5 * np.arange(100_000)
        )
        assert grid == [[rank // 2 * 2, rank // 2 * 2 + 1], [rank % 2, rank % 2 + 2]]


def test_training_round_restarts_from_initial_state_after_task_failure(
    design, tmp_path
):
    def count_rows(aggregator, row_count):
        for step in range(3):
            if (
                step == 1
                and TaskContext.get().partitionId() == 1
                and not (tmp_path / "failed").exists()
            ):
                (tmp_path / "failed").touch()
                raise ConnectionError
            row_count += aggregator.aggregate(lambda block, _: len(block))
        return row_count

    assert (
        stints.run_training_round(design.blocks, count_rows, 7, weights=0) == 2707
        and (tmp_path / "failed").exists()
    )
