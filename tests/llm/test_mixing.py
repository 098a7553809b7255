"""Test hierarchical token budget allocation and the document sampling that fills each budget."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from fitloom.llm import jobs
from fitloom.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    compute_leaf_budgets,
    mix_sources,
)
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, core_rows, frame
from tests.support import assert_same_rows

TOKEN_COUNTS = {
    ("en", "big"): 9000,
    ("en", "small"): 100,
    ("de", "big"): 400,
    ("de", "small"): 200,
    ("fr", None): 5000,
}
LEVELS = MixtureLevel("lang", {"en": 2, "de": 1, "fr": 1}, default=0), MixtureLevel(
    "source"
)


def compute_budgets(spark, recipe):
    rows = [
        (doc_id, "", *path, size)
        for doc_id, (path, size) in enumerate(
            {**TOKEN_COUNTS, ("xx", "big"): 50}.items()
        )
    ]
    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(frame(spark, rows), recipe).collect()
    }
    assert budgets.pop(("xx", "big")) == 0
    return [budgets[path] for path in TOKEN_COUNTS]


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        (2000, 1, [900, 100, 300, 200, 500]),
        (4001, 1, [2167, 100, 400, 200, 1134]),
        (10**15, 2.5, [22500, 250, 1000, 500, 12500]),
    ],
    ids=[
        "siblings make up a shortage",
        "then the siblings of the parent",
        "the whole tree runs short",
    ],
)
def test_redistributes_budget_shortfalls(spark, total, epochs, expected):
    assert (
        compute_budgets(
            spark, MixtureRecipe(LEVELS, total, max_epochs=epochs, tokens="n_chars")
        )
        == expected
    )


def reference_budgets(capacities, weights, budget, parent=()):
    """Allocate the budget by weight, capping children at capacity and redistributing the excess, then recurse."""
    if parent in capacities:
        return {parent: budget}
    child_capacities, capped = Counter(), {}
    for path in (path for path in capacities if path[: len(parent)] == parent):
        child_capacities[path[len(parent)]] += capacities[path]
    while True:
        tokens_per_weight = Fraction(
            budget - sum(capped.values()),
            sum(weights[child] for child in child_capacities.keys() - capped),
        )
        shares = {
            child: tokens_per_weight * weights[child]
            for child in sorted(child_capacities)
        } | capped
        if not (
            over_capacity := {
                child: child_capacities[child]
                for child in child_capacities
                if shares[child] > child_capacities[child]
            }
        ):
            break
        capped |= over_capacity
    rounded_up = sorted(shares, key=lambda child: -(shares[child] % 1))[
        : budget - sum(map(int, shares.values()))
    ]
    subtree_budgets = (
        reference_budgets(
            capacities,
            weights,
            int(shares[child]) + (child in rounded_up),
            (*parent, child),
        )
        for child in shares
    )
    return {
        path: leaf_budget
        for subtree in subtree_budgets
        for path, leaf_budget in subtree.items()
    }


@pytest.mark.parametrize("percent", [15, 70])
def test_budgets_match_exact_reference_allocation(spark, percent):
    rng = random.Random(percent)
    weights = dict(zip("abcdeVWXYZ", rng.sample(range(1, 200), 10)))
    token_counts = {
        path: int(10 ** rng.uniform(1, 5)) for path in product("abcde", "VWXYZ")
    }
    total = sum(token_counts.values()) * percent // 50
    rows = [(0, "", *path, size) for path, size in token_counts.items()]
    recipe = MixtureRecipe(
        [MixtureLevel("lang", weights), MixtureLevel("source", weights)],
        total,
        max_epochs=2,
        tokens="n_chars",
    )
    actual = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(frame(spark, rows), recipe).collect()
    }
    assert actual == reference_budgets(
        {path: 2 * size for path, size in token_counts.items()}, weights, total
    )


def test_path_weight_overrides_value_weight(spark):
    levels = LEVELS[0], MixtureLevel("source", {("de", "small"): 1, "small": 4})
    assert compute_budgets(spark, MixtureRecipe(levels, 200, tokens="n_chars")) == [
        20,
        80,
        25,
        25,
        50,
    ]


def test_each_leaf_samples_shortest_prefix_that_fills_its_budget(spark, no_broadcast):
    rng = random.Random(0)
    sources = rng.choices(["hot", "warm", "cold", None], [70, 20, 5, 5], k=1500)
    rows = [
        (doc_id, "", "en", source, rng.randrange(60))
        for doc_id, source in enumerate(sources)
    ]
    recipe = MixtureRecipe(
        [MixtureLevel("source")],
        corpus_share=0.7,
        max_epochs=2.5,
        seed=3,
        tokens="n_chars",
    )
    docs_df = frame(spark, rows)

    rows_by_source, expected = defaultdict(list), []
    doc_epochs_df = docs_df.select(
        "doc_id",
        "source",
        "n_chars",
        explode(lit([0, 1, 2]).cast("array<bigint>")).alias("epoch"),
    )
    for row in (
        doc_epochs_df.where("n_chars > 0")
        .orderBy("epoch", xxhash64(lit(3), "epoch", "doc_id"))
        .collect()
    ):
        rows_by_source[row.source].append(row)
    for leaf in compute_leaf_budgets(docs_df, recipe).collect():
        remaining_budget = leaf.budget
        for row in rows_by_source[leaf.path[0]]:
            expected += [(row.doc_id, row.epoch)] * (remaining_budget > 0)
            remaining_budget -= row.n_chars

    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_same_rows(
        mix_sources(frame(spark, rows[::-1], 5), recipe).select(
            "document.doc_id", "epoch"
        ),
        expected,
    )
    assert set(
        mix_sources(docs_df, replace(recipe, seed=4))
        .select("document.doc_id", "epoch")
        .collect()
    ) != set(expected)


def test_full_epoch_returns_all_rows_with_tokens_unchanged(spark):
    mixed_df = mix_sources(
        frame(spark, EDGE_CASE_ROWS),
        MixtureRecipe([MixtureLevel("lang"), MixtureLevel("source")]),
    )
    assert_same_rows(
        core_rows(mixed_df.select("document.*")),
        [row for row in EDGE_CASE_ROWS if plain.words(row[1])],
    )


def test_job_matches_domain_weights_without_arrow_or_pandas(
    spark, data_root, monkeypatch
):
    for method in ("mapInArrow", "mapInPandas", "toPandas", "toArrow"):
        monkeypatch.setattr(type(spark.range(0)), method, None)
    tokens_by_domain = Counter()
    for row in jobs.source_mixture(spark, str(data_root / "sf0.1")).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / tokens_by_domain.total()
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.02)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
