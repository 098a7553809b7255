"""Weighted source mixing over a hierarchy such as domain, language and source, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from fitloom.functions.columns import ColumnOrName, as_column, evaluate_once
from fitloom.llm.corpus import WORD, doc_id, store, pack_document, sanitized_text
from fitloom.operators.joins import lookup_join


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the ``column`` to group by and the relative weights of sibling nodes.

    Each key of ``weights`` is either a column value or a tuple with the full path from the root. Paths take
    precedence. All other values, including null, get the ``default`` weight. A weight of 0 excludes a branch.
    """

    column: ColumnOrName
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at this level identified by ``path``."""
        weight = lit(float(self.default))
        for key, value in sorted(
            self.weights.items(), key=lambda item: isinstance(item[0], tuple)
        ):
            matches = (
                path == lit(list(key))
                if isinstance(key, tuple)
                else element_at(path, -1) == key
            )
            weight = when(matches, float(value)).otherwise(weight)
        return weight


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture settings. The budget is ``total_tokens`` if set, else ``corpus_share`` times the corpus token count.

    Each leaf's budget is capped at ``max_epochs`` times its token count. ``tokens`` is the token count
    of a document and defaults to its word count.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    tokens: ColumnOrName | None = None

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its budget and epochs cannot be negative"
            )


def compute_leaf_budgets(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return ``path``, ``n_docs``, the tokens ``available`` per epoch and the ``budget`` of each leaf with tokens.

    Each node splits its budget among its children by weight. A child's shortfall is redistributed to
    its siblings first, and only their combined shortfall goes to the siblings of their parent. The
    budgets sum exactly to the total unless it exceeds the capacity of the whole tree.
    """
    return _allocate_budgets(_add_mixing_columns(docs, recipe), recipe)


def mix_sources(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Sample documents, returning ``document``, ``path``, ``n_tokens``, ``epoch`` and ``draw`` for each occurrence.

    Each epoch reorders a leaf's documents by the seeded hash ``draw``. The sample is the shortest prefix
    of the leaf's epochs that reaches its budget, so it overshoots by less than one document.
    Documents without tokens (null, empty, or a null count) are never sampled. A null level value forms
    its own branch. Rows with the same id get the same draw and are sampled together; rows without an id
    are hashed by text. The ``document`` struct holds all input columns unchanged. Texts are not shuffled:
    the prefix is computed from ids and counts, then applied as one cutoff per leaf.

    Empty input returns no rows. Texts are never truncated, so a very long one can put its leaf far over budget.
    """
    rows = _add_mixing_columns(docs, recipe)
    counts = store(rows.drop("document"))
    budgets = _allocate_budgets(counts, recipe)
    plan = store(
        budgets.selectExpr(
            "path",
            "n_docs",
            "budget div available AS epochs",
            "budget % available AS rest",
        )
    )
    cutoffs = store(
        plan.select("path", "epochs").join(
            _compute_sampling_cutoffs(counts, plan, recipe.seed), "path", "left"
        )
    )

    in_partial_epoch = coalesce(
        _draw(recipe.seed, "epochs") <= col("last_draw"), lit(False)
    )
    n_repeats = col("epochs") + in_partial_epoch.cast("bigint")
    epoch = explode(when(n_repeats > 0, sequence(lit(0), n_repeats - 1)))
    sampled = lookup_join(rows, cutoffs, "path").withColumn("epoch", epoch)
    return sampled.select(
        "document",
        "path",
        "n_tokens",
        "epoch",
        _draw(recipe.seed, "epoch").alias("draw"),
    )


def _add_mixing_columns(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    n_tokens = (
        regexp_count(sanitized_text(), lit(WORD))
        if recipe.tokens is None
        else as_column(recipe.tokens)
    )
    return docs.select(
        pack_document(docs),
        array(
            *(as_column(level.column).cast("string") for level in recipe.levels)
        ).alias("path"),
        coalesce(doc_id(), xxhash64("text")).alias("identity"),
        evaluate_once(n_tokens.cast("bigint")).alias("n_tokens"),
    ).filter("n_tokens > 0")


def _draw(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed), epoch_col, "identity")


def _allocate_budgets(rows: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    leaves = store(
        rows.groupBy("path").agg(
            count("*").alias("n_docs"), F.sum("n_tokens").alias("available")
        )
    )
    capacity = floor(col("available") * float(recipe.max_epochs))
    for depth, level in enumerate(recipe.levels, 1):
        capacity = when(
            level.weight(F.slice("path", 1, depth)) > 0, capacity
        ).otherwise(0)

    def aggregate_to_depth(depth: int) -> DataFrame:
        leaf_totals = leaves.select(
            F.slice("path", 1, depth).alias("path"),
            "available",
            capacity.alias("capacity"),
        )
        return leaf_totals.groupBy("path").agg(
            F.sum("available").alias("available"), F.sum("capacity").alias("capacity")
        )

    default_budget = floor(col("available") * float(recipe.corpus_share))
    total_budget = (
        default_budget if recipe.total_tokens is None else lit(recipe.total_tokens)
    )
    budgets = aggregate_to_depth(0).select(
        "path", least(total_budget, "capacity").alias("budget")
    )
    for depth, level in enumerate(recipe.levels, 1):
        node_columns = {
            "parent": F.slice("path", 1, depth - 1),
            "weight": level.weight(col("path")),
        }
        children = (
            aggregate_to_depth(depth).filter("capacity > 0").withColumns(node_columns)
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna({"budget": 0})


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: each child gets the same number of tokens per unit weight, capped at its capacity.

    With children sorted by capacity per unit weight, that rate is the maximum over all prefixes of the rate left
    once the prefix is filled to capacity. Tokens lost to rounding are assigned by the largest remainder method.
    """
    siblings = Window.partitionBy("parent")
    by_saturation = siblings.orderBy(col("capacity") / col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(
        by_saturation.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("capacity")
    by_saturation_desc = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_weight = F.sum("weight").over(
        by_saturation_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_rates = children.withColumn(
        "rate", (col("to_share") - preceding_capacity) / remaining_weight
    )

    exact_share = least(F.max("rate").over(siblings) * col("weight"), "capacity")
    shares = with_rates.withColumn("exact", exact_share).withColumn(
        "whole", floor("exact")
    )
    by_remainder = siblings.orderBy(
        col("whole") == col("capacity"), col("whole") - col("exact"), "path"
    )
    rounds_up = row_number().over(by_remainder) <= col("to_share") - F.sum(
        "whole"
    ).over(siblings)
    return shares.select(
        "path", (col("whole") + rounds_up.cast("bigint")).alias("budget")
    )


def _compute_sampling_cutoffs(
    counts: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """For each leaf with a partial epoch, return the draw of the document at which it reaches its budget.

    A leaf of ``n`` documents is bucketed into ``sqrt(n)`` ranges of draws. Running totals are needed only
    over the ranges, and over the documents of the one range that contains the cutoff.
    """
    draws = (
        lookup_join(counts, plan, "path")
        .filter("rest > 0")
        .withColumn("draw", _draw(seed, "epochs"))
    )
    draws = draws.withColumn("range", floor(col("draw") / 2.0**64 * sqrt("n_docs")))
    leaf_window = Window.partitionBy("path")

    ranges = draws.groupBy("path", "rest", "range").agg(
        F.sum("n_tokens").alias("tokens")
    )
    remaining_budget = (
        col("rest") - F.sum("tokens").over(leaf_window.orderBy("range")) + col("tokens")
    )
    cutoff_ranges = ranges.withColumn("wanted", remaining_budget).filter(
        "wanted BETWEEN 1 AND tokens"
    )
    in_cutoff_range = lookup_join(
        draws, store(cutoff_ranges.select("path", "range", "wanted")), ["path", "range"]
    )
    budget_reached = in_cutoff_range.withColumn(
        "so_far", F.sum("n_tokens").over(leaf_window.orderBy("draw"))
    ).filter("so_far >= wanted")
    return budget_reached.groupBy("path").agg(F.min("draw").alias("last_draw"))
