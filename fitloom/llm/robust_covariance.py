"""Minimum covariance determinant (MCD) estimation for many strata at once, using only DataFrame operations.

The estimate is the mean and covariance of the most concentrated fraction of a stratum's rows. It is
computed with concentration steps (Rousseeuw and Van Driessen, 1999) and regularised with a floor on
each variance (Boudt et al., 2020), because a feature may be constant across most rows.

Input rows have a ``stratum`` and feature columns ``x0, x1, ...``. Each estimate has the means ``m0, m1, ...``,
the Cholesky factor ``l0_0, l1_0, ...`` of the covariance, and its ``log_det``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fitloom.llm.corpus import store
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import get_first_per_group

log = logging.getLogger(__name__)

# Iteration stops when no log-determinant decreases by more than this.
TOLERANCE = 0.01
# Rows are binned by log distance to avoid a full sort, with this many bins per factor of e.
_DISTANCE_BINS = 32
_STRATA_PER_TASK = 2_000


def fit_robust_covariance(
    df: DataFrame, n_strata: int, std_floors: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit one estimate per stratum on a ``support`` fraction of its rows. ``std_floors`` are minimum standard deviations.

    Two initialisations, the medians and the empirical covariance, are refined in the same passes, and the one
    with the lower determinant is returned. Each step is one aggregation, so large strata are reduced before
    the shuffle. The floors bound the determinant from below, which guarantees termination.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least a half and less than all")
    n_partitions = n_strata // _STRATA_PER_TASK + 1
    estimates = store(
        _with_cholesky_factor(
            _initial_estimates(df, len(std_floors)), std_floors
        ).coalesce(n_partitions)
    )
    improvement = math.inf
    while improvement > TOLERANCE:
        estimates = store(
            _with_cholesky_factor(
                _concentration_step(df, estimates, len(std_floors), support), std_floors
            ).coalesce(n_partitions)
        )
        improvement = (
            estimates.agg(F.max(col("lowest_before") - col("log_det"))).first()[0] or 0
        )
        log.info(
            "a concentration step lowered a log-determinant by up to %.3g", improvement
        )
    best_estimates = get_first_per_group(estimates, ["stratum"], ["log_det", "start"])
    return store(
        best_estimates.drop("start", "step", "lowest_before").coalesce(n_partitions)
    )


def with_mahalanobis_distance(df: DataFrame, n_features: int) -> DataFrame:
    """Add ``distance2``, the squared Mahalanobis distance, to rows already joined with their estimates."""
    whitened = [
        f"({_subtraction_expr(f'x{i} - m{i}', *(f'l{i}_{j} * z{j}' for j in range(i)))}) / l{i}_{i} AS z{i}"
        for i in range(n_features)
    ]
    return df.selectExpr(
        "*",
        *whitened,
        " + ".join(f"z{i} * z{i}" for i in range(n_features)) + " AS distance2",
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile by treating the cube root as normal (Wilson and Hilferty, 1931)."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _triangular_indices(n_features: int) -> list[tuple[int, int]]:
    return [(i, j) for j, i in combinations_with_replacement(range(n_features), 2)]


def _subtraction_expr(first: str, *others: str) -> str:
    return " - ".join([first, *others])


def _initial_estimates(df: DataFrame, n_features: int) -> DataFrame:
    def build_init_expr(
        init_id: int, mean_template: str, covariance_template: str
    ) -> str:
        means = [f"{mean_template.format(i)} AS m{i}" for i in range(n_features)]
        covariances = [
            f"{covariance_template.format(i, j)} AS c{i}_{j}"
            for i, j in _triangular_indices(n_features)
        ]
        return f"struct({init_id} AS start, {', '.join(means + covariances)})"

    # Rounding limits the number of distinct values that the exact median has to track.
    median_init = build_init_expr(0, "median(rint(x{} * 100) / 100)", "0D")
    empirical_init = build_init_expr(1, "avg(x{})", "covar_pop(x{}, x{})")
    initial_df = df.groupBy("stratum").agg(
        expr(f"array({median_init}, {empirical_init}) AS starts")
    )
    return initial_df.selectExpr(
        "stratum", "inline(starts)", "0 AS step", "double('inf') AS lowest_before"
    )


def _concentration_step(
    df: DataFrame, estimates: DataFrame, n_features: int, support: float
) -> DataFrame:
    """Compute the mean and covariance of the rows nearest to each estimate, scaled to be unbiased for normal data."""
    moment_terms = {f"s{i}": f"x{i}" for i in range(n_features)} | {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _triangular_indices(n_features)
    }
    # An initial estimate is not the covariance of a subset, so exclude its determinant from the running minimum.
    min_log_det = expr("least(lowest_before, if(step > 0, log_det, NULL))")
    updated_estimates = estimates.withColumns(
        {"lowest_before": min_log_det, "step": col("step") + 1}
    )
    group_cols = ["stratum", "start", "step", "lowest_before"]

    scored = with_mahalanobis_distance(
        lookup_join(df, updated_estimates, "stratum"), n_features
    )
    by_bin = scored.groupBy(
        *group_cols, expr(f"floor(ln(distance2 + 1e-4) * {_DISTANCE_BINS} / 2) AS ring")
    )
    bin_sums = by_bin.agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in moment_terms.items()),
    )
    estimate_window = Window.partitionBy("stratum", "start")
    in_support = F.sum("n").over(estimate_window.orderBy("ring")) - col(
        "n"
    ) < support * F.sum("n").over(estimate_window)
    support_bins = (
        bin_sums.withColumn("inside", in_support).filter("inside").groupBy(*group_cols)
    )
    moments = support_bins.agg(
        *(expr(f"sum({name}) / sum(n) AS {name}") for name in moment_terms)
    )

    scaled_cutoff = chi_square_quantile(support, n_features) / (n_features + 2)
    consistency_factor = support / _wilson_hilferty_normal(n_features + 2).cdf(
        scaled_cutoff ** (1 / 3)
    )
    covariances = [
        f"(s{i}_{j} - s{i} * s{j}) * {consistency_factor}D AS c{i}_{j}"
        for i, j in _triangular_indices(n_features)
    ]
    return moments.selectExpr(
        *group_cols, *(f"s{i} AS m{i}" for i in range(n_features)), *covariances
    )


def _with_cholesky_factor(moments: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    indices = _triangular_indices(len(std_floors))
    factor_exprs = []
    for i, j in indices:
        residual = _subtraction_expr(
            f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))
        )
        factor_exprs.append(
            (
                f"sqrt({residual} + {std_floors[i] ** 2}D)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            + f" AS l{i}_{j}"
        )
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(len(std_floors)))
    return moments.selectExpr("*", *factor_exprs, f"{log_det} AS log_det").drop(
        *(f"c{i}_{j}" for i, j in indices)
    )
