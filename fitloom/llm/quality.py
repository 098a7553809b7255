"""Filter out documents whose text statistics are outliers for their language and source, without Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.columns import evaluate_once
from fitloom.llm.corpus import doc_id, store, pack_document, sanitized_text
from fitloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from fitloom.llm.text_statistics import text_statistics
from fitloom.operators.joins import lookup_join

# Maps each statistic, after a variance-stabilising transform, to its minimum standard deviation.
STATISTICS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "log1p(n_distinct_words) / log1p(n_words)": 0.03,
}


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds for the two base rules and settings for the subsequent outlier test.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of them are in repeated windows. Otherwise it is rejected if its
    p-value under a normal model is below ``false_alarm_rate``. Ratios are noisy in short texts, so the
    variance is inflated, doubling at ``noisy_words`` words. A source with fewer than ``min_stratum`` valid
    documents in a language falls back to the whole language, and a language that small to the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    false_alarm_rate: float = 1e-5
    noisy_words: int = 40
    min_stratum: int = 50


def assess_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each row's :func:`text_statistics` counts, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    ``distance`` is null for rows that fail a base rule, including null texts and texts with no words. A null
    language or source forms its own group. Duplicate rows each contribute to the estimates and get the same
    result. IDs and other columns do not affect the result.

    Empty input returns no rows. Long texts are not split, so all windows of a text must fit in one task's memory.
    """
    evaluated = _evaluate_quality(docs, struct(doc_id()).alias("document"), config)
    return evaluated.select(
        "document.doc_id", "counts.*", "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return (
        _evaluate_quality(docs, pack_document(docs), config)
        .filter("kept")
        .select("document.*")
    )


def _evaluate_quality(
    docs: DataFrame, document: Column, config: QualityConfig
) -> DataFrame:
    """Apply the base rules and the outlier test. Texts are scanned once; later passes read only the counts."""
    lang_hash, source_hash = (
        xxhash64(lit(name), col(name).cast("string")) for name in ("lang", "source")
    )
    group_keys = lang_hash.alias("language"), xxhash64(lang_hash, source_hash).alias(
        "origin"
    )
    doc_stats = store(
        docs.select(
            document,
            *group_keys,
            evaluate_once(text_statistics(sanitized_text())).alias("counts"),
        )
    )

    too_short = col("n_words") < max(config.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > config.max_repeat_percent * col("n_words")
    )
    feature_cols = {
        f"x{i}": when(~base_failed, expr(statistic))
        for i, statistic in enumerate(STATISTICS)
    }
    features_df = doc_stats.select("*", "counts.*").withColumns(
        {"base_failed": base_failed, **feature_cols}
    )
    valid_df = features_df.filter(~col("base_failed")).select(
        "language", "origin", *feature_cols
    )

    strata = _assign_strata(valid_df, config.min_stratum)
    all_levels = valid_df.select(
        explode(array("origin", "language", lit(0))).alias("stratum"), *feature_cols
    )
    training_df = store(
        lookup_join(all_levels, strata.select("stratum"), "stratum", "left_semi")
    )
    estimates = fit_robust_covariance(
        training_df, strata.count(), list(STATISTICS.values()), config.support
    )
    estimates_by_origin = store(strata.join(estimates, "stratum").hint("rebalance"))

    scored = with_mahalanobis_distance(
        lookup_join(features_df, estimates_by_origin, "origin", "left"), len(STATISTICS)
    )
    squared_distance = col("distance2") * try_divide(
        col("n_words"), col("n_words") + config.noisy_words
    )
    is_inlier = squared_distance <= chi_square_quantile(
        1 - config.false_alarm_rate, len(STATISTICS)
    )
    return scored.withColumns(
        {"distance": sqrt(squared_distance), "kept": ~col("base_failed") & is_inlier}
    )


def _assign_strata(valid_df: DataFrame, min_rows: int) -> DataFrame:
    """Map each ``origin`` to the narrowest ``stratum`` with enough rows: itself, its language, or 0 for the corpus."""
    origin_counts = valid_df.groupBy("language", "origin").count()
    language_counts = origin_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    stratum = when(col("count") >= min_rows, col("origin"))
    stratum = stratum.when(col("in_language") >= min_rows, col("language")).otherwise(0)
    return store(
        origin_counts.join(language_counts, "language").select(
            "origin", stratum.alias("stratum")
        )
    )
