"""Test text statistics against a pure-Python reference, and robust estimates against NumPy and labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.llm import jobs, quality
from fitloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from fitloom.llm.text_statistics import text_statistics
from fitloom.operators.bounded import create_small_df
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    core_rows,
    documents,
    frame,
    generate_prose,
)
from tests.support import assert_same_rows, fetched, read_rows


def test_text_statistics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragment_weights = {"a ": 9, "b ": 9, "😀 ": 1, "\n": 3, " ": 1, "#": 1, "\r": 1}
    texts = [
        "".join(rng.choices([*fragment_weights], fragment_weights.values(), k=length))
        for length in range(120)
    ]
    stats_df = create_small_df(spark, enumerate(texts), "id int, text string").select(
        "id", text_statistics(col("text"))
    )
    assert [stats[:5] for _, stats in sorted(stats_df.collect())] == list(
        map(plain.text_counts, texts)
    )


def test_job_counts_exactly_and_keeps_clean_documents_without_arrow_or_pandas(
    spark, corpus, corpus_dir, monkeypatch
):
    for method in ("mapInArrow", "mapInPandas", "toPandas", "toArrow"):
        monkeypatch.setattr(type(spark.range(0)), method, None)
    actual = jobs.quality_verdicts(spark, corpus_dir).collect()
    counts = [(row[0], *plain.text_counts(row[1])) for row in corpus["documents"]]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept is False and row.distance is None for row in actual if row.base_failed
    )

    labels = {
        doc_id: label
        for doc_id, label, _ in corpus["labels"]
        if doc_id is not None and doc_id < 9000
    }
    outcomes = [
        (labels[row.doc_id], row.kept)
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert len(outcomes) > 70 and set(outcomes) == {(0, False), (1, True)}


def reference_distances(vectors, std_floors):
    """Return squared Mahalanobis distances under a minimum covariance determinant fit (75% support, 100 random starts)."""
    rng = np.random.default_rng(0)
    support_size = -(-3 * len(vectors) // 4)
    fits = []
    chi2_samples = np.sort(rng.chisquare(len(std_floors), 100_000))
    for _ in range(100):
        subset = rng.choice(len(vectors), len(std_floors) + 1, replace=False)
        for _ in range(12):
            covariance = np.cov(vectors[subset].T, bias=True) * len(
                std_floors
            ) / chi2_samples[:75_000].mean() + np.diag(std_floors**2)
            centered = vectors - vectors[subset].mean(axis=0)
            subset = np.argsort(
                sq_distances := np.vecdot(
                    centered, centered @ np.linalg.pinv(covariance)
                )
            )[:support_size]
        fits.append((np.linalg.eigvalsh(covariance).prod(), sq_distances))
    return min(fits, key=lambda fit: fit[0])[1]


def test_verdicts_match_reference_mcd_fit(spark, data_root):
    texts = [
        row[1] for row in read_rows(data_root / "sf0.01", "documents") if row[2] == "en"
    ]
    verdicts = fetched(quality.assess_quality(frame(spark, documents(texts)))).query(
        "not base_failed"
    )
    char_ratios = [
        verdicts[name] / verdicts.word_chars
        for name in ("n_symbols", "n_capitals", "n_punctuation")
    ]
    arcsine_ratios = np.arcsin(
        np.sqrt([*char_ratios, verdicts.n_dup_lines / verdicts.n_lines])
    )
    lexical_diversity = np.log1p(verdicts.n_distinct_words) / np.log1p(verdicts.n_words)
    vectors = np.column_stack(
        [
            np.log(verdicts.word_chars / verdicts.n_words),
            *arcsine_ratios,
            lexical_diversity,
        ]
    )
    sq_distances = (
        reference_distances(vectors, np.array([*quality.STATISTICS.values()]))
        * verdicts.n_words
        / (verdicts.n_words + 40)
    )
    assert np.allclose(verdicts.distance, np.sqrt(sq_distances), rtol=0.05, atol=0.05)
    assert (
        np.array_equal(verdicts.kept, sq_distances <= chi_square_quantile(1 - 1e-5, 6))
        and not verdicts.kept.all()
    )


def test_outliers_are_detected_per_source(spark):
    def generate_uppercase_prose(seed):
        return generate_prose(seed, 100).upper()

    normal_rows = documents([generate_prose(n, 100) for n in range(60)])
    uppercase_rows = documents(
        map(generate_uppercase_prose, range(60)), 100, source="loud"
    )
    small_source_rows = documents(
        [generate_prose("tiny", 100)], 200, source="tiny"
    ) + documents([generate_prose("none", 100)], 201, None, None)
    outlier_rows = [
        *documents(
            [
                generate_uppercase_prose("a"),
                generate_prose("b", 100).replace(" ", "### "),
            ],
            300,
        ),
        *documents([generate_prose("c", 100)], 302, source="loud"),
        *documents([generate_prose("d", 100).replace(" ", " | ")], 303, source="tiny"),
    ]
    actual = core_rows(
        quality.drop_low_quality(
            frame(
                spark,
                normal_rows
                + uppercase_rows
                + small_source_rows
                + outlier_rows
                + EDGE_CASE_ROWS,
            )
        )
    )
    valid_edge_rows = [row for row in EDGE_CASE_ROWS if len(plain.words(row[1])) >= 30]
    assert_same_rows(
        [row for row in actual if row[0] != -7],
        normal_rows + uppercase_rows + small_source_rows + valid_edge_rows,
    )


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5, 0], [1.5, 1, 0.2], [0, 0.2, 0.5]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([4, -4, 3], 0.5, (1000, 3))])
    rows = (
        [(0, *point) for point in clean]
        + [(1, *point) for point in contaminated]
        + [(2, 5.0, 5.0, 5.0)] * 9
    )
    points_df = create_small_df(
        spark, rows, "stratum bigint, x0 double, x1 double, x2 double"
    )
    estimates_df = fit_robust_covariance(points_df, 3, [0.01] * 3)
    scored = fetched(
        with_mahalanobis_distance(points_df.join(estimates_df, "stratum"), 3)
    )

    for stratum, group in scored.groupby("stratum"):
        cholesky = np.array(
            [[group.iloc[0].get(f"l{i}_{j}", 0) for j in range(3)] for i in range(3)]
        )
        centered = (
            group[["x0", "x1", "x2"]].to_numpy() - group[["m0", "m1", "m2"]].to_numpy()
        )
        assert np.allclose(
            group.distance2,
            np.vecdot(centered, centered @ np.linalg.pinv(cholesky @ cholesky.T)),
        )
        if stratum == 0:
            assert np.allclose(cholesky @ cholesky.T, covariance, atol=0.25)
    contaminated_fit = scored.query("stratum == 1")
    assert np.allclose(contaminated_fit[["m0", "m1", "m2"]], [1, 2, 3], atol=0.15)
    assert (
        contaminated_fit.distance2 > chi_square_quantile(0.9999, 3)
    ).sum() == pytest.approx(1000, abs=3)
    assert (scored.query("stratum == 2").distance2 == 0).all()
