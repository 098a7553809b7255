"""Tests for training and holdout splits."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.operators import splits
from fitloom.plans.proteins.embeddings import random_split, stratified_split
from tests.support import fetched


@given(
    st.dictionaries(st.text(max_size=2), st.integers(1, 10**12), min_size=1),
    st.floats(0, 1),
)
def test_quotas_sum_to_sample_size_and_are_within_one_of_proportional_share(
    counts, fraction
):
    total = sum(counts.values())
    sample_size = int(fraction * total)
    quotas = splits.allocate_by_largest_remainder(counts, sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[label] * total - count * sample_size) < total
        for label, count in counts.items()
    )


def test_time_split_breaks_ties_by_id(spark):
    split_df, sizes = splits.split_by_time(
        spark.range(11).selectExpr("id", "if(id = 10, 0, 1) AS time"), ["time", "id"]
    )
    assert sizes == {"train": 8, "val": 3}
    assert fetched(split_df).split.tolist() == ["train"] * 7 + ["val"] * 3 + ["train"]


def test_random_split_holds_out_exactly_20_percent_uniformly_across_ids(spark, odd_dir):
    result = fetched(random_split(spark, odd_dir))
    is_test = result.split == "test"
    assert (
        is_test.sum() == -(-len(result) // 5) and (result.n_test == is_test.sum()).all()
    )
    assert is_test[: len(result) // 2].mean() == pytest.approx(0.2, abs=0.05)


def test_stratified_split_preserves_class_proportions(spark, odd_dir):
    result = fetched(stratified_split(spark, odd_dir))
    n_test = -(-len(result) // 10)
    n_val = -(-11 * (len(result) - n_test) // 100)
    assert (result.n_test == n_test).all() and (result.n_val == n_val).all()
    for split, size, candidates in (
        ("test", n_test, result),
        ("val", n_val, result[result.split != "test"]),
    ):
        class_counts = (candidates.split == split).groupby(candidates.cohort).sum()
        assert class_counts.sum() == size
        assert (
            (class_counts - candidates.cohort.value_counts(normalize=True) * size).abs()
            < 1
        ).all()


def test_stratified_split_is_independent_of_partitioning_and_treats_null_as_a_class(
    spark,
):
    input_df = spark.range(-150, 150).selectExpr(
        "id", "if(id < -50, NULL, 'a') AS label"
    )
    baseline, repartitioned = (
        splits.stratified_split(df, "id", "label", {"val": 0.07})
        for df in (input_df, input_df.repartition(5))
    )
    result = fetched(baseline.rows)
    assert baseline.sizes == {"train": 279, "val": 21} and result.equals(
        fetched(repartitioned.rows)
    )
    assert (result[result.label.isna()].split == "val").sum() == 7


def test_high_and_low_cardinality_code_paths_produce_same_split(spark, monkeypatch):
    input_df = spark.range(700).selectExpr(
        "id", "if(id < 250, 0, int(sqrt(id))) AS label"
    )
    expected = splits.stratified_split(input_df, "id", "label")
    monkeypatch.setattr(splits, "FEW_CLASSES", 3)
    result = splits.stratified_split(input_df, "id", "label")
    assert result.sizes == expected.sizes and fetched(result.rows).equals(
        fetched(expected.rows)
    )
