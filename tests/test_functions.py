"""Tests for column expressions."""

from math import inf, log, nan

import pytest
from pyspark.sql.functions import col, lit

from fitloom.functions import labels, numeric, vectors
from fitloom.functions.columns import as_column, deduplicate_column_names
from fitloom.operators.bounded import create_small_df

V = "v"


@pytest.fixture
def over(spark):
    def evaluate(expression, data_type, values):
        return [
            row[0]
            for row in create_small_df(spark, zip(values), f"v {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate


def test_parse_integer_returns_null_for_malformed_or_overflowing_input(over):
    strings = ["+7", "-007", "2147483648", "1.0", " 1", "1\n", "", None]
    assert (
        over(numeric.parse_integer(col(V), "int"), "string", strings)
        == [7, -7] + [None] * 6
    )


def test_parse_number_accepts_only_finite_decimals(over):
    strings = ["-1.5e+2", "3", "nan", "Infinity", "1e999", "1f", "0x10", "1e", "."]
    assert (
        over(numeric.parse_number(col(V)), "string", strings)
        == [-150.0, 3.0] + [None] * 7
    )


def test_format_scientific_round_trips_exactly(over):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 2e23]
    formatted = over(numeric.format_scientific(V), "double", values)
    assert [float(text) for text in formatted] == values
    assert {len(text.split("e")[0].split(".")[1]) for text in formatted} == {18}


def test_format_fixed_preserves_null(over):
    assert over(numeric.format_fixed(V, 3), "double", [0.37, None]) == ["0.370", None]


def test_is_finite_vector(over):
    arrays = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
        [],
        None,
    ]
    assert (
        over(vectors.is_finite_vector(V, 2), "array<float>", arrays)
        == [True] + [False] * 7
    )


def test_argmax_class_returns_first_maximum(over):
    assert over(
        vectors.argmax_class(V, 1), "array<double>", [[1.0, 3.0, 3.0], [-1.0, -2.0]]
    ) == [2, 1]


def test_cross_entropy_is_numerically_stable_for_large_logits(over):
    losses = over(
        vectors.cross_entropy(V, lit(0), 2),
        "array<float>",
        [[0.0, 0.0], [9e3, 9e3], [-9e3, 9e3]],
    )
    assert losses == pytest.approx([log(2), log(2), 18e3])


def test_euclidean_distance_to_fixed_point(over):
    assert over(vectors.euclidean_distance([V, V], [0, 1]), "double", [4.0]) == [5.0]


def test_label_by_range_bounds_are_inclusive(over):
    cohort = labels.label_by_range(V, {"low": (-inf, 10), "med": (20, 40)})
    assert over(cohort, "double", [10.0, 15.0, 20.0, 40.0, nan, None]) == [
        "low",
        None,
        "med",
        "med",
        None,
        None,
    ]


def test_label_by_substring_uses_first_case_insensitive_match(over):
    label = labels.label_by_substring(V, {"svm": "SVM", "mlp": "MLP"}, "Unknown")
    assert over(label, "string", ["MLP_then_Svm", "a/mlp", "cnn", None]) == [
        "SVM",
        "MLP",
        "Unknown",
        "Unknown",
    ]


def test_keys_are_compared_as_strings(over):
    assert over(labels.is_key_mismatch(V, lit(7)), "string", ["7", "07", None]) == [
        False,
        True,
        True,
    ]


def test_cluster_names(over):
    assert over(labels.cluster_name(V), "bigint", [-1, 3]) == ["Noise", "Cluster 3"]


def test_column_names_are_escaped_and_deduplicated(spark):
    assert spark.range(1).toDF("a.`b").select(as_column("a.`b")).first()[0] == 0
    assert deduplicate_column_names(["a", "A", "a", "b"]) == ["a", "A_", "a__", "b"]
