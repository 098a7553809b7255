"""Test the join, ranking, scaling, encoding and reshaping operators."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from fitloom.operators import joins, ranking, reshape
from fitloom.operators.bounded import collect_bounded, create_small_df
from fitloom.operators.joins import lookup_join
from fitloom.operators.scaling import fit_scaler
from fitloom.plans.points.geometry import weighted_draw
from fitloom.session import session_setting
from tests.support import assert_same_rows, fetched, make_point_rows, write_tables


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    return spark.range(60_000).selectExpr(
        "id", "CASE WHEN id < 20000 THEN 0 WHEN id > 20009 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 60_000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(skewed, spark.range(60_000).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(partition_sizes) < 1.5 * np.mean(partition_sizes)


def test_salted_key_count_scales_with_parallelism(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_KEYS", 1)
    df = spark.range(60_000).selectExpr("id", "id % 3 AS key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup_join(df, spark.range(3).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000


@pytest.mark.parametrize("key", ["id div 3", "if(id < 20000, -1, id div 3)", "id % 2"])
def test_group_aggregates_match_group_by_and_join(spark, no_broadcast, key):
    df = spark.range(60_000).selectExpr("id", f"{key} AS key")
    grouped_df = df.groupBy("key").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    actual_df = joins.with_group_aggregates(
        df, "key", first=F.min("id"), size=count("*")
    )
    assert fetched(actual_df, "id").equals(
        fetched(df.join(grouped_df, "key").select(actual_df.columns), "id")
    )


def test_group_aggregates_avoid_partition_skew_on_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        aggregated_df = joins.with_group_aggregates(df, "key", size=count("*"))
        actual = fetched(aggregated_df.withColumn("task", spark_partition_id()), "id")
    assert actual["size"].max() == 20_000 and actual.task.value_counts().max() < 7_500


def test_row_numbers_are_exact_for_hot_key(skewed):
    actual = fetched(
        ranking.add_group_row_number(skewed.dropna(), [desc("id")], by=["key"]), "id"
    )
    assert actual.position.tolist() == [*range(20_000, 0, -1), *[1] * 39_990]


def test_first_and_last_row_per_group(spark):
    df = create_small_df(
        spark,
        [("a", 2, None), ("a", 1, "x"), ("b", 5, "y")],
        "k string, n int, v string",
    )
    assert_same_rows(
        ranking.get_first_per_group(df, ["k"], ["n"]), [("a", 1, "x"), ("b", 5, "y")]
    )
    last_df = ranking.get_last_per_group(df, ["k"], ["n"], count("*").alias("rows"))
    assert_same_rows(last_df, [("a", 2, None, 2), ("b", 5, "y", 1)])


def test_weighted_draw_follows_weights_regardless_of_row_order(spark, tmp_path):
    num_sets = 3000
    rows = make_point_rows(
        [(0, 0), (0, 0), (1, 0), (0, 2)] * num_sets + [(5, 5)] * 2,
        np.arange(4 * num_sets + 2) // 4,
    )
    draws = fetched(weighted_draw(spark, write_tables(tmp_path / "a", points=rows)))
    assert (
        draws.set_id.tolist() == list(range(num_sets))
        and (draws.first_id == 4 * draws.set_id).all()
    )
    assert (draws.total_weight == 5).all() and (
        draws.weight == (draws.drawn_id % 4).map({2: 1, 3: 4})
    ).all()
    assert (draws.weight == 4).mean() == pytest.approx(0.8, abs=0.03)
    assert draws.equals(
        fetched(weighted_draw(spark, write_tables(tmp_path / "b", points=rows[::-1])))
    )


def test_scaler_handles_constant_empty_and_extreme_columns(spark):
    rows = [
        (0.1, None, -1.5e308, 1.0),
        (0.1, nan, 1.5e308, 3.0),
        (inf, None, 0.0, None),
    ]
    df = create_small_df(
        spark, rows, "constant double, empty double, huge double, plain double"
    )
    scaler = fit_scaler(df, df.columns)
    assert scaler.transform(df, "range").collect() == [
        (0, None, 0, 0),
        (0, None, 1, 1),
        (None, None, 0.5, None),
    ]
    assert scaler.transform(df, "zscore").drop("huge").collect() == [
        (0, None, -1),
        (0, None, 1),
        (None,) * 3,
    ]
    with pytest.raises(ValueError, match="scaling method"):
        scaler.scaled("plain", "median")


def test_assemble_features_uses_all_non_label_columns(spark):
    df = create_small_df(spark, [(3, 0, 1)], "a int, y int, b int")
    assert reshape.assemble_features(df, "y").first() == (0, [3, 1])


def test_tagged_union_fills_missing_columns(spark):
    dfs_by_tag = {
        "old": create_small_df(spark, [(1,), (1,)], "a int"),
        "new": create_small_df(spark, [(2, 3)], "b int, a int"),
    }
    assert_same_rows(
        reshape.tagged_union(dfs_by_tag, "origin"),
        [(1, "old", None), (1, "old", None), (3, "new", 2)],
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 names"):
        collect_bounded(spark.range(4), 3, "names")
