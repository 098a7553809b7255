"""Tests for physical plan properties that must hold on a large cluster."""

import re

import pytest

from fitloom.cli import discover_jobs


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_query_plan(
        discover_jobs()["cohort_record_audit"](spark, tiny_dir), capsys
    )
    assert "EqualTo(body_format,fasta)" in plan
    assert (
        "ReadSchema: struct<response_id:bigint,requested_taxon:bigint,body_format:string,body:string>"
        in plan
    )
    assert "LessThan(x,Infinity)" in get_query_plan(
        discover_jobs()["set_centroids"](spark, tiny_dir), capsys
    )


@pytest.mark.parametrize(
    "name", ["cohort_record_audit", "page_chain_audit", "embedding_coverage"]
)
def test_audits_never_shuffle_response_bodies(spark, tiny_dir, capsys, name):
    exchange_inputs = re.findall(
        r"\) Exchange\n(Input.*)",
        get_query_plan(discover_jobs()[name](spark, tiny_dir), capsys),
    )
    assert exchange_inputs and not any(
        "body#" in columns for columns in exchange_inputs
    )


def test_json_is_parsed_once_per_page(spark, tiny_dir, capsys):
    assert (
        get_query_plan(
            discover_jobs()["read_json_records"](spark, tiny_dir), capsys
        ).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["radius_neighbors", "pairwise_distances", "read_fasta_records"]
)
def test_plans_avoid_broadcast_cartesian_product_python_udfs_and_single_partition(
    spark, tiny_dir, no_broadcast, capsys, name
):
    plan = get_query_plan(discover_jobs()[name](spark, tiny_dir), capsys)
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python|InArrow", plan)
