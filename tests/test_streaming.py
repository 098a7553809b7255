"""Test that streaming jobs match their batch results regardless of arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from fitloom.sources.stored import IncrementalTable
from fitloom.streaming.points import stream_cluster_assignment
from fitloom.streaming.proteins import stream_download_audit, stream_embedding_scoring
from fitloom.streaming.ratings import stream_model_metrics, stream_rating_files
from fitloom.streaming.training import build_range_filter, stream_training_monitor
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    write_rows,
    write_tables,
    read_parquet_output,
)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, monkeypatch):
    """Run a streaming job over two shuffled input files, injecting a failure after the second file's first write."""

    def run_stream(job, table, static_tables=()):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "out")
        write_tables(
            data_dir, **{name: read_rows(odd_dir, name) for name in static_tables}
        )
        rows = sorted(read_rows(odd_dir, table), key=lambda row: row[0])
        rows[10:] = random.Random(0).sample(rows[10:], len(rows) - 10)

        write_rows(
            data_dir / f"{table}.parquet" / "first.parquet",
            table,
            rows[: len(rows) // 2],
        )
        job(spark, str(data_dir), output_dir)
        write_rows(
            data_dir / f"{table}.parquet" / "second.parquet",
            table,
            rows[len(rows) // 2 :],
        )

        def put_then_crash(*args, original_put=IncrementalTable.put):
            original_put(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(IncrementalTable, "put", put_then_crash)
            job(spark, str(data_dir), output_dir)
        job(spark, str(data_dir), output_dir)
        return job(spark, str(data_dir), output_dir)

    return run_stream


@pytest.mark.parametrize(
    ("job", "table", "static", "current"),
    [
        (stream_download_audit, "protein_responses", (), "taxon_counts"),
        (stream_model_metrics, "model_scores", (), "daily_metrics"),
        (stream_training_monitor, "epoch_logs", (), "run_states"),
        (stream_rating_files, "landed_files", ("viewers", "movies"), "ratings"),
    ],
)
def test_stream_matches_batch_result(
    spark, deliver, odd_dir, tmp_path, job, table, static, current
):
    assert_matches_sql(deliver(job, table, static), job, odd_dir)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out" / current)).drop("batch"), job, odd_dir
    )


def test_range_filter_avoids_full_scan_for_late_key(spark, tmp_path, capsys):
    spark.range(100_000).write.parquet(str(tmp_path / "history"))
    updated_keys_df = spark.range(99_900, 100_000).union(spark.range(3, 4))
    filtered_df = spark.read.parquet(str(tmp_path / "history")).filter(
        build_range_filter(updated_keys_df, "id")
    )
    filtered_df.explain("formatted")
    assert (
        filtered_df.count() == 101
        and "LessThanOrEqual(id,3)" in capsys.readouterr().out
    )


def test_points_are_assigned_exactly_once(deliver, odd_dir, tmp_path):
    assert_matches_sql(
        deliver(stream_cluster_assignment, "points"), stream_cluster_assignment, odd_dir
    )
    assignments = read_parquet_output(tmp_path / "out" / "assignments")
    assert (
        sorted(assignments.point_id)
        == brute_force.finite_points(odd_dir).point_id.tolist()
    )


def test_embeddings_are_scored_exactly_once(deliver, odd_dir):
    records, logits = brute_force.compute_saved_network_logits(odd_dir)
    scored = (
        records.assign(predicted=logits.argmax(axis=1)).query("label >= 0").dropna()
    )
    expected = [
        (
            int(taxon),
            len(group),
            (group.predicted == 0).sum(),
            (group.predicted == group.label).mean(),
        )
        for taxon, group in scored.groupby("taxonomy_id")
    ]
    assert_same_rows(
        deliver(stream_embedding_scoring, "protein_embeddings", ["landed_files"]),
        expected,
    )
