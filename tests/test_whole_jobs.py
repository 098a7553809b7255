"""End-to-end tests for multi-stage jobs, covering their outputs and recovery after an interruption."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from fitloom import cli
from fitloom.plans.files.loading import upsert_viewer_files
from fitloom.plans.proteins import embeddings, ingest
from fitloom.sources.stored import IncrementalTable
from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    fetched,
    read_pandas,
    read_rows,
    write_tables,
    read_csv_output,
    read_parquet_output,
)


def stop(*_args, **_kwargs):
    raise InterruptedError


@pytest.mark.parametrize(
    ("job", "titles"), [(ingest.cohort_fasta_job, 11), (ingest.cohort_json_job, 7)]
)
def test_ingest_writes_cohort_tables_and_reports(spark, odd_dir, tmp_path, job, titles):
    actual = fetched(job(spark, odd_dir, str(tmp_path)))
    for cohort, row_count in actual.cohort.value_counts().items():
        header, records = read_csv_output(tmp_path / f"{cohort}_proteins")
        assert (len(header), len(records)) == (titles, row_count)
    assert len(read_parquet_output(tmp_path / "mismatches")) == actual.mismatch.sum()
    cohort_row_ids = set(
        read_pandas(odd_dir, "organisms")
        .query("topt_ave <= 10 or 20 <= topt_ave <= 40")
        .row_id
    )
    assert set(
        read_parquet_output(tmp_path / "organisms_without_proteins").row_id
    ) == cohort_row_ids - set(actual.row_id)


def test_wide_embedding_table_matches_long_format(spark, odd_dir, tmp_path):
    actual = fetched(embeddings.embedding_table_job(spark, odd_dir, str(tmp_path)))
    header, records = read_csv_output(tmp_path / "labelled_features")
    unpivoted_rows = {
        (int(record_id), column.rstrip("_"), int(label), float(value))
        for record_id, *values, label in records
        for column, value in zip(header[1:], values)
        if value
    }
    assert (
        unpivoted_rows == set(actual.dropna().itertuples(index=False))
        and len(records) == actual.record_id.nunique()
    )
    assert odd_rows.ID + 4 in set(
        read_parquet_output(tmp_path / "rejected_records").record_id
    )


def test_high_dimensional_vector_is_returned_and_written(spark, tmp_path):
    layers_per_record = [("6", [float(i) for i in range(20_001)])], [('a,"b', [0.5])]
    data_dir = write_tables(
        tmp_path,
        protein_embeddings=[
            (record_id, "", 1, "low", layers)
            for record_id, layers in enumerate(layers_per_record)
        ],
    )
    assert (
        embeddings.embedding_table_job(spark, data_dir, str(tmp_path)).count() == 20_002
    )
    header, records = read_csv_output(tmp_path / "labelled_features")
    assert header[-3:] == ["feature_6_20000", 'feature_a,"b_0', "label"]
    assert [record[20_001:] for record in sorted(records)] == [
        ["20000.0", "", "0"],
        ["", "0.5", "0"],
    ]


def test_catalog_upsert_handles_interruption_and_late_arriving_downloads(
    spark, odd_dir, tmp_path, monkeypatch
):
    newer_rows = sorted(
        read_rows(odd_dir, "protein_responses"), key=lambda row: row[5]
    )[150:]
    ingest.protein_catalog_upsert(
        spark,
        write_tables(tmp_path / "newer", protein_responses=newer_rows),
        str(tmp_path),
        1,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        original_put = IncrementalTable.put
        patch.setattr(IncrementalTable, "put", lambda *args: stop(original_put(*args)))
        ingest.protein_catalog_upsert(spark, odd_dir, str(tmp_path), 1)
    resumed_df = ingest.protein_catalog_upsert(spark, odd_dir, str(tmp_path), 4)
    assert_matches_sql(resumed_df, ingest.protein_catalog_upsert, odd_dir)
    unparsed_count = (
        ingest.read_fasta_records(spark, odd_dir)
        .where("raw_header IS NOT NULL")
        .count()
    )
    assert len(read_parquet_output(tmp_path / "quarantine")) == unparsed_count


def test_viewer_upsert_handles_late_and_duplicate_files(spark, odd_dir, tmp_path):
    newer_rows = sorted(read_rows(odd_dir, "landed_files"), key=lambda row: row[1])[
        100:
    ]
    newer_dir = write_tables(
        tmp_path / "newer",
        landed_files=newer_rows,
        viewers=read_rows(odd_dir, "viewers"),
    )
    for data_dir in (newer_dir, odd_dir, newer_dir):
        merged_df = upsert_viewer_files(spark, data_dir, str(tmp_path))
    assert_matches_sql(merged_df, upsert_viewer_files, odd_dir)


def test_cli_exposes_numeric_parameters_as_options():
    options = cli.build_parser().parse_args(
        ["dbscan", "--input", "a", "--output", "b", "--eps", "2.5"]
    )
    assert (options.eps, options.min_points) == (
        2.5,
        4,
    ) and "dbscan" in cli.build_parser().format_help()
