"""Test corpus jobs against their reference SQL queries."""

import pytest

from fitloom.llm import jobs
from tests.llm.samples import write_corpus
from tests.support import assert_matches_sql, read_rows


@pytest.fixture(scope="module")
def unique_dir(spark, corpus, data_root, tmp_path_factory):
    """Write a larger corpus, including the shorter edge-case rows, deduplicated by document ID."""
    rows_by_id = {
        row[0]: row
        for row in corpus["documents"] + read_rows(data_root / "sf0.01", "documents")
    }
    documents = [
        row
        for doc_id, row in rows_by_id.items()
        if doc_id is not None and len(row[1] or "") < 50_000
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("unique"),
        documents=documents,
        benchmark=corpus["benchmark"],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_leaks,
        jobs.near_duplicates,
        jobs.repeated_passage_removal,
        jobs.phrase_collocations,
    ],
)
def test_job_matches_reference_sql(spark, unique_dir, job):
    assert_matches_sql(job(spark, unique_dir), job, unique_dir)
