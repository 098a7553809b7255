"""Shared corpus fixtures for the tests in this package."""

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, write_corpus
from tests.support import read_rows


@pytest.fixture(scope="session")
def corpus(tiny_dir):
    """Return the rows of the smallest dataset plus edge-case rows, keyed by table name."""
    return {
        "documents": read_rows(tiny_dir, "documents") + EDGE_CASE_ROWS,
        "benchmark": [
            *read_rows(tiny_dir, "benchmark"),
            (900, None),
            (901, "?!"),
            (902, "ONE"),
            (902, "ONE"),
        ],
        "labels": [
            *read_rows(tiny_dir, "labels"),
            (9001, None, 1),
            (9005, 1, None),
            (None, 1, 1),
            (9006, 1, 0),
        ],
    }


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), **corpus)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))
