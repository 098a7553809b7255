"""Test repeated passage removal against a brute-force reference that indexes every window."""

import random

import pytest

from fitloom.llm import jobs, repeated_passages
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    core_rows,
    documents,
    frame,
    generate_prose,
)
from tests.support import assert_same_rows


def make_repetitive_rows():
    rng = random.Random(0)
    boilerplate = generate_prose("notice", 12)
    texts = [" ".join(rng.choices("abé", k=rng.randrange(50))) for _ in range(80)]
    texts += [
        f"{generate_prose(seed, 5)} {boilerplate} {generate_prose(-seed, seed % 4)}"
        for seed in range(40)
    ]
    periodic_texts = [
        "x " * 60,
        "p q r " * 20,
        "".join("x " * run_length + "y " for run_length in range(3, 12)),
    ]
    return documents(rng.sample(texts, 120) + periodic_texts)


def test_job_removes_repeated_windows_after_first_occurrence(spark, corpus, corpus_dir):
    deduplicated = plain.without_repeats(corpus["documents"], 20)
    expected = [
        (doc_id, n_words, n_words - len(words), plain.sha256(" ".join(words)))
        for doc_id, n_words, words in deduplicated
    ]
    assert sum(0 < row[2] < row[1] for row in expected) > 5
    assert_same_rows(jobs.repeated_passage_removal(spark, corpus_dir), expected)


@pytest.mark.parametrize("window", [1, 8])
def test_matches_reference_with_hot_anchors_and_many_shards(
    spark, monkeypatch, no_broadcast, window
):
    limits = {
        "SHARD_BYTES": 2000,
        "AUTOMATON_WORDS": 300,
        "STRETCHES_AT_ONCE": 60,
        "HOT_ANCHOR": 25,
    }
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    rows = make_repetitive_rows()
    rows += [(None, *rows[0][1:]), rows[1], (2, *rows[3][1:])]
    actual = repeated_passages.find_repeated_passages(
        frame(spark, rows), window
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.n_words, plain.words(r.text)) for r in actual],
        plain.without_repeats(rows, window),
    )


def test_preserves_whitespace_around_removed_passages(spark):
    rows = documents(
        ["one two three", "Title\n\none  two\nthree\tend.\n", "last one two three "]
    )
    actual = (
        repeated_passages.find_repeated_passages(frame(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["one two three", "Title\n\nend.\n", "last "]


def test_duplicate_rows_are_processed_once(spark, monkeypatch):
    input_counts = []
    original_clean = repeated_passages._clean

    def clean_spy(df, window):
        input_counts.append(df.count())
        return original_clean(df, window)

    monkeypatch.setattr(repeated_passages, "_clean", clean_spy)
    distinct_rows = [
        *make_repetitive_rows(),
        (None, "x " * 60, "en", "web", 0),
        (None, None, None, None, None),
    ]
    rows = distinct_rows + distinct_rows[-4:] * 100
    result_df = repeated_passages.find_repeated_passages(frame(spark, rows), 8)
    assert result_df.columns == [
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    ] and input_counts == [len(distinct_rows)]
    actual = [
        (row.doc_id, row.n_words, plain.words(row.text)) for row in result_df.collect()
    ]
    assert_same_rows(actual, plain.without_repeats(rows, 8))


def test_removal_preserves_columns_and_unaffected_rows(spark):
    rows = documents(
        [generate_prose("notice", 30), f"Its own words. {generate_prose('notice', 30)}"]
    )
    result_df = repeated_passages.remove_repeated_passages(
        frame(spark, 2 * rows + EDGE_CASE_ROWS)
    )
    assert_same_rows(
        core_rows(result_df),
        2 * documents([generate_prose("notice", 30), "Its own words. "])
        + EDGE_CASE_ROWS,
    )
