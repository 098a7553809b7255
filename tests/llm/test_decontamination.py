"""Test benchmark leak detection and redaction against a brute-force sliding-window search."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.llm import benchmark_shards, decontamination, jobs
from fitloom.llm.benchmark_shards import ShardedBenchmark
from fitloom.llm.corpus import SCHEMAS
from fitloom.llm.decontamination import (
    REDACTION_MARKER,
    LeakThresholds,
    decontaminate,
    find_leaks,
)
from fitloom.llm.suffix_automaton import SuffixAutomaton
from fitloom.operators.bounded import create_small_df
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    core_rows,
    documents,
    frame,
    generate_prose,
)
from tests.support import assert_same_rows


@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=25),
    st.sampled_from([None, 1, 3]),
)
def test_automaton_tracks_longest_match(items, text, limit):
    automaton = SuffixAutomaton(items)
    state_by_phrase = {}
    for end, (state, match_length) in enumerate(automaton.stream(text, limit), 1):
        longest = max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in item for item in items)
        )
        assert match_length == min(longest, limit or longest)
        phrase = text[end - match_length : end]
        assert (
            state_by_phrase.setdefault(phrase, state)
            == state
            == [(0, 0), *automaton.stream(phrase)][-1][0]
        )


def test_job_reports_every_leaked_window(spark, corpus, corpus_dir):
    rows = corpus["documents"]
    reference_leaks = plain.leaks(
        [row[1] for row in rows], corpus["benchmark"], lambda length: min(length, 10)
    )
    expected = [
        (
            row[0],
            n_words,
            n_hit,
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for row, (n_words, n_hit, item_ids) in zip(rows, reference_leaks)
    ]
    assert sum(row[-1] for row in expected) > 1
    assert_same_rows(jobs.benchmark_leaks(spark, corpus_dir), expected)


@pytest.mark.parametrize(("coverage", "shard_bytes"), [(1.0, 1 << 20), (0.7, 100)])
def test_finds_overlapping_items_with_single_or_multiple_shards(
    spark, monkeypatch, coverage, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "B,", "c", "é"], k=rng.randrange(40)))
        for _ in range(150)
    ]
    items = [
        (i or None, " ".join(rng.choices("abcé", k=rng.randint(3, 16))))
        for i in range(12)
    ]
    benchmark_df = create_small_df(spark, items, SCHEMAS["benchmark"])
    leaks_df = find_leaks(
        frame(spark, documents(texts)), benchmark_df, LeakThresholds(6, coverage)
    )
    expected = plain.leaks(
        texts, items, lambda length: min(6, math.ceil(coverage * length))
    )
    assert_same_rows(
        leaks_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        [(doc_id, *row) for doc_id, row in enumerate(expected)],
    )


def test_redacts_leaks_and_leaves_clean_rows_unchanged(spark):
    question = generate_prose("question", 14, 20)[:-1]
    answer = generate_prose("answer", 12, 20)[:-1]
    answer_halves = " ".join(answer.split()[:6]), " ".join(answer.split()[6:])
    benchmark_df = create_small_df(
        spark, [(1, question), (2, answer), (3, None)], SCHEMAS["benchmark"]
    )
    prefix = f"😀 {generate_prose('before', 30)} {answer_halves[0]}"
    rows = (
        documents(
            [
                f"{prefix} {question.upper()}? {answer_halves[1]}",
                f"Question: {question}",
            ]
        )
        + EDGE_CASE_ROWS
    )
    cleaned_df = decontaminate(frame(spark, rows), benchmark_df)
    assert_same_rows(
        core_rows(cleaned_df),
        documents([f"{prefix} {REDACTION_MARKER}? {answer_halves[1]}"])
        + EDGE_CASE_ROWS,
    )
    assert find_leaks(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()
    assert (
        find_leaks(frame(spark, rows), benchmark_df)
        .filter("doc_id = 0")
        .first()
        .longest_match
        == 14
    )


def test_empty_benchmark_leaves_rows_unchanged(spark):
    cleaned_df = decontaminate(
        frame(spark, EDGE_CASE_ROWS), create_small_df(spark, [], SCHEMAS["benchmark"])
    )
    assert_same_rows(core_rows(cleaned_df), EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "filter_blocks", [1, 1 << 20], ids=["a full filter", "a roomy filter"]
)
def test_sharded_redaction_matches_single_automaton(
    spark, monkeypatch, no_broadcast, filter_blocks
):
    items = [(i, generate_prose(f"item {i}", 4 + i)) for i in range(30)]
    benchmark_df = create_small_df(
        spark,
        [*items, items[3], (None, items[20][1]), (31, None)],
        SCHEMAS["benchmark"],
    )
    texts = [
        f"{generate_prose(n, n)} {items[n % 30][1]} {items[20][1]} 😀 {generate_prose(-n, 10)}"
        for n in range(60)
    ]
    docs_df = frame(
        spark, documents(texts) + documents(texts[-2:], 58) + EDGE_CASE_ROWS
    )
    expected = core_rows(decontaminate(docs_df, benchmark_df))
    assert 20 < sum(REDACTION_MARKER in (row[1] or "") for row in expected) < 60

    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    monkeypatch.setattr(benchmark_shards, "MEETING_BYTES", 4000)
    monkeypatch.setattr(benchmark_shards, "FILTER_BLOCKS", filter_blocks)
    assert_same_rows(core_rows(decontaminate(docs_df, benchmark_df)), expected)


def test_clean_documents_skip_shuffle_and_hot_shard_is_replicated(spark, monkeypatch):
    monkeypatch.setattr(benchmark_shards, "MEETING_BYTES", 10_000)
    items = [(str(i), generate_prose(f"item {i}", 20)) for i in range(200)]
    shards = ShardedBenchmark(
        create_small_df(spark, items, "item_id string, text string"),
        20,
        LeakThresholds().window,
    )
    texts = [
        f"{generate_prose(row_id, 40)} {'' if row_id % 3 else items[7][1]}"
        for row_id in range(900)
    ]
    candidates_df = shards.sift(
        create_small_df(spark, enumerate(texts), "seat bigint, text string")
    ).filter("size(hashes) > 0")
    assert candidates_df.count() == pytest.approx(300, abs=3)

    grouped_rows = shards.meetings(candidates_df).collect()
    doc_rows = [row for row in grouped_rows if row.seat is not None]
    assert sorted(row.seat for row in doc_rows) == list(range(0, 900, 3))
    group_sizes = Counter(row.meeting for row in doc_rows)
    assert max(group_sizes.values()) < 40 and set(group_sizes) == {
        row.meeting for row in grouped_rows if row.item_id == "7"
    }


def test_sharded_benchmark_without_words_leaves_rows_unchanged(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2)
    cleaned_df = decontaminate(
        frame(spark, EDGE_CASE_ROWS),
        create_small_df(spark, [(1, "?!"), (2, None)], SCHEMAS["benchmark"]),
    )
    assert_same_rows(core_rows(cleaned_df), EDGE_CASE_ROWS)
