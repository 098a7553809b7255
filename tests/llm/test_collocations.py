"""Test branch-and-bound collocation mining against brute-force phrase counts on synthetic texts."""

import logging
import random
import re
from collections import Counter, defaultdict

import pytest

from fitloom.llm import collocations, jobs, phrase_counts
from fitloom.llm.collocations import CollocationRules, mine_collocations
from fitloom.operators.bounded import create_small_df
from tests.llm.samples import documents, frame
from tests.support import assert_same_rows


def reference_collocations(rows, rules):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, rules.max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return [
        (lang, rank, *row)
        for lang, lang_counts in counts.items()
        for rank, row in enumerate(rank_top_phrases(lang_counts, rules), 1)
    ]


def rank_top_phrases(counts, rules):
    total_words = sum(count for words, count in counts.items() if len(words) == 1)
    candidates = {
        words: count
        for words, count in counts.items()
        if len(words) > 1 and count >= rules.min_count
    }
    subsumed = {
        words[start:end]
        for words, count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= rules.absorbing_percent * counts[words[start:end]]
    }
    rows = []
    for words in candidates.keys() - subsumed:
        count, split_counts = counts[words], [
            (counts[words[:split]], counts[words[split:]])
            for split in range(1, len(words))
        ]
        scores = [10**6 * count**2 // (left * right) for left, right in split_counts]
        rows.append(
            (
                " ".join(words),
                len(words),
                count,
                *split_counts[scores.index(min(scores))],
                total_words,
                min(scores),
            )
        )
    return sorted(rows, key=lambda row: (-row[-1], -row[2], row[0].encode()))[
        : rules.top
    ]


def generate_idiomatic_texts(seed):
    """Generate small-vocabulary texts with fixed phrases that produce subsumed subphrases and tied scores."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "～", "😀", "A", "a"]
    phrases = [" ".join(rng.sample(words, rng.randint(2, 5))) for _ in range(20)]
    phrases += [
        " ".join(f"own{i}{suffix}" for suffix in "wxyz"[: 2 + i % 3]) for i in range(12)
    ]
    fragments = [*words, *phrases, ".", ",", "\t", "\n", "?!"]
    return [" ".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(60)]


@pytest.mark.parametrize(
    "rules",
    [
        CollocationRules(top=3, min_count=3),
        CollocationRules(top=40, min_count=2, max_words=5, absorbing_percent=80),
        CollocationRules(top=10, min_count=1, max_words=2),
    ],
)
def test_search_matches_brute_force(spark, monkeypatch, rules):
    monkeypatch.setattr(phrase_counts, "BUCKET_BYTES", 3000)
    rows = (
        documents(generate_idiomatic_texts(0))
        + documents(generate_idiomatic_texts(1), lang=None)
        + documents(["a b"], lang="und")
    )
    assert_same_rows(
        mine_collocations(frame(spark, rows), rules),
        reference_collocations(rows, rules),
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "FILTER_BLOCKS", 3)
    rows = documents(generate_idiomatic_texts(2))
    rules = CollocationRules(top=20, min_count=2, max_words=4)
    assert_same_rows(
        mine_collocations(frame(spark, rows), rules),
        reference_collocations(rows, rules),
    )


def test_search_continues_when_top_bigrams_are_subsumed_by_low_scoring_phrases(
    spark, caplog
):
    texts = [f"x{i} y{i} the" for i in range(9)] * 4 + ["p q r", "p", "q"] * 4
    rows = documents(texts)
    rules = CollocationRules(top=1, min_count=3)
    with caplog.at_level(logging.INFO, collocations.__name__):
        actual = mine_collocations(frame(spark, rows), rules).collect()
    assert_same_rows(actual, reference_collocations(rows, rules))
    assert actual[0].phrase == "p q r" and len(caplog.records) > 1


def test_job_counts_edge_case_rows_and_prunes_most_prefixes(
    spark, corpus, corpus_dir, caplog
):
    rules = CollocationRules(top=15, min_count=2)
    with caplog.at_level(logging.INFO, collocations.__name__):
        actual = jobs.phrase_collocations(spark, corpus_dir, rules.top, rules.min_count)
    assert_same_rows(
        actual,
        [
            row[:3] + row[4:]
            for row in reference_collocations(corpus["documents"], rules)
        ],
    )
    assert (
        sum(record.args[1] for record in caplog.records) < caplog.records[0].args[2] / 2
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**15
    left_count = 3 * 10**15
    right_count = 6 * 10**15 + 1
    counts_df = create_small_df(
        spark, [(phrase_count, left_count, right_count)], "a bigint, l bigint, r bigint"
    )
    assert (
        counts_df.select(collocations._scaled_ratio(["a", "a"], ["l", "r"])).first()[0]
        == 499_999
    )


def test_input_without_phrases_returns_no_rows(spark, empty_corpus_dir):
    assert jobs.phrase_collocations(spark, empty_corpus_dir).collect() == []
    assert (
        mine_collocations(frame(spark, documents([None, "", " . ", "one"]))).collect()
        == []
    )
