"""Tests for fuzzy matching, context-aware scoring and held-out accuracy. The insults are synthetic test data."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import jobs, levenshtein
from fitloom.llm.corpus import SCHEMAS
from fitloom.llm.lexicon import Lexicon
from fitloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from fitloom.operators.bounded import create_small_df
from tests.llm import plain
from tests.llm.samples import documents, frame, generate_prose, write_corpus
from tests.support import assert_same_rows, fetched, read_pandas

TERMS = st.tuples(
    st.text("abé", min_size=1, max_size=5),
    st.sampled_from(["", "", "*"]),
    st.integers(0, 2),
)


@given(
    st.lists(TERMS, max_size=6, unique_by=lambda term: term[:2]),
    st.lists(st.text("abéz", max_size=7), min_size=1),
)
@settings(deadline=None, max_examples=300)
def test_fuzzy_trie_finds_nearest_term_within_edit_limit(terms, words):
    def iter_matches(word):
        for term_index, (term, wildcard, max_edits) in enumerate(terms):
            ends = range(len(word) + 1) if wildcard else [len(word)]
            edits = min(plain.edit_distance(term, word[:end]) for end in ends)
            if edits <= max_edits:
                yield edits, term_index

    trie = levenshtein.FuzzyTrie(
        [term + wildcard for term, wildcard, _ in terms],
        [max_edits for *_, max_edits in terms],
    )
    term_indices, edits = trie.match(pa.array(words))
    assert list(zip(edits, term_indices)) == [
        min(iter_matches(word), default=(0, -1)) for word in words
    ]


def test_state_cache_eviction_does_not_affect_matches(monkeypatch):
    monkeypatch.setattr(levenshtein, "_TABLE_CELLS", 0)
    trie = levenshtein.FuzzyTrie(["nitwit"], [1])
    assert [
        trie.match(pa.array([word]))[0][0] for word in ("nitwt", "knit", "n1twit")
    ] == [0, -1, 0]


def score_texts(spark, model, texts):
    return fetched(score_toxicity(frame(spark, documents(texts)), model))


def test_abuse_scores_above_quotation_and_misspellings_are_detected(spark):
    model = ToxicityModel(
        Lexicon.of(["Nitwit", "loser", "dunderhead", "blockhead*"], innocent=["closer"])
    )
    abusive = [
        "you nitwit",
        "YOU N1TWIT, l*ser",
        "you dundrhaad, nitwt",
        'a 5" nail, you nitwit',
        "blockheaded loser",
    ]
    cited = [
        "the sign read “nitwit” there",
        "they said nitwit",
        'she wrote "you nitwit, you loser"',
    ]
    clean = ["come closer, you", None, ""]
    scored = score_texts(spark, model, abusive + cited + clean)
    assert (scored.score[:5] >= 0.7).all() and scored.score[5:8].between(
        0.05, 0.5
    ).all()
    assert (
        scored.n_misspelt.tolist()[:3] == [0, 2, 2]
        and scored.n_cited.tolist() == [0] * 5 + [1, 1, 2] + [0] * 3
    )
    assert (scored.n_hits[8:] == 0).all() and (scored.score[8:] < 0.05).all()


def reference_score(tokens, allowed_edits):
    """Compute the default model's score for one line of words and quotation marks."""
    positions = [position for position, token in enumerate(tokens) if token != '"']
    words = [tokens[position] for position in positions]
    evidence = 0
    for word_index, (position, word) in enumerate(zip(positions, words)):
        edits = [
            distance
            for term, max_edits in allowed_edits.items()
            if (distance := plain.edit_distance(term, word)) <= max_edits
        ]
        if edits and word != "closer":
            quoted = tokens[:position].count('"') % 2 == 1 and '"' in tokens[position:]
            reported = "said" in words[max(word_index - 8, 0) : word_index]
            addressed = (
                "you" in words[max(word_index - 8, 0) : word_index + 9]
                and not quoted
                and not reported
            )
            evidence += (
                (1, 0.8, 0.5)[min(edits)] * 0.3**quoted * 0.5**reported * 1.5**addressed
            )
    return 1 / (
        1
        + math.exp(
            4
            - 2 * math.log1p(evidence)
            - 2.5 * math.sqrt(100 * evidence / max(len(words), 40))
        )
    )


def test_scores_match_reference(spark):
    rng = random.Random(0)
    allowed_edits = {"oaf": 0, "loser": 1, "dunderhead": 2}
    token_weights = dict.fromkeys(
        [*allowed_edits, "oak", "losr", "closer", "dundrhaad", "said", "you"], 1
    ) | {'"': 3, "and": 60}
    lines = [
        rng.choices([*token_weights], token_weights.values(), k=length)
        for length in range(120)
    ]
    scored = score_texts(
        spark,
        ToxicityModel(Lexicon.of([*allowed_edits], ["closer"])),
        map(" ".join, lines),
    )
    assert np.allclose(
        scored.score, [reference_score(line, allowed_edits) for line in lines]
    )


def test_fit_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    toxic = [
        f"{generate_prose(n, 30)} nitwit {generate_prose(-n, 30)} dunderhead"
        for n in range(1, 30)
    ]
    toxic += [toxic[0]] * 100
    clean = [
        f"{generate_prose(n, 60)} {'nitwig' * (n % 50 == 0)}" for n in range(100, 600)
    ]
    labels_df = create_small_df(
        spark,
        [(n, 1, int(n < len(toxic))) for n in range(len(toxic + clean))],
        SCHEMAS["labels"],
    )
    model = fit_toxicity_model(frame(spark, documents(toxic + clean)), labels_df)
    assert set(model.lexicon.terms) == {"nitwit", "dunderhead"}
    with pytest.raises(ValueError, match="raise max_list_bytes"):
        fit_toxicity_model(
            frame(spark, documents(toxic + clean)), labels_df, max_list_bytes=50
        )
    scored = score_texts(
        spark,
        model,
        [
            f"{generate_prose('new', 50)} nytwit dunderhed",
            f"{generate_prose(1, 30)} nitwig nitwig",
        ],
    )
    assert scored.score[0] >= 0.7 and scored.n_hits.tolist() == [2, 0]


def test_held_out_accuracy(spark, data_root):
    scored = fetched(jobs.toxicity_scores(spark, str(data_root / "sf0.1")))
    held_out = scored.merge(read_pandas(data_root / "sf0.1", "labels")).query(
        "held_out"
    )
    assert (
        held_out.query("toxic == 1").predicted.mean() > 0.9
        and held_out.query("toxic == 0").predicted.mean() < 0.005
    )
    held_out = held_out.query("quality == 1")
    assert np.array_equal(scored.predicted, scored.score >= 0.7)
    assert (
        held_out.query("toxic == 1").predicted.mean() > 0.97
        and held_out.query("toxic == 0").predicted.mean() < 0.005
    )


def test_job_scores_edge_case_rows_and_ignores_held_out_labels(
    spark, corpus, corpus_dir, tmp_path
):
    scored_rows = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in corpus["documents"]]
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    labels = [
        (doc_id, 0, 1 if zlib.crc32(str(doc_id).encode()) % 3 == 1 else toxic)
        for doc_id, _, toxic in corpus["labels"]
    ]
    corrupted_dir = write_corpus(
        spark, tmp_path, documents=corpus["documents"][::-1], labels=labels * 2
    )
    assert_same_rows(jobs.toxicity_scores(spark, corrupted_dir), scored_rows, 1e-5)
