"""Tests for PII patterns, CRF inference and tagger training. All names, numbers and keys are synthetic."""

import random
import re
import time
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import crf, jobs
from fitloom.llm.identifier_patterns import pattern_spans
from fitloom.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from fitloom.operators.bounded import create_small_df
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    core_rows,
    documents,
    frame,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows

TEXT_FRAGMENTS = [
    *"a_@.- +()1",
    "b.c",
    "007",
    "256",
    "1.2.3",
    "4111111111111111",
    "+1 555 0100",
]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1000, deadline=None)
def test_linear_time_patterns_match_reference(text):
    assert pattern_spans(text) == plain.find_pii_spans(text)


def test_patterns_avoid_quadratic_time_on_long_runs():
    start_time = time.process_time()
    assert (
        pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + ". +1" + "(" * 300_000)
        == []
    )
    assert (
        pattern_spans("0" * 5000 + "1.2.3.4")[0] == ("ip", 0, 5007)
        and time.process_time() - start_time < 5
    )


def test_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for chain in np.split(emissions, lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(chain))))
        scores = chain[range(len(chain)), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        weights = np.exp(scores)
        best_labels += paths[weights.argmax()].tolist()
        marginals += [
            np.bincount(labels, weights / weights.sum()) for labels in paths.T
        ]
        for prev_labels, next_labels in pairwise(paths.T):
            np.add.at(
                transition_counts, (prev_labels, next_labels), weights / weights.sum()
            )
    steps = crf.token_indices_by_step(lengths)
    assert crf.viterbi(emissions, transitions, steps).tolist() == best_labels
    assert all(
        map(
            np.allclose,
            crf.compute_marginals(emissions, transitions, steps),
            (marginals, transition_counts),
        )
    )


def test_splitting_chains_at_unambiguous_tokens_preserves_labels():
    rng = np.random.default_rng(0)
    lengths = np.array([2000, 1, 1, 998])
    emissions = rng.normal([2, 0, 0], 2, (3000, 3))
    transitions = rng.normal(size=(3, 3))
    labels = crf.decode(
        emissions, transitions, np.isin(np.arange(3000), lengths.cumsum() - lengths)
    )
    assert np.array_equal(
        labels, crf.viterbi(emissions, transitions, crf.token_indices_by_step(lengths))
    )


def made_up_example(seed):
    rng = random.Random(seed)
    kind, value = rng.choice(
        [
            ("name", generate_prose(seed, 2)[:-1].title()),
            ("phone", f"({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04d}"),
            (
                "national_id",
                f"900-{rng.randrange(100):02d}-{rng.randrange(10_000):04d}",
            ),
            (
                None,
                rng.choice([str(rng.randrange(3000)), "3.14", "2024-05-17", "(12)"]),
            ),
        ]
    )
    prefix = generate_prose(-seed, rng.randint(2, 6))[:-1].capitalize() + "é "
    text = f"{prefix}{value}{rng.choice(['', ',', '.'])} {generate_prose(f'after {seed}', rng.randrange(5))}"
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def test_tagger_learns_new_entity_types_from_small_training_set(spark):
    train_rows = [*map(made_up_example, range(200)), (None, None), ("", [])]
    texts, spans = zip(*map(made_up_example, range(1000, 1300)))
    tagger = train_tagger(
        create_small_df(spark, train_rows, f"text string, spans {SPANS_SCHEMA}")
    )
    tagged_df = find_personal_data(
        frame(spark, documents([*texts, "Ask 😀 for Kela Vosu, at k@example.org."])),
        tagger,
    )
    *held_out, masked_row = tagged_df.orderBy("doc_id").collect()
    assert (
        np.mean([row.spans == expected for row, expected in zip(held_out, spans)])
        > 0.98
    )
    assert masked_row.text == "Ask 😀 for <NAME>, at <EMAIL>."


def test_tagger_trains_on_long_rows_and_tags_long_lines_quickly(spark):
    text, spans = "", []
    for line, line_spans in map(made_up_example, range(300)):
        spans += [
            (kind, len(text) + start, len(text) + end)
            for kind, start, end in line_spans
        ]
        text += f"{line}\n"
    tagger = train_tagger(
        create_small_df(spark, [(text, spans)], f"text string, spans {SPANS_SCHEMA}")
    )
    assert len({span for _, span in tagger.tag(pa.array([text]))} ^ set(spans)) <= 2
    line = generate_prose("line", 150_000, line_words=150_000)
    start_time = time.thread_time()
    assert (
        not list(tagger.tag(pa.array([line]))) and time.thread_time() - start_time < 1
    )


def test_patterns_still_apply_with_empty_training_set(spark):
    tagger = train_tagger(
        create_small_df(spark, [], f"text string, spans {SPANS_SCHEMA}")
    )
    tagged_df = find_personal_data(
        frame(spark, documents(["at 192.0.2.1 now", None])), tagger
    )
    assert_same_rows(tagged_df.select("doc_id", "text"), [(0, "at <IP> now"), (1, "")])
    masked_df = mask_personal_data(
        frame(spark, documents(["at 192.0.2.1 now"]) + EDGE_CASE_ROWS), tagger
    )
    assert_same_rows(core_rows(masked_df), documents(["at <IP> now"]) + EDGE_CASE_ROWS)


# Sentences held out from training, with the expected names and addresses in brackets.
HELD_OUT_TEXT = """Dear [Ilse Brandt], thank you for your letter of 12 May 2021.
The results were reviewed by Dr. [Okafor] and Prof. [Lena M. Hartwig] on Monday.
Please contact [Tomas Reyes] before the end of the week.
Ship the parcel to [18 Alder Road], or leave it at [407 West Maple Avenue] instead.
Patient: [Noor Haddad], admitted 2019-11-30.
Mr [Whitcombe] has lived at [9 Orchard Lane] since 1984.
Kind regards, [Priya Nandakumar]
The lease was signed by [Gareth Pyle] and witnessed by Mrs. [Ada Fenwick].
Our office moved from [1200 Harbour Drive] to [55 Mill Street] last spring.
Author: [Jun Takeda]
Bitte wenden Sie sich an Frau [Annika Vogt] in der [Dorstener Straße 41].
Lieber [Jonas Eberle], wir treffen uns am [Alten Platz 3].
Madame [Colette Aubry] habite au [27 rue Lamartine] depuis mars.
Cher [Marc Delorme], votre colis est arrivé.
La señora [Inés Robledo] vive en la [Calle Mayor 16] desde enero.
Customer name: [Olu Adeyemi]
Hello [Sven Larsen], your order has left the warehouse.
Ms. [Quill] asked us to write to [72 Canal Rd] in future.
The treaty of 1984-03-02 was read out at the General Assembly in New York.
Fixed in commit 9b1de77c04aa53f0c2e86d5b7a1f3c9e20d4b6a8 and released as v2.4.1 on 7 June 2022.
Chapter 12 Results And Discussion
About 300 people paid $1,250.00 each between 2018-2020."""


def test_job_finds_names_and_addresses_in_unseen_sentences(spark, tmp_path):
    annotated_lines = HELD_OUT_TEXT.splitlines()
    texts = [re.sub(r"[\[\]]", "", line) for line in annotated_lines]
    expected = {
        (doc_id, entity)
        for doc_id, line in enumerate(annotated_lines)
        for entity in re.findall(r"\[(.*?)\]", line)
    }
    rows = jobs.personal_data_spans(
        spark, write_corpus(spark, tmp_path, documents=documents(texts))
    ).collect()
    spans = [
        (row.doc_id, *map(int, offsets))
        for row in rows
        for offsets in re.findall(r"(\d+):(\d+)", row.spans)
    ]
    actual = {(doc_id, texts[doc_id][start:end]) for doc_id, start, end in spans}
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected)), (
        actual ^ expected
    )
    assert all("[" in annotated_lines[doc_id] for doc_id, _ in actual)


def test_job_keeps_every_validated_span(spark, corpus, corpus_dir):
    actual = jobs.personal_data_spans(spark, corpus_dir).collect()
    expected = []
    for doc_id, text, *_ in corpus["documents"]:
        spans = plain.find_pii_spans(text)
        kinds = [kind for kind, _, _ in spans]
        expected.append(
            (
                doc_id,
                *map(kinds.count, ("email", "ip", "card", "phone")),
                plain.sha256(format_spans(spans)),
            )
        )
        assert all(
            format_spans([span]) in row.spans
            for row in actual
            if row.doc_id == doc_id
            for span in spans
        )
    assert_same_rows([row[:6] for row in actual], expected)


def test_job_detects_secrets_and_ignores_plain_prose(spark, data_root):
    texts = {row[0]: row[1] for row in read_rows(data_root / "sf0.1", "documents")}
    spans_by_id = {
        row.doc_id: row.spans
        for row in jobs.personal_data_spans(spark, str(data_root / "sf0.1")).collect()
    }
    secrets = [
        (doc_id, match.span(1))
        for doc_id, text in texts.items()
        for match in re.finditer('"([0-9a-f]{40})"', text)
    ]
    assert np.mean(
        [
            format_spans([("secret", *span)]) in spans_by_id[doc_id]
            for doc_id, span in secrets
        ]
    ) == pytest.approx(1, abs=0.02)
    assert not any(
        spans_by_id[doc_id]
        for doc_id, text in texts.items()
        if not re.search("[0-9]{2}|@", text)
    )
