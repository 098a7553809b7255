"""Test token counts and BPE merges against the tokenizers library. All texts are synthetic."""

import json
import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm import jobs
from fitloom.llm.byte_pairs import BytePairModel
from fitloom.llm.pre_tokens import pre_tokenize
from fitloom.llm.token_counts import count_tokens, count_text_tokens
from fitloom.llm.words import get_utf8_bytes
from tests.llm.samples import frame, generate_prose
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"'stmd aS1!\n\t\r\x1c\x85\xa0 é漢²😀́",
    "'re",
    "'ve",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def model():
    return BytePairModel.from_definition(
        Path(jobs.resolve_tokenizer_path()).read_text()
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(texts=edge_case_texts)
def test_counts_match_library_for_arbitrary_batches(library, model, texts):
    _, counts = count_text_tokens(pa.array(texts, pa.string()), model)
    assert counts.tolist() == [
        len(reference_token_ids(library, text)) for text in texts
    ]


def test_special_tokens_do_not_span_text_boundaries(library, model):
    texts = ["it'", "s <|endof", "text|> ", " a<|endoftext|><|endoftext|>'s"]
    assert count_text_tokens(pa.array(texts), model)[1].tolist() == [
        len(reference_token_ids(library, text)) for text in texts
    ]


def test_merged_token_ids_match_library(library, model, corpus):
    texts = [row[1] for row in corpus["documents"] if row[1] and "<|" not in row[1]] + [
        "a" * 9,
        "=" * 77,
        "0" * 35,
    ]
    utf8_bytes, offsets = get_utf8_bytes(pre_tokenize(pa.array(texts))[0])
    ids = model.merge(np.frombuffer(utf8_bytes, np.uint8), offsets)
    assert ids[ids >= 0].tolist() == [
        token for text in texts for token in reference_token_ids(library, text)
    ]


@pytest.mark.parametrize(
    "alphabet", ["abcdefghijklmnopqrstuvwxyz", "ACGT", " ", "漢字語言"]
)
def test_very_long_word_is_counted_quickly_without_splitting(library, model, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=300_000))
    start_time = time.process_time()
    pre_token_counts, token_counts = count_text_tokens(pa.array([word]), model)
    assert time.process_time() - start_time < 5
    assert (pre_token_counts.tolist(), token_counts.tolist()) == (
        [1],
        [len(reference_token_ids(library, word))],
    )


def test_job_counts_all_rows_including_edge_cases(spark, library, corpus, corpus_dir):
    counts = [
        (
            row[0],
            len((row[1] or "").encode()),
            len(reference_token_ids(library, row[1])),
        )
        for row in corpus["documents"]
    ]
    result_df = jobs.token_counts(spark, corpus_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_same_rows(result_df, [(*row, row[2] > 512) for row in counts])
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_token_limit_is_inclusive(spark, library, corpus_dir):
    n_tokens = len(reference_token_ids(library, generate_prose("twice", 40)))
    for limit, expected in [(n_tokens, False), (n_tokens - 1, True)]:
        assert (
            jobs.token_counts(spark, corpus_dir, limit)
            .filter("doc_id = 9005")
            .first()
            .over_limit
            == expected
        )


def test_handles_empty_tables_and_null_texts(spark, empty_corpus_dir):
    assert jobs.token_counts(spark, empty_corpus_dir).collect() == []
    docs_df = frame(spark, [(1, None, None, None, None)])
    assert_same_rows(
        count_tokens(docs_df, jobs.resolve_tokenizer_path()), [(1, 0, 0, 0)]
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairModel.from_definition(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )
    reversed_definition = json.loads(Path(jobs.resolve_tokenizer_path()).read_text())
    reversed_definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="come after"):
        BytePairModel.from_definition(json.dumps(reversed_definition))
