"""Tests for word tokenization of text batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.batches import _align_batches_to_keys, iter_chunks
from fitloom.llm.words import (
    LOWER_CASE,
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    replace_spans,
)
from tests.llm import plain

TEXTS = st.lists(st.text("aB é😀\n\t,_ ", max_size=12), min_size=2, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_spans_match_regex_reference(texts):
    sliced = pa.array(texts, pa.string())[1:]
    texts = texts[1:]
    for batch, split in (TokenizedBatch(sliced), plain.words), (
        TokenizedBatch(sliced, NOT_ALPHANUMERIC, LOWER_CASE),
        plain.bare_words,
    ):
        words = batch.vocabulary.take(batch.codes).to_pylist()
        assert [
            words[start:end] for start, end in zip(batch.offsets, batch.offsets[1:])
        ] == list(map(split, texts))
        for position, word in enumerate(words):
            assert split(
                texts[batch.owners[position]][
                    slice(*batch.character_span(position, position + 1))
                ]
            ) == [word]


def test_chunking_preserves_all_rows_intact():
    texts = ["a" * size for size in (5, 0, 500, 3, 3, 90, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(pa.record_batch({"text": texts}), size=50, row_bytes=1)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3


@given(
    st.lists(st.integers(-2, 6), min_size=1).map(sorted),
    st.integers(1, 5),
    st.sampled_from([1, 3]),
)
def test_aligned_batches_never_split_a_key(keys, batch_rows, target_rows):
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    groups = [
        group["key"].to_pylist()
        for group in _align_batches_to_keys(iter(batches), "key", target_rows)
    ]
    assert sum(groups, []) == keys and sum(len(set(group)) for group in groups) == len(
        set(keys)
    )
    assert target_rows > 1 or len(groups) == len(set(keys))


def test_overlapping_spans_are_replaced_once():
    assert replace_spans("abcdefgh", [(6, 7, "Z"), (1, 4, "X"), (2, 5, "Y")]) == "aXfZh"
