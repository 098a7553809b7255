"""Test language identification: held-out accuracy, multiple centroids per language, and rejection."""

import unicodedata
import zlib

import numpy as np
import pyarrow as pa

from fitloom.llm import jobs
from fitloom.llm.language import (
    HASH_BITS,
    fit_language_model,
    count_hashed_ngrams,
    identify_languages,
)
from tests.llm.samples import documents, frame, generate_prose, write_corpus
from tests.support import assert_same_rows, fetched, read_pandas

# Synthetic languages: the same syllables mapped to different alphabets.
LATIN_LETTERS = "bdklmnrstvaeiou"
CYRILLIC = "бдклмнрстваеиоу"
GREEK = "βδκλμνρστφαειου"
OTHER_LATIN = "aeiouywhgzptcfx"


def generate_texts_in_alphabet(alphabet, seeds, min_words=60):
    return [
        generate_prose(seed, min_words + seed % 50).translate(
            str.maketrans(LATIN_LETTERS, alphabet)
        )
        for seed in seeds
    ]


def is_held_out(key):
    return key is not None and zlib.crc32(str(key).encode()) % 3 == 1


def test_ngram_counts_ignore_case_punctuation_and_adjacent_texts():
    counts, letter_counts = count_hashed_ngrams(
        pa.array(["Éa, b!", "", "... éA\n\n7 B", "12"])
    )
    assert np.array_equal(counts[0], counts[2]) and np.array_equal(
        counts[0], count_hashed_ngrams(pa.array(["éa b"]))[0][0]
    )
    assert counts.sum(axis=1).tolist() == [
        6 + 5 + 4 + 3,
        1,
        18,
        1,
    ] and letter_counts.tolist() == [3, 0, 3, 0]


def plain_counts(text):
    normalized = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    symbols = [ord(char) + 1 for char in "\0".join(["", *normalized.split(), ""])]
    counts = np.zeros(1 << HASH_BITS)
    for start in range(len(symbols)):
        hash_value = 0
        for symbol in symbols[start : start + 4]:
            hash_value = (hash_value ^ hash_value >> 15 ^ symbol) * 0x9E3779B1 % 2**32
            counts[hash_value >> 32 - HASH_BITS] += 1
    return counts


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_predictions_match_reference_tf_idf_cosines_and_break_ties_by_name(spark):
    alphabets = {
        "a twin": LATIN_LETTERS,
        "b twin": LATIN_LETTERS,
        "greek": GREEK,
        "other": OTHER_LATIN,
    }
    examples = {
        lang: generate_texts_in_alphabet(alphabet, range(8))
        for lang, alphabet in alphabets.items()
    }
    rows = [
        row for lang, texts in examples.items() for row in documents(texts, lang=lang)
    ]
    texts = [
        f"{samples[0]} É, {generate_prose(0, 9)}"
        for samples in (
            generate_texts_in_alphabet(alphabet, [99], 5)
            for alphabet in alphabets.values()
        )
    ]
    predictions = fetched(
        identify_languages(
            frame(spark, documents(texts)),
            fit_language_model(frame(spark, rows), centroids=1),
        )
    )

    counts = np.array(
        [list(map(plain_counts, lang_texts)) for lang_texts in examples.values()]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(counts, axis=(0, 1))))
    cosines = (
        l2_normalize(np.sqrt(list(map(plain_counts, texts))) * idf)
        @ l2_normalize(l2_normalize(np.sqrt(counts) * idf).sum(axis=1)).T
    )
    assert predictions.lang_pred.tolist() == ["a twin", "a twin", "greek", "other"]
    assert np.allclose(
        [cosines.max(axis=1), cosines.diagonal()], predictions.score, atol=1e-5
    )


def test_held_out_accuracy(spark, data_root):
    predictions = fetched(jobs.language_predictions(spark, str(data_root / "sf0.01")))
    held_out = predictions.merge(read_pandas(data_root / "sf0.01", "documents")).query(
        "held_out"
    )
    assert predictions.held_out.tolist() == list(map(is_held_out, predictions.doc_id))
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.99 and held_out.rejected.mean() < 0.08


def test_job_classifies_edge_case_rows_and_ignores_held_out_labels(
    spark, corpus, corpus_dir, tmp_path
):
    predictions = jobs.language_predictions(spark, corpus_dir).collect()
    has_letters = [
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in corpus["documents"]
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred != "und") for row in predictions], has_letters
    )
    assert all(
        0 <= row.score <= 1 and (row.lang_pred != "und" or row[3:] == (0, True))
        for row in predictions
    )

    corrupted_rows = [
        (*row[:2], "wrong" if is_held_out(row[0]) else row[2], "moved", 0)
        for row in corpus["documents"][::-1]
    ]
    assert_same_rows(
        jobs.language_predictions(
            spark, write_corpus(spark, tmp_path, documents=corrupted_rows)
        ),
        predictions,
        1e-5,
    )


def test_identifies_multi_script_language_and_rejects_unknown_languages(spark):
    two_script_rows = documents(
        generate_texts_in_alphabet(LATIN_LETTERS, range(40))
        + generate_texts_in_alphabet(CYRILLIC, range(40)),
        lang="two scripts",
    )
    model = fit_language_model(
        frame(
            spark,
            two_script_rows
            + documents(
                generate_texts_in_alphabet(GREEK, range(40)), 100, lang="one script"
            ),
        )
    )
    texts = [
        text
        for alphabet in (LATIN_LETTERS, CYRILLIC, GREEK, OTHER_LATIN)
        for text in generate_texts_in_alphabet(alphabet, (500, 549))
    ]
    unseen_df = frame(spark, documents([*texts, "漢字" * 50, generate_prose(1, 8)]))
    predictions = identify_languages(unseen_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[:6]] == ["two scripts"] * 4 + [
        "one script"
    ] * 2
    assert min(row.score for row in predictions[:6]) > 0.55
    assert [row.rejected for row in predictions] == [False] * 6 + [True] * 3 + [False]
