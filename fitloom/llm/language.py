"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from fitloom.functions.numeric import uniform_hash
from fitloom.llm.batches import Columns, iter_chunks, map_arrow_batches, map_text_chunks
from fitloom.llm.corpus import doc_id, sanitized_text
from fitloom.llm.words import get_code_points
from fitloom.operators.blocks import matrix_to_arrow, arrow_to_matrix
from fitloom.operators.bounded import collect_bounded, create_small_df

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into this many bits.
HASH_BITS = 14

_NUM_HASH_BUCKETS = 1 << HASH_BITS
# Each text also needs a dense vector, so keep the number of rows per chunk small.
_CHUNK_LIMITS = {"size": 1 << 18, "row_bytes": 2048}
_KMEANS_ITERATIONS = 15
# Reject a text whose distance exceeds the expected one by this many standard deviations and by at least this factor.
_REJECT_DEVIATIONS, _REJECT_FACTOR = 3.0, 2.0


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized ``centroids``, the language of each centroid, and the n-gram ``idf`` weights.

    Short texts are farther from every centroid, so each centroid's row of ``limits`` defines the maximum accepted
    log-distance as a linear function of log-length: intercept, slope, and the cap applied to the log-length.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray


def fit_language_model(
    docs: DataFrame, centroids: int = 4, max_examples: int = 400
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Each language's ``centroids`` come from spherical
    k-means over a sample of at most ``max_examples`` of its rows, so clustering cost does not grow with language size.
    """
    examples_df = docs.select(
        doc_id(), col("lang").cast("string"), sanitized_text()
    ).filter(col("lang").isNotNull())
    examples_df = examples_df.filter(col("text").rlike(r"\p{L}"))
    lang_counts = sorted(
        collect_bounded(examples_df.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    idf = _compute_idf(examples_df, sum(count for _, count in lang_counts))
    if not lang_counts:
        return LanguageModel(
            idf,
            [UNDETERMINED_LANGUAGE],
            np.zeros((1, _NUM_HASH_BUCKETS), np.float32),
            np.zeros((1, 3)),
        )

    # Oversample each language slightly; its task then truncates the sample to max_examples.
    fractions = [
        (lang, lang_id, (1.2 * max_examples + 20) / count)
        for lang_id, (lang, count) in enumerate(lang_counts)
    ]
    fractions_df = broadcast(
        create_small_df(
            docs.sparkSession, fractions, "lang string, language int, share double"
        )
    )
    candidates_df = examples_df.join(fractions_df, "lang").withColumn(
        "draw", uniform_hash(0, xxhash64("doc_id", "text"))
    )
    sample_df = (
        candidates_df.filter("draw <= share")
        .select("language", "draw", "text")
        .distinct()
    )

    def cluster_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if partition_batches := list(batches):
            yield _cluster(
                idf,
                centroids,
                pa.concat_batches(partition_batches)
                .sort_by("draw")
                .slice(0, max_examples),
            )

    schema = "language int, number int, centroid array<float>, limits array<double>"
    centroids_df = map_arrow_batches(
        sample_df.repartitionById(len(lang_counts), "language"),
        cluster_partition,
        schema,
    )
    table = centroids_df.toArrow().sort_by(
        [("language", "ascending"), ("number", "ascending")]
    )
    languages = [lang_counts[lang_id].lang for lang_id in table["language"].to_pylist()]
    return LanguageModel(
        idf,
        languages,
        arrow_to_matrix(table["centroid"], np.float32),
        arrow_to_matrix(table["limits"]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's nearest-centroid language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

    A text is rejected if it is too far from that centroid for its length, which suggests a language the
    model was not trained on. Ties are broken by language name. A text that is null or has no letters
    is rejected as ``und`` with score 0, as is every text if the model had no training data. Predictions depend
    only on the text, and each input row produces one output row.

    Empty input returns no rows. Long texts are not truncated, so time and memory are linear in text length.
    """
    predict = partial(_predict_chunk, docs.sparkSession.sparkContext.broadcast(model))
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return map_text_chunks(
        docs.select(doc_id(), sanitized_text()), predict, schema, **_CHUNK_LIMITS
    )


def count_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-gram counts and the letter count of each text.

    Letters are lowercased. Each text is padded with a separator at both ends, and runs of other characters
    collapse to a single separator.
    """
    code_points, offsets = get_code_points(texts)
    to_lower, is_letter = _build_letter_tables()
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets) + 2)
    letter_counts = np.diff(
        np.cumulative_sum(is_letter[code_points], dtype=np.int64, include_initial=True)[
            offsets
        ]
    )
    symbols = np.insert(to_lower[code_points], np.repeat(offsets, 2)[1:-1], 0)
    keep_mask = np.append(
        True, (symbols[1:] > 0) | (symbols[:-1] > 0) | (row_ids[1:] != row_ids[:-1])
    )
    symbols = symbols[keep_mask] + 1
    row_bases = row_ids[keep_mask] << HASH_BITS

    hashes = np.zeros(len(symbols), np.uint32)
    flat_indices = []
    for shift in range(MAX_NGRAM_LENGTH):
        num_ngrams = max(len(symbols) - shift, 0)
        hashes = (
            hashes[:num_ngrams] ^ hashes[:num_ngrams] >> 15 ^ symbols[shift:]
        ) * np.uint32(0x9E3779B1)
        flat_indices.append(
            (row_bases[:num_ngrams] | hashes >> 32 - HASH_BITS)[
                row_bases[:num_ngrams] == row_bases[shift:]
            ]
        )
    return (
        np.bincount(
            np.concatenate(flat_indices), minlength=len(texts) * _NUM_HASH_BUCKETS
        ).reshape(-1, _NUM_HASH_BUCKETS),
        letter_counts,
    )


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables by code point: the lowercase form (0 unless a letter or mark) and an is-letter mask."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
    to_lower = np.zeros(len(categories), np.uint32)
    to_lower[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks.tolist()
    ]
    return to_lower, categories == "L"


def _compute_idf(examples_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_freqs = np.zeros(_NUM_HASH_BUCKETS, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, **_CHUNK_LIMITS)
        ):
            partition_freqs += np.count_nonzero(
                count_hashed_ngrams(chunk["text"])[0], axis=0
            )
        yield np.flatnonzero(partition_freqs), partition_freqs[partition_freqs > 0]

    doc_freqs = np.zeros(_NUM_HASH_BUCKETS)
    for bucket, n in (
        map_arrow_batches(
            examples_df.select("text"), count_doc_freqs, "slot int, n bigint"
        )
        .groupBy("slot")
        .sum("n")
        .collect()
    ):
        doc_freqs[bucket] = n
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors, using square-root term frequencies, and each text's letter count."""
    ngram_counts, letter_counts = count_hashed_ngrams(texts)
    return _l2_normalize(np.sqrt(ngram_counts, dtype=np.float32) * idf), letter_counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1e-30))[:, None]


def _log_distance(cosines: np.ndarray) -> np.ndarray:
    """Return the log of the squared tangent, which decreases roughly linearly with a text's log-length."""
    return np.log(np.clip(cosines, 1e-3, 0.99) ** -2.0 - 1)


def _cluster(idf: np.ndarray, max_centroids: int, examples: pa.RecordBatch) -> Columns:
    """Run spherical k-means for one language, initialized from the first of its already shuffled examples."""
    vectorized_chunks = [
        _vectors(chunk["text"], idf) for chunk in iter_chunks(examples, **_CHUNK_LIMITS)
    ]
    vectors, letter_counts = (
        np.concatenate(columns) for columns in zip(*vectorized_chunks)
    )
    cluster_sums = vectors[: max(1, min(max_centroids, len(vectors) // 5))]
    for _ in range(_KMEANS_ITERATIONS):
        nonempty_clusters, assignments = np.unique(
            (vectors @ _l2_normalize(cluster_sums).T).argmax(axis=1),
            return_inverse=True,
        )
        cluster_sums = (
            assignments == np.arange(len(nonempty_clusters))[:, None]
        ).astype(np.float32) @ vectors

    # Fit the rejection thresholds on leave-one-out distances, excluding each example from its own centroid.
    dot_products = vectors @ cluster_sums.T
    is_member = assignments[:, None] == np.arange(len(cluster_sums))
    squared_norms = np.maximum(
        np.vecdot(cluster_sums, cluster_sums) - is_member * (2 * dot_products - 1), 1e-3
    )
    distances = _log_distance(
        ((dot_products - is_member) / np.sqrt(squared_norms)).max(axis=1)
    )
    log_lengths = np.log1p(letter_counts)
    log_length_cap = np.quantile(log_lengths, 0.75)
    design_matrix = np.column_stack(
        [np.ones(len(log_lengths)), np.minimum(log_lengths, log_length_cap)]
    )
    coefficients = np.linalg.lstsq(design_matrix, distances)[0]
    margin = max(
        _REJECT_DEVIATIONS * np.std(distances - design_matrix @ coefficients),
        np.log(_REJECT_FACTOR),
    )
    limits = np.tile(
        [coefficients[0] + margin, coefficients[1], log_length_cap],
        (len(cluster_sums), 1),
    )
    return (
        examples["language"][: len(cluster_sums)],
        np.arange(len(cluster_sums)),
        matrix_to_arrow(_l2_normalize(cluster_sums)),
        matrix_to_arrow(limits),
    )


def _predict_chunk(sent: Broadcast, chunk: pa.RecordBatch) -> Columns:
    model: LanguageModel = sent.value
    vectors, letter_counts = _vectors(chunk["text"], model.idf)
    cosines = vectors.astype(np.float64) @ model.centroids.T
    nearest = cosines.argmax(axis=1)
    scores = np.clip(cosines.max(axis=1), 0, 1).round(6) * (letter_counts > 0)
    intercept, slope, log_length_cap = model.limits[nearest].T
    rejected = (scores == 0) | (
        _log_distance(scores)
        > intercept + slope * np.minimum(np.log1p(letter_counts), log_length_cap)
    )
    return (
        chunk["doc_id"],
        np.where(
            letter_counts > 0, np.array(model.languages)[nearest], UNDETERMINED_LANGUAGE
        ),
        scores,
        rejected,
    )
