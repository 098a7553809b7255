"""Toxicity scoring by fuzzy matching against a lexicon learned from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    struct,
    substring,
)

from fitloom.llm.batches import Columns, map_arrow_batches, map_text_chunks, numbers
from fitloom.llm.corpus import doc_id, store, sample_by_hash, sanitized_text
from fitloom.llm.levenshtein import STEM_WILDCARD
from fitloom.llm.lexicon import (
    EDIT_DISTANCE_WEIGHTS,
    ContextWeights,
    Lexicon,
    split_lexicon_words,
    trie_of,
)
from fitloom.llm.words import TokenizedBatch, compute_rolling_hashes

# Intercept and weights for total evidence and evidence density. Fitting starts from these and regularizes toward them.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 2.5)

_STEM_LENGTHS = range(3, 8)
# Minimum number of distinct words in toxic documents that a stem must match.
_MIN_STEM_FORMS = 4
# Prior log-odds that a word is abusive, and the fraction of an abusive word's occurrences found in toxic documents.
_PRIOR_LOG_ODDS, _PURITY = -9.0, 0.98
# Lower bound on the word count used as the density denominator.
_SHORT_TEXT_WORDS = 40
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over the total and the density of weighted lexicon hits."""

    lexicon: Lexicon
    context: ContextWeights = field(default_factory=ContextWeights)
    coefficients: tuple[float, float, float] = DEFAULT_COEFFICIENTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and lexicon hit counts.

    ``n_hits`` counts all hits, of which ``n_misspelt`` are misspelled and ``n_cited`` are down-weighted
    by their context. A null or empty text has no hits and gets the model's minimum score. Scores depend
    only on the text, and each input row produces one output row.

    Empty input returns no rows. A very long text is processed in one piece, in linear time and memory.
    """
    score_chunk = partial(_score_chunk, docs.sparkSession.sparkContext.broadcast(model))
    schema = (
        "doc_id bigint, score double, n_hits bigint, n_misspelt bigint, n_cited bigint"
    )
    return map_text_chunks(docs.select(doc_id(), sanitized_text()), score_chunk, schema)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    context: ContextWeights = ContextWeights(),
    max_examples: int = 100_000,
    max_list_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit the lexicon terms, misspelling weights and score calibration from ``labels (doc_id, toxic)``.

    Trains on a sample of ``max_examples`` labelled ids. The lexicon contains all words and stems that are more
    likely abusive than not, plus an allowlist of similar harmless words. It is broadcast, so either list
    exceeding ``max_list_bytes`` raises ``ValueError``. Null labels and ids are dropped, and an id with
    conflicting labels is treated as toxic. If either class has no examples, the lexicon is empty and no
    text scores as toxic.
    """
    labels_by_doc = (
        labels.select(doc_id(), col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    sampled_labels_df = sample_by_hash(
        store(labels_by_doc.agg(F.max("toxic").alias("toxic"))),
        col("doc_id"),
        max_examples,
    )
    examples_df = docs.select(doc_id(), sanitized_text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )

    word_usage_df = map_text_chunks(
        examples_df,
        _count_word_usage,
        "word string, setting bigint, clean bigint",
        size=4 << 20,
    )
    agg_exprs = count_distinct("setting").alias("toxic"), F.sum("clean").alias("clean")
    vocabulary_df = store(word_usage_df.groupBy("word").agg(*agg_exprs))
    toxic, clean = vocabulary_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ToxicityModel(Lexicon.of([]), context)
    odds = _TermOdds(min(toxic / (toxic + clean), 0.9))
    terms = _select_terms(vocabulary_df, odds, max_list_bytes)
    counts = np.array([(term.toxic, term.clean) for term in terms]).reshape(-1, 2)
    spelling_lexicon = _fit_misspelling_weights(
        vocabulary_df, tuple(term.word for term in terms), max_list_bytes
    )

    compute_evidence = partial(
        _leave_one_out_evidence,
        docs.sparkSession.sparkContext.broadcast(spelling_lexicon),
        context,
        odds,
        counts,
    )
    evidence_df = map_text_chunks(
        examples_df,
        compute_evidence,
        "doc_id bigint, toxic boolean, evidence double, n_words bigint",
    )
    deduplicated_df = (
        evidence_df.groupBy("doc_id")
        .agg(F.max(struct("toxic", "evidence", "n_words")).alias("row"))
        .select("row.*")
    )
    toxic, evidence, n_words = (
        column.to_numpy()
        for column in deduplicated_df.toArrow().sort_by("evidence").columns
    )
    lexicon = Lexicon(
        spelling_lexicon.terms,
        spelling_lexicon.weights * odds.probability(*counts.T)[:, None],
        spelling_lexicon.innocent,
    )
    return ToxicityModel(
        lexicon, context, _fit_calibration(_build_features(evidence, n_words), toxic)
    )


@dataclass(frozen=True)
class _TermOdds:
    """Posterior odds that a word is abusive, rather than occurring in toxic documents at the overall ``base_rate``."""

    base_rate: float

    def log_odds(
        self, toxic_count: Column | np.ndarray, clean_count: Column | np.ndarray
    ) -> Column | np.ndarray:
        toxic_log_ratio = math.log(_PURITY / self.base_rate)
        clean_log_ratio = math.log((1 - _PURITY) / (1 - self.base_rate))
        return (
            toxic_count * toxic_log_ratio
            + clean_count * clean_log_ratio
            + _PRIOR_LOG_ODDS
        )

    def probability(
        self, toxic_count: np.ndarray, clean_count: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(self.log_odds(toxic_count, clean_count))


def _count_word_usage(chunk: pa.RecordBatch) -> Columns:
    """Return word counts for clean texts, and a context hash (the word and its neighbours) per word of toxic texts.

    Only distinct contexts are counted downstream. Otherwise, every rare word in a heavily duplicated
    toxic text would look abusive.
    """
    words = split_lexicon_words(chunk["text"])
    in_toxic_doc = numbers(chunk, "toxic")[0][words.owners]
    padded_hashes = np.insert(words.hashes(), words.offsets, 0)
    context_hashes = compute_rolling_hashes(padded_hashes, 3)[
        np.flatnonzero(in_toxic_doc) + words.owners[in_toxic_doc]
    ].view(np.int64)
    clean_counts = np.bincount(
        words.codes[~in_toxic_doc], minlength=len(words.vocabulary)
    )
    clean_codes = np.flatnonzero(clean_counts)
    return (
        words.vocabulary.take(np.append(words.codes[in_toxic_doc], clean_codes)),
        pa.concat_arrays(
            [pa.array(context_hashes), pa.nulls(len(clean_codes), pa.int64())]
        ),
        np.append(np.zeros(len(context_hashes), np.int64), clean_counts[clean_codes]),
    )


def _select_terms(vocabulary_df: DataFrame, odds: _TermOdds, max_bytes: int) -> list:
    prefixes_df = vocabulary_df.withColumn(
        "length", explode(lit(list(_STEM_LENGTHS)))
    ).filter("length <= length(word)")
    stem = concat(substring("word", 1, col("length")), lit(STEM_WILDCARD)).alias("word")
    agg_exprs = (
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        count_if(col("toxic") > 0).alias("forms"),
    )
    stems_df = (
        prefixes_df.groupBy(stem)
        .agg(*agg_exprs)
        .filter(col("forms") >= _MIN_STEM_FORMS)
        .drop("forms")
    )
    scored_df = vocabulary_df.union(stems_df).withColumn(
        "log_odds", odds.log_odds(col("toxic"), col("clean"))
    )
    return (
        _materialize_word_list(scored_df.filter("log_odds > 0"), max_bytes)
        .orderBy(desc("log_odds"), "word")
        .collect()
    )


def _materialize_word_list(words_df: DataFrame, max_bytes: int) -> DataFrame:
    """Materialize and return the word list, raising ``ValueError`` if it is too large to collect."""
    words_df = store(words_df)
    if (
        size := words_df.agg(F.sum(octet_length("word") + _ENTRY_BYTES)).first()[0] or 0
    ) > max_bytes:
        raise ValueError(
            f"a list of the lexicon has {size} bytes; raise max_list_bytes or lower max_examples"
        )
    return words_df


def _fit_misspelling_weights(
    vocabulary_df: DataFrame, terms: tuple[str, ...], max_bytes: int
) -> Lexicon:
    """Fit misspelling weights and an allowlist by fuzzy matching the vocabulary against the terms.

    Fuzzy matches that occur more than once in clean texts are allowlisted as unrelated words. The rest
    act as a proxy for unseen misspellings, and their counts set the weight for each term and edit distance.
    """

    def find_fuzzy_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            term_indices, edits = trie_of(terms).match(batch["word"])
            yield *batch.filter(edits > 0).columns, term_indices[edits > 0], edits[
                edits > 0
            ]

    fuzzy_matches_df = store(
        map_arrow_batches(
            vocabulary_df,
            find_fuzzy_matches,
            "word string, toxic bigint, clean bigint, term int, edits int",
        )
    )
    allowlist_df = _materialize_word_list(
        fuzzy_matches_df.filter("clean > 1").select("word"), max_bytes
    )
    misspelling_counts_df = (
        fuzzy_matches_df.join(broadcast(allowlist_df), "word", "left_anti")
        .groupBy("term", "edits")
        .sum("toxic", "clean")
    )
    weights = np.tile(EDIT_DISTANCE_WEIGHTS, (len(terms), 1))
    for term_index, edits, toxic_count, clean_count in misspelling_counts_df.collect():
        weights[term_index, edits] *= (
            (toxic_count + 1) / (toxic_count + clean_count + 1)
        ) ** 3
    return Lexicon(
        terms,
        weights,
        allowlist_df.toArrow()["word"].combine_chunks().cast(pa.large_string()),
    )


def _leave_one_out_evidence(
    spelling: Broadcast,
    context: ContextWeights,
    odds: _TermOdds,
    counts: np.ndarray,
    chunk: pa.RecordBatch,
) -> Columns:
    """Compute each example's evidence using term weights that exclude the example's own counts."""
    words = split_lexicon_words(chunk["text"])
    hits, terms, edits = spelling.value.hits(words)
    row_indices, (is_toxic,) = words.owners[hits], numbers(chunk, "toxic")
    row_term_codes = np.unique(row_indices * len(counts) + terms, return_inverse=True)[
        1
    ]
    own_counts = np.bincount(row_term_codes, edits == 0)[row_term_codes]
    leave_one_out_counts = np.maximum(
        counts[terms]
        - own_counts[:, None]
        * np.column_stack([is_toxic[row_indices], ~is_toxic[row_indices]]),
        0,
    )
    weights = (
        odds.probability(*leave_one_out_counts.T)
        * spelling.value.weights[terms, edits]
        * context.factors(words, hits)
    )
    return (
        chunk["doc_id"],
        is_toxic,
        _sum_hits_per_text(words, hits, weights),
        words.counts,
    )


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with a Gaussian prior centred on the defaults, using damped Newton steps."""
    coefficients = np.array(DEFAULT_COEFFICIENTS)
    prior_precision = 0.2
    for _ in range(200):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - is_toxic) + prior_precision * (
            coefficients - DEFAULT_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * probabilities * (1 - probabilities)) @ features
            + prior_precision * np.eye(3),
            gradient,
        )
        coefficients -= step / (1 + np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    # Clip the feature weights at zero so that more evidence never lowers a score.
    return tuple(np.maximum(coefficients, [-np.inf, 0, 0]).round(6).tolist())


def _score_chunk(sent: Broadcast, chunk: pa.RecordBatch) -> Columns:
    model: ToxicityModel = sent.value
    words = split_lexicon_words(chunk["text"])
    hits, terms, edits = model.lexicon.hits(words)
    context_factors = model.context.factors(words, hits)
    evidence = _sum_hits_per_text(
        words, hits, model.lexicon.weights[terms, edits] * context_factors
    )
    scores = _sigmoid(
        (_build_features(evidence, words.counts) * model.coefficients).sum(axis=1)
    )
    hit_counts = (
        _sum_hits_per_text(words, hits[selector])
        for selector in (slice(None), edits > 0, context_factors < 1)
    )
    return chunk["doc_id"], scores, *hit_counts


def _sum_hits_per_text(
    words: TokenizedBatch, hits: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(words.owners[hits], weights, len(words.counts))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density_pct = 100 * evidence / np.maximum(n_words, _SHORT_TEXT_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.sqrt(density_pct)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
