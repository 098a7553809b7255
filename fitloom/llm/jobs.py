"""Jobs over ``documents``, ``benchmark``, ``labels`` and ``embeddings``. Each applies one operator to whole tables."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from fitloom import storage
from fitloom.llm.collocations import CollocationRules, mine_collocations
from fitloom.llm.corpus import held_out, read_corpus_table, split_on_whitespace
from fitloom.llm.decontamination import LeakThresholds, find_leaks
from fitloom.llm.hard_negatives import TripletConfig, mine_hard_negatives
from fitloom.llm.identifier_patterns import VALIDATED_PATTERNS
from fitloom.llm.invented_spans import generate_synthetic_examples
from fitloom.llm.language import fit_language_model, identify_languages
from fitloom.llm.licences import scan_licences
from fitloom.llm.minhash import SimilarityConfig
from fitloom.llm.mixing import MixtureLevel, MixtureRecipe, mix_sources
from fitloom.llm.near_duplicates import cluster_near_duplicates
from fitloom.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from fitloom.llm.quality import assess_quality
from fitloom.llm.repeated_passages import find_repeated_passages
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.token_files import read_token_files, write_token_files
from fitloom.llm.toxicity import fit_toxicity_model, score_toxicity
from fitloom.sources.outputs import OutputFolder

__all__ = [
    "benchmark_leaks",
    "hard_negative_triples",
    "language_predictions",
    "licence_findings",
    "near_duplicates",
    "personal_data_spans",
    "phrase_collocations",
    "quality_verdicts",
    "repeated_passage_removal",
    "source_mixture",
    "token_counts",
    "token_export",
    "toxicity_scores",
]

TOKENIZER_NAME = "byte_bpe_50k.json"
# The corpus has no domain column, so the default recipe maps sources to domains. Unlisted sources default to web.
DOMAINS = {
    "curated": [f"src{number}" for number in range(10, 15)],
    "community": [f"src{number}" for number in range(15, 20)],
}
DOMAIN_WEIGHTS = {"web": 0.5, "curated": 0.35, "community": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def benchmark_leaks(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and hash the matching item ids.

    A passage is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark, LeakThresholds(window)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_strings(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def licence_findings(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Find the licence notices in each document and report the most restrictive one."""
    return scan_licences(
        read_corpus_table(spark, data_dir), threshold=threshold
    ).select(
        "doc_id",
        "licence",
        "category",
        "dice",
        size("matches").cast("bigint").alias("n_matches"),
        concat_ws(",", _format_spans("matches", "licence")).alias("matches"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the lowest id in its near-duplicate cluster, and flag one per cluster to keep."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )


def build_default_recipe(
    corpus_share: float = 0.8,
    max_epochs: float = 2.0,
    seed: int = 0,
    domains: Mapping[str, list[str]] = DOMAINS,
    domain_weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    language_weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> MixtureRecipe:
    """Build a recipe weighted by domain, then language, then equally by source. ``domains`` maps domains to sources."""
    domain = coalesce(
        *(when(col("source").isin(sources), name) for name, sources in domains.items()),
        lit("web"),
    )
    levels = (
        MixtureLevel(domain, domain_weights),
        MixtureLevel("lang", language_weights, default=0.05),
        MixtureLevel("source"),
    )
    return MixtureRecipe(
        levels, corpus_share=corpus_share, max_epochs=max_epochs, seed=seed
    )


def load_recipe(spark: SparkSession, path: str, **defaults: float) -> MixtureRecipe:
    """Call :func:`build_default_recipe`, overriding ``defaults`` with the JSON object at ``path`` if one is given."""
    return build_default_recipe(
        **defaults | (json.loads(storage.read_bytes(spark, path)) if path else {})
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    corpus_share: float = 0.8,
    max_epochs: float = 2.0,
    seed: int = 0,
    recipe_file: str = "",
) -> DataFrame:
    """Sample documents to meet target weights by domain, language and source, returning one row per document and epoch.

    A JSON ``recipe_file`` can override ``domains``, ``domain_weights`` and ``language_weights``.
    """
    recipe = load_recipe(
        spark, recipe_file, corpus_share=corpus_share, max_epochs=max_epochs, seed=seed
    )
    mixture_df = mix_sources(read_corpus_table(spark, data_dir), recipe)
    level_cols = [
        col("path")[depth].alias(name)
        for depth, name in enumerate(["domain", "lang", "source"])
    ]
    return mixture_df.select(
        "document.doc_id", *level_cols, "epoch", "n_tokens", "draw"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document as ``kind:start:end``, and count and hash the validated identifier spans.

    The tagger is trained on synthetic names, addresses and hard negatives, plus corpus excerpts that are
    labelled by pattern matching.
    """
    docs = read_corpus_table(spark, data_dir)
    spans_df = find_personal_data(
        docs,
        train_tagger(generate_synthetic_examples(spark).union(label_by_patterns(docs))),
    )
    kinds = col("pattern_spans.kind")
    counts_by_kind = {
        kind: size(kinds) - size(array_remove(kinds, kind))
        for kind in VALIDATED_PATTERNS
    }
    return spans_df.select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for kind, count in counts_by_kind.items()
        ),
        _hash_strings(_format_spans("pattern_spans", "kind"), ",").alias("base_sha256"),
        concat_ws(",", _format_spans("spans", "kind")).alias("spans"),
        (size("spans") - size(kinds)).cast("bigint").alias("n_tagged"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject texts that are short, repetitive, or outliers for their language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = assess_quality(read_corpus_table(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third of the ids."""
    docs = read_corpus_table(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of ``TOKENIZER_NAME`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write tokenized ``docs`` to ``<output_dir>/tokens``, then read them back and return per-document metadata."""
    tokens_dir = OutputFolder(docs.sparkSession, output_dir).path("tokens")
    write_token_files(docs, tokens_dir, resolve_tokenizer_path(tokenizer_dir))
    tokens_df = read_token_files(docs.sparkSession, tokens_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compact token files and return each document's offset, length and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir), output_dir)


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Count each document's words in windows that occur earlier in the corpus, and hash the remaining words."""
    deduplicated_df = find_repeated_passages(read_corpus_table(spark, data_dir), window)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _hash_strings(split_on_whitespace(col("text")), " ").alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third of the ids."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out()))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out(), "score", predicted, "n_hits", "n_misspelt", "n_cited"
    )


def every_nth_vector(step: int = 100) -> Column:
    """Return the default anchor filter, which selects rows whose ``vec_id`` is a multiple of ``step``."""
    return col("vec_id") % step == 0


def hard_negative_triples(
    spark: SparkSession,
    data_dir: str,
    anchor_step: int = 100,
    positives: int = 5,
    negatives: int = 5,
) -> DataFrame:
    """Mine each anchor's top positives (same label) and, for each positive, the hardest negatives (other labels)."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings, every_nth_vector(anchor_step), TripletConfig(positives, negatives)
    )


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512, tokenizer_dir: str = ""
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(tokenizer_dir)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    top: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
) -> DataFrame:
    """Rank each language's phrases by how much more often their parts occur together than apart.

    ``a`` is the phrase count, ``n`` is the language's total word count, and ``l`` and ``r`` are the counts of the
    left and right parts of the phrase's lowest-scoring split.
    """
    collocations_df = mine_collocations(
        read_corpus_table(spark, data_dir), CollocationRules(top, min_count, max_words)
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "language_words AS n",
    )
    return collocations_df.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def _format_spans(spans_col: str, label_field: str) -> Column:
    return transform(
        spans_col,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )


def _hash_strings(strings: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, strings), 256)
