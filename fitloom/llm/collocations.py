"""Mine the top collocations per language with best-first branch and bound.

A phrase with count ``a``, split into two parts with counts ``l`` and ``r``, scores ``a^2 / (l * r)`` in
millionths, and its final score is the minimum over all split points. Phrases are extended one word at a time.
An extension of a prefix occurs no more often than the prefix or than its own suffix, so the split after its
first word scores at most ``count(prefix) / count(first word)``. That is the prefix's upper bound.

Every unigram has the maximum bound, so the first pass counts all bigrams. Each later pass expands the prefixes
with the highest bounds. The search ends when no open prefix can beat or tie a language's k-th best score.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    row_number,
    split,
    when,
    xxhash64,
)

from fitloom.llm.corpus import store
from fitloom.llm.phrase_counts import PhraseCounter
from fitloom.operators.joins import lookup_join

log = logging.getLogger(__name__)

SCORE_SCALE = 1_000_000

_KEY_COLUMNS = ["lang", "phrase"]
_RANKING_BUCKETS = 256
_LEVELS_PER_DOUBLING = 32


@dataclass(frozen=True)
class CollocationRules:
    """Settings for mining the ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A phrase is subsumed by any longer such phrase that contains it and has at least ``absorbing_percent`` of its count.
    """

    top: int = 2000
    min_count: int = 10
    max_words: int = 3
    absorbing_percent: int = 50

    def __post_init__(self) -> None:
        if (
            min(self.top, self.min_count, self.max_words - 1, self.absorbing_percent)
            < 1
        ):
            raise ValueError(
                f"phrases have two words or more, and all other settings are positive: {self}"
            )


def mine_collocations(
    docs: DataFrame, config: CollocationRules = CollocationRules()
) -> DataFrame:
    """Return the top non-subsumed phrases per ``lang``, ranked by descending ``score`` and ``count``, then by phrase.

    Each row has a 1-based ``rank``, ``phrase``, ``n_words``, ``count``, the ``left_count`` and ``right_count`` of
    the lowest-scoring split (the first on ties), ``language_words`` and ``score``. All values are exact.

    A null ``lang`` is treated as ``und``. Null and empty texts are ignored, duplicate rows are each counted, and
    ids and other columns are not read. Empty input returns no rows. A task needs about 50 bytes of memory
    per byte of its longest text.
    """
    counter = PhraseCounter(docs, config.min_count)
    counts = counter.short_phrases()
    nodes = store(_score_phrases(counts.filter("n_words = 2"), counts, config))
    for step in count(1):
        with_threshold = lookup_join(
            nodes, store(_floors(nodes, config.top, slack=2**step)), "lang"
        )
        should_expand = col("open") & (col("bound") >= col("floor"))
        prefixes = store(_expand_with_suffixes(with_threshold.filter(should_expand)))
        if prefixes.isEmpty():
            break
        log.info(
            "step %d expands %d of %d phrases", step, prefixes.count(), nodes.count()
        )
        extensions = counter.extensions(prefixes, config.max_words)
        counts = counts.unionByName(_exclude_known_phrases(extensions, counts))
        updated_nodes = with_threshold.withColumn(
            "open", col("open") & ~should_expand
        ).drop("floor")
        new_nodes = _score_phrases(
            _exclude_known_phrases(extensions, nodes), counts, config
        )
        nodes = store(
            _mark_subsumed(extensions, updated_nodes, config).unionByName(new_nodes)
        )

    ranked = _rank_top_phrases(
        with_threshold.filter("score >= floor AND NOT absorbed"), config.top
    )
    totals = store(
        counts.filter("n_words = 0").selectExpr("lang", "count AS language_words")
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "n_words",
        "count",
        "left_count",
        "right_count",
        "language_words",
        "score",
    )
    return lookup_join(ranked, totals, "lang").select(*columns)


def _score_phrases(
    phrases: DataFrame, counts: DataFrame, config: CollocationRules
) -> DataFrame:
    """Return search nodes with a ``score`` and upper ``bound`` for the phrases whose parts have all been counted."""
    splits = phrases.withColumn("cut", expr("explode(sequence(1, n_words - 1))"))
    split_parts = array(
        _slice_phrase(lit(1), col("cut")), _slice_phrase(col("cut") + 1, col("n_words"))
    )
    # The hash lets the join spread out skewed keys, since many phrases share a frequent word.
    parts = splits.select(
        "*",
        xxhash64("phrase").alias("hash"),
        posexplode(split_parts).alias("side", "part"),
    )
    part_counts = lookup_join(
        parts,
        counts.selectExpr("lang", "phrase AS part", "count AS part_count"),
        ["lang", "part"],
    )

    side_counts = [
        F.max(when(col("side") == side, col("part_count"))) for side in (0, 1)
    ]
    by_split = part_counts.repartition(*_KEY_COLUMNS).groupBy(
        *_KEY_COLUMNS, "n_words", "count", "cut"
    )
    split_counts = by_split.agg(
        side_counts[0].alias("left_count"), side_counts[1].alias("right_count")
    ).dropna()
    scored = split_counts.withColumn(
        "score", _scaled_ratio(["count", "count"], ["left_count", "right_count"])
    )
    sort_key = col("score") * config.max_words + col("cut")
    nodes = scored.groupBy(*_KEY_COLUMNS, "n_words", "count").agg(
        *(
            min_by(name, sort_key).alias(name)
            for name in ("left_count", "right_count", "score")
        ),
        F.min(_scaled_ratio(["count"], ["left_count"])).alias("bound"),
        F.count("*").alias("n_cuts"),
    )
    complete = nodes.filter("n_cuts = n_words - 1").drop("n_cuts")
    return complete.withColumns(
        {"open": col("n_words") < config.max_words, "absorbed": lit(False)}
    )


def _floors(nodes: DataFrame, top_k: int, slack: int) -> DataFrame:
    """Compute each language's ``floor``, the minimum bound a node needs to be expanded in this step.

    This is the higher of the k-th best score among phrases that can no longer be subsumed and the
    ``slack * top_k``-th best among all remaining candidates. Scores are binned into buckets about 2% wide, so a
    language's window partition has only a few hundred rows. The threshold is the lowest score in its bucket.
    """
    is_candidate = ~col("absorbed")
    count_aggs = count_if(is_candidate).alias("hopeful"), count_if(
        is_candidate & ~col("open")
    ).alias("sure")
    score_window = Window.partitionBy("lang").orderBy(desc("score"))
    has_enough = (F.sum("sure").over(score_window) >= top_k) | (
        F.sum("hopeful").over(score_window) >= slack * top_k
    )
    bucket = floor(log2(col("score") + 1) * _LEVELS_PER_DOUBLING)
    histogram = (
        nodes.groupBy("lang", bucket)
        .agg(*count_aggs, F.min("score").alias("score"))
        .withColumn("enough", has_enough)
    )
    return histogram.groupBy("lang").agg(expr("max(if(enough, score, 0)) AS floor"))


def _expand_with_suffixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefixes and their multi-word suffixes, so that every part of their extensions gets counted."""
    starts = prefixes.withColumn("first", expr("explode(sequence(1, n_words - 1))"))
    return starts.select(
        "lang", _slice_phrase(col("first"), col("n_words")).alias("phrase")
    )


def _exclude_known_phrases(extensions: DataFrame, known: DataFrame) -> DataFrame:
    return extensions.join(
        known.filter("n_words > 2").select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_anti"
    )


def _mark_subsumed(
    extensions: DataFrame, nodes: DataFrame, config: CollocationRules
) -> DataFrame:
    """Flag subsumed nodes. If any longer phrase subsumes a node, so does its subphrase one word longer than the node."""
    subphrase = explode(
        array(*(_slice_phrase(lit(start), col("n_words") - 1) for start in (1, 2)))
    )
    max_counts = (
        extensions.select("lang", subphrase.alias("phrase"), "count")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max("count").alias("longer"))
    )
    is_subsumed = col("absorbed") | (
        100 * coalesce("longer", lit(0)) >= config.absorbing_percent * col("count")
    )
    return (
        nodes.join(max_counts, _KEY_COLUMNS, "left")
        .withColumn("absorbed", is_subsumed)
        .drop("longer")
    )


def _rank_top_phrases(candidates: DataFrame, top_k: int) -> DataFrame:
    """Select the top k per hash bucket and then per language, since any number of phrases may tie at the threshold."""
    order = desc("score"), desc("count"), "phrase"
    for partition_cols in (
        ["lang", pmod(xxhash64("phrase"), lit(_RANKING_BUCKETS))],
        ["lang"],
    ):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        candidates = candidates.withColumn("rank", rank.cast("bigint")).filter(
            col("rank") <= top_k
        )
    return candidates


def _slice_phrase(start: Column, length: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), start, length), " ")


def _scaled_ratio(numerator_cols: list[str], denominator_cols: list[str]) -> Column:
    """Return the scaled ratio of two column products, rounded down. Decimals keep it exact for counts below 10^16."""
    numerator, denominator = (
        " * ".join(f"cast({name} AS decimal(38))" for name in names)
        for names in (numerator_cols, denominator_cols)
    )
    return expr(f"({numerator} * {SCORE_SCALE}) div ({denominator})")
