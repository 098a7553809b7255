"""Mine training triplets for embedding models: an anchor, a positive, and a hard negative that scores almost as high.

Anchors are split into blocks of bounded size, clustered and broadcast. Each task searches its own candidates
using the clusters' shared lists, and only its local top k per anchor are shuffled. Each block takes two such
passes: one for the positives, and one for the negatives within the score bands derived from those positives.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, row_number, size, struct

from fitloom.llm.batches import Columns, map_arrow_batches, numbers
from fitloom.llm.corpus import store
from fitloom.llm.shared_lists import (
    SCORE_LIMIT,
    ScoreBands,
    EmbeddingBatch,
    ClusterSearch,
    cluster_anchors,
)
from fitloom.operators.bounded import create_empty_df
from fitloom.operators.ranking import add_global_row_number
from fitloom.storage import new_scratch_path

log = logging.getLogger(__name__)

# Maximum number of 8-byte values in a block of anchors and in a shard of a task's candidates.
BLOCK_VALUES = 1 << 22
SHARD_VALUES = 1 << 22

TRIPLETS_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class TripletConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score. Scores are exact
    inner products of quantized vectors: each component is multiplied by ``scale`` and rounded down to an integer.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    scale: float = 256.0

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) <= 0
            or not 0 <= self.lowest_percent <= self.highest_percent
        ):
            raise ValueError(
                f"counts and the scale must be positive, and the percentages in order: {self}"
            )


class _SearchContext(NamedTuple):
    """State broadcast to the tasks for one search pass. Anchor labels are encoded as indices into ``labels``."""

    anchors: EmbeddingBatch
    labels: pa.Array
    clusters: list[np.ndarray]
    scale: float
    bands: ScoreBands
    k: int
    same_label: bool


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: TripletConfig = TripletConfig()
) -> DataFrame:
    """Mine ``TRIPLETS_SCHEMA`` rows from ``embeddings (vec_id, embedding, label)`` for anchors matching ``is_anchor``.

    An anchor's positives are the top-scoring other rows with the same label. A positive's negatives, ranked from 1,
    are the anchor's top-scoring rows with a different label within the positive's score band, which is empty if
    the positive scores below 0. Ties go to the lower id.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Rows are deduplicated
    by id, keeping the lowest by label and vector. Short and empty vectors are zero-padded. Other columns
    are not read, and empty input returns no rows. Scores that exceed 61 bits raise an error.
    """
    spark = embeddings.sparkSession
    candidates = store(_filter_valid_embeddings(embeddings, is_anchor))
    dim = max(1, candidates.agg(F.max(size("embedding"))).first()[0] or 0)
    anchors, n_anchors = add_global_row_number(
        candidates.filter("anchor"), ["label", "vec_id"]
    )
    if n_anchors == 0:
        return create_empty_df(spark, TRIPLETS_SCHEMA)

    path = new_scratch_path(spark, "triples")
    block_size = max(1, BLOCK_VALUES // (dim + 2 * config.positives * config.negatives))
    for start in range(1, n_anchors + 1, block_size):
        block = (
            anchors.filter(col("position").between(start, start + block_size - 1))
            .toArrow()
            .sort_by("position")
        )
        _mine_block_triplets(
            pa.concat_batches(block.to_batches()), candidates, dim, config
        ).write.mode("append").parquet(path)
    return spark.read.schema(TRIPLETS_SCHEMA).parquet(path)


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    row = struct(
        col("label").cast("string").alias("label"),
        "embedding",
        is_anchor.alias("anchor"),
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def _mine_block_triplets(
    block: pa.RecordBatch, candidates: DataFrame, dim: int, config: TripletConfig
) -> DataFrame:
    labels = block["label"].unique()
    anchors = _to_embedding_batch(block, labels, dim, config.scale)
    limits = np.full((len(block), 1), SCORE_LIMIT)
    clusters = cluster_anchors(anchors.vectors)
    unbounded_bands = ScoreBands(-limits, limits)
    context = _SearchContext(
        anchors,
        labels,
        clusters,
        config.scale,
        unbounded_bands,
        config.positives,
        same_label=True,
    )
    positives = _top_k_candidates(candidates, context).withColumn(
        "band", col("rank") - 1
    )

    bands = _negative_score_bands(
        positives.select("row", "band", "score").toArrow(), len(block), config
    )
    negatives = _top_k_candidates(
        candidates, context._replace(bands=bands, k=config.negatives, same_label=False)
    )
    positive_pairs = positives.selectExpr(
        "row", "band", "id AS positive_id", "score AS positive_score"
    )
    return negatives.join(positive_pairs, ["row", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _negative_score_bands(
    positives: pa.Table, n_anchors: int, config: TripletConfig
) -> ScoreBands:
    """Compute the score band for each positive's negatives. Python integers keep the percentage arithmetic exact."""
    rows, band_indices, scores = numbers(positives, "row", "band", "score")
    lows = np.ones((n_anchors, config.positives), np.int64)
    highs = np.zeros((n_anchors, config.positives), np.int64)
    lows[rows, band_indices] = np.clip(
        -(-scores.astype(object) * config.lowest_percent // 100),
        -SCORE_LIMIT,
        SCORE_LIMIT,
    )
    highs[rows, band_indices] = np.clip(
        scores.astype(object) * config.highest_percent // 100, -SCORE_LIMIT, SCORE_LIMIT
    )
    return ScoreBands(lows, highs)


def _top_k_candidates(candidates: DataFrame, context: _SearchContext) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the top k candidates for each anchor ``row`` and ``band``."""
    sc = candidates.sparkSession.sparkContext
    broadcast_context = sc.broadcast(context)
    n_scored = sc.accumulator(0)
    schema = "row int, anchor_id bigint, band int, id bigint, score bigint"
    local_top_k = map_arrow_batches(
        candidates.drop("anchor"),
        partial(_search_partition, broadcast_context, n_scored),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("row", "band").orderBy(desc("score"), "id")
    )
    top_k = store(local_top_k.withColumn("rank", rank).filter(col("rank") <= context.k))
    broadcast_context.destroy()
    log.info(
        "%d anchors took %d inner products", len(context.anchors.ids), n_scored.value
    )
    return top_k


def _search_partition(
    sent: Broadcast, scored: Accumulator, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    context: _SearchContext = sent.value
    (lows, highs), dim = context.bands, context.anchors.vectors.shape[1]
    searches = [
        ClusterSearch(
            context.anchors.take(rows),
            ScoreBands(lows[rows], highs[rows]),
            context.k,
            context.same_label,
        )
        for rows in context.clusters
    ]
    shard_size = max(1, SHARD_VALUES // dim)
    for chunk in (
        batch.slice(start, shard_size)
        for batch in batches
        for start in range(0, len(batch), shard_size)
    ):
        shard = _to_embedding_batch(chunk, context.labels, dim, context.scale)
        norms = np.linalg.norm(shard.vectors, axis=1)
        for search in searches:
            search.visit(shard, norms)
    for rows, search in zip(context.clusters, searches):
        member_indices, *result_columns = search.found()
        scored.add(search.scored)
        yield rows[member_indices], context.anchors.ids[
            rows[member_indices]
        ], *result_columns


def _to_embedding_batch(
    rows: pa.RecordBatch, labels: pa.Array, dim: int, scale: float
) -> EmbeddingBatch:
    vectors = np.zeros((len(rows), dim))
    lengths = rows["embedding"].value_lengths().to_numpy()
    values = (
        rows["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    )
    vectors[np.arange(dim) < lengths[:, None]] = np.floor(scale * values)
    return EmbeddingBatch(
        rows["vec_id"].to_numpy(),
        pc.index_in(rows["label"], labels).fill_null(-1).to_numpy(),
        vectors,
    )
