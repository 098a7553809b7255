"""Exact prefix filtering for large groups of similar but mostly non-matching documents, such as templated pages.

Shingles are ordered by ascending frequency. The number of shingles remaining in each document from the first shared
one bounds their overlap. Matching documents therefore share a shingle in the probe prefix of both and in the shorter
index prefix of the smaller one (Xiao, Wang, Lin and Yu, 2008). A page's unique content pushes template shingles out
of these prefixes.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    least,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fitloom.llm.batches import Columns, map_text_chunks
from fitloom.llm.corpus import store
from fitloom.llm.minhash import SimilarityConfig
from fitloom.operators.joins import lookup_join

# A shingle generates candidate pairs only if it is in the index prefix of at most this many documents.
SMALL_LEADER_COUNT = 8


class CandidateSet(NamedTuple):
    """Candidates that cover every match between documents in different components.

    Each match is either listed in ``pairs (doc_id, partner)`` or is between two documents in ``crowd``.
    In the latter case, ``leads`` is true for at least one of the two.
    """

    pairs: DataFrame
    crowd: DataFrame


def find_prefix_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> CandidateSet:
    """Find the rows of ``texts (doc_id, text, component)`` that may match a document in another component."""
    versioned_texts = texts.withColumn("version", xxhash64("text"))
    schema = (
        "doc_id bigint, version bigint, component bigint, size bigint, shingle bigint"
    )
    shingles = store(
        map_text_chunks(versioned_texts, partial(_explode_shingles, similarity), schema)
    )
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    shingle_counts = store(
        shingles.groupBy("shingle")
        .agg(count("*").alias("count"), spans_components)
        .filter("mixed")
    )

    # Shingles confined to one component rank first and are omitted. Each collected list is bounded by the text length.
    most_frequent_first = sort_array(
        collect_list(struct("count", "shingle")), asc=False
    )["shingle"]
    doc_cols = ["doc_id", "version", "component", "size"]
    shingle_lists = (
        lookup_join(shingles, shingle_counts, "shingle")
        .groupBy(*doc_cols)
        .agg(most_frequent_first.alias("shingles"))
    )
    ranked_shingles = shingle_lists.select(
        *doc_cols, posexplode("shingles").alias("after", "shingle")
    )
    max_overlap = col("after").cast("bigint") + 1
    size = col("size")
    prefixes = ranked_shingles.withColumns(
        {
            "most": max_overlap,
            "leads": similarity.reaches(max_overlap, 2 * size - max_overlap),
        }
    )
    prefixes = store(
        prefixes.filter(similarity.reaches(max_overlap, size)).drop("version", "after")
    )

    index_counts = prefixes.groupBy("shingle").agg(
        count_if("leads").alias("leaders"), spans_components
    )
    shared_prefixes = store(
        lookup_join(
            prefixes, store(index_counts.filter("mixed AND leaders > 0")), "shingle"
        )
    )
    rare, frequent = (
        shared_prefixes.filter((col("leaders") <= SMALL_LEADER_COUNT) == is_rare)
        for is_rare in (True, False)
    )
    prefix_index = rare.filter("leads").select(
        "shingle", struct("doc_id", "component", "size", "most").alias("leader")
    )
    overlap_bound = least("most", "leader.most")
    joined = lookup_join(rare, prefix_index, "shingle").filter(
        "component != leader.component AND size >= leader.size"
    )
    pairs = joined.filter(
        similarity.reaches(overlap_bound, size + col("leader.size") - overlap_bound)
    )
    return CandidateSet(
        store(pairs.selectExpr("leader.doc_id", "doc_id AS partner").distinct()),
        store(frequent.groupBy("doc_id").agg(bool_or("leads").alias("leads"))),
    )


def _explode_shingles(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingle_sets = similarity.hashed_shingles(chunk["text"])
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    metadata = chunk.select(["doc_id", "version", "component"]).take(row_indices)
    return (
        *metadata.columns,
        sizes[row_indices],
        np.concatenate(shingle_sets).view(np.int64),
    )
