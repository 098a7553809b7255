"""Per-text token counts for a byte-level BPE tokenizer, computed without materializing token lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitloom import storage
from fitloom.llm.batches import Columns, map_text_chunks
from fitloom.llm.byte_pairs import BytePairModel
from fitloom.llm.corpus import doc_id, sanitized_text
from fitloom.llm.pre_tokens import pre_tokenize
from fitloom.llm.words import lengths_to_offsets, get_utf8_bytes

# Limits the size of the broadcast merge table, which takes 16 bytes per merge.
MAX_MERGES = 1 << 22

_CHUNK_BYTES = 4 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_pre_tokens`` and ``n_tokens`` per row, using a ``tokenizer.json``.

    Counts match ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding,
    so a special token that appears in a text counts as one token. No shuffle is required.

    Null and empty texts have zero counts. Duplicate rows and rows with null ids are preserved, other columns
    are not read, and empty input returns no rows. A task needs about 30 bytes of memory per byte of its
    longest text. A very long word takes one iteration for each distinct merge applied to it.
    """
    spark = docs.sparkSession
    model = BytePairModel.from_definition(
        storage.read_bytes(spark, tokenizer_path).decode()
    )
    if len(model.merged) > MAX_MERGES:
        raise ValueError(
            f"{len(model.merged)} merges are too many to send to every task"
        )
    broadcast_model = spark.sparkContext.broadcast(model)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        return (
            chunk["doc_id"],
            pc.binary_length(chunk["text"]),
            *count_text_tokens(chunk["text"], broadcast_model.value),
        )

    schema = "doc_id bigint, n_bytes bigint, n_pre_tokens bigint, n_tokens bigint"
    return map_text_chunks(
        docs.select(doc_id(), sanitized_text()), count_chunk, schema, size=_CHUNK_BYTES
    )


def count_text_tokens(
    texts: pa.Array, model: BytePairModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pre-token and token counts of each text. BPE merges run once per distinct pre-token."""
    pre_tokens, offsets = pre_tokenize(texts, model.specials)
    encoded = pre_tokens.dictionary_encode()
    raw, byte_offsets = get_utf8_bytes(encoded.dictionary)
    token_counts = np.diff(
        lengths_to_offsets(
            model.merge(np.frombuffer(raw, np.uint8), byte_offsets) >= 0
        )[byte_offsets]
    )
    is_special = pc.is_in(encoded.dictionary, pa.array(model.specials, pre_tokens.type))
    token_counts[is_special.to_numpy(zero_copy_only=False)] = 1
    return np.diff(offsets), np.diff(
        lengths_to_offsets(token_counts[encoded.indices.to_numpy()])[offsets]
    )
