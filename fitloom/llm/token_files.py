"""Read and write a tokenized corpus as binary files that encode frequent tokens in one byte.

Each write creates a new version directory under the folder and, once complete, commits it by writing
its name to ``CURRENT``. A version contains ``ranks.bin`` (the token ids in descending frequency order,
as 32-bit integers), the Parquet table ``manifest``, and ``tokens-<start>.svb`` files whose names sort
in corpus order. All numbers are little-endian. The token file layout is:

=============================  =====================================================
``FLTOKEN1``                   magic bytes
3 x uint64                     global token offset, document count, token count
per document                   int64 id, uint8 has-id flag, uint32 token count
control bytes, then data bytes frequency ranks of all tokens; see :mod:`.varbyte`
=============================  =====================================================
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64
from tokenizers import Tokenizer

from fitloom import storage
from fitloom.llm import varbyte
from fitloom.llm.batches import (
    Columns,
    iter_chunks,
    equal_run_bounds,
    map_arrow_batches,
    numbers,
    chunk_bounds_by_size,
)
from fitloom.llm.corpus import doc_id, store, sanitized_text
from fitloom.llm.tokenizing import encoder_for
from fitloom.llm.words import lengths_to_offsets, get_utf8_bytes

TOKENS_PER_FILE = 1 << 23
MAX_TOKENIZER_BYTES = 64 << 20

_MAGIC = b"FLTOKEN1"
_HEADER = struct.Struct("<8s3Q")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_CHUNK_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the token ids in ``doc_id`` order, and return the manifest.

    ``folder`` must be on a file system that PyArrow can access from the executors. Existing versions,
    complete or not, are never modified, so an interrupted run is safe to retry. A null or empty text
    produces only ``end_id``. Duplicate rows are preserved, rows with the same id are ordered by text hash,
    and null ids sort last. Documents are never split across files, and each file holds up to roughly
    ``file_tokens`` tokens. Empty input produces no token files; other columns are ignored.

    A very long text is tokenized in one piece, using memory proportional to its length, and enlarges
    its file accordingly.
    """
    spark = docs.sparkSession
    version_name = f"version-{uuid.uuid4().hex[:12]}"
    version_path = f"{folder}/{version_name}"
    if os.path.getsize(tokenizer_file) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(vocab_size - 1)

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_df = (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), end_id, id_type
    )
    schema = "doc_id bigint, part int, offset bigint, n_tokens bigint, ids binary"
    tokens_df = store(map_arrow_batches(sorted_df, tokenize, schema))

    ids_by_rank = _ids_by_frequency(tokens_df, vocab_size, id_type)
    storage.write_bytes(
        spark, f"{version_path}/ranks.bin", ids_by_rank.astype("<u4").tobytes()
    )
    partition_sizes = sorted(tokens_df.groupBy("part").sum("n_tokens").collect())
    partition_starts = dict(
        zip(
            (partition_id for partition_id, _ in partition_sizes),
            accumulate((size for _, size in partition_sizes), initial=0),
        )
    )
    ranks = np.argsort(ids_by_rank).astype(id_type)
    write_partition = partial(
        _write_files,
        storage.qualify_path(spark, version_path),
        ranks,
        partition_starts,
        file_tokens,
    )
    manifest_df = map_arrow_batches(
        tokens_df,
        write_partition,
        "file string, start bigint, n_docs bigint, n_tokens bigint, n_bytes bigint",
    )
    manifest_df.write.parquet(f"{version_path}/manifest")
    storage.write_bytes(spark, f"{folder}/CURRENT", version_name.encode())
    return spark.read.parquet(f"{version_path}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the current version as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed`` is true,
    a binary value of little-endian 32-bit integers.
    """
    if not storage.exists(spark, f"{folder}/CURRENT"):
        raise ValueError(f"{folder} holds no finished token files")
    version_path = (
        f"{folder}/" + storage.read_bytes(spark, f"{folder}/CURRENT").decode()
    )
    ids_by_rank = np.frombuffer(
        storage.read_bytes(spark, f"{version_path}/ranks.bin"), "<u4"
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "tokens-*.svb")
        .load(version_path)
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_arrow_batches(
        files_df.select("content"), partial(_read_files, ids_by_rank, packed), schema
    )


def decode_file(content: bytes | pa.Buffer) -> tuple[int, np.ndarray, np.ndarray]:
    """Decode a token file into its global token offset, document table and token ranks."""
    magic, start, n_docs, n_tokens = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("this is not a token file")
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_docs, _HEADER.size)
    streams = np.frombuffer(content, np.uint8, offset=_HEADER.size + documents.nbytes)
    return (
        start,
        documents,
        varbyte.decode(
            *np.split(streams, [varbyte.num_control_bytes(n_tokens)]), n_tokens
        ),
    )


def _tokenize(
    definition: Broadcast,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunk in (
        chunk for batch in batches for chunk in iter_chunks(batch, _CHUNK_BYTES)
    ):
        ids, offsets = encoder_for(definition.value).encode(chunk["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield chunk["doc_id"], np.full(
            len(chunk), partition_id
        ), token_offset + offsets[:-1], np.diff(offsets), _pack_token_ids(ids, offsets)
        token_offset += len(ids)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _ids_by_frequency(
    tokens_df: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Return all token ids by descending corpus frequency, breaking ties by ascending id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = np.frombuffer(get_utf8_bytes(batch["ids"])[0], id_type)
            for start in range(0, len(ids), _TOKEN_BATCH_SIZE):
                counts += np.bincount(
                    ids[start : start + _TOKEN_BATCH_SIZE], minlength=vocab_size
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = np.zeros(vocab_size, np.int64)
    for token_id, total in (
        map_arrow_batches(tokens_df.select("ids"), count_ids, "id int, n bigint")
        .groupBy("id")
        .sum("n")
        .collect()
    ):
        totals[token_id] = total
    return np.argsort(-totals, kind="stable")


def _write_files(
    folder: str,
    ranks: np.ndarray,
    starts: dict[int, int],
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
    for _, file_slices in groupby(
        _split_batches_by_file(batches, file_tokens), itemgetter(0)
    ):
        rows = pa.concat_batches([batch_slice for _, batch_slice in file_slices])
        start = starts[rows["part"][0].as_py()] + rows["offset"][0].as_py()
        ids = np.frombuffer(get_utf8_bytes(rows["ids"])[0], ranks.dtype)
        fields = (
            rows["doc_id"].fill_null(0),
            rows["doc_id"].is_valid(),
            rows["n_tokens"],
        )
        documents = np.rec.fromarrays(
            [field.to_numpy(zero_copy_only=False) for field in fields], _DOCUMENT_DTYPE
        )
        sections = (
            _HEADER.pack(_MAGIC, start, len(rows), len(ids)),
            documents.tobytes(),
            *varbyte.encode(ranks[ids]),
        )

        # Task retries are idempotent: they write the same bytes, and the temp file is only renamed once complete.
        file_name = f"tokens-{start:020d}.svb"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.writelines(sections)
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield [file_name], [start], [len(rows)], [len(ids)], [sum(map(len, sections))]


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(file key, batch slice)`` pairs. The key changes when documents are not contiguous or a file is full."""
    tokens_seen = 0
    for batch in batches:
        partition_ids, offsets, lengths = numbers(batch, "part", "offset", "n_tokens")
        running_offsets = tokens_seen + lengths_to_offsets(lengths)
        file_keys = np.rec.fromarrays(
            [partition_ids, offsets - running_offsets[:-1], offsets // file_tokens]
        )
        tokens_seen = running_offsets[-1]
        for start, end in equal_run_bounds(file_keys):
            yield file_keys[start].item(), batch.slice(start, end - start)


def _read_files(
    ids_by_rank: np.ndarray, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for content in (content for batch in batches for content in batch["content"]):
        file_start, documents, ranks = decode_file(content.as_buffer())
        doc_offsets = lengths_to_offsets(documents["n_tokens"])
        for start, end in chunk_bounds_by_size(np.diff(doc_offsets), _TOKEN_BATCH_SIZE):
            chunk_docs = documents[start:end]
            offsets = doc_offsets[start : end + 1] - doc_offsets[start]
            ids = ids_by_rank[ranks[doc_offsets[start] : doc_offsets[end]]]
            ids_column = (
                _pack_token_ids(ids, offsets)
                if packed
                else pa.LargeListArray.from_arrays(offsets, ids)
            )
            doc_ids = pa.array(chunk_docs["doc_id"].copy(), mask=~chunk_docs["has_id"])
            yield doc_ids, file_start + doc_offsets[start:end], np.diff(
                offsets
            ), ids_column
