"""Read text files of any size in parallel while preserving exact line numbers.

Spark's text source divides a file into splits (byte ranges), and each task starts at the first line that
begins in its split. Lines are numbered within their split, then offset by a running sum of the line counts
of the preceding splits, computed on one row per split. Each file is scanned once, and lines are never shuffled.

Lines end in LF or CRLF. A leading byte-order mark and a trailing CR at the end of the file are dropped.
Compressed files are supported, but most codecs, such as gzip, are not splittable and use one task per file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    endswith,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)
from pyspark.sql.window import WindowSpec

from fitloom.operators.blocks import map_batches
from fitloom.storage import materialize, materialize_with_count

# Broadcast per-split metadata for up to this many splits: 128 TB at Spark's default split size.
BROADCAST_RANGES = 1 << 20

Paths = str | Sequence[str]

_SPLIT_KEY = ["file_path", "range_start"]
_FRAGMENT_SCHEMA = "file_path string, range_start bigint, line bigint, header string, sequence string, n_lines bigint"


def read_lines(spark: SparkSession, paths: Paths, names: str = "*") -> DataFrame:
    """Return ``(file_path, landed_at, line_no, line_bytes)`` for every line, numbered from 1, including blanks.

    ``paths`` are files, folders or globs. Only files whose name matches the glob ``names`` are read.
    The line parsers in :mod:`fitloom.sources.formats` accept the result in place of whole files.
    """
    lines_with_id = materialize(
        _scan_text_files(spark, paths, names).withColumn(
            "seat", monotonically_increasing_id()
        )
    )
    splits = lines_with_id.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("n_lines"), F.min("seat").alias("first_seat")
    )
    line_offset = (
        coalesce(F.sum("n_lines").over(_preceding_splits_window()), lit(0))
        - col("first_seat")
        + 1
    )
    with_offsets = lines_with_id.join(
        _prepare_split_lookup(splits.select(*_SPLIT_KEY, line_offset.alias("shift"))),
        _SPLIT_KEY,
    )
    return with_offsets.selectExpr(
        "file_path", "landed_at", "seat + shift AS line_no", "line_bytes"
    )


def read_fasta(spark: SparkSession, paths: Paths, names: str = "*") -> DataFrame:
    """Return ``(file_path, line_no, header, sequence)`` for every FASTA record, numbered by its header line.

    Lines are stripped of whitespace. A line beginning with ``>`` starts a record, whose sequence runs up to
    the next header; lines before the first header are ignored. Only the last record of each split is
    shuffled, to join it with its continuation from any number of later splits.
    """
    lines = _scan_text_files(spark, paths, names).selectExpr(
        *_SPLIT_KEY, "make_valid_utf8(string(line_bytes)) AS text"
    )
    fragments = materialize(
        map_batches(lines, _parse_fasta_fragments, _FRAGMENT_SCHEMA)
    )
    last_header_split = F.max(when(col("header").isNotNull(), col("range_start"))).over(
        _preceding_splits_window()
    )
    line_offset = (
        coalesce(F.sum("n_lines").over(_preceding_splits_window()), lit(0)) + 1
    )
    splits = fragments.filter("n_lines IS NOT NULL").select(
        *_SPLIT_KEY, last_header_split.alias("owner"), line_offset.alias("shift")
    )
    numbered = fragments.join(_prepare_split_lookup(splits), _SPLIT_KEY).withColumn(
        "line_no", col("line") + col("shift")
    )

    remainder = expr(
        "concat_ws('', sort_array(collect_list(struct(range_start, sequence))).sequence) AS rest"
    )
    continuations = numbered.filter("header IS NULL AND owner IS NOT NULL")
    remainders = (
        continuations.groupBy("file_path", "owner")
        .agg(remainder)
        .toDF(*_SPLIT_KEY, "rest")
    )
    records = numbered.filter("header IS NOT NULL")
    columns = ("file_path", "line_no", "header")
    boundary_records = records.filter("n_lines IS NOT NULL").join(
        remainders.hint("merge"), _SPLIT_KEY, "left"
    )
    reassembled = boundary_records.select(*columns, concat_ws("", "sequence", "rest"))
    return (
        records.filter("n_lines IS NULL")
        .select(*columns, "sequence")
        .union(reassembled)
    )


def _scan_text_files(spark: SparkSession, paths: Paths, names: str) -> DataFrame:
    reader = spark.read.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter=names
    )
    line = col("value").cast("binary")
    line_without_cr = when(
        endswith(line, lit(b"\r")), substring(line, 1, length(line) - 1)
    ).otherwise(line)
    return reader.text(paths if isinstance(paths, str) else list(paths)).select(
        "_metadata.file_path",
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("_metadata.file_block_start").alias("range_start"),
        line_without_cr.alias("line_bytes"),
    )


def _preceding_splits_window() -> WindowSpec:
    return (
        Window.partitionBy("file_path")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prepare_split_lookup(split_metadata: DataFrame) -> DataFrame:
    lookup, n_splits = materialize_with_count(split_metadata)
    return (
        broadcast(lookup)
        if n_splits <= BROADCAST_RANGES
        else lookup.hint("shuffle_hash")
    )


def _parse_fasta_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records, preceded by a headerless fragment for any lines before its first header.

    ``line`` is relative to the start of the split. Only the last fragment has ``n_lines``, the split's line count.
    """
    for key, chunks in groupby(_group_lines_by_split(batches), itemgetter(0)):
        buffer, n_emitted = [], 0
        for _, lines in chunks:
            if len(header_indices := pc.indices_nonzero(pc.starts_with(lines, ">"))):
                last_header_index = header_indices[-1].as_py()
                if len(
                    complete_lines := pa.concat_arrays(
                        [*buffer, lines[:last_header_index]]
                    )
                ):
                    yield _build_fragment_batch(key, complete_lines, n_emitted, None)
                buffer = []
                lines = lines[last_header_index:]
                n_emitted = n_emitted + len(complete_lines)
            buffer.append(lines)
        trailing_lines = pa.concat_arrays(buffer)
        yield _build_fragment_batch(
            key, trailing_lines, n_emitted, n_emitted + len(trailing_lines)
        )


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Yield ``(split key, stripped lines)`` for each run of consecutive lines from the same split."""
    for batch in batches:
        key_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY)
        )
        for start, end in pairwise(
            [
                0,
                *(index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()),
                len(batch),
            ]
        ):
            key = tuple(batch[name][start].as_py() for name in _SPLIT_KEY)
            yield key, pc.ascii_trim_whitespace(batch["text"][start:end])


def _build_fragment_batch(
    key: tuple[str, int], lines: pa.Array, first_line: int, n_lines: int | None
) -> pa.RecordBatch:
    is_header = pc.starts_with(lines, ">")
    bounds = np.union1d(
        np.flatnonzero(is_header.to_numpy(zero_copy_only=False)), [0, len(lines)]
    )
    starts = bounds[:-1]
    null_header = pa.scalar(None, lines.type)
    columns = {
        name: pa.repeat(value, len(starts)) for name, value in zip(_SPLIT_KEY, key)
    } | {
        "line": first_line + starts,
        "header": pc.if_else(
            is_header.take(starts),
            pc.utf8_slice_codeunits(lines.take(starts), 1),
            null_header,
        ),
        "sequence": pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, pc.if_else(is_header, "", lines)), ""
        ),
        "n_lines": pa.repeat(pa.scalar(n_lines, pa.int64()), len(starts)),
    }
    return pa.record_batch(columns)
