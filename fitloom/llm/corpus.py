"""Corpus table schemas, plus the column expressions and DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from fitloom.functions.columns import as_column
from fitloom.session import session_setting
from fitloom.sources.outputs import OutputFolder
from fitloom.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
WORD = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may have more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` into tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def pack_document(docs: DataFrame) -> Column:
    """Pack all columns into a ``document`` struct so their names cannot collide with an operator's own columns."""
    return struct(*map(as_column, docs.columns)).alias("document")


def apply_text_updates(df: DataFrame) -> DataFrame:
    """Unpack the ``document`` struct, updating ``text`` and ``n_chars`` from ``new_text`` where it is not null."""
    updates = {"text": col("new_text"), "n_chars": length("new_text")}
    document = col("document")
    columns = [
        coalesce(
            updates.get(field.name, lit(None)).cast(field.dataType),
            document[field.name],
        ).alias(field.name)
        for field in df.schema["document"].dataType
    ]
    return df.select(columns)


def held_out() -> Column:
    """Return whether a row is in the test split, about one third of the ids. Rows with a null id are not."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a compressed table in the shared directory and clean up its shuffle files."""
    with session_setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(frame, compression="zstd")


def materialize_output(frame: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Like :func:`store`, but write to a named output that persists after the application ends."""
    with session_setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return output.write_table(name, frame, compression="zstd")


def sample_by_hash(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes. Only the hashes are sorted, not the full rows."""
    key_hash = xxhash64(key)
    max_hash = (
        df.select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(key_hash <= lit(max_hash)).limit(size)
