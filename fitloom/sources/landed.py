"""Parse raw files, given as ``(file_path, landed_at, file_bytes)`` rows, into lines, CSV records and fields.

Spark's built-in CSV source provides no line numbers and applies one header to every file. These
functions preserve each record's position and each file's own header, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from fitloom.functions.columns import evaluate_once
from fitloom.functions.numeric import parse_integer, parse_number

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_CSV_RECORD_PATTERN = rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+(?:\n|\z)"
_NON_BLANK_PATTERN = r"[^ \t]"


class Field(NamedTuple):
    """Schema of one field in a text record. An empty value parses as null, and is invalid if ``required``."""

    name: str
    data_type: str = "string"
    required: bool = False

    def parse(self, text: Column) -> Column:
        """Convert text to the field's type, returning null if it is empty or malformed."""
        if self.data_type == "string":
            return when(text != "", text)
        if self.data_type in ("int", "bigint"):
            return parse_integer(text, self.data_type)
        return parse_number(text, self.data_type)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder into one row per file, with the schema of the ``landed_files`` table.

    Intended for small files, such as reports. For large files, see :mod:`fitloom.sources.split_files`.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").alias("file_bytes"),
    )


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return the files whose path ends with ``suffix``."""
    return files.filter(col("file_path").endswith(suffix))


def file_name() -> Column:
    """Return the base name of ``file_path``."""
    return substring_index("file_path", "/", -1)


def decode_content(charset: str = "UTF-8", content_col: str = "file_bytes") -> Column:
    """Decode a binary column to text. Invalid UTF-8 bytes are replaced with U+FFFD."""
    if charset == "UTF-8":
        return make_valid_utf8(col(content_col).cast("string"))
    return decode(content_col, charset)


def explode_lines(files: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Return one row per non-blank line, with its ``text``. ``line_no`` is 1-based and counts blank lines.

    ``files`` holds either whole files or the output of :func:`fitloom.sources.split_files.read_lines`.
    """
    if "line_bytes" in files.columns:
        decoded = files.withColumn("text", decode_content(charset, "line_bytes")).drop(
            "line_bytes"
        )
        return decoded.filter(col("text").rlike(_NON_BLANK_PATTERN))
    passthrough_cols = [name for name in files.columns if name != "file_bytes"]
    lines = files.select(
        *passthrough_cols,
        posexplode(split(decode_content(charset), r"\r?\n")).alias("index", "text"),
    )
    numbered = lines.select(
        *passthrough_cols, (col("index").cast("bigint") + 1).alias("line_no"), "text"
    )
    return numbered.filter(col("text").rlike(_NON_BLANK_PATTERN))


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` fields and non-blank ``records``, header record first."""
    raw_records = regexp_extract_all(decode_content(), lit(_CSV_RECORD_PATTERN), 0)
    stripped_records = transform(
        raw_records, lambda record: regexp_replace(record, r"\r?\n\z", "")
    )
    records = F.filter(
        stripped_records, lambda record: record.rlike(_NON_BLANK_PATTERN)
    )
    with_records = files.select("file_path", evaluate_once(records).alias("records"))
    header = coalesce(_split_csv_fields(get("records", 0)), array())
    return with_records.select("*", evaluate_once(header).alias("header"))


def explode_csv_records(files: DataFrame) -> DataFrame:
    """Explode :func:`parse_csv_files` output to one row per data record: ``record_no``, ``text`` and ``fields``."""
    passthrough_cols = [name for name in files.columns if name != "records"]
    records = files.select(
        *passthrough_cols, posexplode("records").alias("record_no", "text")
    ).filter("record_no > 0")
    fields = evaluate_once(_split_csv_fields(col("text")))
    return records.select(
        *passthrough_cols,
        col("record_no").cast("bigint"),
        "text",
        fields.alias("fields"),
    )


def _split_csv_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, quoted_pattern, 2)),
    ).otherwise(field)


def header_contains(names: Sequence[str]) -> Column:
    """Check whether a file's header contains all of ``names``."""
    return size(array_except(lit(list(names)), "header")) == 0


def field_named(name: str) -> Column:
    """Look up a record's field by header name, using the first match."""
    return get("fields", (array_position("header", name) - 1).cast("int"))


def matches_header_length() -> Column:
    """Check whether a record has as many fields as its file's header."""
    return size("fields") == size("header")


def parse_fields(
    df: DataFrame,
    tokens: Column,
    fields: Sequence[Field],
    check: Column | None = None,
    keep_as: str | None = None,
) -> DataFrame:
    """Add ``ok`` and one typed column per field, parsed by position from the ``tokens`` array.

    A row is ``ok`` if it has exactly one token per field, each matches its schema and ``check`` passes.
    ``check`` can reference the array as the column ``texts``. Invalid rows are retained with all fields null.
    If ``keep_as`` is set, the array is also returned under that name.
    """
    tokenized = df.select("*", evaluate_once(tokens).alias("texts"))
    raw_values = [get("texts", index) for index in range(len(fields))]
    typed_values = struct(
        *(
            field.parse(text).alias(f"_{i}")
            for i, (field, text) in enumerate(zip(fields, raw_values))
        )
    )
    typed = tokenized.select("*", inline(array(typed_values)))

    is_valid = size("texts") == len(fields)
    for index, field in enumerate(fields):
        is_parsed = col(f"_{index}").isNotNull()
        if field.required:
            is_valid &= is_parsed
        elif field.data_type != "string":
            is_valid &= is_parsed | (raw_values[index] == "")
    validated = typed.withColumn(
        "ok", coalesce(is_valid if check is None else is_valid & check, lit(False))
    )
    field_cols = [
        when(col("ok"), col(f"_{index}")).alias(field.name)
        for index, field in enumerate(fields)
    ]
    return validated.select(
        *df.columns,
        "ok",
        *field_cols,
        *([col("texts").alias(keep_as)] if keep_as else []),
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the file path, position and text of every line or record that is not ``ok``."""
    position_col = "line_no" if "line_no" in parsed.columns else "record_no"
    return parsed.filter(~col("ok")).select("file_path", position_col, "text")
