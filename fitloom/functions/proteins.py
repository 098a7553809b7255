"""Expressions for parsing FASTA text and JSON pages of protein records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    schema_of_variant,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from fitloom.functions.labels import join_names

# The nine fields of a full FASTA header, and a regex with one capture group per field.
HEADER_FIELDS = (
    "db",
    "accession",
    "entry_name",
    "protein_name",
    "organism",
    "tax_id",
    "gene_name",
    "pe",
    "sv",
)
HEADER_PATTERN = r"(\w+)\|(\w+)\|(\S+)\s+(.+?)\s+OS=(.+?)\s+OX=(\d+)\s+GN=(\S+)\s+PE=(\d+)\s+SV=(\d+)"

# The one-letter codes of the twenty standard amino acids.
RESIDUES = "ACDEFGHIKLMNPQRSTVWY"

# Fields read from a JSON page. A string field would accept any JSON value, so strings are first read as variants.
_RESULTS_SCHEMA_TEMPLATE = """array<struct<
    primaryAccession: {text},
    uniProtkbId: {text},
    proteinDescription: struct<recommendedName: struct<fullName: struct<value: {text}>>>,
    genes: array<struct<geneName: struct<value: {text}>>>,
    organism: struct<scientificName: {text}, taxonId: bigint>,
    sequence: struct<length: int>>>"""
PAGE_SCHEMA = f"results: {_RESULTS_SCHEMA_TEMPLATE.format(text='variant')}"
PAGE_ENVELOPE_SCHEMA = "results: array<string>, links: string"

_FULL_HEADER_PATTERN = rf"(?s)\A{HEADER_PATTERN}"
_RECORD_START_PATTERN = r"\n[ \t\x0B\f\r]*+>"
_WHITESPACE = " \t\n\x0b\f\r"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def has_fasta_record(body: Column) -> Column:
    """Return whether any line of the text starts a FASTA record."""
    return concat(lit("\n"), body).rlike(_RECORD_START_PATTERN)


def split_fasta_records(body: Column) -> Column:
    """Split text into records without their ``>``, skipping any preamble. Null input returns an empty array."""
    parts = split(concat(lit("\n"), coalesce(body, lit(""))), _RECORD_START_PATTERN)
    return F.slice(parts, 2, 2**30)


def fasta_header(record: Column) -> Column:
    """Return the first line of a record without trailing whitespace."""
    return rtrim(substring_index(record, "\n", 1), lit(_WHITESPACE))


def fasta_sequence(record: Column) -> Column:
    """Concatenate the lines after the header, stripping whitespace from each."""
    lines = substring(
        record, length(substring_index(record, "\n", 1)) + 1, length(record)
    )
    return regexp_replace(concat(lines, lit("\n")), r"[ \t\x0B\f\r]*+\n\s*+", "")


def residue_frequencies(sequence: Column) -> Column:
    """Return the relative frequency of each of the ``RESIDUES``, ignoring ASCII case, or null for an empty sequence."""
    num_chars = length(sequence)
    num_bytes = octet_length(sequence)
    # Avoid upper() on non-ASCII text: it can map other letters to residue codes, such as U+00DF to SS.
    upper_sequence = when(num_chars == num_bytes, upper(sequence)).otherwise(
        translate(sequence, RESIDUES.lower(), RESIDUES)
    )

    def compute_frequencies(normalized: Column) -> Column:
        counts = (
            num_bytes - octet_length(replace(normalized["text"], lit(residue)))
            for residue in RESIDUES
        )
        return array(*(count / normalized["length"] for count in counts))

    return when(
        num_bytes > 0,
        transform(
            array(struct(upper_sequence.alias("text"), num_chars.alias("length"))),
            compute_frequencies,
        )[0],
    )


def parse_header(header: Column) -> Column:
    """Parse a full header into an array of its nine fields. Return null if the header does not match."""
    replacement = "\n".join(f"${group}" for group in range(1, len(HEADER_FIELDS) + 1))
    return when(
        header.rlike(_FULL_HEADER_PATTERN),
        split(regexp_replace(header, _FULL_HEADER_PATTERN + ".*", replacement), "\n"),
    )


def extract_header_field(header: Column, field_name: str) -> Column:
    """Extract one field of a full header. Return an empty string, never a valid value, if the header does not match."""
    return regexp_extract(
        header, _FULL_HEADER_PATTERN, HEADER_FIELDS.index(field_name) + 1
    )


def parse_json(body: Column, schema: str) -> Column:
    """Parse text that must be exactly one JSON object. Evaluate once, then pass to :func:`valid_json_or_null`.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an array between two
    sentinels. They contain the body's hash, so it cannot forge them. Anything but a single value displaces one.
    """
    sentinel = concat(lit('{"_seal":'), xxhash64(body), lit("}"))
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    return from_json(
        envelope,
        f"items array<struct<{schema}, _seal: bigint>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def valid_json_or_null(parsed: Column, body: Column) -> Column:
    """Return the object parsed by :func:`parse_json`, or null unless the body is valid JSON matching the schema."""
    expected_sentinels = array(xxhash64(body), lit(None), xxhash64(body))
    return when(
        parsed["corrupt"].isNull() & (parsed["items"]["_seal"] == expected_sentinels),
        get(parsed["items"], 1),
    )


def page_results(page: Column) -> Column:
    """Return the results of a page parsed with ``PAGE_SCHEMA``, or null if any string field has another JSON type."""

    def is_string_or_null(value: Column) -> Column:
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")

    def has_valid_strings(result: Column) -> Column:
        protein_name = result["proteinDescription"]["recommendedName"]["fullName"][
            "value"
        ]
        string_fields = array(
            result["primaryAccession"],
            result["uniProtkbId"],
            protein_name,
            result["organism"]["scientificName"],
        )
        return forall(
            concat(
                string_fields, coalesce(result["genes"]["geneName"]["value"], array())
            ),
            is_string_or_null,
        )

    return when(
        forall(page["results"], has_valid_strings),
        page["results"].cast(_RESULTS_SCHEMA_TEMPLATE.format(text="string")),
    )


def flatten_protein_fields(result: Column) -> dict[str, Column]:
    """Flatten a nested result into seven columns. Missing paths resolve to null."""
    return {
        "accession": result["primaryAccession"],
        "entry_name": result["uniProtkbId"],
        "protein_name": result["proteinDescription"]["recommendedName"]["fullName"][
            "value"
        ],
        "gene_names": join_names(result["genes"]["geneName"]["value"]),
        "organism": result["organism"]["scientificName"],
        "tax_id": result["organism"]["taxonId"],
        "seq_length": result["sequence"]["length"],
    }
