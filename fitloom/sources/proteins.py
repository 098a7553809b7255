"""Parse protein records from FASTA text and JSON pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    get,
    get_json_object,
    posexplode,
    size,
    transform,
    when,
)

from fitloom.functions import proteins
from fitloom.functions.columns import evaluate_once


def parse_fasta_records(responses: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per record: ``record_no``, header fields, ``raw_header``, ``sequence``.

    A well-formed header populates the nine fields. Any other leaves them null and is kept as ``raw_header``.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    entries = responses.select(
        *passthrough_cols,
        posexplode(proteins.split_fasta_records(col("body"))).alias("index", "entry"),
    )
    record_cols = proteins.fasta_header(col("entry")), proteins.fasta_sequence(
        col("entry")
    )
    records = entries.select(*passthrough_cols, col("index") + 1, *record_cols).toDF(
        *passthrough_cols, "record_no", "header", "sequence"
    )
    return with_header_fields(records).drop("header")


def with_header_fields(records: DataFrame) -> DataFrame:
    """Insert the nine parsed ``header`` fields and ``raw_header`` (set if parsing fails) before ``sequence``."""
    parsed = records.select(
        "*", evaluate_once(proteins.parse_header(col("header"))).alias("values")
    )
    return parsed.select(
        *(name for name in records.columns if name != "sequence"),
        *(
            get("values", index).alias(name)
            for index, name in enumerate(proteins.HEADER_FIELDS)
        ),
        when(col("values").isNull(), col("header")).alias("raw_header"),
        "sequence",
    )


def count_fasta_records(responses: DataFrame) -> DataFrame:
    """Count each response's records, unparsed headers, and records that do not match the requested taxon.

    Bodies are reduced to these three counts map-side, so they are never shuffled.
    """
    taxa = transform(
        proteins.split_fasta_records(col("body")),
        lambda entry: proteins.extract_header_field(
            proteins.fasta_header(entry), "tax_id"
        ),
    )
    with_taxa = responses.select(
        "response_id", "requested_taxon", evaluate_once(taxa).alias("taxa")
    )
    return with_taxa.select(
        "response_id",
        "requested_taxon",
        size("taxa").alias("n_records"),
        (size("taxa") - size(array_remove("taxa", ""))).alias("n_unparsed"),
        size(array_remove("taxa", col("requested_taxon").cast("string"))).alias(
            "n_mismatches"
        ),
    )


def parse_json_pages(responses: DataFrame) -> DataFrame:
    """Add the typed ``results`` of each ``body``; null if the body is not a page of protein records."""
    parsed = evaluate_once(proteins.parse_json(col("body"), proteins.PAGE_SCHEMA))
    results = proteins.page_results(
        proteins.valid_json_or_null(col("parsed"), col("body"))
    )
    return responses.select("*", parsed.alias("parsed")).select(
        *responses.columns, results.alias("results")
    )


def explode_page_results(pages: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per element, with ``record_no`` and the seven flattened fields."""
    passthrough_cols = [
        name for name in pages.columns if name not in ("body", "results")
    ]
    results = pages.select(
        *passthrough_cols, posexplode("results").alias("index", "result")
    )
    fields = [
        column.alias(name)
        for name, column in proteins.flatten_protein_fields(col("result")).items()
    ]
    return results.select(
        *passthrough_cols, (col("index") + 1).alias("record_no"), *fields
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``n_results`` (null if there is no results array) and ``has_next``."""
    passthrough_cols = [name for name in responses.columns if name != "body"]
    parsed = evaluate_once(
        proteins.parse_json(col("body"), proteins.PAGE_ENVELOPE_SCHEMA)
    )
    page = proteins.valid_json_or_null(col("parsed"), col("body"))
    return responses.select("*", parsed.alias("parsed")).select(
        *passthrough_cols,
        array_size(page["results"]).alias("n_results"),
        get_json_object(page["links"], "$.next").isNotNull().alias("has_next"),
    )
