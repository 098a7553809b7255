"""Jobs that parse downloaded FASTA and JSON responses into protein tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fitloom.functions.labels import is_key_mismatch
from fitloom.functions.proteins import HEADER_FIELDS
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import get_last_per_group
from fitloom.operators.reshape import select_and_rename, tagged_union
from fitloom.plans.proteins.cohorts import (
    COHORT_RANGES,
    read_cohort_organisms,
    read_responses,
)
from fitloom.sources import proteins
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.stored import IncrementalTable
from fitloom.storage import materialize, materialize_with_count

__all__ = [
    "read_fasta_records",
    "read_json_records",
    "taxon_mismatches",
    "cohort_fasta_job",
    "cohort_json_job",
    "protein_catalog_upsert",
]

# Column name to CSV header mappings for the protein tables parsed from FASTA text and JSON pages.
FASTA_COLUMN_HEADERS = {name: name for name in (*HEADER_FIELDS, "raw_header")} | {
    "sequence": "Sequence"
}
JSON_COLUMN_HEADERS = {
    "accession": "Accession",
    "entry_name": "ID",
    "protein_name": "Protein Name",
    "gene_names": "Gene Names",
    "organism": "Organism",
    "tax_id": "Taxonomy ID",
    "seq_length": "Length",
}


def read_fasta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deduplicated FASTA responses into one row per protein with nine header fields and the sequence."""
    records = proteins.parse_fasta_records(
        _deduplicate_responses(read_responses(spark, data_dir, "fasta"))
    )
    return records.select(
        "response_id", "record_no", "requested_taxon", *FASTA_COLUMN_HEADERS
    )


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten deduplicated JSON pages into one row per protein with seven fields."""
    records = proteins.explode_page_results(
        proteins.parse_json_pages(
            _deduplicate_responses(read_responses(spark, data_dir, "json"))
        )
    )
    return records.select(
        "response_id", "record_no", "requested_taxon", *JSON_COLUMN_HEADERS
    )


def taxon_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the FASTA and JSON records whose taxon is missing or differs from the requested taxon."""
    columns = (
        "response_id",
        "record_no",
        "requested_taxon",
        "accession",
        col("tax_id").cast("string"),
    )
    readers = {"fasta": read_fasta_records, "json": read_json_records}
    records_by_format = {
        body_format: reader(spark, data_dir).select(*columns)
        for body_format, reader in readers.items()
    }
    return tagged_union(records_by_format, "body_format").filter(
        is_key_mismatch("tax_id", "requested_taxon")
    )


def cohort_fasta_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join cohort organisms to their downloaded FASTA records and flag taxon mismatches.

    Writes ``records``, the CSV tables ``low_proteins`` and ``med_proteins``, ``mismatches`` and
    ``organisms_without_proteins``.
    """
    organisms = read_cohort_organisms(spark, data_dir)
    records = proteins.parse_fasta_records(
        join_organism_responses(organisms, read_responses(spark, data_dir, "fasta"))
    )
    written_records = _write_cohorts(
        organisms, records, FASTA_COLUMN_HEADERS, OutputFolder(spark, output_dir)
    )
    protein_columns = (
        "accession",
        "protein_name",
        "gene_name",
        "tax_id",
        "raw_header",
        "sequence",
    )
    return written_records.select(
        "row_id",
        "response_id",
        "record_no",
        "cohort",
        "taxonomy_id",
        *protein_columns,
        "mismatch",
    )


def cohort_json_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join cohort organisms to their flattened JSON records and flag taxon mismatches.

    Writes the same outputs as :func:`cohort_fasta_job`, plus ``unreadable_pages``.
    """
    output = OutputFolder(spark, output_dir)
    organisms = read_cohort_organisms(spark, data_dir)
    pages = proteins.parse_json_pages(
        join_organism_responses(organisms, read_responses(spark, data_dir, "json"))
    )
    pages = materialize(
        pages.withColumn("body", when(col("results").isNull(), col("body")))
    )
    unreadable_pages = pages.filter("results IS NULL").select(
        "response_id", "taxonomy_id", "body"
    )
    output.write_table("unreadable_pages", unreadable_pages.distinct())
    written_records = _write_cohorts(
        organisms, proteins.explode_page_results(pages), JSON_COLUMN_HEADERS, output
    )
    return written_records.select(
        "row_id", "response_id", "record_no", "cohort", *JSON_COLUMN_HEADERS, "mismatch"
    )


def protein_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert FASTA downloads, batched by fetch time, into a table of the latest record per accession.

    Writes ``catalog``, ``merged_responses`` and ``quarantine`` (records without a complete header).
    A rerun merges only responses that are not in the catalog yet.
    """
    catalog = ProteinCatalog(OutputFolder(spark, output_dir))
    responses = read_responses(spark, data_dir, "fasta")
    min_time, max_time = responses.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if min_time is not None:
        boundaries = [
            min_time + (max_time - min_time) * i // batches for i in range(batches + 1)
        ]
        for start, end in pairwise(
            lit(boundary.isoformat()).cast("timestamp_ntz") for boundary in boundaries
        ):
            catalog.merge(responses.filter(col("fetched_at").between(start, end)))
    return catalog.publish()


class ProteinCatalog:
    """Stores the latest record per accession, regardless of how responses are batched, ordered or replayed."""

    def __init__(self, output: OutputFolder) -> None:
        catalog_schema = (
            "accession string, response_id bigint, tax_id string, gene_name string, sv string, sequence string, "
            "fetched_at timestamp_ntz, record_no int, n_seen bigint"
        )
        quarantine_schema = (
            "response_id bigint, record_no int, raw_header string, sequence string"
        )
        self._proteins = IncrementalTable(
            output, "catalog", catalog_schema, _get_latest_records
        )
        self._quarantine = IncrementalTable(output, "quarantine", quarantine_schema)
        self._merged = IncrementalTable(
            output, "merged_responses", "response_id bigint"
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of responses, skipping any that have already been merged."""
        batch_no = self._merged.next_batch_no()
        deduplicated = batch.select("response_id", "fetched_at", "body").dropDuplicates(
            ["response_id"]
        )
        new_responses, count = materialize_with_count(
            deduplicated.join(self._merged.read(), "response_id", "left_anti")
        )
        if count == 0:
            return
        records = proteins.parse_fasta_records(new_responses)
        self._proteins.put(
            batch_no, records.filter("raw_header IS NULL").withColumn("n_seen", lit(1))
        )
        self._quarantine.put(batch_no, records.filter("raw_header IS NOT NULL"))
        # Commit last: if the job stops before this, the next batch reuses batch_no and overwrites the writes above.
        self._merged.put(batch_no, new_responses)

    def publish(self) -> DataFrame:
        """Write and return ``catalog``: one row per accession, with its count of merged records."""
        columns = (
            "accession",
            "response_id",
            "tax_id",
            "gene_name",
            "sv",
            "sequence",
            "n_seen",
        )
        return self._proteins.publish(*columns, before=self._merged.next_batch_no())


def _get_latest_records(records: DataFrame) -> DataFrame:
    order_by = ["fetched_at", "response_id", "record_no"]
    return get_last_per_group(
        records, ["accession"], order_by, F.sum("n_seen").alias("n_seen")
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return responses.select("response_id", "requested_taxon", "body").dropDuplicates(
        ["response_id"]
    )


def join_organism_responses(organisms: DataFrame, responses: DataFrame) -> DataFrame:
    """Join organisms to their responses and deduplicate the pairs.

    The join key is the requested taxon, so records with a mismatched taxon are retained.
    """
    keyed_responses = responses.selectExpr(
        "response_id", "requested_taxon AS taxonomy_id", "body"
    )
    return lookup_join(
        keyed_responses, organisms.drop("topt_ave"), "taxonomy_id"
    ).dropDuplicates(["row_id", "response_id"])


def _write_cohorts(
    organisms: DataFrame,
    records: DataFrame,
    column_headers: Mapping[str, str],
    output: OutputFolder,
) -> DataFrame:
    written_records = output.write_table(
        "records",
        records.withColumn("mismatch", is_key_mismatch("tax_id", "taxonomy_id")),
    )
    for cohort in COHORT_RANGES:
        output.write_csv(
            f"{cohort}_proteins",
            select_and_rename(
                written_records.filter(col("cohort") == cohort), column_headers
            ),
        )
    id_columns = "row_id", "response_id", "record_no", "cohort", "taxonomy_id"
    output.write_table(
        "mismatches",
        written_records.filter("mismatch").select(*id_columns, "accession", "tax_id"),
    )
    taxa_with_records = written_records.select("taxonomy_id").distinct()
    output.write_table(
        "organisms_without_proteins",
        lookup_join(organisms, taxa_with_records, "taxonomy_id", "left_anti"),
    )
    return written_records
