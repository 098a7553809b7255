"""Jobs that assign organisms to cohorts by growth temperature and audit their protein downloads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    max_by,
    when,
)

from fitloom.functions.labels import label_by_range
from fitloom.functions.proteins import (
    split_fasta_records,
    fasta_header,
    has_fasta_record,
    extract_header_field,
)
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import add_group_row_number
from fitloom.plans.proteins.embeddings import has_valid_vector
from fitloom.sources import proteins
from fitloom.sources.tables import read_table

__all__ = [
    "temperature_cohorts",
    "cohort_record_audit",
    "organisms_without_proteins",
    "page_chain_audit",
    "embedding_coverage",
]

# Optimal growth temperature range of each cohort, in degrees Celsius (bounds inclusive).
COHORT_RANGES = {"low": (-math.inf, 10), "med": (20, 40)}
MEDIUM_COHORT_DOWNLOADS = 50


def temperature_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign organisms to cohorts and flag those to download: all of ``low`` and the first 50 of ``med``."""
    ranked_organisms = add_group_row_number(
        read_cohort_organisms(spark, data_dir), ["row_id"], by=["cohort"]
    )
    return ranked_organisms.withColumn(
        "selected",
        (col("cohort") == "low") | (col("position") <= MEDIUM_COHORT_DOWNLOADS),
    )


def cohort_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort organism's FASTA responses, records, unparsed headers and taxon mismatches."""
    count_columns = ("n_records", "n_unparsed", "n_mismatches")
    response_counts = proteins.count_fasta_records(
        read_responses(spark, data_dir, "fasta")
    ).distinct()
    taxon_counts = response_counts.groupBy(
        col("requested_taxon").alias("taxonomy_id")
    ).agg(
        count("*").alias("n_responses"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    organism_counts = lookup_join(
        read_cohort_organisms(spark, data_dir), taxon_counts, "taxonomy_id", "left"
    )
    return organism_counts.select(
        "row_id", "taxonomy_id", "cohort", "n_responses", *count_columns
    ).fillna(0, ["n_responses", *count_columns])


def organisms_without_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cohort organisms with no downloaded proteins; ``requested`` flags those with at least one response."""
    responses = read_table(spark, data_dir, "protein_responses")
    pages = proteins.summarize_pages(responses.filter("body_format = 'json'"))
    has_fasta_proteins = (col("body_format") == "fasta") & has_fasta_record(col("body"))
    response_flags = pages.select(
        "requested_taxon", (col("n_results") > 0).alias("holds")
    ).unionByName(
        responses.filter("body_format != 'json'").select(
            "requested_taxon", has_fasta_proteins.alias("holds")
        )
    )
    taxon_counts = response_flags.groupBy(
        col("requested_taxon").alias("taxonomy_id")
    ).agg(count_if("holds").alias("holding"))
    without_proteins = lookup_join(
        read_cohort_organisms(spark, data_dir), taxon_counts, "taxonomy_id", "left"
    ).filter("nvl(holding, 0) = 0")
    return without_proteins.selectExpr(
        "row_id", "taxonomy_id", "cohort", "holding IS NOT NULL AS requested"
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each paginated JSON download has contiguous, parseable pages from page 1 to one with no next link."""
    responses = read_responses(spark, data_dir, "json").select(
        "response_id", "fetch_id", "page_no", "body"
    )
    page_summaries = proteins.summarize_pages(responses).distinct()
    pages = page_summaries.groupBy("fetch_id", "page_no").agg(
        count("*").alias("n_responses"),
        count("n_results").alias("n_readable"),
        F.sum(coalesce("n_results", lit(0))).alias("n_records"),
        bool_or(col("has_next") & col("n_results").isNotNull()).alias("has_next"),
    )
    readable_page_no = when(col("n_readable") > 0, col("page_no"))
    is_contiguous = (F.max(readable_page_no) >= 1) & (
        count_if(readable_page_no >= 1) == F.max(readable_page_no)
    )
    return pages.groupBy("fetch_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_responses", "n_readable", "n_records")
        ),
        F.max(readable_page_no).alias("last_page"),
        coalesce(
            is_contiguous & ~max_by("has_next", readable_page_no), lit(False)
        ).alias("complete"),
    )


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort taxon's downloaded proteins, those with a valid embedding, and those with a conflicting cohort label."""
    entries = read_responses(spark, data_dir, "fasta").select(
        col("requested_taxon").alias("taxonomy_id"),
        explode(split_fasta_records(col("body"))).alias("entry"),
    )
    accession = extract_header_field(fasta_header(col("entry")), "accession").alias(
        "accession"
    )
    downloaded_proteins = entries.select("taxonomy_id", accession).distinct()

    valid_embeddings = read_table(spark, data_dir, "protein_embeddings").filter(
        has_valid_vector() & (col("accession") != "")
    )
    conflict_flags = [
        bool_or(col("cohort") != cohort).alias(f"not_{cohort}")
        for cohort in COHORT_RANGES
    ]
    joined = lookup_join(
        downloaded_proteins,
        valid_embeddings.groupBy("accession").agg(*conflict_flags),
        "accession",
        "left",
    )
    conflict_map_args = [
        expr
        for cohort in COHORT_RANGES
        for expr in (lit(cohort), count_if(f"not_{cohort}"))
    ]
    taxon_counts = joined.groupBy("taxonomy_id").agg(
        count_if(col("accession") != "").alias("n_proteins"),
        count("not_low").alias("n_embedded"),
        create_map(*conflict_map_args).alias("conflicts"),
    )

    taxa = (
        read_cohort_organisms(spark, data_dir)
        .select("cohort", "taxonomy_id")
        .dropna()
        .distinct()
    )
    coverage = lookup_join(taxa, taxon_counts, "taxonomy_id", "left")
    count_exprs = "n_proteins", "n_embedded", "conflicts[cohort] AS n_conflicting"
    return coverage.selectExpr("cohort", "taxonomy_id", *count_exprs).fillna(0)


def read_cohort_organisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the organisms that belong to a cohort, with a ``cohort`` column added."""
    cohort = label_by_range("topt_ave", COHORT_RANGES).alias("cohort")
    organisms = read_table(spark, data_dir, "organisms").select(
        "row_id", "taxonomy_id", "topt_ave", cohort
    )
    return organisms.filter("cohort IS NOT NULL")


def read_responses(spark: SparkSession, data_dir: str, body_format: str) -> DataFrame:
    """Read the stored responses in the given format, including duplicates."""
    return read_table(spark, data_dir, "protein_responses").filter(
        col("body_format") == body_format
    )
