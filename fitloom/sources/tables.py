"""Schemas and readers for the input tables, each a Parquet file or folder in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from fitloom.operators.bounded import MAX_COLUMNS, collect_bounded

SCHEMAS = {
    "points": "point_id bigint, set_id bigint, x double, y double",
    "census": (
        "row_id bigint, origin string, age int, workclass string, fnlwgt bigint, education string, "
        "education_num int, marital_status string, occupation string, relationship string, race string, "
        "sex string, capital_gain int, capital_loss int, hours_per_week int, native_country string, "
        "income string"
    ),
    "ratings": "rating_id bigint, origin string, user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "viewers": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "movies": (
        "movie_id bigint, movie_title string, release_date string, video_release_date string, "
        "info_url string, genre_flags array<int>"
    ),
    "genres": "genre_id bigint, genre string",
    "organisms": "row_id bigint, taxonomy_id bigint, species string, strain string, topt_ave double",
    "protein_responses": (
        "response_id bigint, fetch_id bigint, requested_taxon bigint, body_format string, page_no int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "protein_embeddings": (
        "record_id bigint, accession string, taxonomy_id bigint, cohort string, "
        "mean_representations map<string, array<float>>"
    ),
    "model_scores": (
        "score_id bigint, model_id bigint, split_name string, rating int, logits array<float>, "
        "scored_at timestamp_ntz"
    ),
    "epoch_logs": (
        "log_id bigint, run_id bigint, sweep_id bigint, param string, param_value double, epoch_no int, "
        "train_loss double, val_loss double, train_acc double, val_acc double, logged_at timestamp_ntz"
    ),
    "landed_files": "file_path string, landed_at timestamp_ntz, file_bytes binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def compute_table_fingerprints(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Fingerprint each table by summing its row hashes, independent of row order and file layout."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28)")
    return {
        name: str(read_table(spark, data_dir, name).agg(F.sum(row_hash)).first()[0])
        for name in names
    }


def compute_file_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at ``path`` by path, size and modification time, for tables too large to scan."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files.agg(
            F.sum(xxhash64("path", "length", "modificationTime").cast("decimal(28)"))
        ).first()[0]
    )


def genre_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the genre names in the order of ``genre_flags``."""
    genres = collect_bounded(
        read_table(spark, data_dir, "genres"), MAX_COLUMNS, "genres"
    )
    return [name for _, name in sorted(genres)]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up each Parquet file added to it."""
    # The braces make the path a glob, which lets the file source accept a single file as well as a folder.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
