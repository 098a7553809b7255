"""Raw documents to token files: quality filtering, near-deduplication, decontamination, mixing and export.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the
last preserve the schema of ``docs``, including extra columns, and all return an empty result for empty input.
Texts are processed whole, so a task needs memory of roughly 50 times the size of its longest text.

Usage: ``python corpus_pipeline.py run --input DATA_DIR --output OUTPUT_DIR``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom import cli
from fitloom.llm.corpus import read_corpus_table, materialize_output
from fitloom.llm.decontamination import decontaminate
from fitloom.llm.jobs import (
    export_tokens,
    load_recipe,
    build_default_recipe,
    resolve_tokenizer_path,
)
from fitloom.llm.minhash import SimilarityConfig
from fitloom.llm.mixing import MixtureRecipe, mix_sources
from fitloom.llm.near_duplicates import drop_near_duplicates
from fitloom.llm.quality import drop_low_quality
from fitloom.operators.bounded import create_small_df
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.progress import run_stage
from fitloom.sources.tables import compute_file_fingerprint

__all__ = ["run"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the lowest ID per near-duplicate group and one copy of duplicate rows. Rows with a null ID are kept."""
    return drop_near_duplicates(docs, similarity)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them. Other rows are unchanged."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    recipe: MixtureRecipe | None = None,
) -> DataFrame:
    """Sample documents by the given or default recipe, with one row per epoch used. Documents with no words are dropped."""
    return mix_sources(docs, recipe or build_default_recipe()).select("document.*")


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Write each row's token IDs and read back its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return export_tokens(docs, output_dir, tokenizer_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_leaks),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    shingle_words: int = 5,
    threshold: float = 0.8,
    corpus_share: float = 0.8,
    recipe_file: str = "",
    tokenizer_dir: str = "",
) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes its result as Parquet for the next stage to read.

    ``threshold`` is the near-duplicate similarity cutoff, over shingles of ``shingle_words`` words. The mixture
    contains ``corpus_share`` of the tokens and uses the default recipe, with overrides from the JSON ``recipe_file``.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. It holds a table named after each
    stage, the token files in ``tokens``, and each stage's input and output row counts in ``stage_sizes``.
    A rerun skips a stage if its input files, settings and outputs are unchanged. An interrupted run therefore
    resumes where it stopped, and a new benchmark, recipe or tokenizer reruns only the affected and downstream stages.
    """
    output, input_path = OutputFolder(spark, output_dir), f"{sf_dir}/documents.parquet"
    stage_settings = {
        "near_dedup": {"similarity": SimilarityConfig(shingle_words, threshold)},
        "mixing": {
            "recipe": load_recipe(spark, recipe_file, corpus_share=corpus_share)
        },
        "token_output": {"output_dir": output.root, "tokenizer_dir": tokenizer_dir},
    }
    extra_inputs = {
        "decontamination": [f"{sf_dir}/benchmark.parquet"],
        "token_output": [resolve_tokenizer_path(tokenizer_dir)],
    }
    extra_outputs = {"token_output": ["tokens"]}

    docs = spark.read.parquet(input_path)
    row_counts = []
    for step, (name, stage) in enumerate(STAGES, 1):
        kwargs = stage_settings.get(name, {})
        fingerprints = [
            compute_file_fingerprint(spark, path)
            for path in [input_path, *extra_inputs.get(name, [])]
        ]
        write_fn = partial(
            _write_stage, partial(stage, spark, docs, sf_dir, **kwargs), output, name
        )
        run_stage(
            output,
            name,
            (fingerprints, kwargs),
            write_fn,
            writes=[name, *extra_outputs.get(name, [])],
        )
        result_df = output.read_table(name)
        row_counts.append((step, name, docs.count(), result_df.count()))
        docs, input_path = result_df, output.path(name)
    output.write_table(
        "stage_sizes",
        create_small_df(
            spark, row_counts, "step int, stage string, n_in bigint, n_out bigint"
        ),
    )
    return docs


def _write_stage(
    compute: Callable[[], DataFrame], output: OutputFolder, name: str
) -> None:
    materialize_output(compute(), output, name)


if __name__ == "__main__":
    cli.main(packages=[sys.modules[__name__]])
