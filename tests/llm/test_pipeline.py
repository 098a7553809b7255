"""End-to-end tests for the corpus pipeline, and smoke tests for every job on empty tables."""

import json

import corpus_pipeline
import pyarrow.parquet as pq
import pytest

from fitloom import cli, llm
from fitloom.llm.corpus import SCHEMAS, read_corpus_table
from fitloom.llm.decontamination import REDACTION_MARKER
from fitloom.llm.jobs import TOKENIZER_NAME
from fitloom.operators.bounded import create_small_df
from tests.llm import plain
from tests.llm.samples import core_rows, documents, generate_prose, write_corpus
from tests.support import assert_same_rows


def test_each_stage_consumes_previous_stage_output(spark, corpus, corpus_dir, tmp_path):
    token_rows = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).orderBy("start").collect()
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == read_corpus_table(spark, corpus_dir).dtypes
        for df in stage_dfs[:-1]
    )
    filtered, deduplicated, decontaminated, mixed = map(core_rows, stage_dfs[:-1])

    assert set(filtered) < set(corpus["documents"]) and len(filtered) > 0.7 * len(
        corpus["documents"]
    )
    canonical_ids = {
        doc_id
        for doc_id, _, _, is_kept in plain.find_duplicate_clusters(filtered, 5)
        if is_kept
    }
    assert (
        set(deduplicated) < set(filtered)
        and len(deduplicated) == len(canonical_ids)
        and {row[0] for row in deduplicated} == canonical_ids
    )

    def count_leaks(rows):
        return [
            n
            for _, n, _ in plain.leaks(
                [row[1] for row in rows], corpus["benchmark"], lambda n: min(n, 10)
            )
        ]

    assert any(count_leaks(deduplicated)) and not any(count_leaks(decontaminated))
    assert {row for row in decontaminated if REDACTION_MARKER not in row[1]} == {
        row for row, n in zip(deduplicated, count_leaks(deduplicated)) if not n
    }
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert_same_rows([row[:1] for row in token_rows], [row[:1] for row in mixed])
    assert token_rows[-1].start == sum(
        row.n_tokens for row in token_rows[:-1]
    ) and list(tmp_path.glob("tokens/*/*.svb"))
    counts = list(
        map(
            len,
            [
                corpus["documents"],
                filtered,
                deduplicated,
                decontaminated,
                mixed,
                token_rows,
            ],
        )
    )
    expected_sizes = zip(range(1, 6), dict(corpus_pipeline.STAGES), counts, counts[1:])
    assert_same_rows(spark.read.parquet(str(tmp_path / "stage_sizes")), expected_sizes)


def test_rerun_executes_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=documents([generate_prose(seed, 20) for seed in range(5)]),
    )
    stage_names = list(dict(corpus_pipeline.STAGES))
    calls = []
    failures = {"mixing": OSError("lost the cluster")}
    token_file = tmp_path / "out" / "tokens" / "shard"
    recipe_file = tmp_path / "recipe.json"
    settings = {}

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir, **settings):
            calls.append(name)
            if name in failures:
                raise failures.pop(name)
            if name == "token_output":
                token_file.parent.mkdir(exist_ok=True)
                token_file.write_text("ids")
            return docs

        return name, stage

    def run_pipeline(**overrides):
        calls.clear()
        settings.update(overrides)
        assert (
            corpus_pipeline.run(
                spark, data_dir, str(tmp_path / "out"), **settings
            ).count()
            == 5
        )
        return calls

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    with pytest.raises(OSError, match="lost"):
        run_pipeline()
    assert run_pipeline() == ["mixing", "token_output"]
    assert run_pipeline() == []
    pq.write_table(
        create_small_df(spark, [(1, "new")], SCHEMAS["benchmark"]).toArrow(),
        tmp_path / "benchmark.parquet",
    )
    assert run_pipeline() == ["decontamination", "mixing", "token_output"]
    write_corpus(
        spark,
        tmp_path,
        documents=documents([generate_prose(seed, 30) for seed in range(5)]),
    )
    assert run_pipeline() == stage_names

    assert run_pipeline(threshold=0.9) == stage_names[1:]
    for source in "ab":
        recipe_file.write_text(json.dumps({"domains": {"curated": [source]}}))
        assert run_pipeline(recipe_file=str(recipe_file)) == ["mixing", "token_output"]
    for definition in ("one tokenizer", "another tokenizer"):
        (tmp_path / TOKENIZER_NAME).write_text(definition)
        assert run_pipeline(tokenizer_dir=str(tmp_path)) == ["token_output"]
    token_file.unlink()
    assert run_pipeline() == ["token_output"]


def test_cli_parses_pipeline_arguments():
    options = cli.build_parser([corpus_pipeline]).parse_args(
        ["run", "--input", "a", "--output", "b", "--corpus-share", "1"]
    )
    assert (options.job, options.data_dir, options.output_dir, options.master) == (
        corpus_pipeline.run,
        "a",
        "b",
        None,
    )
    assert (options.corpus_share, options.shingle_words, options.threshold) == (
        1,
        5,
        0.8,
    )


def test_pipeline_runs_on_empty_corpus(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]


@pytest.mark.parametrize("name", cli.discover_jobs([llm]))
def test_job_runs_on_empty_tables(spark, empty_corpus_dir, tmp_path, name):
    assert cli.run_job(
        spark, cli.discover_jobs([llm])[name], empty_corpus_dir, str(tmp_path)
    ).isEmpty()
