"""Tests for readers, writers and stored tables, using synthetic file contents."""

import csv
import io
import json
import random
from functools import partial

import numpy as np
import pytest

from fitloom import storage
from fitloom.operators.bounded import create_small_df
from fitloom.plans.files import loading
from fitloom.plans.files.exporting import write_table_csv
from fitloom.plans.proteins.cohorts import organisms_without_proteins, page_chain_audit
from fitloom.plans.proteins.ingest import cohort_json_job
from fitloom.sources import files, formats, landed, stored
from fitloom.sources.models import SavedNetwork
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.progress import CheckpointStore, run_stage
from fitloom.streaming.runner import make_sum_aggregator
from tests import brute_force, odd_rows
from tests.support import (
    assert_same_rows,
    read_rows,
    write_tables,
    read_csv_output,
    read_parquet_output,
)


def test_csv_parser_round_trips_stdlib_csv_output(spark):
    rng, contents, expected = random.Random(1), [], []
    for file_no in range(200):
        records = [
            ["".join(rng.choices('ab ,"\n\r\\é', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(records)
        contents.append((str(file_no), buffer.getvalue().encode()))
        expected += [
            (str(file_no), records[0], record_no, fields)
            for record_no, fields in enumerate(records[1:], start=1)
        ]
    parsed_df = landed.explode_csv_records(
        landed.parse_csv_files(
            create_small_df(spark, contents, "file_path string, file_bytes binary")
        )
    )
    assert_same_rows(parsed_df.drop("text"), expected)


def test_long_quoted_field_is_not_truncated(spark):
    content = b'a\n"' + b'x""\n' * 200_000 + b'"'
    file_df = create_small_df(
        spark, [("", content)], "file_path string, file_bytes binary"
    )
    parsed_df = landed.explode_csv_records(landed.parse_csv_files(file_df))
    assert parsed_df.first().fields == ['x"\n' * 200_000]


def test_read_organism_files(spark, odd_dir, tmp_path):
    expected, invalid_files = [], []
    for path, header, records in brute_force.read_csv_files(odd_dir, "organisms.csv"):
        if not set(formats.ORGANISM_HEADERS) <= set(header):
            invalid_files.append(path)
            continue
        for record_no, fields in enumerate(records, start=1):
            row = (False, None, None, None, None)
            if len(fields) == len(header):
                species, taxon, habitat, raw_temperature = (
                    fields[header.index(name)] for name in formats.ORGANISM_HEADERS
                )
                taxon = taxon.strip(" ")
                temperature = brute_force.number(raw_temperature)
                if (not taxon or taxon.lstrip("+-").isdigit()) and (
                    not raw_temperature.strip(" ") or temperature is not None
                ):
                    row = (
                        True,
                        species or None,
                        int(taxon) if taxon else None,
                        habitat or None,
                        temperature,
                    )
            expected.append((path, record_no, *row))
    assert_same_rows(
        loading.read_organism_files(spark, odd_dir, str(tmp_path)), expected
    )
    assert sorted(read_parquet_output(tmp_path / "rejected_files").file_path) == sorted(
        invalid_files
    )
    assert len(read_parquet_output(tmp_path / "rejected_records")) == sum(
        not row[2] for row in expected
    )


def test_read_movie_files(spark, odd_dir, tmp_path):
    genres = [name for _, name in sorted(read_rows(odd_dir, "genres"))]
    expected = []
    for path, _, content in read_rows(odd_dir, "landed_files"):
        lines = (
            content.decode("latin-1").replace("\r\n", "\n").split("\n")
            if path.endswith("movies.psv")
            else []
        )
        for line_no, line in enumerate(lines, start=1):
            fields = line.split("|")
            if (
                len(fields) == 24
                and fields[0].lstrip("+-").isdigit()
                and set(fields[5:]) <= {"0", "1"}
            ):
                genre_names = "|".join(
                    genre for genre, flag in zip(genres, fields[5:]) if flag == "1"
                )
                expected.append(
                    (
                        path,
                        line_no,
                        True,
                        int(fields[0]),
                        *(text or None for text in fields[1:5]),
                        genre_names,
                    )
                )
            elif line.strip(" \t"):
                expected.append((path, line_no, False, *[None] * 6))
    assert_same_rows(loading.read_movie_files(spark, odd_dir, str(tmp_path)), expected)
    movies = read_parquet_output(tmp_path / "movies")
    assert list(movies.columns[5:]) == genres and len(movies) == sum(
        row[2] for row in expected
    )


def test_invalid_lines_are_rejected_with_raw_text(spark, odd_dir, tmp_path):
    loading.read_point_files(spark, odd_dir, str(tmp_path))
    rejected = read_parquet_output(tmp_path / "rejected_lines").query(
        "file_path == 'odd/a.dat'"
    )
    assert rejected.set_index("line_no").text[7] == "nan 1"


def test_labelled_feature_columns_are_inferred_from_header(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "b,label,record_id,a\n0.5,1,7,-2\n,0,8,1\n1,x,9,1\n1,0,10,1e39\n1,0,11,1,1\n"
    )
    loaded_df = loading.load_labelled_features(
        spark, str(tmp_path / "wide.csv"), str(tmp_path)
    )
    assert_same_rows(
        loaded_df,
        [(7, True, 1, [0.5, -2.0])]
        + [(record_id, False, None, None) for record_id in (8, 9, 10, 11)],
    )
    assert sorted(
        read_parquet_output(tmp_path / "rejected_lines").record_id, key=int
    ) == ["8", "9", "10", "11"]


def test_landing_folder_is_parsed_like_landed_files_table(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.dat").write_text("1 2 \n\n3\t4 # note\n")
    lines_df = formats.point_lines(landed.read_landing_folder(spark, str(tmp_path)))
    assert lines_df.select("x", "y").collect() == [(1, 2), (3, 4)]


def test_reads_delimited_and_quoted_files(spark, tmp_path):
    (tmp_path / "items").write_bytes('007|"Café|1\n'.encode("latin-1"))
    (tmp_path / "a.csv").write_text('name,score\r\n"a, too",0.5\r\n')
    items_df = files.read_delimited(
        spark,
        str(tmp_path / "items"),
        "code string, title string, n int",
        "|",
        "ISO-8859-1",
    )
    assert items_df.collect() == [("007", '"Café', 1)]
    assert files.read_csv(spark, str(tmp_path / "a.csv")).collect() == [("a, too", 0.5)]


_PAGE = '{"results":[{"primaryAccession":"A"}]}'
_PAGE_SUFFIXES = (
    "",
    " \n",
    ',"links":{"next":"p2"}',
    "," + _PAGE,
    '],"items":[{},' + _PAGE,
    ",{}]}",
    "]",
)
_MISTYPED_RESULTS = [
    {"primaryAccession": {"a": 1}},
    {"uniProtkbId": [True]},
    {"uniProtkbId": 7},
    {"genes": [{"geneName": {"value": True}}]},
    {"genes": {}},
    {"organism": {"taxonId": "7"}},
]
# Synthetic pages: valid ones mixed with deliberately malformed JSON and type mismatches.
RESPONSE_BODIES = [
    *(_PAGE + suffix for suffix in _PAGE_SUFFIXES),
    *(
        odd_rows.page([{"primaryAccession": "A"}, result])
        for result in _MISTYPED_RESULTS
    ),
    odd_rows.page(
        [
            {
                "primaryAccession": 'é"',
                "uniProtkbId": None,
                "genes": [None, {"geneName": {"value": None}}],
            }
        ]
    ),
    "null",
]


def parse_results(body):
    try:
        return json.loads(body)["results"]
    except (ValueError, TypeError):
        return None


def is_well_typed(result):
    genes = result.get("genes", [])
    string_fields = [
        result.get("primaryAccession"),
        result.get("uniProtkbId"),
        *(g and g["geneName"]["value"] for g in genes),
    ]
    taxon = result.get("organism", {}).get("taxonId", 0)
    return (
        isinstance(genes, list)
        and isinstance(taxon, int)
        and all(isinstance(value, str | None) for value in string_fields)
    )


def test_only_well_formed_pages_matching_schema_produce_records(spark, tmp_path):
    responses = [
        (i, i, i, "json", 1, odd_rows.EARLY, body)
        for i, body in enumerate(RESPONSE_BODIES)
    ]
    data_dir = write_tables(
        tmp_path,
        protein_responses=responses,
        organisms=[(i, i, "", "", 5.0) for i, *_ in responses],
    )
    parsed_pages = {
        i: results
        for i, body in enumerate(RESPONSE_BODIES)
        if (results := parse_results(body))
    }
    valid_pages = {
        i: results
        for i, results in parsed_pages.items()
        if all(map(is_well_typed, results))
    }

    records_df = cohort_json_job(spark, data_dir, str(tmp_path)).select(
        "response_id", "accession", "entry_name"
    )
    assert_same_rows(
        records_df,
        [
            (i, results[0]["primaryAccession"], None)
            for i, results in valid_pages.items()
        ],
    )
    assert set(read_parquet_output(tmp_path / "unreadable_pages").response_id) == set(
        range(len(RESPONSE_BODIES))
    ) - set(valid_pages)
    assert {
        row.fetch_id
        for row in page_chain_audit(spark, data_dir).collect()
        if row.complete
    } == set(parsed_pages)
    unmatched_organisms = organisms_without_proteins(spark, data_dir).collect()
    assert {row.row_id for row in unmatched_organisms} == set(
        range(len(RESPONSE_BODIES))
    ) - set(parsed_pages) and len(valid_pages) == 3


def test_export_writes_standard_csv_and_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies" / "part-99999.csv").write_text("left,by,a,stop\n")
    (tmp_path / "notes.txt").write_text("not the job's")
    write_table_csv(spark, odd_dir, str(tmp_path))
    header, records = read_csv_output(tmp_path / "movies")
    assert (
        header == ["movie_id", "title", "release_date", "url"]
        and (tmp_path / "notes.txt").exists()
    )
    movies = read_rows(odd_dir, "movies")
    assert_same_rows(
        records,
        [(str(row[0]), row[1] or "", row[2] or "", row[4] or "") for row in movies],
    )


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies" / "holiday.mp4").write_text("not the job's")
    for name in ("movies", "..", ""):
        with pytest.raises(ValueError):
            OutputFolder(spark, str(tmp_path)).write_table(name, spark.range(1))
    assert (tmp_path / "movies" / "holiday.mp4").exists()


def test_incremental_table_handles_replays_snapshots_and_uncommitted_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BATCHES_PER_SNAPSHOT", 2)
    table = stored.IncrementalTable(
        OutputFolder(spark, str(tmp_path)),
        "sums",
        "key int, n bigint",
        make_sum_aggregator(["key"]),
    )
    for batch_no in (0, 1, 2, 2, 3):
        table.put(
            batch_no, create_small_df(spark, [(0, 1), (batch_no, 10)], "key int, n int")
        )
    assert_same_rows(table.read(), [(0, 14), (1, 10), (2, 10), (3, 10)])
    assert list(tmp_path.glob("sums_log/snapshot=*"))
    (tmp_path / "sums_log" / "batch=0000000003" / "_SUCCESS").unlink()
    assert table.next_batch_no() == 3
    assert_same_rows(table.read(), [(0, 13), (1, 10), (2, 10)])


def test_parquet_readers_see_current_rows_after_twenty_batches(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    schema = "key int, n bigint"
    sums_table = stored.IncrementalTable(
        output, "sums", schema, make_sum_aggregator(["key"])
    )
    lines_table = stored.IncrementalTable(output, "lines", schema)
    for batch_no in range(20):
        sums_table.put(
            batch_no,
            lines_table.put(
                batch_no, create_small_df(spark, [(batch_no % 2, 1)], schema)
            ),
        )
    assert_same_rows(sums_table.publish(), [(0, 10), (1, 10)])
    assert_same_rows(
        read_parquet_output(tmp_path / "sums").to_numpy().tolist(), [(0, 10), (1, 10)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lines")), [(i % 2, 1, i) for i in range(20)]
    )


def test_stage_is_skipped_only_if_last_run_succeeded_on_same_input(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    runs = []
    for inputs in "aaba":
        run_stage(output, "stage", inputs, partial(runs.append, inputs))
    with pytest.raises(IndexError):
        run_stage(output, "stage", "c", [].pop)
    run_stage(output, "stage", "a", partial(runs.append, "a"))
    assert runs == list("abaa")


def test_latest_checkpoint_ignores_uncommitted_steps_and_other_fits(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    checkpoints = CheckpointStore(output, "steps", "one fit")
    for step in (9, 10, 11):
        checkpoints.save(step, {"value": step / 3})
    next(tmp_path.glob("steps/*/saved-*11")).unlink()
    assert checkpoints.latest() == (10, {"value": 10 / 3})
    assert CheckpointStore(output, "steps", "another fit").latest() is None


def test_materialize_writes_to_session_shared_folder(spark):
    assert (
        storage.get_shared_folder(spark)
        in storage.materialize(spark.range(3)).inputFiles()[0]
    )


@pytest.mark.parametrize(
    "layers",
    [
        [],
        [{"weights": [[1, 2]], "bias": [0]}],
        [{"weights": [[1, 2], [3]], "bias": [0, 0]}],
        [{"weights": [[1, 2], [3, "4"]], "bias": [0, 0]}],
        [{"weights": [[1, 2], [3, 4]]}],
        "none",
    ],
)
def test_malformed_network_is_rejected(layers):
    assert SavedNetwork.parse(json.dumps({"layers": layers}).encode(), 2, 2) is None


def test_saved_network_applies_no_relu_after_output_layer():
    layers = [
        {"weights": [[1, 0], [0, 1]], "bias": [0, 0]},
        {"weights": [[-1, 1], [1, 1]], "bias": [0, 0.5]},
    ]
    network = SavedNetwork.parse(json.dumps({"layers": layers}).encode(), 2, 2)
    assert network.logits(np.array([[2.0, -3.0]])).tolist() == [[-2.0, 2.5]]
