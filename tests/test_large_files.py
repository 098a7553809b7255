"""Tests that split reads return the same rows and line numbers as whole-file reads, using synthetic files."""

import gzip
import random

import numpy as np
import pytest

from fitloom import cli
from fitloom.plans.files.raw import load_raw_files
from fitloom.session import session_setting
from fitloom.sources import formats, landed, split_files
from fitloom.sources.wide_csv import read_feature_lines
from tests import brute_force
from tests.support import assert_same_rows, fetched, read_rows, read_parquet_output

FULL_HEADER = "sp|P1|NAME_X some protein OS=Some species OX=7 GN=gene PE=1 SV=2"


@pytest.fixture
def short_ranges(spark):
    """Use small Arrow batches and tiny input splits that end inside lines, line endings and multibyte characters."""
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "97"):
        with session_setting(spark, "spark.sql.files.maxPartitionNum", "7"):
            with session_setting(
                spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"
            ):
                yield


def with_file_name_as_path(df):
    return df.drop("landed_at").withColumn("file_path", landed.file_name())


@pytest.mark.parametrize(
    ("suffix", "parse"),
    [
        (".dat", formats.point_lines),
        ("census.txt", formats.census_lines),
        ("ratings.tsv", formats.rating_lines),
        ("movies.psv", lambda files_df: formats.parse_movies(files_df, 19)),
    ],
)
def test_split_read_matches_whole_file_read(
    spark, odd_dir, tmp_path, short_ranges, suffix, parse
):
    contents = [
        content
        for path, _, content in read_rows(odd_dir, "landed_files")
        if path.endswith(suffix)
    ]
    (tmp_path / f"a{suffix}").write_bytes(
        b"\n".join(content[:1500] for content in contents[-3:]) + b"\n"
    )
    (tmp_path / f"b{suffix}").write_bytes(
        b"\r\n\r\n" + b"\r\n".join(contents[0].splitlines()[:30]) + b"\n1\r2 \xff3"
    )
    (tmp_path / f"empty{suffix}").touch()
    result_df = parse(split_files.read_lines(spark, str(tmp_path)))
    assert_same_rows(
        with_file_name_as_path(result_df),
        with_file_name_as_path(parse(landed.read_landing_folder(spark, str(tmp_path)))),
    )


@pytest.mark.parametrize("broadcast_ranges", [1 << 20, 0])
def test_single_file_is_read_in_multiple_partitions(
    spark, tmp_path, short_ranges, monkeypatch, broadcast_ranges
):
    monkeypatch.setattr(split_files, "BROADCAST_RANGES", broadcast_ranges)
    lines = [
        str(line_no).encode() * (300 if line_no == 50 else 1)
        for line_no in range(1, 900)
    ]
    (tmp_path / "numbers").write_bytes(b"\r\n".join(lines))
    result_df = split_files.read_lines(spark, str(tmp_path / "numbers"))
    assert_same_rows(result_df.select("line_no", "line_bytes"), enumerate(lines, 1))
    assert (
        split_files._scan_text_files(spark, str(tmp_path), "*").rdd.getNumPartitions()
        > 4
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_fasta_records_can_span_multiple_splits(spark, tmp_path, short_ranges, seed):
    rng = random.Random(seed)
    contents = {"none.fasta": "no record\n" * 40, "tiny.fasta": ">"}
    sample_lines = [
        f">{FULL_HEADER}",
        " \t>padded > é ",
        ">",
        "",
        " \x0b",
        "MKV" * 5,
        " AC>DE\r",
        "W" * 250,
    ]
    for name, weights in {
        "a.fasta": [1] * 8,
        "b.fasta": [1, 1, 1, 9, 9, 60, 9, 1],
    }.items():
        contents[name] = "before\n" * 30 * seed + rng.choice(["\n", "\r\n"]).join(
            rng.choices(sample_lines, weights, k=200)
        )
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, *record)
        for name, text in contents.items()
        for record in brute_force.parse_fasta_records(text)
    ]
    assert_same_rows(
        with_file_name_as_path(split_files.read_fasta(spark, str(tmp_path))), expected
    )


def test_load_raw_files_writes_typed_tables_and_overwrites_partial_output(
    spark, tmp_path
):
    input_dir = tmp_path / "drop"
    output_dir = tmp_path / "out"
    (input_dir / "day").mkdir(parents=True)
    (input_dir / "day" / "a.dat").write_text("# heading\n1 2.5 \n3 x\n")
    (input_dir / "ratings.tsv").write_text("1\t2\t6\t4\n\n+1\t2\t3\t4\r\n")
    (input_dir / "p.fasta").write_text(f">{FULL_HEADER}\nMK\nV\n>short\n")
    (input_dir / "notes.txt").write_text("1 2\n")
    (output_dir / "points").mkdir(parents=True)
    (output_dir / "points" / "part-of-a-stopped-run").touch()
    result_df = cli.run_job(spark, load_raw_files, str(input_dir), str(output_dir))
    expected = [
        (2, True, ["1", "2.5"], "points"),
        (3, False, None, "points"),
        (1, False, None, "ratings"),
    ]
    expected += [
        (3, True, ["+1", "2", "3", "4"], "ratings"),
        (1, True, [FULL_HEADER, "MKV"], "fasta"),
    ]
    assert_same_rows(
        result_df.drop("file_path"), [*expected, (4, False, ["short", ""], "fasta")]
    )

    assert read_parquet_output(output_dir / "points").iloc[:, 1:].to_dict(
        "records"
    ) == [{"line_no": 2, "x": 1, "y": 2.5}]
    assert read_parquet_output(output_dir / "rejected_ratings").iloc[
        0, 1:
    ].tolist() == [1, "1\t2\t6\t4"]
    records = read_parquet_output(output_dir / "fasta").set_index("line_no")
    assert (records.organism[1], records.sequence[1], records.raw_header[4]) == (
        "Some species",
        "MKV",
        "short",
    )
    assert read_parquet_output(output_dir / "census").empty


def test_loads_gzip_file_with_explicit_kind(spark, tmp_path):
    (tmp_path / "sample.gz").write_bytes(gzip.compress(b"\n7 8\n"))
    result_df = load_raw_files(spark, [str(tmp_path / "sample.gz")], kind="points")
    assert_same_rows(result_df.drop("file_path"), [(2, True, ["7", "8"], "points")])
    assert (
        cli.build_parser()
        .parse_args(
            ["load_raw_files", "--input", "a", "--output", "b", "--kind", "fasta"]
        )
        .kind
    )


def test_feature_lines_need_no_id_column_and_preserve_precision(
    spark, tmp_path, short_ranges
):
    values = np.random.default_rng(0).normal(size=(40, 2)) * [1e-300, 1e300]
    valid_text = "".join(
        f"{a!r},{i % 2},{b!r}\r\n" for i, (a, b) in enumerate(values.tolist())
    )
    invalid_lines = [
        ",1,2",
        "1,1",
        "1,1,1,1",
        "nan,1,2",
        "1,1,1e999",
        "1d,0,1",
        "1,2,1",
        "1,,1",
        '"1,1",1',
    ]
    (tmp_path / "part-0.csv").write_text('"a,1",label,b\r\n' + valid_text, newline="")
    (tmp_path / "part-1.csv").write_text(
        '"a,1",label,b\n' + "\n".join(invalid_lines) + '\n\n"5", 1.0 ,-6\n'
    )
    feature_names, lines_df = read_feature_lines(spark, str(tmp_path))
    result = fetched(lines_df, "line_no")
    assert feature_names == ["a,1", "b"] and result.line_no.tolist() == [
        *range(1, 50),
        51,
    ]
    assert result.text[~result.ok].tolist() == invalid_lines and result.label[
        result.ok
    ].tolist() == [0, 1] * 20 + [1]
    assert np.array_equal(np.vstack(result.features[result.ok]), [*values, [5, -6]])
    with pytest.raises(ValueError, match="one column 'class'"):
        read_feature_lines(spark, str(tmp_path), "class")
