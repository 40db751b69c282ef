import csv
import gzip
import io
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.messy_tables import EDGE_CASE_TITLES
from wagecurve import Dataset
from wagecurve.functions.csv_text import split_fields
from wagecurve.operators.numbering import sort_and_number
from wagecurve.sources.csv_reader import read_records, scan_files
from wagecurve.sources.csv_writer import export_csv
from wagecurve.sources.folders import Folder


def parse_csv(text: str) -> list[list[str]]:
    return [fields or [""] for fields in csv.reader(io.StringIO(text, newline=""))]


def read_exported_files(export_path: str) -> list[str]:
    files = sorted(Path(export_path.removeprefix("file:")).glob("part-*"))
    return [file.read_bytes().decode() for file in files]


@pytest.fixture(params=[97, 2**20])
def any_split_size(request, configure):
    """Run with many input splits per file and with one; each split spans many Arrow batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.files.minPartitionNum": 1,
        }
    )


@pytest.mark.usefixtures("any_split_size")
def test_records_are_independent_of_split_boundaries(spark, tmp_path):
    # Synthetic input with stray and unclosed quotes, blank lines, and a field longer than a split.
    rng = random.Random(5)
    tokens = ["a", "é", ",", ",", '"', "\n", "\r\n"]
    texts = {f"{i}.csv": "".join(rng.choices(tokens, k=900)) + "z" for i in range(3)}
    texts["long.csv"] = (
        'a,b\n1,"' + "no quotes here\n" * 30 + "x" * 400 + '"\n2,5" disk\n'
    )
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())

    result_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        result_df.select("file_name", "record_no", split_fields(F.col("csv_text"))),
        [
            (name, record_no, fields)
            for name, text in texts.items()
            for record_no, fields in enumerate(parse_csv(text))
        ],
    )


@pytest.mark.usefixtures("any_split_size")
def test_handles_special_file_names_byte_order_marks_and_compression(spark, tmp_path):
    folder = tmp_path / "in box"
    (folder / "sub").mkdir(parents=True)
    (folder / "a+b 50% [x]{y}.csv").write_text("\N{BYTE ORDER MARK}id\n1\n")
    (folder / "sub" / "delivery-0042.csv.gz").write_bytes(gzip.compress(b"id\n2"))
    (folder / "plain.csv").write_text("id\n")
    names = ["a+b 50% [x]{y}.csv", "plain.csv", "sub/delivery-0042.csv.gz"]

    assert {row.file_name for row in read_records(spark, str(folder)).collect()} == set(
        names
    )
    selected_files = scan_files(spark.read, Folder(spark, str(folder))).filter(
        "file_name != 'plain.csv'"
    )
    assert_same_rows(
        read_records(spark, str(folder), only=selected_files),
        [
            (names[0], 50, 0, "id"),
            (names[0], 50, 1, "1"),
            (names[2], 42, 0, "id"),
            (names[2], 42, 1, "2"),
        ],
    )
    assert_same_rows(
        read_records(spark, str(folder / "plain.csv")), [("plain.csv", None, 0, "id")]
    )


@pytest.mark.usefixtures("any_split_size")
def test_malformed_input_is_read_consistently_across_file_sizes(spark, tmp_path):
    # Deliberately malformed input: an invalid UTF-8 byte and an unterminated final quote.
    for padding_lines in (0, 200):
        (tmp_path / f"{padding_lines}.csv").write_bytes(
            b"x\n" * padding_lines + b'caf\xe9\n"open\nend\n'
        )
    result_df = read_records(spark, str(tmp_path)).filter("csv_text != 'x'")
    expected = ["caf\N{REPLACEMENT CHARACTER}".encode(), b'"open\nend']
    assert_same_rows(
        result_df.selectExpr("binary(csv_text)"), [(text,) for text in expected] * 2
    )


def test_skips_files_older_than_selected_files(spark, tmp_path):
    (tmp_path / "old.csv.gz").write_text("made up to fail if it is read")
    os.utime(tmp_path / "old.csv.gz", (0, 1))
    (tmp_path / "new.csv").write_text("id\n")
    selected_files = scan_files(spark.read, Folder(spark, str(tmp_path))).filter(
        "file_name = 'new.csv'"
    )
    assert_same_rows(
        read_records(spark, str(tmp_path), only=selected_files),
        [("new.csv", None, 0, "id")],
    )


def test_export_matches_stdlib_csv_writer(spark, tmp_path, messy_folder):
    salaries = Dataset(spark, messy_folder)["salaries"]
    texts = read_exported_files(export_csv(salaries.repartition(3), str(tmp_path)))

    actual = []
    for text in texts:
        header, *records = parse_csv(text)
        buffer = io.StringIO(newline="")
        csv.writer(buffer).writerows([header, *records])
        assert header == salaries.columns and text == buffer.getvalue()
        actual += records
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in salaries.collect()
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "shape", ["local", "one partition", "sparse", "limited", "empty"]
)
def test_every_exported_file_has_one_header(spark, tmp_path, shape):
    df = spark.createDataFrame(pa.table({"a.b": ["x", None, "y"]}))
    df = {
        "local": df,
        "one partition": df.repartition(1),
        "sparse": df.repartitionById(4, F.lit(2)),
        "limited": df.repartition(2).limit(3),
        "empty": df.limit(0),
    }[shape]
    files = [
        parse_csv(text) for text in read_exported_files(export_csv(df, str(tmp_path)))
    ]
    assert files and all(records[0] == ["a.b"] for records in files)
    values = sorted(record for records in files for record in records[1:])
    assert values == ([] if shape == "empty" else [[""], ["x"], ["y"]])


def test_export_replaces_previous_output_only_on_success(spark, tmp_path):
    export_csv(spark.range(5), str(tmp_path))
    export_path = export_csv(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        export_csv(spark.range(1).select(F.raise_error("broken")), str(tmp_path))
    assert "".join(read_exported_files(export_path)).replace("id\r\n", "") == "0\r\n"
    records = read_records(spark, str(tmp_path)).filter("record_no > 0")
    assert_same_rows(records.select("csv_text"), [("0",)])


def test_export_does_not_overwrite_user_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))


def test_export_preserves_sort_order_across_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    keys = [
        (title, year) for title in EDGE_CASE_TITLES[1:] for year in (2024, 23, 2019)
    ]
    numbered_df = sort_and_number(
        spark.createDataFrame(keys, "title string, year long"), ["title", "year"]
    )

    texts = read_exported_files(export_csv(numbered_df, str(tmp_path)))
    assert len(texts) > 3
    assert [record for text in texts for record in parse_csv(text)[1:]] == [
        [title, str(year), str(i)] for i, (title, year) in enumerate(sorted(keys))
    ]
