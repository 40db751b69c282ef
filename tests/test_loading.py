"""Tests for CSV loading, using synthetic data that is deliberately malformed in places."""

import pytest

from tests.comparison import assert_same_rows
from wagecurve import Dataset
from wagecurve.plans import loading, market_rates
from wagecurve.schema import CSV_ARCHIVE_SCHEMA
from wagecurve.sources.csv_archive import unpack_archive
from wagecurve.sources.csv_reader import read_records
from wagecurve.sources.csv_writer import export_csv

SAMPLE_CSV = '''id,work_year,job_title,salary_in_usd,company_location,note
1,2022,Data Analyst,8000,IN,007
2,2023,"Analyst, ""BI""",9000.0,NA,"two
lines"

3,2023,Аналитик,,DE, padded
4,20x3,Data Analyst,abc,IN,not a number
5,2023,Data Analyst,1.5,IN,fraction
'''


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()

    def write_csv_files(**files: str) -> str:
        for name, text in files.items():
            (folder / f"{name}.csv").write_text(text)
        return str(folder)

    return write_csv_files


def test_load_preserves_text_and_quarantines_invalid_rows(warehouse, inbox):
    loading.load_csv(warehouse, inbox(a=SAMPLE_CSV, b="id,work_year\n6,2023\n7\n"))
    assert_same_rows(
        warehouse.table("salaries").select(
            "id", "job_title", "salary_in_usd", "company_location", "note"
        ),
        [
            (1, "Data Analyst", 8000, "IN", "007"),
            (2, 'Analyst, "BI"', 9000, "NA", "two\nlines"),
            (3, "Аналитик", None, "DE", " padded"),
        ],
    )
    assert_same_rows(
        warehouse.table("salaries_quarantine").select(
            "file_name", "record_no", "reason", "bad_columns"
        ),
        [
            ("a.csv", 5, "bad_integer", "work_year,salary_in_usd"),
            ("a.csv", 6, "bad_integer", "salary_in_usd"),
            ("b.csv", 1, "file_refused", None),
            ("b.csv", 2, "malformed_row", None),
        ],
    )


def test_load_preserves_unknown_columns_with_any_name(warehouse, inbox):
    loading.load_csv(
        warehouse, inbox(a="id,ID,,a.b `c`,reason,id\n1,u,v,w,x,y\n"), "odd"
    )
    row = warehouse.table("odd").first().asDict()
    assert {name: value for name, value in row.items() if value} == {
        "id": 1,
        "ID_": "u",
        "_2": "v",
        "a.b `c`": "w",
        "reason": "x",
        "id_5": "y",
    }


def test_malformed_row_rejects_entire_multipart_file(spark, warehouse, tmp_path):
    files = {1: ["id", "1", "2", "3", "4,wide", "5"], 2: ["id", "6", "7", "8"]}
    archive = [
        (id_, i, line) for id_, lines in files.items() for i, line in enumerate(lines)
    ]
    folder = unpack_archive(
        spark.createDataFrame(archive, CSV_ARCHIVE_SCHEMA), str(tmp_path / "in"), 2
    )
    loading.load_csv(warehouse, folder)
    assert_same_rows(warehouse.table("salaries").select("id"), [(6,), (7,), (8,)])


def test_standalone_files_with_part_names_are_rejected_individually(
    warehouse, tmp_path
):
    source_dir = tmp_path / "in" / "acme"
    source_dir.mkdir(parents=True)
    (source_dir / "part-1.csv").write_text("id,level\n1,EN\n2,007\n")
    (source_dir / "part-2.csv").write_text("id,level\n3,EN\n4\n")
    loading.load_csv(warehouse, str(source_dir.parent), "levels")
    assert warehouse.table("levels").dtypes == [("id", "bigint"), ("level", "string")]
    assert_same_rows(warehouse.table("levels"), [(1, "EN"), (2, "007")])


def test_load_by_header_creates_one_table_per_distinct_header(spark, warehouse, inbox):
    warehouse.replace("t_2", spark.range(1))
    folder = inbox(
        f1="a,A\n1,2\n",
        f2="id,x.y\n1,u\nbad,v\n",
        f3="x.y,id\n",
        f4='"id","x.y"\n2,""\n',
        f5="id,\n3,w\n",
    )
    assert loading.load_by_header(warehouse, folder, "t") == {"t_1": 2, "t_3": 3}
    assert_same_rows(warehouse.table("t_1"), [(1, "u"), (2, None)])
    assert warehouse.table("t_3").dtypes == [("x.y", "string"), ("id", "bigint")]
    assert_same_rows(
        warehouse.table("t_quarantine").select("file_id", "reason"),
        [(1, "bad_header"), (5, "bad_header")],
    )
    assert_same_rows(warehouse.table("t_1_quarantine").select("csv_text"), [("bad,v",)])


def test_append_maps_columns_by_position_and_does_not_deduplicate(
    spark, warehouse, inbox
):
    warehouse.replace("pay", spark.sql("SELECT 1L AS id, 'kept' AS job_title"))
    folder = inbox(a="job_title,id\n2,added\n", narrow="id\n3\n")
    loading.append_csv(warehouse, folder, "pay")
    loading.append_csv(warehouse, folder, "pay")
    assert_same_rows(warehouse.table("pay"), [(1, "kept"), (2, "added"), (2, "added")])


def test_export_round_trips_with_empty_strings_as_null(
    spark, warehouse, messy_folder, tmp_path
):
    salaries = Dataset(spark, messy_folder)["salaries"]
    for num_files in (3, 2):
        export_csv(salaries.repartition(num_files), str(tmp_path / "out"))
    loading.load_csv(warehouse, str(tmp_path / "out"))
    assert_same_rows(warehouse.table("salaries"), salaries.replace("", None).collect())


def test_upsert_is_idempotent_and_later_files_take_precedence(warehouse, inbox):
    folder = inbox(
        week9="id,job_title\n1,early\n,nobody\n", week10="id,job_title\n1,late\n"
    )
    assert_same_rows(
        loading.upsert_csv(warehouse, folder).select("id", "outcome"), [(1, "insert")]
    )
    assert_same_rows(
        loading.upsert_csv(warehouse, folder).select("id", "outcome"),
        [(1, "unchanged")],
    )
    assert_same_rows(
        warehouse.table("salaries").select("id", "job_title"), [(1, "late")]
    )


def test_unique_load_inserts_first_record_per_new_id(spark, warehouse, inbox):
    warehouse.replace("salaries", spark.sql("SELECT 1L AS id, 'stored' AS job_title"))
    folder = inbox(a="id,job_title\n1,taken\n2,first\n2,second\n,x\n,x\n3\n")
    loading.load_unique_records(warehouse, read_records(spark, folder))
    assert_same_rows(
        warehouse.table("salaries"),
        [(1, "stored"), (2, "first"), (None, "x"), (None, "x")],
    )
    assert_same_rows(
        warehouse.table("salaries_quarantine").select("csv_text", "reason"),
        [("1,taken", "id_exists"), ("2,second", "id_repeated"), ("3", "malformed_row")],
    )


def test_deduplication_accounts_for_every_row(spark, messy_folder, messy):
    warehouse = Dataset(spark, messy_folder).working_copy("salaries")
    loading.deduplicate_table(warehouse)
    total_copies = sum(
        row.n_copies for row in warehouse.table("salaries_correct").collect()
    )
    quarantined = warehouse.table("salaries_correct_quarantine").collect()
    assert total_copies + len(quarantined) == len(messy["salaries"])
    assert {row.reason for row in quarantined} == {"null_id", "conflicting_id"}


def test_upload_infers_types_from_all_files_and_replaces_the_table(
    spark, warehouse, inbox
):
    warehouse.replace("avg_salaries", spark.range(3))
    folder = inbox(
        a="n,pay,land,code\n 1 ,5,NA,007\n2,6\n3,7,US,1,wide\n",
        b="pay,n,blank\n7.5,3,\n",
    )
    for _ in range(2):
        market_rates.upload_csv(warehouse, folder, text_columns=["code"])
    table = warehouse.table("avg_salaries")
    assert dict(table.dtypes) == {
        "n": "bigint",
        "pay": "double",
        "land": "string",
        "code": "string",
        "blank": "string",
    }
    assert_same_rows(
        table.select("n", "pay", "land", "code"),
        [(1, 5.0, "NA", "007"), (2, 6.0, None, None), (3, 7.5, None, None)],
    )
