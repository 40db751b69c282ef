from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from wagecurve import cli


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args) -> str:
        cli.main(["--warehouse", warehouse.root, *map(str, args)])
        return capsys.readouterr().out.strip()

    return run_command


def test_csv_to_chart_end_to_end(run, tmp_path):
    records = "".join(
        f"{t},Data Analyst,IN,{2022 + t},{1000 * 2**t}\n" for t in range(3)
    )
    (tmp_path / "pay.csv").write_text(
        "id,job_title,company_location,work_year,salary_in_usd\n" + records
    )
    (tmp_path / "levels.csv").write_text("id,level\n0,EN\n1,EN\n2,EN\n")

    run("load", tmp_path / "pay.csv")
    run("upload", tmp_path / "levels.csv", "--table", "experience_levels")
    run("rebuild-means")
    run("fit", "--base-year", 2023)
    assert "rank_deficient" in run("sql", "SELECT status FROM trend_models")
    chart_path = run("chart", "IN", "Data Analyst", "EN", tmp_path / "charts")
    assert Path(chart_path).name == "IN_Data_Analyst_EN_log_salary_model.svg"
    no_data_message = run("chart", "FR", "Data Analyst", "EN", tmp_path / "charts")
    assert no_data_message == "No chart: there is no data"
    assert run("export", "salaries", tmp_path / "out").endswith("out/current")


def test_changes_and_queries_on_attached_tables(run, warehouse, messy_folder):
    for table in ("salaries", "experience_levels"):
        run("attach", table, f"{messy_folder}/{table}.parquet")
    feed_paths = [
        f"{messy_folder}/{feed}_changes.parquet" for feed in ("salary", "level")
    ]
    run(
        "apply-changes",
        "--salary-changes",
        feed_paths[0],
        "--level-changes",
        feed_paths[1],
    )
    run("compact", "avg_salaries_with_level")
    run("--into", "rebuilt", "means-at", messy_folder, "2030-01-01")
    incremental_df = warehouse.table("avg_salaries_with_level")
    assert_same_rows(incremental_df, warehouse.table("rebuilt").collect())
    assert "conflicting_levels" in run("query", "join_coverage_audit", messy_folder)
