"""Test that incrementally maintained tables match a row-by-row replay and full rebuild."""

import os
import random
from pathlib import Path

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from wagecurve import Dataset
from wagecurve.models.trend import fit_trends
from wagecurve.plans import forecast_run, loading, market_rates, means, trends, upkeep
from wagecurve.schema import (
    GROUP_KEY,
    LEVEL_CHANGES_SCHEMA,
    MEANS_TABLE,
    MODELS_TABLE,
    SALARY,
    SALARY_CHANGES_SCHEMA,
)
from wagecurve.sources.csv_reader import read_records
from wagecurve.streaming.ingest import stream_csv_files


@pytest.fixture
def stocked(spark, messy_folder):
    return Dataset(spark, messy_folder).working_copy("salaries", "experience_levels")


def read_stored_means(warehouse):
    return warehouse.table(MEANS_TABLE).select(*GROUP_KEY, SALARY)


@pytest.mark.parametrize("keep_unfitted", [False, True])
def test_out_of_order_and_redelivered_batches_match_full_rebuild(
    spark, stocked, messy, keep_unfitted
):
    means.rebuild_means(stocked)
    trends.fit_models(stocked, keep_unfitted=keep_unfitted)
    rng = random.Random(2)
    feeds = [
        (rng.sample(messy[name], len(messy[name])), schema)
        for name, schema in (
            ("salary_changes", SALARY_CHANGES_SCHEMA),
            ("level_changes", LEVEL_CHANGES_SCHEMA),
        )
    ]
    for batch in (0, 1, 2, 0):
        trends.refresh_models(
            stocked,
            *(spark.createDataFrame(rows[batch::3], schema) for rows, schema in feeds),
        )

    salaries = brute_force.apply_changes(messy["salaries"], messy["salary_changes"])
    levels = brute_force.apply_changes(
        messy["experience_levels"], messy["level_changes"]
    )
    assert_same_rows(stocked.table("salaries"), [row.values() for row in salaries])
    assert_same_rows(
        stocked.table("experience_levels"), [row.values() for row in levels]
    )
    assert_same_rows(read_stored_means(stocked), brute_force.means(salaries, levels))
    models = fit_trends(stocked.table(MEANS_TABLE)).collect()
    assert_same_rows(
        stocked.table(MODELS_TABLE), [row for row in models if row.n or keep_unfitted]
    )


def test_deleting_max_long_salary_preserves_mean_precision(spark, warehouse):
    max_long = 2**63 - 1
    salaries = [
        (id_, "A", 2024, "US", pay)
        for id_, pay in [(1, max_long), (1, max_long), (2, 3), (3, 4)]
    ]
    columns = ["id", "job_title", "work_year", "company_location", SALARY]
    warehouse.replace("salaries", spark.createDataFrame(salaries, columns))
    warehouse.replace(
        "experience_levels", spark.range(4).selectExpr("id", "'EN' AS level")
    )
    deletion = spark.createDataFrame(
        [{"seq": 1, "op": "delete", "old_id": 1}], SALARY_CHANGES_SCHEMA
    )
    means.maintain_means(warehouse, deletion)
    assert read_stored_means(warehouse).collect() == [("A", 2024, "US", "EN", 3.5)]


def test_means_are_rebuilt_after_writes_that_bypass_maintenance(
    spark, stocked, messy, messy_folder, tmp_path
):
    changes = Dataset(spark, messy_folder)["salary_changes"]
    means.invalidate_affected_means(stocked, changes)
    means.maintain_means(stocked, changes.limit(0))
    assert_same_rows(
        read_stored_means(stocked),
        brute_force.means(messy["salaries"], messy["experience_levels"]),
    )

    (tmp_path / "a.csv").write_text(
        "id,job_title,work_year,company_location\n7,New,2024,US\n"
    )
    loading.load_csv(stocked, str(tmp_path))
    means.maintain_means(stocked, changes.limit(0))
    assert read_stored_means(stocked).filter("job_title = 'New'").count() > 0


def test_every_write_operation_updates_means(spark, stocked, tmp_path, monkeypatch):
    salaries_dir = tmp_path / "pay"
    levels_dir = tmp_path / "levels"
    header = "id,job_title,work_year,company_location,salary_in_usd\n"
    csv_by_dir = {
        salaries_dir: header + "7,A,2024,US,5\n999,A,2024,US,9\n",
        levels_dir: "id,level\n999,EN\n7,X\n",
    }
    for folder, text in csv_by_dir.items():
        folder.mkdir()
        (folder / "1.csv").write_text(text)

    def assert_means_up_to_date() -> None:
        inputs = (stocked.table(name) for name in ("salaries", "experience_levels"))
        expected = brute_force.means(*(df.toArrow().to_pylist() for df in inputs))
        assert_same_rows(read_stored_means(stocked), expected)

    means.rebuild_means(stocked)
    with monkeypatch.context() as without_rebuilds:
        without_rebuilds.delattr(upkeep, "build_means")
        for write in (
            lambda: loading.load_unique_records(
                stocked, read_records(spark, str(salaries_dir))
            ),
            lambda: loading.append_csv(stocked, str(levels_dir), "experience_levels"),
            lambda: loading.load_csv(stocked, str(salaries_dir)),
            lambda: loading.upsert_csv(stocked, str(salaries_dir)),
            lambda: stream_csv_files(stocked, str(salaries_dir)).awaitTermination(),
        ):
            write()
            assert_means_up_to_date()
    market_rates.upload_csv(stocked, str(levels_dir), "experience_levels")
    assert_means_up_to_date()


def test_changes_are_reapplied_after_table_restore(spark, stocked, messy, messy_folder):
    data = Dataset(spark, messy_folder)
    means.maintain_means(stocked, data["salary_changes"])
    stocked.replace("salaries", data["salaries"])
    means.maintain_means(stocked, data["salary_changes"])
    salaries = brute_force.apply_changes(messy["salaries"], messy["salary_changes"])
    assert_same_rows(stocked.table("salaries"), [row.values() for row in salaries])


def test_single_id_change_accesses_one_partition_per_table(spark, warehouse, capsys):
    ids = spark.range(100_000)
    cohort = [
        "string(id % 500) AS job_title",
        "2024L AS work_year",
        "'US' AS company_location",
    ]
    warehouse.replace("salaries", ids.selectExpr("id", *cohort, f"id AS {SALARY}"))
    warehouse.replace("experience_levels", ids.selectExpr("id", "'EN' AS level"))

    def apply_batch(seq: int, *deleted_ids: int) -> None:
        values = {
            "job_title": "7",
            "work_year": 2024,
            "company_location": "US",
            SALARY: seq,
        }
        update = {
            "seq": seq,
            "old_id": 7,
            "new_id": 7,
            "new_row": values,
            "new_level": "EN",
        }
        rows = [update, *({"seq": -id_, "old_id": id_} for id_ in deleted_ids)]
        feeds = (
            spark.createDataFrame(rows, schema)
            for schema in (SALARY_CHANGES_SCHEMA, LEVEL_CHANGES_SCHEMA)
        )
        means.maintain_means(warehouse, *(feed.coalesce(1) for feed in feeds))

    apply_batch(1, *range(1000, 100_000, 1000))
    initial_partitions = warehouse.snapshot().folders()
    apply_batch(2)
    unchanged_partitions = initial_partitions & warehouse.snapshot().folders()
    assert (len(initial_partitions), len(unchanged_partitions)) == (5 * 8, 5 * 7)
    warehouse.table("salaries").explain()
    assert "Join" not in capsys.readouterr().out

    for folder in unchanged_partitions:
        for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
            file.write_text("made up to fail if it is read")
    apply_batch(3)
    series = spark.sql(
        "SELECT '7' AS job_title, 'US' AS company_location, 'EN' AS level"
    )
    stored_means = warehouse.snapshot().around(MEANS_TABLE, series, upkeep.BY_SERIES)
    expected_mean = (3 + sum(range(507, 100_000, 500))) / 200
    assert_same_rows(
        stored_means.filter("job_title = '7'").select(SALARY), [(expected_mean,)]
    )


def test_incremental_load_skips_processed_files(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    warehouse.replace("experience_levels", spark.sql("SELECT 1L AS id, 'EN' AS level"))
    header = "id,job_title,work_year,company_location,salary_in_usd\n"
    for name, pay, expected in [
        ("a", 10, (10.0, 1)),
        ("a", 10, (10.0, 0)),
        ("b", 30, (20.0, 1)),
    ]:
        (input_dir / f"{name}.csv").write_text(f"{header}1,A,2024,US,{pay}\n")
        updated = means.load_and_update_means(warehouse, str(input_dir))
        assert_same_rows(updated.select(SALARY, "n_added"), [expected])


def test_replaying_batches_does_not_duplicate_history(spark, warehouse, messy_folder):
    data = Dataset(spark, messy_folder)
    early_feeds = [feed.filter("batch_no <= 5") for feed in data.change_feeds()]
    means.record_mean_history(
        warehouse, *data.salaries_and_levels(), *data.change_feeds()
    )
    full_history = warehouse.table(means.MEAN_HISTORY_TABLE).collect()
    means.record_mean_history(warehouse, *data.salaries_and_levels(), *early_feeds)
    assert_same_rows(warehouse.table(means.MEAN_HISTORY_TABLE), full_history)


def test_forecast_run_resumes_without_repeating_completed_stages(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    records = "".join(f"1,A,US,{2022 + t},{1000 * 2**t}\n" for t in range(3))
    (input_dir / "a.csv").write_text(
        "id,job_title,company_location,work_year,salary_in_usd\n" + records
    )
    warehouse.replace("experience_levels", spark.sql("SELECT 1L AS id, 'EN' AS level"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(forecast_run, "ensure_models", raise_interrupt)
        forecast_run.run_forecast(warehouse, str(input_dir), output_dir)
    interrupted_snapshot = warehouse.snapshot()

    forecast = forecast_run.run_forecast(warehouse, str(input_dir), output_dir)
    assert_same_rows(forecast, [("A", "US", "EN", 2, 2.0, 128_000.0)])
    assert interrupted_snapshot.folders() < warehouse.snapshot().folders()
    assert warehouse.table("salaries").count() == 3

    completed_state = warehouse.snapshot().version, sorted(os.listdir(output_dir))
    forecast_run.run_forecast(warehouse, str(input_dir), output_dir)
    assert (
        warehouse.snapshot().version,
        sorted(os.listdir(output_dir)),
    ) == completed_state
