"""Test mean salaries against hand-computed values, before and after individual changes."""

import pytest

from tests.comparison import assert_same_rows
from tests.messy_tables import write_tables
from wagecurve import Dataset
from wagecurve.operators.means import mean_salaries
from wagecurve.queries.audits import legacy_mean_drift
from wagecurve.queries.maintenance import maintain_mean_salaries
from wagecurve.schema import SALARY

COHORT = {"job_title": "Data Analyst", "work_year": 2023, "company_location": "IN"}

# ID 12 has no level, 13 has a null title, 14 has a null salary and 99 has no salary row.
TABLES = {
    "salaries": [
        {"id": 4, **COHORT, SALARY: 18_000},
        {"id": 5, **COHORT, SALARY: 22_000},
        {"id": 8, **COHORT, SALARY: 50_000},
        {"id": 12, **COHORT, SALARY: 30_000},
        {"id": 13, **COHORT, "job_title": None, SALARY: 1000},
        {"id": 14, **COHORT, SALARY: None},
    ],
    "experience_levels": [
        {"id": id_, "level": level}
        for id_, level in {
            4: "EN",
            5: "EN",
            8: "SE",
            13: "EN",
            14: "EN",
            99: "EX",
        }.items()
    ],
}
BASELINE_MEANS = {"EN": 20_000.0, "SE": 50_000.0}


def salary(old_id, new_id, new_salary=None) -> tuple[str, dict]:
    row = {**COHORT, SALARY: new_salary}
    return "salary_changes", {"old_id": old_id, "new_id": new_id, "new_row": row}


def level(old_id, new_id, new_level=None) -> tuple[str, dict]:
    return "level_changes", {"old_id": old_id, "new_id": new_id, "new_level": new_level}


CASES = {
    "a waiting level gets its salary": (
        [salary(None, 99, 70_000)],
        {**BASELINE_MEANS, "EX": 70_000.0},
    ),
    "inserts without a partner": (
        [salary(None, 15, 1), level(None, 98, "EN")],
        BASELINE_MEANS,
    ),
    "the last member leaves": ([salary(8, None)], {"EN": 20_000.0}),
    "only a null salary remains": (
        [salary(4, None), salary(5, None)],
        {**BASELINE_MEANS, "EN": None},
    ),
    "a level is corrected": ([level(5, 5, "SE")], {"EN": 18_000.0, "SE": 36_000.0}),
    "a level moves to another id": (
        [level(5, 12, "EN")],
        {**BASELINE_MEANS, "EN": 24_000.0},
    ),
    "one id changes in both tables": (
        [salary(5, 5, 10_000), level(5, 5, "SE")],
        {"EN": 18_000.0, "SE": 30_000.0},
    ),
}


def test_means_exclude_unmatched_rows_null_keys_and_null_salaries(spark, tmp_path):
    means = mean_salaries(
        *Dataset(spark, write_tables(TABLES, tmp_path)).salaries_and_levels()
    )
    assert_same_rows(
        means.select("level", SALARY, "n_rows", "n_salaries"),
        [("EN", 20_000.0, 3, 2), ("SE", 50_000.0, 1, 1)],
    )


def test_means_preserve_fractional_salaries_and_treat_nan_as_null(spark, tmp_path):
    salaries, levels = Dataset(
        spark, write_tables(TABLES, tmp_path)
    ).salaries_and_levels()
    fractional = salaries.withColumn(SALARY, salaries[SALARY] + 0.25).fillna(
        float("nan"), [SALARY]
    )
    means = mean_salaries(fractional, levels).select("level", SALARY)
    assert_same_rows(means, [("EN", 20_000.25), ("SE", 50_000.25)])


def build_tables_with_changes(changes: list[tuple[str, dict]]) -> dict:
    tables = {**TABLES, "salary_changes": [], "level_changes": []}
    for seq, (feed, change) in enumerate(changes):
        op = (
            "delete"
            if not change["new_id"]
            else "update" if change["old_id"] else "insert"
        )
        tables[feed].append({"seq": seq, "op": op, **change})
    return tables


@pytest.mark.parametrize(("changes", "expected"), CASES.values(), ids=CASES)
def test_means_after_changes(spark, tmp_path, changes, expected):
    means = maintain_mean_salaries(
        spark, write_tables(build_tables_with_changes(changes), tmp_path)
    )
    assert_same_rows(means.select("level", SALARY), expected.items())


def test_legacy_drift_reports_stale_and_obsolete_means(spark, tmp_path):
    tables = build_tables_with_changes([level(None, 12, "EN"), salary(8, None)])
    tables["salary_changes"][0]["old_row"] = COHORT
    drift = legacy_mean_drift(spark, write_tables(tables, tmp_path))
    assert_same_rows(
        drift.select("level", "issue", "stored_mean", "true_mean", "written_by"),
        [
            ("EN", "stale", 30_000.0, 70_000 / 3, "level_insert"),
            ("SE", "obsolete", None, None, "salary_delete"),
        ],
    )
