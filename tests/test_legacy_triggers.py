from itertools import product

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.messy_tables import generate_messy_tables, write_tables
from wagecurve.queries.changes import legacy_trigger_replay
from wagecurve.schema import COHORT_KEY

NULL_COHORT = (None, None, None)


class TriggerSimulator:
    """Simulate the legacy triggers, bugs included, updating the means one change at a time."""

    def __init__(self, salaries, levels):
        self.tables = {"salary": salaries, "level": levels}
        self.means = [
            (*row, "rebuild", None) for row in brute_force.means(salaries, levels)
        ]

    def fire(self, feed: str, change: dict) -> None:
        self.tables[feed] = brute_force.apply_change(self.tables[feed], change)
        self.stamp = (f"{feed}_{change['op']}", change["seq"])
        if feed == "level" and not self.passes_guard(change):
            return
        for side in {"insert": ["new"], "update": ["old", "new"], "delete": ["old"]}[
            change["op"]
        ]:
            write = self.write_group if feed == "salary" else self.write_cohort
            write(brute_force.get_row_image(change, side))

    def passes_guard(self, change: dict) -> bool:
        levels = {change["old_level"], change["new_level"]} - {None}
        has_salary = self.cohort_of(change["new_id"]) is not None
        return {
            "insert": has_salary,
            "update": has_salary and len(levels) == 2,
            "delete": True,
        }[change["op"]]

    def write_group(self, row: dict) -> None:
        cohort = brute_force.get_key(row, COHORT_KEY)
        level = min(set(self.levels_of(row["id"])) - {None}, default=None)
        self.store((*cohort, level), self.average([cohort], level, least_weight=0))

    def write_cohort(self, row: dict) -> None:
        cohort = self.cohort_of(row["id"])
        level = row["level"]
        if cohort and self.levels_of(row["id"]):
            all_cohorts = self.cohorts_of(row["id"])
            self.store(
                (*cohort, level), self.average(all_cohorts, level, least_weight=1)
            )
        else:
            self.remove((*(cohort or NULL_COHORT), level))
            self.store((*NULL_COHORT, level), None)

    def average(
        self, cohorts: list, level: str | None, least_weight: int
    ) -> float | None:
        weighted_rows = []
        for cohort, row in product(cohorts, self.tables["salary"]):
            if None not in cohort and brute_force.get_key(row, COHORT_KEY) == cohort:
                match_count = (
                    0 if level is None else self.levels_of(row["id"]).count(level)
                )
                weighted_rows += [row] * max(match_count, least_weight)
        return brute_force.mean(weighted_rows)

    def levels_of(self, id_) -> list:
        return [
            row["level"]
            for row in self.tables["level"]
            if id_ is not None and row["id"] == id_
        ]

    def cohorts_of(self, id_) -> list[tuple]:
        rows = [
            row for row in self.tables["salary"] if id_ is not None and row["id"] == id_
        ]
        return [brute_force.get_key(row, COHORT_KEY) for row in rows]

    def cohort_of(self, id_) -> tuple | None:
        def nulls_first(key: tuple) -> list:
            return [(part is not None, part) for part in key]

        return min(self.cohorts_of(id_), key=nulls_first, default=None)

    def remove(self, key: tuple) -> None:
        self.means = [row for row in self.means if None in key or row[:4] != key]

    def store(self, key: tuple, mean: float | None) -> None:
        self.remove(key)
        self.means.append((*key, mean, *self.stamp))


@pytest.mark.parametrize("seed", [1, 2])
def test_set_based_replay_matches_row_by_row_simulation(spark, tmp_path, seed):
    tables = generate_messy_tables(seed)
    simulator = TriggerSimulator(tables["salaries"], tables["experience_levels"])
    changes = [
        (feed, change)
        for feed in ("salary", "level")
        for change in brute_force.deduplicate_and_sort_changes(
            tables[f"{feed}_changes"]
        )
    ]
    for feed, change in sorted(changes, key=lambda pair: pair[1]["seq"]):
        simulator.fire(feed, change)
    assert_same_rows(
        legacy_trigger_replay(spark, write_tables(tables, tmp_path)), simulator.means
    )


def test_level_insert_for_duplicate_id_averages_all_its_cohorts(spark, tmp_path):
    base_row = {"id": 1, "work_year": 2024, "company_location": "US"}
    salary_by_job = {"A": 10, "B": 30}
    tables = {
        "salaries": [
            {**base_row, "job_title": job, "salary_in_usd": salary_by_job[job]}
            for job in salary_by_job
        ],
        "level_changes": [{"seq": 1, "op": "insert", "new_id": 1, "new_level": "EN"}],
    }
    result_df = legacy_trigger_replay(spark, write_tables(tables, tmp_path))
    assert_same_rows(result_df, [("A", 2024, "US", "EN", 20.0, "level_insert", 1)])
