"""Row-by-row definitions in plain Python, to check the set-based jobs against."""

from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq

from wagecurve.schema import GROUP_KEY, SALARY, SALARY_VALUES_SCHEMA


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def get_key(row, names) -> tuple:
    return tuple(row[name] for name in names)


def group_rows(rows, names) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, names)].append(row)
    return dict(groups)


def pairs(salaries: list[dict], levels: list[dict]) -> list[dict]:
    """The joined rows that have a complete group key."""
    levels_by_id = group_rows((row for row in levels if row["id"] is not None), ["id"])
    joined = (
        {**paid, **listed}
        for paid in salaries
        for listed in levels_by_id.get((paid["id"],), [])
    )
    return [row for row in joined if None not in get_key(row, GROUP_KEY)]


def read_pairs(folder: str) -> list[dict]:
    return pairs(read_rows(folder, "salaries"), read_rows(folder, "experience_levels"))


def mean(rows) -> float | None:
    paid = [row[SALARY] for row in rows if row[SALARY] is not None]
    return fmean(paid) if paid else None


def means(salaries: list[dict], levels: list[dict]) -> list[tuple]:
    return [
        (*key, mean(rows))
        for key, rows in group_rows(pairs(salaries, levels), GROUP_KEY).items()
    ]


def deduplicate_and_sort_changes(changes: list[dict]) -> list[dict]:
    return [
        change
        for _, change in sorted({change["seq"]: change for change in changes}.items())
    ]


def get_row_image(change: dict, side: str) -> dict:
    """The old or new row of a change to either table."""
    if "new_level" in change:
        return {"id": change[f"{side}_id"], "level": change[f"{side}_level"]}
    values = change[f"{side}_row"] or dict.fromkeys(SALARY_VALUES_SCHEMA.names)
    return {"id": change[f"{side}_id"], **values}


def apply_change(table: list[dict], change: dict) -> list[dict]:
    named = {change["old_id"], change["new_id"]} - {None}
    kept = [row for row in table if row["id"] not in named]
    return kept if change["new_id"] is None else [*kept, get_row_image(change, "new")]


def apply_changes(table: list[dict], changes: list[dict]) -> list[dict]:
    for change in deduplicate_and_sort_changes(changes):
        table = apply_change(table, change)
    return table
