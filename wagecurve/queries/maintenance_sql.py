"""DuckDB reference SQL for the queries in ``maintenance``: a full rebuild after the changes."""

from wagecurve.queries.shared_sql import (
    GROUP,
    MEANS_CTE,
    NEW_VALUES,
    SALARY_COLUMNS,
    changed_means_cte,
    apply_changes_sql,
    validated_salary_records_cte,
    means_cte,
)


def _rebuild_means_sql(
    salary_condition: str = "false", level_condition: str = "false"
) -> str:
    ctes = changed_means_cte(salary_condition, level_condition)
    return f"WITH {ctes} SELECT {GROUP}, salary_in_usd FROM new_means"


MAINTAIN_MEAN_SALARIES = _rebuild_means_sql("true", "true")
MAINTAIN_ON_SALARY_INSERT = _rebuild_means_sql(salary_condition="op = 'insert'")
MAINTAIN_ON_SALARY_UPDATE = _rebuild_means_sql(salary_condition="op = 'update'")
MAINTAIN_ON_SALARY_DELETE = _rebuild_means_sql(salary_condition="op = 'delete'")
MAINTAIN_ON_LEVEL_INSERT = _rebuild_means_sql(level_condition="op = 'insert'")
MAINTAIN_ON_LEVEL_UPDATE = _rebuild_means_sql(level_condition="op = 'update'")
MAINTAIN_ON_LEVEL_DELETE = _rebuild_means_sql(level_condition="op = 'delete'")

MERGE_SALARY_CHANGES = f"WITH {changed_means_cte()} SELECT * FROM new_salaries"

LOAD_CSV_AND_UPDATE_MEANS = f"""
WITH {validated_salary_records_cte()},
grown AS (
    SELECT *, false AS added FROM salaries UNION ALL SELECT {SALARY_COLUMNS}, true FROM loaded),
{means_cte("grown", "experience_levels")}
SELECT {GROUP}, avg(salary_in_usd) AS salary_in_usd, count(*) FILTER (added) AS n_added
FROM pairs GROUP BY {GROUP}
"""

DELETE_CHANGED_MEANS = f"""
WITH {MEANS_CTE},
named AS (
    SELECT old_row.job_title, old_row.work_year, old_row.company_location, level
    FROM salary_changes JOIN experience_levels ON id = old_id WHERE op IN ('update', 'delete'))
SELECT {GROUP}, salary_in_usd FROM means ANTI JOIN named USING ({GROUP})
"""

_MEANS_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT {write_no}::BIGINT AS write_no, {GROUP}, n_rows, salary_in_usd FROM {state}_means"
    for write_no, state in enumerate(
        ("grown", "merged", "changed", "restored", "new"), start=1
    )
)

MEANS_FOLLOW_EVERY_WRITE = f"""
WITH {validated_salary_records_cte()}, {changed_means_cte()},
grown AS (SELECT * FROM salaries UNION ALL SELECT {SALARY_COLUMNS} FROM loaded),
winners AS (
    SELECT {SALARY_COLUMNS} FROM checked WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1),
merged AS (SELECT * FROM grown ANTI JOIN winners USING (id) UNION ALL SELECT * FROM winners),
changed AS ({apply_changes_sql("merged", "salary_changes", NEW_VALUES, "true")}),
{means_cte("grown", "experience_levels", "grown_")},
{means_cte("merged", "experience_levels", "merged_")},
{means_cte("changed", "new_levels", "changed_")},
{means_cte("salaries", "new_levels", "restored_")}
{_MEANS_SNAPSHOTS}
"""
