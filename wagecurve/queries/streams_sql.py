"""DuckDB reference SQL for the queries in ``streams``: the batch equivalent over all input rows."""

from wagecurve.queries.maintenance_sql import MAINTAIN_MEAN_SALARIES
from wagecurve.queries.shared_sql import (
    FORECAST_COLUMNS,
    GROUP,
    MEANS_CTE,
    SALARY_COLUMNS,
    changed_means_cte,
    validated_salary_records_cte,
    fits_cte,
)
from wagecurve.queries.trends_sql import REQUEST_ANSWERS_CTE

STREAM_LOAD_SALARIES_CSV = f"""
WITH {validated_salary_records_cte()} SELECT file_id, {SALARY_COLUMNS} FROM checked WHERE reason IS NULL
"""

STREAM_MEAN_APPEND = (
    f"WITH {MEANS_CTE} SELECT {GROUP}, n_salaries, salary_in_usd FROM means"
)

STREAM_ANSWER_REQUESTS = (
    f"WITH {REQUEST_ANSWERS_CTE} SELECT request_id, status, forecast FROM answers"
)

STREAM_MAINTAIN_MEANS = MAINTAIN_MEAN_SALARIES

STREAM_TREND_REFRESH = f"""
WITH {changed_means_cte()}, {fits_cte("new_means")} SELECT {FORECAST_COLUMNS} FROM fits
"""

STREAM_PAIR_INSERTS = """
SELECT DISTINCT paid.seq AS salary_seq, levelled.seq AS level_seq, new_id AS id, new_row.job_title,
       new_row.work_year, new_row.company_location, new_level AS level, new_row.salary_in_usd
FROM salary_changes AS paid JOIN level_changes AS levelled USING (new_id, op)
WHERE op = 'insert'
  AND abs(epoch_us(paid.changed_at) - epoch_us(levelled.changed_at)) <= 86400000000
"""

STREAM_CHANGE_ACTIVITY = """
SELECT feed, make_timestamp(epoch_us(changed_at))::DATE AS change_day, op,
       count(DISTINCT seq) AS n_changes, count(*) - n_changes AS n_repeats,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (SELECT 'salary_changes' AS feed, * FROM salary_changes
      UNION ALL BY NAME SELECT 'level_changes' AS feed, * FROM level_changes)
GROUP BY feed, change_day, op
"""
