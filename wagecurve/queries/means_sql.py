"""DuckDB reference SQL for the queries in ``means``."""

from wagecurve.queries.shared_sql import (
    COHORT_COLUMNS,
    GROUP,
    HAS_COHORT_KEY,
    MEANS_CTE,
    SERIES_COLUMNS,
)

REBUILD_MEAN_SALARIES = f"WITH {MEANS_CTE} SELECT {GROUP}, salary_in_usd FROM means"

SQL_SALARY_LEVELS = f"""
SELECT {COHORT_COLUMNS}, salary_in_usd, level FROM salaries JOIN experience_levels USING (id)
"""

EXPORT_MEANS_SORTED = f"""
WITH {MEANS_CTE}
SELECT {GROUP}, salary_in_usd, row_number() OVER (ORDER BY {GROUP}) - 1 AS row_no FROM means
"""

MEANS_BY_YEAR_COUNTRY_TITLE = f"""
SELECT {COHORT_COLUMNS}, count(*) AS n_rows, count(salary_in_usd) AS n_salaries,
       avg(salary_in_usd) AS salary_in_usd
FROM salaries WHERE {HAS_COHORT_KEY} GROUP BY {COHORT_COLUMNS}
"""

MEANS_ROLLUP = f"""
WITH {MEANS_CTE}
SELECT grouping({SERIES_COLUMNS}) AS grain, {GROUP}, count(salary_in_usd) AS n_salaries,
       avg(salary_in_usd) AS salary_in_usd
FROM pairs GROUP BY work_year, CUBE ({SERIES_COLUMNS})
"""

LEVEL_PAY_STEPS = f"""
WITH {MEANS_CTE}
SELECT {COHORT_COLUMNS},
       max(salary_in_usd) FILTER (level = 'EN') AS mean_en,
       max(salary_in_usd) FILTER (level = 'MI') AS mean_mi,
       max(salary_in_usd) FILTER (level = 'SE') AS mean_se,
       max(salary_in_usd) FILTER (level = 'EX') AS mean_ex,
       if(mean_mi > 0 AND mean_en > 0, mean_mi / mean_en, NULL) AS step_mi,
       if(mean_se > 0 AND mean_mi > 0, mean_se / mean_mi, NULL) AS step_se,
       if(mean_ex > 0 AND mean_se > 0, mean_ex / mean_se, NULL) AS step_ex
FROM means WHERE level IN ('EN', 'MI', 'SE', 'EX') GROUP BY {COHORT_COLUMNS}
"""

LEVEL_DISAGREEMENT = """
SELECT experience_level, level, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share,
       avg(salary_in_usd) AS mean_salary, experience_level = level AS agrees
FROM salaries JOIN experience_levels USING (id)
WHERE experience_level IS NOT NULL AND level IS NOT NULL
GROUP BY experience_level, level
"""

MARKET_RATE_GAP = f"""
WITH own AS (
    SELECT {COHORT_COLUMNS}, count(*) AS n_salaries, avg(salary_in_usd) AS own_mean
    FROM salaries WHERE {HAS_COHORT_KEY} AND salary_in_usd IS NOT NULL GROUP BY {COHORT_COLUMNS}),
market AS (
    SELECT job_title, TRY_CAST(round_even(work_year, 0) AS BIGINT) AS work_year, company_location,
           count(*) AS n_rates, avg(salary_in_usd) AS market_mean
    FROM market_rates
    WHERE isfinite(work_year) AND isfinite(salary_in_usd) AND salary_in_usd > 0 GROUP BY 1, 2, 3)
SELECT own.*, coalesce(n_rates, 0) AS n_rates, market_mean, own_mean / market_mean AS ratio
FROM own LEFT JOIN market USING ({COHORT_COLUMNS})
"""

APPROX_SALARY_QUANTILES = f"""
WITH {MEANS_CTE},
sorted AS (
    SELECT {GROUP}, count(salary_in_usd) AS n, list(salary_in_usd ORDER BY salary_in_usd) AS paid
    FROM pairs GROUP BY {GROUP})
SELECT {GROUP}, n AS n_salaries,
       paid[(n * 10 + 99) // 100] AS p10, paid[(n * 25 + 99) // 100] AS p25,
       paid[(n * 50 + 99) // 100] AS p50, paid[(n * 75 + 99) // 100] AS p75,
       paid[(n * 90 + 99) // 100] AS p90
FROM sorted
"""

SALARY_OUTLIERS = f"""
WITH {MEANS_CTE},
centres AS (
    SELECT {GROUP}, median(salary_in_usd) AS group_median, avg(salary_in_usd) AS group_mean
    FROM pairs GROUP BY {GROUP} HAVING count(salary_in_usd) >= 5)
SELECT id, {GROUP}, salary_in_usd, group_median, group_mean
FROM pairs JOIN centres USING ({GROUP})
WHERE salary_in_usd > 3 * group_median OR 3 * salary_in_usd::HUGEINT < group_median
"""

COHORT_PEER_COMPARISON = f"""
WITH peers AS (SELECT *, count(*) OVER (PARTITION BY {COHORT_COLUMNS}) AS n_peers FROM salaries)
SELECT DISTINCT id, {GROUP}, salary_in_usd, n_peers,
       count(*) OVER (PARTITION BY {GROUP}) AS n_same_level,
       rank() OVER (PARTITION BY {GROUP} ORDER BY salary_in_usd NULLS LAST) - 1 AS n_paid_less
FROM peers JOIN (SELECT DISTINCT * FROM experience_levels) USING (id)
WHERE {HAS_COHORT_KEY} AND level IS NOT NULL
QUALIFY salary_in_usd IS NOT NULL
"""
