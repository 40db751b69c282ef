"""DuckDB SQL equivalents of the queries in ``trends``."""

from wagecurve.queries.shared_sql import (
    FITS_CTE,
    FORECAST_COLUMNS,
    GROUP,
    MEANS_CTE,
    REPORTED_SLOPE,
    SERIES_COLUMNS,
    changed_means_cte,
    validated_salary_records_cte,
    values_differ,
    fits_cte,
    means_cte,
)

_CHART_KEY = f"{SERIES_COLUMNS}, base_year"

_EQUATION = "'ln(S) = ' || a::DECIMAL(18, 4) || 't + ' || b::DECIMAL(18, 4) AS equation"

_RESIDUALS_CTE = f"""
residuals AS (
    SELECT {SERIES_COLUMNS}, sum((y - a * t - b) ** 2) AS ssr, sum(t) AS t_sum, sum(t * t) AS t_squares
    FROM points JOIN fits USING ({SERIES_COLUMNS}) GROUP BY {SERIES_COLUMNS})"""

REQUEST_ANSWERS_CTE = f"""
{MEANS_CTE},
requests AS (SELECT * REPLACE (coalesce(base_year, 2022) AS base_year) FROM trend_requests),
requested AS (SELECT * FROM means JOIN (SELECT DISTINCT {_CHART_KEY} FROM requests) USING ({SERIES_COLUMNS})),
{fits_cte("requested", _CHART_KEY, "base_year")},
bases AS (
    SELECT {_CHART_KEY}, bool_or(work_year = base_year) AS has_base,
           max(salary_in_usd) FILTER (work_year = base_year) AS s0
    FROM requested GROUP BY {_CHART_KEY}),
answers AS (
    SELECT request_id, base_year,
           CASE WHEN has_base IS NULL THEN 'no_data'
                WHEN NOT has_base THEN 'no_baseline'
                WHEN n IS NULL THEN 'no_post_baseline'
                WHEN n = 1 THEN 'rank_deficient' ELSE 'ok' END AS status,
           s0, coalesce(n, 0) AS n, exp(a * (target_year::DOUBLE - base_year) + b) AS forecast
    FROM requests LEFT JOIN bases USING ({_CHART_KEY}) LEFT JOIN fits USING ({_CHART_KEY}))"""


def _chart_layers_cte(means_table: str, keys: str, base_year: str) -> str:
    return f"""
layers AS (
    SELECT {keys}, 'baseline' AS layer, 0::BIGINT AS i, 0::DOUBLE AS t, salary_in_usd AS salary
    FROM {means_table} SEMI JOIN fits USING ({keys}) WHERE work_year = {base_year}
    UNION ALL
    SELECT {keys}, 'observed', row_number() OVER (PARTITION BY {keys} ORDER BY t) - 1,
           t, salary_in_usd
    FROM points
    UNION ALL
    SELECT {keys}, 'curve', i, i * greatest(t_max, 7) / 99 AS t, exp(a * t + b)
    FROM (SELECT *, unnest(range(100)) AS i FROM fits))"""


TREND_FIT_ALL_SERIES = f"""
WITH {FITS_CTE},
series AS (
    SELECT {SERIES_COLUMNS}, bool_or(work_year = 2022) AS has_base,
           max(salary_in_usd) FILTER (work_year = 2022) AS s0,
           count(*) FILTER (work_year > 2022 AND coalesce(salary_in_usd, 0) <= 0) AS n_dropped
    FROM means GROUP BY {SERIES_COLUMNS})
SELECT {SERIES_COLUMNS},
       CASE WHEN NOT has_base THEN 'no_baseline'
            WHEN n IS NULL THEN 'no_post_baseline'
            WHEN n = 1 THEN 'rank_deficient' ELSE 'ok' END AS status,
       s0, coalesce(n, 0) AS n, n_dropped, {REPORTED_SLOPE}, b
FROM series LEFT JOIN fits USING ({SERIES_COLUMNS})
"""

SALARY_TREND_CHART = f"""
WITH {FITS_CTE}, {_chart_layers_cte("means", SERIES_COLUMNS, "2022")}
SELECT layer, i, t, salary, {_EQUATION} FROM layers JOIN fits USING ({SERIES_COLUMNS})
WHERE job_title = 'Data Analyst' AND company_location = 'IN' AND level = 'EN'
"""

REQUESTED_TREND_CHARTS = f"""
WITH {REQUEST_ANSWERS_CTE}, {_chart_layers_cte("requested", _CHART_KEY, "base_year")} SELECT * FROM layers
"""

CSV_TO_FORECAST = f"""
WITH {validated_salary_records_cte()}, {means_cte("loaded", "experience_levels")}, {fits_cte("means")}
SELECT {FORECAST_COLUMNS} FROM fits
"""

REFRESH_TRENDS_AFTER_CHANGES = f"""
WITH {FITS_CTE}, {changed_means_cte()}, {fits_cte("new_means", prefix="new_")}
SELECT {SERIES_COLUMNS},
       CASE WHEN old_forecast IS NULL THEN 'added'
            WHEN new_forecast IS NULL THEN 'removed'
            WHEN {values_differ("old_forecast", "new_forecast", "1e-6")} THEN 'changed' END AS change_type,
       old_forecast, new_forecast
FROM (SELECT {SERIES_COLUMNS}, exp(7 * a + b) AS old_forecast FROM fits)
FULL JOIN (SELECT {SERIES_COLUMNS}, exp(7 * a + b) AS new_forecast FROM new_fits) USING ({SERIES_COLUMNS})
WHERE change_type IS NOT NULL
"""

SERIES_HISTORY = f"""
WITH {MEANS_CTE}, years AS (SELECT *, if(salary_in_usd > 0, salary_in_usd, NULL) AS pay FROM means)
SELECT {GROUP}, row_number() OVER by_year - 1 AS row_no, salary_in_usd AS mean_salary,
       work_year::DOUBLE - 2022 AS t, work_year > 2022 AS after_base, ln(pay) AS ln_salary,
       (pay / lag(pay) OVER by_year) ** (1 / (work_year::DOUBLE - lag(work_year) OVER by_year))
       AS growth_factor
FROM years WINDOW by_year AS (PARTITION BY {SERIES_COLUMNS} ORDER BY work_year)
"""

TREND_REQUEST_STATUS = (
    f"WITH {REQUEST_ANSWERS_CTE} SELECT * EXCLUDE (forecast) FROM answers"
)

TREND_DIAGNOSTICS = f"""
WITH {FITS_CTE}, {_RESIDUALS_CTE},
spectra AS (
    SELECT *, (t_squares + n) / 2 AS middle, sqrt(((t_squares - n) / 2) ** 2 + t_sum ** 2) AS radius
    FROM fits JOIN residuals USING ({SERIES_COLUMNS}))
SELECT {SERIES_COLUMNS}, n, least(n, 2) AS matrix_rank, if(n > 2, if(ssr < 1e-8, 0, ssr), NULL) AS ssr,
       sqrt(middle + radius) AS sv_max, sqrt(n * t_squares - t_sum ** 2) / sv_max AS sv_min
FROM spectra
"""

TREND_CURVES = f"""
WITH {FITS_CTE}
SELECT {SERIES_COLUMNS}, i, i * greatest(t_max, 7) / 99 AS t, a * t + b AS ln_salary,
       exp(ln_salary) AS salary, n = 1 AS rank_deficient
FROM (SELECT *, unnest(range(100)) AS i FROM fits)
"""

TREND_CHART_LABELS = f"""
WITH {FITS_CTE},
labels AS (
    SELECT {SERIES_COLUMNS},
           concat_ws('_', company_location, replace(job_title || ' ' || level, ' ', '_'),
                     'log_salary_model.png') AS file_name,
           job_title || ' (' || level || ') in ' || company_location AS title, {_EQUATION}
    FROM fits)
SELECT *, count(*) OVER (PARTITION BY file_name) > 1 AS name_clash FROM labels
"""

MARKET_RATE_TRENDS = f"""
WITH figures AS (
    SELECT * REPLACE (round_even(work_year, 0) AS work_year,
                      if(isfinite(salary_in_usd), salary_in_usd, NULL) AS salary_in_usd)
    FROM market_rates WHERE isfinite(work_year)),
{fits_cte("figures", "survey_id, job_title, company_location")}
SELECT survey_id, job_title, company_location, n, n_years, {REPORTED_SLOPE}, b FROM fits
"""

TREND_YEARLY_FORECAST = f"""
WITH {FITS_CTE}, {_RESIDUALS_CTE},
years AS (
    SELECT *, unnest(range(2023, 2030)) AS work_year, unnest(range(1, 8)) AS t
    FROM fits JOIN residuals USING ({SERIES_COLUMNS}) WHERE n >= 2),
bands AS (
    SELECT {GROUP}, exp(a * t + b) AS forecast,
           exp(2 * sqrt(ssr / nullif(n - 2, 0)
                        * (1 + 1 / n + (t - t_sum / n) ** 2 / (t_squares - t_sum ** 2 / n))))
           AS width
    FROM years)
SELECT {GROUP}, salary_in_usd AS observed, forecast,
       forecast / width AS low, forecast * width AS high
FROM bands LEFT JOIN means USING ({GROUP})
"""

TREND_BACKTEST = f"""
WITH {FITS_CTE},
split AS (SELECT *, t < t_max AS trains FROM points JOIN fits USING ({SERIES_COLUMNS}) WHERE n >= 3)
SELECT {SERIES_COLUMNS}, max(work_year) AS test_year, count(*) - 1 AS n_train,
       arg_max(salary_in_usd, t) AS actual,
       exp(regr_slope(y, t) FILTER (trains) * max(t) + regr_intercept(y, t) FILTER (trains))
       AS forecast,
       arg_max(salary_in_usd, t) FILTER (trains) AS naive,
       forecast / actual AS forecast_ratio, naive / actual AS naive_ratio
FROM split GROUP BY {SERIES_COLUMNS}
"""

TREND_BASE_YEAR_SWEEP = f"""
WITH {MEANS_CTE},
bases AS (SELECT {SERIES_COLUMNS}, work_year AS base_year, salary_in_usd AS s0 FROM means),
based AS (SELECT * FROM means JOIN bases USING ({SERIES_COLUMNS})),
{fits_cte("based", _CHART_KEY, "base_year")}
SELECT {_CHART_KEY}, s0, n, exp(a) AS growth_factor,
       exp(a * (2029 - base_year::DOUBLE) + b) AS salary_2029
FROM fits JOIN bases USING ({_CHART_KEY}) WHERE n >= 2
"""

TREND_HEADCOUNT_WEIGHTED = f"""
WITH {FITS_CTE},
weighted AS (
    SELECT {SERIES_COLUMNS}, count(DISTINCT t) AS n, count(*) AS n_salaries, regr_slope(y, t) AS a,
           regr_intercept(y, t) AS b
    FROM (SELECT *, unnest(range(n_salaries)) FROM points) GROUP BY {SERIES_COLUMNS} HAVING n >= 2)
SELECT {SERIES_COLUMNS}, n, n_salaries, {REPORTED_SLOPE}, b, exp(7 * a + b) AS salary_2029 FROM weighted
"""

FASTEST_GROWING_SERIES = f"""
WITH {FITS_CTE}
SELECT company_location, level,
       row_number() OVER (PARTITION BY company_location, level ORDER BY round(a, 9) DESC, job_title)
       AS growth_rank,
       job_title, n, exp(a) AS growth_factor
FROM fits WHERE n >= 3 QUALIFY growth_rank <= 10
"""

TREND_FALLBACK_GROWTH = f"""
WITH {FITS_CTE},
donors AS (
    SELECT {SERIES_COLUMNS}, regr_sxy(y, t) AS sxy, regr_sxx(y, t) AS sxx
    FROM points GROUP BY {SERIES_COLUMNS} HAVING count(*) >= 2),
nearby AS (
    SELECT company_location, count(*) AS n_nearby, sum(sxy) / sum(sxx) AS nearby_slope
    FROM donors GROUP BY company_location)
SELECT {SERIES_COLUMNS},
       CASE WHEN sxx IS NOT NULL THEN 'own'
            WHEN n_nearby IS NOT NULL THEN 'location'
            WHEN EXISTS (FROM donors) THEN 'market' ELSE 'none' END AS basis,
       if(sxx IS NOT NULL, 1, coalesce(n_nearby, (SELECT count(*) FROM donors))) AS n_donors,
       exp(coalesce(sxy / sxx, nearby_slope, (SELECT sum(sxy) / sum(sxx) FROM donors)))
       AS growth_factor
FROM (SELECT DISTINCT {SERIES_COLUMNS} FROM means)
LEFT JOIN donors USING ({SERIES_COLUMNS}) LEFT JOIN nearby USING (company_location)
"""

AGE_SALARIES_TO_YEAR = f"""
WITH {FITS_CTE}
SELECT id, {GROUP}, salary_in_usd,
       if(n >= 2, salary_in_usd * exp(a * (2026 - work_year)), NULL) AS salary_2026
FROM pairs LEFT JOIN fits USING ({SERIES_COLUMNS})
WHERE work_year >= 2022 AND salary_in_usd IS NOT NULL
"""
