"""DuckDB reference SQL for the queries in ``files``."""

from wagecurve.queries.shared_sql import (
    INTEGER_NAMES,
    SALARY_COLUMNS,
    SALARY_NAMES,
    validated_salary_records_cte,
    is_decimal,
    field_by_name,
    archive_records_sql,
    parse_integer,
)


def _parse_finite_number(expr: str) -> str:
    number = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"if({is_decimal(expr)} AND isfinite({number}), {number}, NULL)"


def _format_csv_field(name: str) -> str:
    text = f"coalesce({name}::VARCHAR, '')"
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return rf"""if(regexp_matches({text}, '[",\r\n]'), {quoted}, {text})"""


_VALIDATED_CTE = validated_salary_records_cte()

_EDITION_CTE = f"""
edition AS (
    SELECT file_id, record_no,
           {parse_integer(field_by_name("survey_id"))} AS survey_id,
           {_parse_finite_number(field_by_name("work_year"))} AS work_year,
           {field_by_name("company_location")} AS company_location,
           {field_by_name("job_title")} AS job_title,
           {_parse_finite_number(field_by_name("salary_in_usd"))} AS salary_in_usd,
           {parse_integer(field_by_name("respondents"))} AS respondents
    FROM ({archive_records_sql("market_rate_csv")})
    WHERE record_no != 0 AND len(fields) <= len(header))"""

LOAD_SALARIES_CSV = f"WITH {_VALIDATED_CTE} SELECT * FROM loaded"

APPEND_SALARIES_CSV = f"""
WITH {validated_salary_records_cte(by_position=True)}
SELECT * FROM salaries UNION ALL SELECT {SALARY_COLUMNS} FROM loaded
"""

UPSERT_SALARIES_CSV = f"""
WITH {_VALIDATED_CTE},
winners AS (
    SELECT {SALARY_COLUMNS} FROM checked WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1),
equal AS (SELECT * FROM winners INTERSECT SELECT * FROM salaries)
SELECT winners.*,
       CASE WHEN n_stored IS NULL THEN 'insert'
            WHEN n_stored = 1 AND id IN (SELECT id FROM equal) THEN 'unchanged'
            ELSE 'update' END AS outcome
FROM winners LEFT JOIN (SELECT id, count(*) AS n_stored FROM salaries GROUP BY id) USING (id)
"""

LOAD_WITH_UNIQUE_IDS = f"""
WITH {_VALIDATED_CTE}
SELECT file_id, record_no, if(reason IS NULL, id, NULL) AS id,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN id IS NULL THEN 'loaded'
            WHEN id IN (SELECT id FROM salaries) THEN 'id_exists'
            WHEN row_number() OVER (PARTITION BY id, reason ORDER BY file_id, record_no) > 1
                THEN 'id_repeated'
            ELSE 'loaded' END AS outcome
FROM checked
"""

SALARY_CSV_REJECTS = f"""
WITH {_VALIDATED_CTE}
SELECT file_id, record_no, reason, bad_columns, csv_text, file_refused
FROM checked WHERE reason IS NOT NULL
"""

INFER_CSV_SCHEMA = f"""
WITH records AS (
    SELECT 'salary_csv' AS source_table, * FROM ({archive_records_sql("salary_csv")})
    UNION ALL SELECT 'market_rate_csv', * FROM ({archive_records_sql("market_rate_csv")})),
cells AS (
    SELECT source_table, file_id, unnest(range(len(header))) AS column_no,
           unnest(header) AS column_name,
           if(record_no = 0, NULL, nullif(unnest(fields), '')) AS value
    FROM records WHERE len(fields) = len(header))
SELECT source_table, file_id, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *'))
                 AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and({is_decimal("value")}) THEN 'double'
            ELSE 'string' END AS data_type,
       count(value) AS n_values
FROM cells GROUP BY source_table, file_id, column_no, column_name
"""

UPLOAD_MARKET_RATES_CSV = (
    f"WITH {_EDITION_CTE} SELECT * EXCLUDE (file_id, record_no) FROM edition"
)

UPSERT_MARKET_RATES = f"""
WITH {_EDITION_CTE},
stored AS (
    SELECT * REPLACE (if(isnan(work_year), NULL, work_year) AS work_year,
                      if(isnan(salary_in_usd), NULL, salary_in_usd) AS salary_in_usd)
    FROM market_rates)
SELECT *, 'stored' AS origin
FROM stored ANTI JOIN edition USING (survey_id, work_year, company_location, job_title)
UNION ALL
SELECT survey_id, work_year, company_location, job_title, salary_in_usd, 'incoming' FROM edition
QUALIFY survey_id IS NULL OR work_year IS NULL OR company_location IS NULL OR job_title IS NULL
     OR row_number() OVER (PARTITION BY survey_id, work_year, company_location, job_title
                           ORDER BY file_id DESC, record_no DESC) = 1
"""

EXPORT_SALARIES_CSV = f"""
SELECT concat_ws(',', {", ".join(map(_format_csv_field, SALARY_NAMES))}) AS csv_text FROM salaries
"""

_DUMPED_CELLS = " UNION ALL ".join(
    f"SELECT '{table}', {position}, '{name}', true, nullif({name}::VARCHAR, '') FROM {table}"
    f" UNION ALL SELECT '{table}', {position}, '{name}', false, NULL"
    for table, column_names in (
        ("salaries", SALARY_NAMES),
        ("experience_levels", ("id", "level")),
    )
    for position, name in enumerate(column_names)
)

LOAD_TABLES_BY_HEADER = f"""
WITH records AS (
    SELECT *, min(file_id) OVER (PARTITION BY header) AS source,
           bool_and(len(fields) = len(header)) OVER (PARTITION BY file_id) AS file_fits
    FROM ({archive_records_sql("salary_csv")})
    WHERE list_unique(list_transform(header, lambda name: nullif(lower(name), ''))) = len(header)),
texts AS (
    SELECT *, unnest(range(len(header))) AS column_no, unnest(header) AS column_name,
           nullif(unnest(fields[:len(header)]), '') AS text
    FROM records),
cells AS (
    SELECT source::VARCHAR AS source, column_no, column_name,
           file_fits AND record_no != 0 AND bool_and(
               column_name NOT IN {INTEGER_NAMES} OR text IS NULL
               OR {parse_integer("text")} IS NOT NULL
           ) OVER (PARTITION BY file_id, record_no) AS loads,
           if(column_name IN {INTEGER_NAMES}, {parse_integer("text")}::VARCHAR, text) AS value
    FROM texts
    UNION ALL {_DUMPED_CELLS}),
kept AS (
    SELECT *, column_name IN {INTEGER_NAMES} AS is_integer, if(loads, value, NULL) AS held,
           if(is_integer, TRY_CAST(held AS BIGINT), NULL) AS number
    FROM cells)
SELECT source, column_no, column_name, if(is_integer, 'bigint', 'string') AS data_type,
       count(*) FILTER (loads) AS n_rows, count(held) AS n_values,
       if(is_integer, min(number)::VARCHAR, min(held)) AS min_value,
       if(is_integer, max(number)::VARCHAR, max(held)) AS max_value
FROM kept GROUP BY source, column_no, column_name, is_integer
"""
