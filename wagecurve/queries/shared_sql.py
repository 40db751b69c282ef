"""Shared CTEs and expressions used to build the DuckDB reference SQL.

They favour readability over performance because they are only used to verify results.
"""

GROUP = "job_title, work_year, company_location, level"
COHORT_COLUMNS = "job_title, work_year, company_location"
SERIES_COLUMNS = "job_title, company_location, level"
HAS_COHORT_KEY = (
    "job_title IS NOT NULL AND work_year IS NOT NULL AND company_location IS NOT NULL"
)

VALUE_NAMES = (
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
)
SALARY_NAMES = ("id", *VALUE_NAMES)
INTEGER_NAMES = ("id", "work_year", "salary_in_usd", "remote_ratio")
SALARY_COLUMNS = ", ".join(SALARY_NAMES)
NEW_VALUES = ", ".join(f"new_row.{name}" for name in VALUE_NAMES)


def means_cte(salaries: str, levels: str, prefix: str = "") -> str:
    """Build the ``pairs`` (salaries joined to levels) and ``means`` (group aggregates) CTEs."""
    return f"""
{prefix}pairs AS (
    SELECT * FROM {salaries} JOIN {levels} USING (id) WHERE {HAS_COHORT_KEY} AND level IS NOT NULL),
{prefix}means AS (
    SELECT {GROUP}, avg(salary_in_usd) AS salary_in_usd, count(*) AS n_rows,
           count(salary_in_usd) AS n_salaries
    FROM {prefix}pairs GROUP BY {GROUP})"""


def apply_changes_sql(table: str, feed: str, value_columns: str, condition: str) -> str:
    """Build a query for ``table`` after applying the feed's changes that match ``condition``."""
    return f"""
    WITH feed AS (SELECT DISTINCT * FROM {feed} WHERE {condition}),
    latest AS (
        SELECT id, max(seq) AS seq
        FROM (SELECT unnest([old_id, new_id]) AS id, seq FROM feed) GROUP BY id)
    SELECT * FROM {table} ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, {value_columns} FROM feed JOIN latest ON new_id = id AND feed.seq = latest.seq"""


def changed_means_cte(
    salary_condition: str = "true", level_condition: str = "true"
) -> str:
    """Build the ``new_salaries``, ``new_levels`` and ``new_means`` CTEs with changes applied."""
    return f"""
new_salaries AS ({apply_changes_sql("salaries", "salary_changes", NEW_VALUES, salary_condition)}),
new_levels AS ({apply_changes_sql("experience_levels", "level_changes", "new_level", level_condition)}),
{means_cte("new_salaries", "new_levels", "new_")}"""


def fits_cte(
    means: str, keys: str = SERIES_COLUMNS, base_year: str = "2022", prefix: str = ""
) -> str:
    """Build the ``points`` (regression inputs) and ``fits`` (one per series with points) CTEs."""
    return f"""
{prefix}points AS (
    SELECT *, work_year::DOUBLE - {base_year} AS t, ln(salary_in_usd) AS y
    FROM {means} SEMI JOIN (SELECT {keys} FROM {means} WHERE work_year = {base_year}) USING ({keys})
    WHERE work_year > {base_year} AND salary_in_usd > 0),
{prefix}fits AS (
    SELECT {keys}, count(*) AS n, count(DISTINCT t) AS n_years, max(t) AS t_max,
           if(n_years = 1, avg(y) / (t_max * t_max + 1), regr_intercept(y, t)) AS b,
           if(n_years = 1, t_max * b, regr_slope(y, t)) AS a
    FROM {prefix}points GROUP BY {keys})"""


def archive_records_sql(archive: str) -> str:
    """Build a query for an archive's non-blank records with ``fields`` and the file ``header``."""
    return f"""
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM {archive} WHERE csv_text != '')
    SELECT split.*, coalesce(header, []) AS header
    FROM split
    LEFT JOIN (SELECT file_id, fields AS header FROM split WHERE record_no = 0) USING (file_id)"""


def field_by_name(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def parse_integer(expr: str) -> str:
    decimal = f"TRY_CAST(trim({expr}) AS DECIMAL(38, 18))"
    return f"if({is_decimal(expr)} AND {decimal} % 1 = 0, TRY_CAST({decimal} AS BIGINT), NULL)"


def validated_salary_records_cte(by_position: bool = False) -> str:
    """Build the CTEs that parse and validate the salary CSV records.

    ``checked`` holds every data record with its rejection ``reason``, if any. ``loaded`` holds
    the valid records from files that were not rejected.
    """
    field_exprs = {
        name: f"nullif(fields[{position}], '')" if by_position else field_by_name(name)
        for position, name in enumerate((*SALARY_NAMES, "note"), start=1)
    }
    typed_columns = ", ".join(
        f"{parse_integer(expr) if name in INTEGER_NAMES else expr} AS {name}"
        for name, expr in field_exprs.items()
    )
    cast_failures = ", ".join(
        f"if({field_exprs[name]} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in INTEGER_NAMES
    )
    valid_field_count = "len(fields) = len(header)" + (
        " AND len(header) = 11" if by_position else ""
    )
    return f"""
typed AS (SELECT *, {typed_columns} FROM ({archive_records_sql("salary_csv")}) WHERE record_no != 0),
checked AS (
    SELECT *, if({valid_field_count}, nullif(concat_ws(',', {cast_failures}), ''), NULL) AS bad_columns,
           CASE WHEN NOT ({valid_field_count}) THEN 'malformed_row'
                WHEN bad_columns IS NOT NULL THEN 'bad_integer' END AS reason,
           NOT bool_and({valid_field_count}) OVER (PARTITION BY file_id) AS file_refused
    FROM typed),
loaded AS (SELECT {SALARY_COLUMNS}, note FROM checked WHERE reason IS NULL AND NOT file_refused)"""


def values_differ(left: str, right: str, tolerance: str) -> str:
    return f"""(({left} IS NULL) != ({right} IS NULL)
        OR abs({left} - {right}) > {tolerance} * greatest(abs({left}), abs({right})))"""


MEANS_CTE = means_cte("salaries", "experience_levels")
FITS_CTE = f"{MEANS_CTE}, {fits_cte('means')}"
FORECAST_COLUMNS = (
    f"{SERIES_COLUMNS}, n, exp(a) AS growth_factor, exp(7 * a + b) AS salary_2029"
)
REPORTED_SLOPE = "if(abs(a) < 1e-9, 0, a) AS a"
