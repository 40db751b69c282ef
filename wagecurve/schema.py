"""Names, keys and schemas shared by all jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALARY = "salary_in_usd"

# Mean salaries are aggregated by group. The cohort key omits level; the series key omits year.
GROUP_KEY = ("job_title", "work_year", "company_location", "level")
COHORT_KEY = ("job_title", "work_year", "company_location")
SERIES_KEY = ("job_title", "company_location", "level")
MARKET_RATE_KEY = ("survey_id", "work_year", "company_location", "job_title")

# Entry, middle, senior and executive level, in order of seniority.
STANDARD_LEVELS = ("EN", "MI", "SE", "EX")

# Default warehouse table names.
SALARIES_TABLE = "salaries"
CORRECTED_SALARIES_TABLE = "salaries_correct"
LEVELS_TABLE = "experience_levels"
MEANS_TABLE = "avg_salaries_with_level"
MARKET_RATES_TABLE = "avg_salaries"
MODELS_TABLE = "trend_models"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Salary record schema, with columns in the same order as the source CSV files.
SALARIES_SCHEMA = _build_schema(
    id=LongType(),
    work_year=LongType(),
    experience_level=StringType(),
    employment_type=StringType(),
    job_title=StringType(),
    salary_currency=StringType(),
    salary_in_usd=LongType(),
    employee_residence=StringType(),
    remote_ratio=LongType(),
    company_location=StringType(),
    company_size=StringType(),
)
SALARY_VALUES_SCHEMA = StructType(SALARIES_SCHEMA.fields[1:])

LEVELS_SCHEMA = _build_schema(id=LongType(), level=StringType())

_CHANGE_METADATA_FIELDS = {
    "seq": LongType(),
    "op": StringType(),
    "changed_at": TimestampType(),
    "batch_no": LongType(),
    "old_id": LongType(),
    "new_id": LongType(),
}
SALARY_CHANGES_SCHEMA = _build_schema(
    **_CHANGE_METADATA_FIELDS,
    old_row=SALARY_VALUES_SCHEMA,
    new_row=SALARY_VALUES_SCHEMA
)
LEVEL_CHANGES_SCHEMA = _build_schema(
    **_CHANGE_METADATA_FIELDS, old_level=StringType(), new_level=StringType()
)
APPLIED_CHANGES_SCHEMA = _build_schema(
    table_name=StringType(), id=LongType(), seq=LongType()
)

MARKET_RATES_SCHEMA = _build_schema(
    survey_id=LongType(),
    work_year=DoubleType(),
    company_location=StringType(),
    job_title=StringType(),
    salary_in_usd=DoubleType(),
)
MARKET_RATE_EDITION_SCHEMA = StructType(
    [*MARKET_RATES_SCHEMA.fields, StructField("respondents", LongType())]
)

TREND_REQUESTS_SCHEMA = _build_schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    job_title=StringType(),
    company_location=StringType(),
    level=StringType(),
    base_year=LongType(),
    target_year=LongType(),
)

# CSV files archived in a table, one row per record; record 0 is a file's header.
CSV_ARCHIVE_SCHEMA = _build_schema(
    file_id=LongType(), record_no=LongType(), csv_text=StringType()
)
