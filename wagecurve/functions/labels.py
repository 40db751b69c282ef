"""Column expressions for trend chart file names, titles and equation labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix shared by all chart file names.
CHART_SUFFIX = "log_salary_model.png"


def chart_file_name(job_title: Column, location: Column, level: Column) -> Column:
    """Such as ``IN_Data_Analyst_EN_log_salary_model.png``.

    It is a label and never used as a path, because a job title may hold slashes.
    """
    job_title, level = (F.translate(text, " ", "_") for text in (job_title, level))
    return F.concat_ws("_", location, job_title, level, F.lit(CHART_SUFFIX))


def chart_title(job_title: Column, location: Column, level: Column) -> Column:
    """Build a chart title, e.g. ``Data Analyst (EN) in IN``."""
    return F.format_string("%s (%s) in %s", job_title, level, location)


def equation(slope: Column, intercept: Column) -> Column:
    """Format the trend equation, e.g. ``ln(S) = 0.1250t + 9.5000``.

    Coefficients are rounded half away from zero, and zero is formatted without a sign.
    """
    slope, intercept = (
        value.cast("decimal(38,4)").cast("string") for value in (slope, intercept)
    )
    return F.concat(F.lit("ln(S) = "), slope, F.lit("t + "), intercept)
