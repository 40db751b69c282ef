"""Mean salary per job title, year, company location and assessed level.

Means are stored as *totals*: two counts and an exact sum. Totals can be added and subtracted
without rounding error, so a stored mean can be updated incrementally without rescanning its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wagecurve.operators.joins import spread_join
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY

TOTAL_COLUMNS = ("n_rows", "n_salaries", "salary_total")


def join_salary_levels(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Inner join salaries to levels on id, dropping rows with a null in the group key."""
    return salaries.join(levels.hint("merge"), "id").filter(
        has_non_null_keys(GROUP_KEY)
    )


def level_counts(levels: DataFrame) -> DataFrame:
    """Count the rows for each non-null id and level as ``copies``."""
    valid_levels = levels.filter(has_non_null_keys(["id", "level"]))
    return valid_levels.groupBy("id", "level").agg(F.count("*").alias("copies"))


def weighted_salaries(
    salaries: DataFrame, levels: DataFrame, both_large: bool = True
) -> DataFrame:
    """Join like ``join_salary_levels``, but collapse duplicate levels into a ``copies`` weight.

    An id duplicated in both tables then costs the sum of its row counts, not their product. Uses a
    sort-merge join if ``both_large``; otherwise Spark may broadcast a side that is small enough.
    """
    counts = level_counts(levels).hint("merge") if both_large else level_counts(levels)
    return spread_join(salaries.filter(has_non_null_keys(COHORT_KEY)), counts, ["id"])


def group_totals(
    weighted_df: DataFrame,
    keys: Sequence[str] = GROUP_KEY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate salary rows into totals weighted by ``copies``; negative weights retract rows.

    Integer salaries are summed exactly. Other types are summed as doubles, treating NaN as null.
    """
    salary_expr = f"nanvl(double({SALARY}), NULL)"
    if isinstance(weighted_df.schema[SALARY].dataType, IntegralType):
        salary_expr = f"CAST({SALARY} AS DECIMAL(19, 0))"
    return weighted_df.groupBy(*keys).agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr(f"sum(if({salary_expr} IS NULL, 0, copies)) AS n_salaries"),
        F.expr(f"sum(nvl({salary_expr}, 0) * bigint(copies)) AS salary_total"),
        *extra,
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum each totals column."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def safe_mean(
    total: Column | str = "salary_total", count: Column | str = "n_salaries"
) -> Column:
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(total.cast("double"), count)


def with_mean(totals: DataFrame) -> DataFrame:
    """Add the mean as ``salary_in_usd``; it is null for a group with no salaries."""
    other_columns = [name for name in totals.columns if name not in TOTAL_COLUMNS]
    return totals.select(*other_columns, safe_mean().alias(SALARY), *TOTAL_COLUMNS)


def mean_salaries(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute each group's mean and totals over all joined rows, including duplicates."""
    return with_mean(group_totals(weighted_salaries(salaries, levels)))


def cohort_means(salaries: DataFrame) -> DataFrame:
    """Compute the mean per job title, year and location, including rows without a level."""
    weighted_df = salaries.filter(has_non_null_keys(COHORT_KEY)).withColumn(
        "copies", F.lit(1)
    )
    return with_mean(group_totals(weighted_df, COHORT_KEY))


def salary_counts(weighted_df: DataFrame) -> DataFrame:
    """Sum ``copies`` for each group and distinct non-null salary."""
    non_null_salaries = weighted_df.filter(has_non_null_keys([SALARY]))
    return non_null_salaries.groupBy(*GROUP_KEY, SALARY).agg(
        F.sum("copies").alias("copies")
    )


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Check that no key column is null. Unlike ``dropna``, this pushes down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in keys))
