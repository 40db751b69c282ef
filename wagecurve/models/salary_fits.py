"""Trends fitted to individual salaries instead of yearly means.

Before iterating, each model aggregates a series into a summary whose size does not grow with its
headcount, so the salaries are scanned once or twice in total rather than once per iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.models import kernels
from wagecurve.models.trend import BASE_YEAR, growth_factor, years_since
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import group_totals, salary_counts, weighted_salaries
from wagecurve.schema import SALARY, SERIES_KEY
from wagecurve.sources.scratch import materialize

# Log salary bin width as a fraction of the loss scale. Binning increases the minimised loss by a
# relative error below 1.3e-5 (fraction**2 / 8).
_BIN_FRACTION = 0.01

# 64-bit salaries cannot imply a steeper slope, and this many bisections reach double precision.
_MAX_SLOPE = 256.0
_BISECTION_ITERATIONS = 56


def fit_robust_trends(
    salaries: DataFrame,
    levels: DataFrame,
    base_year: int = BASE_YEAR,
    scale: float = 0.3,
) -> DataFrame:
    """Fit a robust line per series by minimising ``sum(hypot(scale, r))``.

    A series needs at least ten salaries across two or more years. The loss grows only linearly in
    the log residual ``r``, so outliers such as mistyped salaries have little influence.
    The line is fitted to narrow bins of log salary; ``loss`` is then summed over the exact values.
    """
    counts = materialize(
        salary_counts(get_post_baseline_salaries(salaries, levels, base_year))
    )
    points = counts.withColumns({"t": years_since(base_year), "y": F.log(SALARY)})
    bins = (
        points.groupBy(*SERIES_KEY, "t", F.floor(F.col("y") / (scale * _BIN_FRACTION)))
        .agg(
            F.expr("sum(copies * y) / sum(copies) AS y"),
            F.sum("copies").alias("copies"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("copies").alias("n"),
            F.expr("min(t) < max(t) AS spans_years"),
            F.expr("sort_array(collect_list(struct(t, y, copies))) AS bins"),
        )
        .where("n >= 10 AND spans_years")
    )
    fit_udf = F.pandas_udf(
        lambda t, y, w: kernels.fit_smooth_l1_lines(t, y, w, scale),
        "a double, b double",
    )
    lines = bins.select(
        *SERIES_KEY, "n", fit_udf("bins.t", "bins.y", "bins.copies").alias("line")
    )
    loss = F.sum(F.col("copies") * F.hypot(F.lit(scale), F.expr("y - a * t - b")))
    return (
        spread_join(points, lines.select(*SERIES_KEY, "n", "line.*"), SERIES_KEY)
        .groupBy(*SERIES_KEY, "n", "a", "b")
        .agg(loss.alias("loss"))
        .select(*SERIES_KEY, "n", "loss", "a", "b")
    )


def fit_poisson_trends(
    salaries: DataFrame, levels: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Fit an exponential trend by Poisson regression to each series with at least two years.

    The fit matches total pay and the pay-weighted mean year, and needs only each year's headcount
    and total. With time centred on that mean year, the slope is the root of the increasing function
    ``sum(n * t * exp(a * t))``, found by bisection inside one expression.
    """
    yearly_totals = group_totals(
        get_post_baseline_salaries(salaries, levels, base_year)
    ).select(
        *SERIES_KEY,
        years_since(base_year).alias("t"),
        F.col("n_rows").alias("n"),
        F.col("salary_total").cast("double").alias("pay"),
    )
    # Offset from the year with the highest total pay first, to keep precision when it dominates.
    window = Window.partitionBy(*SERIES_KEY)
    peak_offset = F.col("t") - F.max_by("t", F.struct("pay", "t")).over(window)
    mean_offset = F.sum(F.expr("pay * offset")).over(window) / F.sum("pay").over(window)
    summary = (
        yearly_totals.withColumn("offset", peak_offset)
        .withColumn("offset", F.col("offset") - mean_offset)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n").alias("n"),
            F.sum("pay").alias("pay"),
            F.expr("sum(pay * t) / sum(pay) AS centre"),
            F.expr("sort_array(collect_list(struct(offset, n))) AS years"),
        )
        .where("size(years) >= 2")
    )

    def sum_over_years(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "years", F.lit(0.0), lambda acc, year: acc + year.n * term(year.offset)
        )

    def bisect_slope(a: Column, step: Column) -> Column:
        return a - step * F.signum(sum_over_years(lambda t: t * F.exp(a * t)))

    steps = F.lit([_MAX_SLOPE / 2**i for i in range(1, _BISECTION_ITERATIONS + 1)])
    slope = F.aggregate(steps, F.lit(0.0), bisect_slope)
    salary_at_centre = F.col("pay") / sum_over_years(lambda t: F.exp(F.col("a") * t))
    intercept = F.log(salary_at_centre) - F.col("a") * F.col("centre")
    return summary.withColumn("a", slope).select(
        *SERIES_KEY, "n", growth_factor(), F.exp(intercept).alias("start_salary")
    )


def get_post_baseline_salaries(
    salaries: DataFrame, levels: DataFrame, base_year: int
) -> DataFrame:
    """Return weighted rows for the positive salaries after the base year."""
    post_baseline = salaries.where(
        (F.col("work_year") > base_year) & (F.col(SALARY) > 0)
    )
    return weighted_salaries(post_baseline, levels)
