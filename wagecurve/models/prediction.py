"""Prediction of salaries and next year's means from an additive model of log pay.

Training uses only years up to ``last_year``. Later years are extrapolated linearly, with no limit
on the horizon, from the effects of the last ``recent_years`` calendar years.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wagecurve.models.effects import fit_effects, with_effect_sum
from wagecurve.operators.means import (
    group_totals,
    join_salary_levels,
    weighted_salaries,
    with_mean,
)
from wagecurve.schema import GROUP_KEY, SALARY, SERIES_KEY
from wagecurve.sources.scratch import materialize

LAST_TRAINING_YEAR = 2025
RECENT_YEARS = 5
# A solver tolerance of about 1% of pay is well below the model's prediction error.
PAY_TOLERANCE = 0.01

JOB_FACTORS = (
    "job_title",
    "company_location",
    "employee_residence",
    "employment_type",
    "company_size",
    "remote_ratio",
)
SALARY_FACTORS = (*JOB_FACTORS, "level")

# Shrinkage strength: a series' deviation from the market gets half weight at this sample size.
_SERIES_PRIOR = 20
# Prevents overflow and underflow in exp().
_MAX_EXPONENT = 700.0


def train_salary_model(
    salaries: DataFrame, levels: DataFrame, last_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Fit the effects of job attributes, level and year on log salary."""
    history = salaries.filter((F.col("work_year") <= last_year) & (F.col(SALARY) > 0))
    training = weighted_salaries(history, levels)
    factors = [*SALARY_FACTORS, "work_year"]
    return fit_effects(training, factors, F.log(SALARY), F.col("copies"), PAY_TOLERANCE)


def predict_salaries(
    salaries: DataFrame,
    levels: DataFrame,
    model: DataFrame,
    recent_years: int = RECENT_YEARS,
) -> DataFrame:
    """Join salaries to levels and add ``predicted_salary``, which is always finite and positive."""
    joined = join_salary_levels(salaries, levels)
    scored = with_expected_log_pay(joined, model, SALARY_FACTORS, recent_years)
    predicted = _salary_from_log(F.col("expected")).alias("predicted_salary")
    return scored.select("id", *GROUP_KEY, SALARY, predicted)


def forecast_next_means(
    salaries: DataFrame,
    levels: DataFrame,
    last_year: int = LAST_TRAINING_YEAR,
    recent_years: int = RECENT_YEARS,
) -> DataFrame:
    """Forecast each series' mean for ``last_year + 1``, alongside its last and actual means.

    The forecast is the market pay for the series' title, location and level, plus the series' own
    historical deviation, which is shrunk towards zero for small samples.
    """
    next_year = last_year + 1
    is_past = f"work_year <= {last_year:d}"
    log_sums = [
        F.expr(f"sum(if({SALARY} > 0, copies, 0)) AS n_paid"),
        F.expr(f"sum(copies * ln({SALARY})) AS log_total"),
    ]
    weighted = weighted_salaries(
        salaries.filter(F.col("work_year") <= next_year), levels
    )
    groups = materialize(with_mean(group_totals(weighted, extra=log_sums)))
    history = groups.filter(f"{is_past} AND n_paid > 0")
    log_mean = F.expr("log_total / n_paid")
    model = fit_effects(history, GROUP_KEY, log_mean, F.col("n_paid"), PAY_TOLERANCE)

    series = (
        with_effect_sum(groups, model, ["work_year"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                f"max_by({SALARY}, if({is_past} AND {SALARY} > 0, work_year, NULL)) last_mean"
            ),
            F.expr(f"max({SALARY}) FILTER (WHERE NOT {is_past}) AS actual"),
            F.expr(f"sum(n_paid) FILTER (WHERE {is_past}) AS n_paid"),
            F.expr(
                f"sum(log_total - n_paid * effect_sum) FILTER (WHERE {is_past}) AS own_total"
            ),
        )
        .filter("last_mean IS NOT NULL")
        .withColumn("work_year", F.lit(next_year))
    )
    deviation = F.expr(f"(own_total - n_paid * timeless) / (n_paid + {_SERIES_PRIOR})")
    return with_expected_log_pay(series, model, SERIES_KEY, recent_years).select(
        *SERIES_KEY,
        "last_mean",
        "actual",
        _salary_from_log(F.col("expected") + deviation).alias("forecast"),
    )


def with_expected_log_pay(
    df: DataFrame,
    model: DataFrame,
    factors: Sequence[str],
    recent_years: int = RECENT_YEARS,
) -> DataFrame:
    """Add predicted log salary with the year effect (``expected``) and without (``timeless``)."""
    recent_effects = (
        model.filter("factor = 'work_year' AND factor_value IS NOT NULL")
        .selectExpr("double(factor_value) AS year", "n", "effect", "overall_mean")
        .orderBy(F.desc("year"))
        .take(recent_years)
    )
    overall_mean = 0.0
    year_effect = F.col("effect_sum")
    if recent_effects:
        latest = recent_effects[0]
        years_ahead = F.col("work_year") - latest.year
        growth = _fit_yearly_slope(recent_effects, recent_years) * years_ahead
        overall_mean = latest.overall_mean
        year_effect = F.when(years_ahead > 0, latest.effect + growth).otherwise(
            year_effect
        )
    return (
        with_effect_sum(df, model, factors)
        .withColumn("timeless", F.col("effect_sum") + overall_mean)
        .transform(with_effect_sum, model, ["work_year"])
        .withColumn("expected", F.col("timeless") + year_effect)
        .drop("effect_sum")
    )


def _fit_yearly_slope(effects_desc: Sequence[Row], recent_years: int) -> float:
    """Fit the headcount-weighted slope of year effects (latest first) over ``recent_years``."""
    cutoff = effects_desc[0].year - recent_years
    points = [
        (row.year - cutoff, row.effect, row.n)
        for row in effects_desc
        if row.year > cutoff
    ]
    if len(points) < 2:
        return 0.0
    years, effects, counts = zip(*points)
    return float(np.polyfit(years, effects, 1, w=np.sqrt(counts))[0])


def _salary_from_log(log_salary: Column) -> Column:
    limit = F.lit(_MAX_EXPONENT)
    return F.exp(F.greatest(F.least(log_salary, limit), -limit))
