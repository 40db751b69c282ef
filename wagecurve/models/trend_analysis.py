"""Forecasts, rankings and diagnostics based on the fitted salary trends.

Per-series windows run over yearly means, so their size is bounded by the number of years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.functions.numbers import differs_beyond_tolerance, positive_or_null
from wagecurve.models.trend import (
    BASE_YEAR,
    FORECAST_YEAR,
    fit_from_every_year,
    fit_trends,
    growth_factor,
    reported_slope,
    predict_salary_for_year,
    series_points,
    years_since,
)
from wagecurve.operators.history import change_type
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import join_salary_levels
from wagecurve.schema import GROUP_KEY, SALARY, SERIES_KEY
from wagecurve.sources.scratch import materialize


def yearly_history(means: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return each series' yearly means, model inputs and annualized growth between observations."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("work_year")
    t = years_since(base_year)
    mean = positive_or_null(SALARY)
    years_between = t - F.lag(t).over(year_window)
    growth = F.pow(
        mean / F.lag(mean).over(year_window), F.try_divide(F.lit(1), years_between)
    )
    return means.select(
        *GROUP_KEY,
        (F.row_number().over(year_window) - 1).cast("long").alias("row_no"),
        F.col(SALARY).alias("mean_salary"),
        t.alias("t"),
        (t > 0).alias("after_base"),
        F.log(mean).alias("ln_salary"),
        growth.alias("growth_factor"),
    )


def forecast_bands(
    means: DataFrame, base_year: int = BASE_YEAR, last_year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast each series by year, with a two-standard-error prediction interval if n >= 3."""
    in_range = F.col("work_year").between(base_year + 1, last_year)
    observed = F.collect_list(F.when(in_range, F.struct("work_year", SALARY)))
    models = fit_trends(
        means, base_year, extra=[F.map_from_entries(observed).alias("seen")]
    )
    forecast_years = models.filter("status = 'ok'").selectExpr(
        "*", f"explode(sequence(base_year + 1, {last_year:d}L, 1L)) AS work_year"
    )
    leverage = "1 / n + pow(work_year - base_year - t_mean, 2) / sxx"
    interval_factor = F.expr(
        f"exp(2 * sqrt(try_divide(ssr, n - 2) * (1 + {leverage})))"
    )
    forecast = predict_salary_for_year(F.col("work_year"))
    return forecast_years.select(
        *GROUP_KEY,
        F.expr("seen[work_year] AS observed"),
        forecast.alias("forecast"),
        (forecast / interval_factor).alias("low"),
        (forecast * interval_factor).alias("high"),
    )


def backtest_trends(means: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Hold out each series' latest point and compare its forecast with a last-value baseline."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("work_year")
    training = year_window.rowsBetween(Window.unboundedPreceding, -1)
    slope, intercept = (
        fit("y", "t").over(training) for fit in (F.regr_slope, F.regr_intercept)
    )
    predictions = series_points(means, base_year).select(
        *SERIES_KEY,
        F.col("work_year").alias("test_year"),
        F.count("*").over(training).alias("n_train"),
        F.col(SALARY).alias("actual"),
        F.exp(slope * F.col("t") + intercept).alias("forecast"),
        F.lag(SALARY).over(year_window).alias("naive"),
        F.lead("work_year").over(year_window).alias("next_year"),
    )
    holdout = predictions.filter("next_year IS NULL AND n_train >= 2").drop("next_year")
    return holdout.selectExpr(
        "*", "forecast / actual AS forecast_ratio", "naive / actual AS naive_ratio"
    )


def base_year_sensitivity(means: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return each series' growth and forecast for every base year leaving at least two points."""
    models = fit_from_every_year(means).filter("status = 'ok'")
    return models.select(
        *SERIES_KEY,
        "base_year",
        "s0",
        "n",
        growth_factor(),
        predict_salary_for_year(year).alias(f"salary_{year}"),
    )


def fit_weighted_trends(
    means: DataFrame, base_year: int = BASE_YEAR, year: int = FORECAST_YEAR
) -> DataFrame:
    """Fit trends by weighted least squares, weighting each year by its salary count."""
    window = Window.partitionBy(*SERIES_KEY)
    weight = F.col("n_salaries")
    weighted_means = {
        f"{name}_mean": F.sum(weight * F.col(name)).over(window)
        / F.sum(weight).over(window)
        for name in ("t", "y")
    }
    slope_sql = """try_divide(sum(n_salaries * (t - t_mean) * (y - y_mean)),
                          sum(n_salaries * (t - t_mean) * (t - t_mean))) AS a"""
    models = (
        series_points(means, base_year)
        .withColumns(weighted_means)
        .groupBy(*SERIES_KEY, "t_mean", "y_mean")
        .agg(
            F.count("*").alias("n"),
            F.sum(weight).alias("n_salaries"),
            F.expr(slope_sql),
        )
        .withColumns(
            {"b": F.expr("y_mean - a * t_mean"), "base_year": F.lit(base_year)}
        )
    )
    return models.filter("n >= 2").select(
        *SERIES_KEY,
        "n",
        "n_salaries",
        reported_slope(),
        "b",
        predict_salary_for_year(year).alias(f"salary_{year}"),
    )


def rank_fastest_growing(
    models: DataFrame, top_n: int = 10, min_points: int = 3
) -> DataFrame:
    """Return the ``top_n`` job titles by salary growth for each location and level.

    Spark applies the rank limit within each task before the shuffle, avoiding skew by location.
    """
    market_key = ["company_location", "level"]
    rank_window = Window.partitionBy(*market_key).orderBy(
        F.round("a", 9).desc(), "job_title"
    )
    return (
        models.filter(F.col("n") >= min_points)
        .withColumn("growth_rank", F.row_number().over(rank_window))
        .filter(F.col("growth_rank") <= top_n)
        .select(
            *market_key,
            F.col("growth_rank").cast("long"),
            "job_title",
            "n",
            growth_factor(),
        )
    )


def growth_with_fallback(models: DataFrame) -> DataFrame:
    """Return each series' growth factor, falling back to pooled location, then market growth."""
    models = materialize(models.select(*SERIES_KEY, "status", "a", "sxx", "sxy"))
    valid_models = models.filter("status = 'ok'")

    def pooled_estimate(basis: str) -> Column:
        basis_sql = f"if(count(*) > 0, '{basis}', 'none') AS basis"
        return F.expr(
            f"struct({basis_sql}, count(*) AS n_donors, sum(sxy) / sum(sxx) AS a) AS pool"
        )

    location_estimates = valid_models.groupBy("company_location").agg(
        pooled_estimate("location")
    )
    market_estimate = valid_models.agg(pooled_estimate("market")).scalar()
    series_estimate = F.expr(
        "if(status = 'ok', struct('own' AS basis, 1L AS n_donors, a), NULL)"
    )
    return (
        spread_join(models, location_estimates, ["company_location"], "left")
        .select(
            *SERIES_KEY,
            F.coalesce(series_estimate, "pool", market_estimate).alias("source"),
        )
        .select(*SERIES_KEY, "source.*")
        .select(*SERIES_KEY, "basis", "n_donors", growth_factor())
    )


def find_changed_forecasts(
    old_models: DataFrame,
    new_models: DataFrame,
    year: int = FORECAST_YEAR,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return series whose forecast was added, removed or changed by more than ``tolerance``."""
    old_forecasts, new_forecasts = (
        models.filter("n > 0").select(
            *SERIES_KEY, predict_salary_for_year(year).alias(name)
        )
        for models, name in ((old_models, "old_forecast"), (new_models, "new_forecast"))
    )
    before = F.col("old_forecast")
    after = F.col("new_forecast")
    change_label = change_type(
        before.isNotNull(),
        after.isNotNull(),
        differs_beyond_tolerance(before, after, tolerance),
    )
    return (
        old_forecasts.join(new_forecasts, list(SERIES_KEY), "full")
        .select(*SERIES_KEY, change_label.alias("change_type"), before, after)
        .filter("change_type IS NOT NULL")
    )


def adjust_salaries_to_year(
    salaries: DataFrame,
    levels: DataFrame,
    means: DataFrame,
    year: int,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Adjust each salary from ``base_year`` onward to ``year`` using its series' trend."""
    slopes = (
        fit_trends(means, base_year).filter("status = 'ok'").select(*SERIES_KEY, "a")
    )
    recent = salaries.filter(
        (F.col("work_year") >= base_year) & F.col(SALARY).isNotNull()
    )
    adjusted_salary = F.col(SALARY) * F.exp(-F.col("a") * years_since(year))
    return spread_join(
        join_salary_levels(recent, levels), slopes, SERIES_KEY, "left"
    ).select("id", *GROUP_KEY, SALARY, adjusted_salary.alias(f"salary_{year}"))
