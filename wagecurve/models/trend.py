"""The log-linear salary trend ``ln(mean) = a * t + b``, where ``t`` counts years from a base year.

A series needs a row in the base year, but that row's mean ``s0`` is reported and not fitted.
The regression *points* are the later years with a positive mean, equally weighted. Least squares
needs only a few sufficient statistics per series, so one aggregation fits all series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.functions.numbers import finite_or_null, whole_year
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import has_non_null_keys
from wagecurve.schema import SALARY, SERIES_KEY

# The default base year and the minimum projection horizon in years.
BASE_YEAR = 2022
HORIZON_YEARS = 7
FORECAST_YEAR = BASE_YEAR + HORIZON_YEARS

# A slope this small is floating-point noise on a flat series.
_FLAT_SLOPE_TOLERANCE = 1e-9


def fit_trends(
    means: DataFrame,
    base_year: int | Column = BASE_YEAR,
    keys: Sequence[str] = SERIES_KEY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Fit one model per series and base year.

    ``status`` is 'no_baseline' without a base-year row, 'no_post_baseline' without points,
    'rank_deficient' if all points share one year, and 'ok' otherwise. Only the last two have
    non-null ``a`` and ``b`` and ``n > 0``. ``n_dropped`` counts post-baseline rows with a null or
    non-positive salary. ``extra`` aggregates may use ``x`` and ``y``, the year and log salary,
    which are null except on regression points.
    """
    with_base_year = means.withColumn("base_year", F.lit(base_year).cast("long"))
    moments = (
        _with_regression_points(with_base_year, "work_year > base_year")
        .groupBy(*keys, "base_year")
        .agg(
            F.expr("bool_or(work_year = base_year) AS has_base"),
            F.expr(f"max(if(work_year = base_year, {SALARY}, NULL)) AS s0"),
            F.expr("count_if(work_year > base_year) AS n_later"),
            *(moment.alias(name) for name, moment in _moment_aggregates().items()),
            *extra,
        )
    )
    return _solve_least_squares(moments)


def fit_from_every_year(means: DataFrame) -> DataFrame:
    """Fit one model per series and year, using that year as the base year.

    Running aggregates in descending year order avoid a self-join across years.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("work_year"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    moments = _with_regression_points(means, "true").select(
        *SERIES_KEY,
        F.col("work_year").alias("base_year"),
        F.lit(True).alias("has_base"),
        F.col(SALARY).alias("s0"),
        F.count("*").over(window).alias("n_later"),
        *(
            moment.over(window).alias(name)
            for name, moment in _moment_aggregates().items()
        ),
    )
    return _solve_least_squares(moments)


def fit_requested(
    means: DataFrame, requests: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Fit one model per distinct requested series and base year, skipping unknown series."""
    request_keys = (
        _with_default_base_year(requests).select(*SERIES_KEY, "base_year").distinct()
    )
    return fit_trends(
        spread_join(means, request_keys, SERIES_KEY), F.col("base_year"), extra=extra
    )


def forecast_requests(means: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the status and forecast for each request; 'no_data' marks an unknown series."""
    models = fit_requested(means, requests)
    joined = spread_join(
        _with_default_base_year(requests), models, [*SERIES_KEY, "base_year"], "left"
    )
    return joined.select(
        "request_id",
        "base_year",
        F.expr("nvl(status, 'no_data') AS status"),
        "s0",
        F.zeroifnull("n").alias("n"),
        predict_salary_for_year(F.col("target_year")).alias("forecast"),
    )


def fit_published_rates(
    market_rates: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Fit one model per publisher, title and location; each rate is a point at its nearest year."""
    keys = ["survey_id", "job_title", "company_location"]
    cleaned_rates = market_rates.withColumns(
        {
            "work_year": whole_year(F.col("work_year")),
            SALARY: finite_or_null(F.col(SALARY)),
        }
    )
    valid_rates = cleaned_rates.filter(has_non_null_keys([*keys, "work_year"]))
    return fit_trends(
        valid_rates, base_year, keys, [F.count_distinct("x").alias("n_years")]
    )


def series_points(means: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return the regression points in ``means`` with ``t`` and ``y``, partitioned by series."""
    has_base = F.bool_or(F.col("work_year") == base_year).over(
        Window.partitionBy(*SERIES_KEY)
    )
    return (
        means.filter(F.col("work_year") >= base_year)
        .withColumns(
            {"has_base": has_base, "t": years_since(base_year), "y": F.log(SALARY)}
        )
        .filter("has_base AND t > 0 AND y IS NOT NULL")
        .drop("has_base")
    )


def compute_forecasts(models: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return each fitted series' yearly growth factor and its forecast as ``salary_<year>``."""
    return models.filter("n > 0").select(
        *SERIES_KEY,
        "n",
        growth_factor(),
        predict_salary_for_year(year).alias(f"salary_{year}"),
    )


def compute_diagnostics(models: DataFrame) -> DataFrame:
    """Return each fit's residual sum of squares and its design matrix's rank and singular values.

    The design matrix has rows (t, 1). Its squared singular values are the eigenvalues of the 2 by 2
    Gram matrix, which have a closed form.
    """
    trace = F.expr("sxx + n * t_mean * t_mean + n")
    determinant = F.expr("n * sxx")
    max_eigenvalue = (trace + F.sqrt(trace * trace - 4 * determinant)) / 2
    return models.filter("n > 0").select(
        *SERIES_KEY,
        "n",
        F.expr("if(status = 'ok', 2L, 1L) AS matrix_rank"),
        F.expr("if(n > 2, if(ssr < 1e-8, 0, ssr), NULL) AS ssr"),
        F.sqrt(max_eigenvalue).alias("sv_max"),
        F.sqrt(determinant / max_eigenvalue).alias("sv_min"),
    )


def predict_salary_for_year(year: int | Column) -> Column:
    """Predict the salary in a calendar year from a model row, without bias correction."""
    return F.exp(
        F.col("a") * (F.lit(year).cast("double") - F.col("base_year")) + F.col("b")
    )


def growth_factor() -> Column:
    return F.exp("a").alias("growth_factor")


def years_since(base_year: int) -> Column:
    return F.col("work_year").cast("double") - base_year


def reported_slope(slope: Column | str = "a") -> Column:
    """Return the slope as ``a``, with near-zero values set to exactly 0."""
    slope = F.col(slope) if isinstance(slope, str) else slope
    return F.when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0).otherwise(slope).alias("a")


def _with_default_base_year(requests: DataFrame) -> DataFrame:
    return requests.withColumn("base_year", F.coalesce("base_year", F.lit(BASE_YEAR)))


def _with_regression_points(means: DataFrame, condition: str) -> DataFrame:
    is_point = f"{condition} AND {SALARY} > 0"
    return means.selectExpr(
        "*",
        f"if({is_point}, double(work_year), NULL) AS x",
        f"if({is_point}, ln({SALARY}), NULL) AS y",
    )


def _moment_aggregates() -> dict[str, Column]:
    return {
        "n": F.count("y"),
        "x_min": F.min("x"),
        "x_max": F.max("x"),
        "x_mean": F.avg("x"),
        "y_mean": F.avg("y"),
        "x_variance": F.var_pop("x"),
        "y_variance": F.var_pop("y"),
        "covariance": F.covar_pop("x", "y"),
    }


def _solve_least_squares(moments: DataFrame) -> DataFrame:
    """Compute (a, b) from the moments, using the minimum-norm solution for single-year fits."""
    summary_exprs = {
        "status": """CASE WHEN NOT has_base THEN 'no_baseline'
                          WHEN n = 0 THEN 'no_post_baseline'
                          WHEN x_min = x_max THEN 'rank_deficient' ELSE 'ok' END""",
        "n": "if(has_base, n, 0)",
        "n_dropped": "n_later - n",
        "t_max": "x_max - base_year",
        "t_mean": "x_mean - base_year",
        "sxx": "if(x_min = x_max, 0, n * x_variance)",
        "sxy": "n * covariance",
    }
    fit_exprs = {
        "a": """CASE status WHEN 'ok' THEN sxy / sxx
                WHEN 'rank_deficient' THEN t_mean * y_mean / (t_mean * t_mean + 1) END""",
        "b": """CASE status WHEN 'ok' THEN y_mean - t_mean * sxy / sxx
                WHEN 'rank_deficient' THEN y_mean / (t_mean * t_mean + 1) END""",
        "ssr": "if(status = 'ok', greatest(n * y_variance - sxy * sxy / sxx, 0), NULL)",
    }
    for exprs in (summary_exprs, fit_exprs):
        moments = moments.withColumns(
            {name: F.expr(sql) for name, sql in exprs.items()}
        )
    return moments.drop(
        "has_base",
        "n_later",
        "x_min",
        "x_max",
        "x_mean",
        "x_variance",
        "y_variance",
        "covariance",
    )
