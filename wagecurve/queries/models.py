"""Queries for statistical and predictive models beyond the basic trend fit on yearly means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecurve.models import prediction, salary_fits
from wagecurve.models.bootstrap import bootstrap_slopes
from wagecurve.models.effects import fit_effects
from wagecurve.models.level_prediction import predict_levels
from wagecurve.models.segments import segment_series
from wagecurve.models.trend import BASE_YEAR, fit_trends
from wagecurve.operators.means import mean_salaries, weighted_salaries
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY
from wagecurve.sources.dataset import Dataset


def trend_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a confidence interval for each series' growth rate by bootstrapping its salaries."""
    return bootstrap_slopes(*Dataset(spark, folder).salaries_and_levels())


def robust_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each series' trend to individual salaries, robust to outliers such as typos."""
    return salary_fits.fit_robust_trends(*Dataset(spark, folder).salaries_and_levels())


def dollar_scale_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each series' exponential trend by Poisson regression, preserving total pay in dollars."""
    return salary_fits.fit_poisson_trends(*Dataset(spark, folder).salaries_and_levels())


def pay_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Fit title, year, location and level effects on log salary; year effects form a pay index."""
    salaries, levels = Dataset(spark, folder).salaries_and_levels()
    positive_salaries = weighted_salaries(salaries.filter(F.col(SALARY) > 0), levels)
    return fit_effects(positive_salaries, GROUP_KEY, F.log(SALARY), F.col("copies"))


def pooled_series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series' 2026 mean with a model trained on earlier years of all series."""
    return prediction.forecast_next_means(*Dataset(spark, folder).salaries_and_levels())


def salary_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a model on salaries through 2025, then score salaries from later years."""
    dataset = Dataset(spark, folder)
    salaries, levels = dataset.salaries_and_levels()
    trained_model = prediction.train_salary_model(salaries, levels)
    stored_model = dataset.working_copy().replace("salary_model", trained_model)
    holdout = salaries.filter(F.col("work_year") > prediction.LAST_TRAINING_YEAR)
    return prediction.predict_salaries(holdout, levels, stored_model)


def missing_level_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing or ambiguous levels, plus levels for the most recent (holdout) salaries."""
    predictions = predict_levels(*Dataset(spark, folder).salaries_and_levels())
    return predictions.select(
        "id", *COHORT_KEY, SALARY, "experience_level", "known_level", "predicted_level"
    )


def trend_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the series into five market segments by salary magnitude and growth rate."""
    means = mean_salaries(*Dataset(spark, folder).salaries_and_levels())
    return segment_series(fit_trends(means.filter(F.col("work_year") >= BASE_YEAR)))
