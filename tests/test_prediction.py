"""Test prediction accuracy on held-out years and the optimality conditions of fitted models."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import read_pairs
from tests.comparison import assert_same_rows
from wagecurve import Dataset
from wagecurve.models import prediction
from wagecurve.models.effects import fit_effects
from wagecurve.models.errors import NotConvergedError
from wagecurve.models.segments import segment_series
from wagecurve.operators.means import weighted_salaries
from wagecurve.queries import models
from wagecurve.schema import GROUP_KEY, SALARY, SERIES_KEY, STANDARD_LEVELS


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


def is_paid(row) -> bool:
    return (row[SALARY] or 0) > 0


def mean_absolute_log_error(prediction_pairs) -> float:
    return fmean(
        abs(math.log(predicted / actual)) for predicted, actual in prediction_pairs
    )


def assert_ridge_optimum(model, pairs: list[dict], factors, tolerance: float) -> None:
    effects = {(row.factor, row.factor_value): row for row in model.collect()}
    paid_rows = list(filter(is_paid, pairs))
    overall_mean = fmean(math.log(row[SALARY]) for row in paid_rows)
    residuals, counts = Counter(), Counter()
    for row in paid_rows:
        terms = [
            (name, None if row[name] is None else str(row[name])) for name in factors
        ]
        residual = (
            math.log(row[SALARY])
            - overall_mean
            - sum(effects[term].effect for term in terms)
        )
        residuals.update(dict.fromkeys(terms, residual))
        counts.update(terms)
    assert counts == {term: row.n for term, row in effects.items()}
    for term, row in effects.items():
        assert row.overall_mean == pytest.approx(overall_mean)
        assert abs(residuals[term] - row.effect) <= tolerance * (row.n + 1)


def fit_salary_effects(spark, folder: str, factors, **solver_options):
    salaries, levels = Dataset(spark, folder).salaries_and_levels()
    weighted_df = weighted_salaries(salaries.filter(F.col(SALARY) > 0), levels)
    return fit_effects(
        weighted_df, factors, F.log(SALARY), F.col("copies"), **solver_options
    )


def test_pay_effects_are_within_tolerance_of_optimum(spark, sample, messy_folder):
    for folder in (sample, messy_folder):
        assert_ridge_optimum(
            models.pay_effects(spark, folder), read_pairs(folder), GROUP_KEY, 1e-3
        )


def test_tight_tolerance_converges_to_optimum(spark, messy_folder):
    model = fit_salary_effects(spark, messy_folder, GROUP_KEY, tolerance=5e-10)
    assert_ridge_optimum(model, read_pairs(messy_folder), GROUP_KEY, 1e-9)


def test_fit_supports_multiple_high_cardinality_factors(spark, sample):
    factors = ["job_title", "id", "company_size"]
    assert_ridge_optimum(
        fit_salary_effects(spark, sample, factors), read_pairs(sample), factors, 1e-3
    )


def test_fits_raise_when_not_converged(spark, messy_folder):
    with pytest.raises(NotConvergedError):
        fit_salary_effects(spark, messy_folder, GROUP_KEY, max_iterations=1)
    trend_exprs = [
        *(f"id AS {name}" for name in SERIES_KEY),
        "3 n",
        "rand(1) a",
        "rand(2) y_mean",
    ]
    with pytest.raises(NotConvergedError):
        segment_series(
            spark.range(200).selectExpr(*trend_exprs), seeds=[0], max_iterations=1
        )


def test_long_horizon_growth_is_extrapolated_from_recent_years(spark):
    model = spark.range(2019, 2026).selectExpr(
        "'work_year' AS factor",
        "string(id) AS factor_value",
        "1 AS n",
        "10D AS overall_mean",
        "0.1D * greatest(id - 2023, 0) AS effect",
    )
    future_df = spark.sql("SELECT 'A' AS job_title, 2075L AS work_year")
    result = prediction.with_expected_log_pay(
        future_df, model, ["job_title"], recent_years=3
    )
    assert_same_rows(result.select("expected"), [(15.2,)])


def test_salary_predictions_outperform_location_and_level_baseline(spark, sample):
    pairs = read_pairs(sample)
    training = [row for row in pairs if row["work_year"] <= 2025 and is_paid(row)]
    groups = {
        (): training,
        **brute_force.group_rows(training, ["company_location", "level"]),
    }
    geometric_means = {
        key: math.exp(fmean(math.log(row[SALARY]) for row in rows))
        for key, rows in groups.items()
    }

    predictions = models.salary_prediction_model(spark, sample).collect()
    expected = [
        brute_force.get_key(row, ["id", *GROUP_KEY, SALARY])
        for row in pairs
        if row["work_year"] > 2025
    ]
    assert_same_rows([row[:-1] for row in predictions], expected)
    held_out = list(filter(is_paid, predictions))
    baseline_error = mean_absolute_log_error(
        (
            geometric_means.get((row.company_location, row.level), geometric_means[()]),
            row[SALARY],
        )
        for row in held_out
    )
    assert (
        mean_absolute_log_error((row.predicted_salary, row[SALARY]) for row in held_out)
        <= 0.9 * baseline_error
    )


def test_pooled_forecasts_outperform_last_mean_baseline(spark, sample):
    held_out = (
        models.pooled_series_forecast(spark, sample).filter("actual > 0").collect()
    )
    assert len(held_out) >= 500
    baseline_error = mean_absolute_log_error(
        (row.last_mean, row.actual) for row in held_out
    )
    assert (
        mean_absolute_log_error((row.forecast, row.actual) for row in held_out)
        <= 0.95 * baseline_error
    )


def test_pooled_forecasts_cover_every_series_and_ignore_later_years(
    spark, messy, messy_folder
):
    yearly_means = {}
    groups = brute_force.means(messy["salaries"], messy["experience_levels"])
    for title, year, location, level, mean in groups:
        yearly_means.setdefault((title, location, level), {})[year] = mean
    expected = [
        (*key, means[max(past_years)], means.get(2026))
        for key, means in yearly_means.items()
        if (
            past_years := [
                year for year, mean in means.items() if year <= 2025 and (mean or 0) > 0
            ]
        )
    ]
    salaries, levels = Dataset(spark, messy_folder).salaries_and_levels()
    forecasts = prediction.forecast_next_means(salaries, levels).collect()
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 < row.forecast < math.inf for row in forecasts)

    without_holdout = prediction.forecast_next_means(
        salaries.filter("work_year <= 2025"), levels
    )
    assert_same_rows(
        without_holdout.select(*SERIES_KEY, "forecast"),
        [(*row[:3], row.forecast) for row in forecasts],
    )


@pytest.mark.parametrize("last_year", [2025, 0])
def test_salary_predictions_are_finite_for_unseen_values(
    spark, messy_folder, last_year
):
    salaries, levels = Dataset(spark, messy_folder).salaries_and_levels()
    model = prediction.train_salary_model(salaries, levels, last_year)
    unseen_df = salaries.withColumns(
        {"job_title": F.lit("Unseen"), "work_year": F.lit(2**63 - 1)}
    )
    predictions = prediction.predict_salaries(unseen_df, levels, model).collect()
    assert predictions and all(
        0 < row.predicted_salary < math.inf for row in predictions
    )


def test_predicted_levels_outperform_self_reported_levels(spark, sample):
    predictions = models.missing_level_prediction(spark, sample)
    held_out = predictions.filter("known_level IS NOT NULL").collect()
    assert len(held_out) >= 1000
    baseline_accuracy = fmean(
        row.experience_level == row.known_level for row in held_out
    )
    assert (
        fmean(row.predicted_level == row.known_level for row in held_out)
        >= baseline_accuracy + 0.02
    )


def test_predicts_standard_level_for_every_non_training_row(spark, messy, messy_folder):
    standard_rows = [
        row for row in messy["experience_levels"] if row["level"] in STANDARD_LEVELS
    ]
    known_levels = {
        id_: rows[0]["level"]
        for (id_,), rows in brute_force.group_rows(standard_rows, ["id"]).items()
        if id_ is not None and len({row["level"] for row in rows}) == 1
    }
    expected = [
        (row["id"], row["work_year"], known_levels.get(row["id"]))
        for row in messy["salaries"]
        if row["id"] not in known_levels
        or row["work_year"] is None
        or row["work_year"] > 2025
    ]
    predictions = models.missing_level_prediction(spark, messy_folder).collect()
    assert_same_rows(
        [(row.id, row.work_year, row.known_level) for row in predictions], expected
    )
    assert {row.predicted_level for row in predictions} <= set(STANDARD_LEVELS)


def test_clusters_are_compact_and_stable(spark, sample):
    rows = models.trend_clusters(spark, sample).collect()
    features = np.log([(row.growth_factor, row.typical_salary) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))

    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 0.55 * (features**2).sum()
