import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from wagecurve import Dataset
from wagecurve.models import bootstrap, kernels, salary_fits
from wagecurve.schema import SALARY, SERIES_KEY


@pytest.fixture(scope="module", params=["sample", "messy"])
def data(request, spark, data_root, messy_folder) -> Dataset:
    return Dataset(
        spark, messy_folder if request.param == "messy" else f"{data_root}/sf0.01"
    )


def get_post_baseline_salaries(data: Dataset) -> dict[tuple, np.ndarray]:
    """Return year offsets and positive salaries after 2022, grouped by series."""
    pairs = brute_force.read_pairs(data.folder)
    rows = [row for row in pairs if row["work_year"] > 2022 and (row[SALARY] or 0) > 0]
    return {
        key: np.array(
            [(row["work_year"] - 2022, row[SALARY]) for row in group], dtype=float
        ).T
        for key, group in brute_force.group_rows(rows, SERIES_KEY).items()
    }


def collect_by_series(df) -> dict:
    return {brute_force.get_key(row, SERIES_KEY): row for row in df.collect()}


def compute_loss_lower_bound(t: np.ndarray, residual: np.ndarray) -> float:
    """Return a lower bound on the robust loss of any linear fit, using weak duality."""
    losses = np.hypot(0.3, residual)
    dual = (
        residual - np.polyval(np.polyfit(t, residual, 1, w=losses**-0.5), t)
    ) / losses
    dual /= max(1, np.abs(dual).max())
    return np.sum(dual * residual + 0.3 * np.sqrt(1 - dual**2))


def test_robust_trends_minimize_loss(data):
    series = {
        key: xy
        for key, xy in get_post_baseline_salaries(data).items()
        if len(xy[0]) >= 10 and np.ptp(xy[0])
    }
    fits = collect_by_series(salary_fits.fit_robust_trends(*data.salaries_and_levels()))
    assert fits.keys() == series.keys() and fits
    for key, (t, pay) in series.items():
        residual = np.log(pay) - fits[key].a * t - fits[key].b
        assert fits[key].n == len(t)
        assert fits[key].loss == pytest.approx(np.hypot(0.3, residual).sum(), rel=1e-9)
        assert fits[key].loss <= compute_loss_lower_bound(t, residual) * (1 + 1e-4)


def test_robust_solver_converges_with_large_residuals():
    rng = np.random.default_rng(1)
    times = [np.append(rng.choice([1.0, 2, 3, 5000], 10), [1, 2]) for _ in range(300)]
    values = [rng.choice([0, 11, 11.2, 43.0], 12) for _ in times]
    weights = [np.ones(12)] * len(times)
    fits = kernels.fit_smooth_l1_lines(
        pd.Series(times), pd.Series(values), pd.Series(weights), 0.3
    )
    for t, y, fit in zip(times, values, fits.itertuples()):
        residual = y - fit.a * t - fit.b
        assert np.hypot(0.3, residual).sum() <= compute_loss_lower_bound(
            t, residual
        ) * (1 + 1e-6)


def test_poisson_trends_satisfy_score_equations(data):
    series = {
        key: xy for key, xy in get_post_baseline_salaries(data).items() if np.ptp(xy[0])
    }
    fits = collect_by_series(
        salary_fits.fit_poisson_trends(*data.salaries_and_levels())
    )
    assert fits.keys() == series.keys() and fits
    for key, (t, pay) in series.items():
        residual = pay - fits[key].start_salary * fits[key].growth_factor ** t
        assert fits[key].n == len(t)
        assert max(abs(residual.sum()), abs(t @ residual)) < 1e-10 * pay.sum()


def test_two_year_poisson_trend_fits_both_means_with_extreme_ratio(spark):
    rows = [(1, "A", "US", 2023, 1), (1, "A", "US", 2025, 9 * 10**18)]
    columns = ["id", "job_title", "company_location", "work_year", SALARY]
    levels = spark.sql("SELECT 1L AS id, 'EN' AS level")
    fit = salary_fits.fit_poisson_trends(
        spark.createDataFrame(rows, columns), levels
    ).first()
    assert (fit.growth_factor, 1 / fit.start_salary) == pytest.approx(
        (3e9, 3e9), rel=1e-9
    )


@pytest.mark.parametrize("salaries_per_shard", [7, bootstrap.SALARIES_PER_SHARD])
def test_bootstrap_standard_errors_match_delta_method(
    spark, data_root, salaries_per_shard
):
    data = Dataset(spark, f"{data_root}/sf0.01")
    expected = {}
    for key, (t, pay) in get_post_baseline_salaries(data).items():
        pay_by_year = {
            year: pay[t == year] for year in set(t) if np.sum(t == year) >= 10
        }
        if len(pay_by_year) >= 2:
            centered_t = np.array(list(pay_by_year)) - np.mean(list(pay_by_year))
            log_means = [math.log(group.mean()) for group in pay_by_year.values()]
            variances = [
                group.var() / len(group) / group.mean() ** 2
                for group in pay_by_year.values()
            ]
            sum_sq = centered_t @ centered_t
            expected[key] = (
                centered_t @ log_means / sum_sq,
                math.sqrt(centered_t**2 @ variances) / sum_sq,
            )

    result = bootstrap.bootstrap_slopes(
        *data.salaries_and_levels(), salaries_per_shard=salaries_per_shard
    )
    fits = collect_by_series(result)
    assert_same_rows(
        [(*key, row.a) for key, row in fits.items()],
        [(*key, float(slope)) for key, (slope, _) in expected.items()],
    )
    ratios = np.array(
        [fits[key].a_se / std_error for key, (_, std_error) in expected.items()]
    )
    assert np.mean(np.abs(ratios - 1) <= 0.25) >= 0.9
    assert np.median(ratios) == pytest.approx(1, abs=0.03)
    assert np.mean([row.a_low <= row.a <= row.a_high for row in fits.values()]) >= 0.95
