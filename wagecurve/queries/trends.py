"""Log-linear trend queries on yearly mean salaries: fits, charts, forecasts and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from wagecurve.models import charts, trend, trend_analysis
from wagecurve.models.drawing import draw_charts
from wagecurve.operators.means import mean_salaries
from wagecurve.plans import trends
from wagecurve.plans.forecast_run import run_forecast
from wagecurve.plans.means import rebuild_means
from wagecurve.schema import MODELS_TABLE, SERIES_KEY
from wagecurve.sources.dataset import Dataset
from wagecurve.sources.scratch import new_scratch_path


def trend_fit_all_series(
    spark: SparkSession, folder: str, base_year: int = trend.BASE_YEAR
) -> DataFrame:
    """Fit, store and return a model per series, with a status explaining any missing fit."""
    warehouse = Dataset(spark, folder).working_copy("salaries", "experience_levels")
    rebuild_means(warehouse)
    trends.fit_models(warehouse, base_year, keep_unfitted=True)
    models = warehouse.table(MODELS_TABLE)
    return models.select(
        *SERIES_KEY, "status", "s0", "n", "n_dropped", trend.reported_slope(), "b"
    )


def salary_trend_chart(
    spark: SparkSession,
    folder: str,
    location: str = "IN",
    job_title: str = "Data Analyst",
    level: str = "EN",
) -> DataFrame:
    """Return chart data for one series: base-year mean, observed means and projected curve."""
    warehouse = Dataset(spark, folder).working_copy("salaries", "experience_levels")
    rebuild_means(warehouse)
    chart = trends.export_series_chart(
        warehouse, location, job_title, level, new_scratch_path(spark, "chart")
    )
    return chart.rows.select("layer", "i", "t", "salary", "equation")


def requested_trend_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for each distinct requested series and base year."""
    dataset = Dataset(spark, folder)
    means = mean_salaries(*dataset.salaries_and_levels())
    return trends.export_requested_charts(
        means, dataset["trend_requests"], new_scratch_path(spark, "charts")
    )


def requested_trend_images(spark: SparkSession, folder: str) -> DataFrame:
    """Render and store an SVG chart for each distinct requested series and base year."""
    dataset = Dataset(spark, folder)
    models = trend.fit_requested(
        _means(spark, folder),
        dataset["trend_requests"],
        extra=[charts.observed_points()],
    )
    return dataset.working_copy().replace("trend_images", draw_charts(models))


def csv_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from the source CSV files to the 2029 forecast per series."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("experience_levels")
    return run_forecast(
        warehouse, dataset.csv_folder("salary_csv"), new_scratch_path(spark, "forecast")
    )


def refresh_trends_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored models from the change feeds and return the forecasts that changed."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries", "experience_levels")
    return trends.refresh_models(warehouse, *dataset.change_feeds())


def series_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly history of each series, with model inputs and annual growth."""
    return trend_analysis.yearly_history(_means(spark, folder))


def trend_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's fit status, including any failure reason, and base-year salary."""
    forecasts = trend.forecast_requests(
        _means(spark, folder), Dataset(spark, folder)["trend_requests"]
    )
    return forecasts.drop("forecast")


def trend_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residual sum of squares, matrix rank and singular values of each fit."""
    return trend.compute_diagnostics(_fit_recent_trends(spark, folder))


def trend_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 100 points per fitted trend, extending at least seven years past the base year."""
    return charts.sample_curves(_fit_recent_trends(spark, folder))


def trend_chart_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart's file name, title and equation, flagging file name collisions."""
    return charts.build_label_report(_fit_recent_trends(spark, folder))


def market_rate_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-linear trend to each publisher's average salaries by job title and location."""
    models = trend.fit_published_rates(Dataset(spark, folder)["market_rates"]).filter(
        "n > 0"
    )
    return models.select(
        "survey_id",
        "job_title",
        "company_location",
        "n",
        "n_years",
        trend.reported_slope(),
        "b",
    )


def trend_yearly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return yearly forecasts per series through 2029, with uncertainty bands."""
    bands = trend_analysis.forecast_bands(_recent_means(spark, folder))
    return Dataset(spark, folder).working_copy().replace("yearly_forecast", bands)


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each trend on its latest year against a naive last-value forecast."""
    return trend_analysis.backtest_trends(_means(spark, folder))


def trend_base_year_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of each series' growth and 2029 forecast to the base year."""
    return trend_analysis.base_year_sensitivity(_means(spark, folder))


def trend_headcount_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each trend, weighting each year by its number of salary records."""
    return trend_analysis.fit_weighted_trends(_means(spark, folder))


def fastest_growing_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten job titles by salary growth for each location and level."""
    return trend_analysis.rank_fastest_growing(_fit_recent_trends(spark, folder))


def trend_fallback_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return a growth factor per series, falling back to its location, then the whole market."""
    return trend_analysis.growth_with_fallback(trend.fit_trends(_means(spark, folder)))


def age_salaries_to_year(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Adjust each salary to the target year using the trend of its series."""
    salaries, levels = Dataset(spark, folder).salaries_and_levels()
    return trend_analysis.adjust_salaries_to_year(
        salaries, levels, _recent_means(spark, folder), year
    )


def _means(spark: SparkSession, folder: str) -> DataFrame:
    return mean_salaries(*Dataset(spark, folder).salaries_and_levels())


def _recent_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean salaries without reading years before the base year, which never affect a fit."""
    return _means(spark, folder).filter(f"work_year >= {trend.BASE_YEAR}")


def _fit_recent_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trend.fit_trends(_recent_means(spark, folder))
