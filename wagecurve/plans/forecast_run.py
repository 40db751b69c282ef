"""Idempotent end-to-end pipeline from raw CSV files to an exported forecast."""

from pyspark.sql import DataFrame

from wagecurve.models.trend import BASE_YEAR, FORECAST_YEAR, compute_forecasts
from wagecurve.plans.loading import load_new_files
from wagecurve.plans.trends import ensure_models
from wagecurve.plans.upkeep import ensure_means
from wagecurve.schema import MODELS_TABLE
from wagecurve.sources.csv_writer import export_csv
from wagecurve.warehouse import Warehouse


def run_forecast(
    warehouse: Warehouse,
    csv_folder: str,
    export_folder: str,
    base_year: int = BASE_YEAR,
    forecast_year: int = FORECAST_YEAR,
) -> DataFrame:
    """Load new files, compute the means, fit the trends, then export and return the forecast.

    The warehouse must already contain the levels table. Each stage commits independently and is
    skipped if its output is newer than its inputs, so a restart resumes where the last run stopped.
    """
    with warehouse.transaction() as txn:
        load_new_files(txn, csv_folder)
    with warehouse.transaction() as txn:
        ensure_means(txn)
    with warehouse.transaction() as txn:
        ensure_models(txn, base_year)
    with warehouse.transaction() as txn:
        forecast = compute_forecasts(txn.table(MODELS_TABLE), forecast_year)
        export_key = f"forecast for {forecast_year} in {export_folder}"
        if not txn.is_current(export_key, [MODELS_TABLE]):
            export_csv(forecast, export_folder)
            txn.mark_current(export_key, [MODELS_TABLE])
    return forecast
