"""Fit, refresh and chart the stored trend models."""

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.models.charts import (
    LABELS,
    build_chart_layers,
    observed_points,
    with_labels,
)
from wagecurve.models.drawing import draw_charts
from wagecurve.models.trend import BASE_YEAR, fit_requested, fit_trends
from wagecurve.models.trend_analysis import find_changed_forecasts
from wagecurve.operators.joins import keep_by_key, prefilter_by_keys, union_by_name
from wagecurve.plans.means import apply_changes
from wagecurve.plans.upkeep import BY_SERIES, ensure_means, overwrite_by_key
from wagecurve.schema import MEANS_TABLE, MODELS_TABLE, SERIES_KEY
from wagecurve.sources.csv_writer import export_csv
from wagecurve.sources.folders import Folder
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction
from wagecurve.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SETTINGS_MARK = "trend_settings"
# File systems limit file name length, but job titles can be arbitrarily long.
_LONGEST_STEM = 200

NO_FIT_REASONS = {
    "no_data": "there is no data",
    "no_baseline": "there is no data for the base year",
    "no_post_baseline": "there is no data after the base year",
}


class _FitSettings(NamedTuple):
    base_year: int = BASE_YEAR
    keep_unfitted: bool = False


class Chart(NamedTuple):
    """The fit status, chart data and exported data and image paths for one series."""

    status: str
    rows: DataFrame
    data_path: str
    image_path: str | None


def fit_models(
    warehouse: Warehouse, base_year: int = BASE_YEAR, keep_unfitted: bool = False
) -> None:
    """Fit one model per series of the stored means and overwrite the model table.

    With ``keep_unfitted``, a series that cannot be fitted also gets a row, whose status gives the
    reason. Both settings are persisted for later refreshes.
    """
    with warehouse.transaction() as tables:
        _fit_all(tables, _FitSettings(base_year, keep_unfitted))


def ensure_models(tables: Transaction, base_year: int | None = None) -> None:
    """Fit all models unless the stored ones are up to date and match ``base_year``, if given."""
    stored_settings = _load_settings(tables)
    requested_settings = (
        stored_settings
        if base_year is None
        else stored_settings._replace(base_year=base_year)
    )
    if requested_settings != stored_settings or not tables.is_current(
        MODELS_TABLE, [MEANS_TABLE]
    ):
        _fit_all(tables, requested_settings)


def apply_changes_to_models(
    tables: Transaction,
    salary_changes: DataFrame | None,
    level_changes: DataFrame | None,
) -> DataFrame:
    """Propagate changes to the means and models and return the changed forecasts.

    Only series with affected groups are refitted. Models that can no longer be fitted are deleted,
    unless ``keep_unfitted`` is set and the series still has groups.
    """
    ensure_means(tables)
    ensure_models(tables)
    deltas = apply_changes(tables, salary_changes, level_changes)
    old_models = tables.around(MODELS_TABLE, deltas, BY_SERIES)
    candidate_means = prefilter_by_keys(
        tables.around(MEANS_TABLE, deltas, BY_SERIES), deltas, SERIES_KEY
    )
    means = keep_by_key(candidate_means, deltas, SERIES_KEY)
    # Placeholder rows with a null year keep a series in the result after its last group is deleted.
    affected = union_by_name([means, deltas.select(*SERIES_KEY)])
    settings = _load_settings(tables)
    fits = fit_trends(
        affected, settings.base_year, extra=[F.count("work_year").alias("n_groups")]
    )
    should_delete = F.col("n_groups" if settings.keep_unfitted else "n") == 0
    refitted = materialize(fits.withColumn("is_lost", should_delete).drop("n_groups"))
    retained_models = refitted.filter("NOT is_lost").drop("is_lost")
    overwrite_by_key(
        tables, MODELS_TABLE, deltas, retained_models, SERIES_KEY, BY_SERIES
    )
    tables.mark_current(MODELS_TABLE, [MEANS_TABLE])
    return find_changed_forecasts(
        keep_by_key(old_models, refitted, SERIES_KEY), refitted
    )


def refresh_models(
    warehouse: Warehouse,
    salary_changes: DataFrame | None = None,
    level_changes: DataFrame | None = None,
) -> DataFrame:
    """Commit changes to the salaries, levels, means and models; return the changed forecasts."""
    with warehouse.transaction() as tables:
        return apply_changes_to_models(tables, salary_changes, level_changes)


def export_series_chart(
    warehouse: Warehouse,
    location: str,
    job_title: str,
    level: str,
    folder: str,
    base_year: int = BASE_YEAR,
) -> Chart:
    """Export labelled chart data and an image for one series; ``status`` explains a missing fit."""
    series = warehouse.table(MEANS_TABLE).filter(
        (F.col("company_location") == location)
        & (F.col("job_title") == job_title)
        & (F.col("level") == level)
    )
    model = materialize(
        with_labels(fit_trends(series, base_year, extra=[observed_points()]))
    )
    status_row = model.select("status").first()
    status = status_row.status if status_row else "no_data"
    rows = build_chart_layers(model, *LABELS)
    data_path = export_csv(rows, f"{folder}/data")
    if status in NO_FIT_REASONS:
        reason = NO_FIT_REASONS[status]
        logger.warning(
            "No trend for %r (%s) in %s: %s", job_title, level, location, reason
        )
        return Chart(status, rows, data_path, None)

    image = draw_charts(model).first()
    stem = re.sub(r"[^A-Za-z0-9-]", "_", image.file_name.removesuffix(".svg"))
    image_folder = Folder(warehouse.spark, folder)
    file_name = f"{stem[:_LONGEST_STEM]}.svg"
    image_folder.write_text(file_name, image.svg)
    return Chart(status, rows, data_path, f"{image_folder.path}/{file_name}")


def export_requested_charts(
    means: DataFrame, requests: DataFrame, folder: str
) -> DataFrame:
    """Export and return the chart data for each distinct requested series and base year.

    All charts share one set of files, so no text from a request ever becomes part of a path.
    """
    models = materialize(fit_requested(means, requests, extra=[observed_points()]))
    rows = build_chart_layers(models, *SERIES_KEY, "base_year")
    export_csv(rows, folder)
    return rows


def _fit_all(tables: Transaction, settings: _FitSettings) -> None:
    models = fit_trends(tables.table(MEANS_TABLE), settings.base_year)
    tables.replace(
        MODELS_TABLE, models if settings.keep_unfitted else models.filter("n > 0")
    )
    tables.set_mark(_SETTINGS_MARK, list(settings))
    tables.mark_current(MODELS_TABLE, [MEANS_TABLE])


def _load_settings(tables: Transaction) -> _FitSettings:
    return _FitSettings(*tables.mark(_SETTINGS_MARK, []))
