import math
import random
from pathlib import Path
from statistics import fmean
from xml.etree import ElementTree

import numpy as np
import pytest

from tests.brute_force import group_rows, get_key
from tests.comparison import assert_same_rows
from wagecurve.models import trend
from wagecurve.operators.joins import union_by_name
from wagecurve.plans.trends import export_series_chart
from wagecurve.queries.trends import requested_trend_charts, requested_trend_images
from wagecurve.schema import MARKET_RATES_SCHEMA, MEANS_TABLE, SERIES_KEY

MEANS_SCHEMA = "job_title string, work_year long, company_location string, level string, salary_in_usd double"
SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"

SAMPLE_SERIES = {
    "../doubling": {2021: 5e3, 2022: 9e3, 2023: 2e4, 2024: 4e4, 2025: 8e4, 2026: 0.0},
    "one year": {2022: None, 2023: 120_000.0},
    "no base": {2023: 5e4, 2024: 6e4},
    "no later": {2022: 9e4, 2023: None},
}


def create_means_df(spark, series: dict[str, dict]):
    rows = [
        (title, year, "IN", "EN", salary)
        for title in series
        for year, salary in series[title].items()
    ]
    return spark.createDataFrame(rows, MEANS_SCHEMA)


def marks(svg, layer: str) -> list:
    """Return a layer's data markers. Unlike legend markers, they have a title element."""
    return svg.findall(f"{SVG_NAMESPACE}circle[@class='{layer}'][{SVG_NAMESPACE}title]")


def test_statuses_and_coefficients(spark):
    models_df = trend.fit_trends(create_means_df(spark, SAMPLE_SERIES))
    half_log_salary = math.log(120_000) / 2
    assert_same_rows(
        models_df.select("job_title", "status", "s0", "n", "n_dropped", "a", "b"),
        [
            ("../doubling", "ok", 9e3, 3, 1, math.log(2), math.log(10_000)),
            (
                "one year",
                "rank_deficient",
                None,
                1,
                0,
                half_log_salary,
                half_log_salary,
            ),
            ("no base", "no_baseline", None, 0, 0, None, None),
            ("no later", "no_post_baseline", 9e4, 0, 1, None, None),
        ],
    )


def test_single_year_fit_is_independent_of_partitioning(spark):
    post_baseline_rows = [(1, 2024.0, "IN", "A", 1e5 + 997.0 * i) for i in range(14)]
    b = fmean(math.log(row[-1]) for row in post_baseline_rows) / 5
    for split_index in (3, 7):
        partitions = [
            [(1, 2022.0, "IN", "A", 9e4), *post_baseline_rows[:split_index]],
            post_baseline_rows[split_index:],
        ]
        rates_df = union_by_name(
            spark.createDataFrame(rows, MARKET_RATES_SCHEMA).coalesce(1)
            for rows in partitions
        )
        actual_df = trend.fit_published_rates(rates_df).select("status", "a", "b")
        assert_same_rows(actual_df, [("rank_deficient", 2 * b, b)])


def test_fits_and_diagnostics_match_numpy_lstsq(spark):
    rng = random.Random(6)
    series = {
        str(series_id): {
            year: rng.uniform(1e3, 1e6)
            for year in [2022, *rng.sample(range(2023, 2040), rng.randint(1, 6))]
        }
        for series_id in range(60)
    }
    expected = []
    for title, salaries in series.items():
        fit_years = [year for year in salaries if year > 2022]
        design_matrix = [[year - 2022, 1] for year in fit_years]
        coeffs, ssr, rank, singular_values = np.linalg.lstsq(
            design_matrix, np.log([salaries[year] for year in fit_years])
        )
        residual = float(ssr[0]) if len(ssr) else None
        expected.append(
            (
                title,
                *coeffs.tolist(),
                int(rank),
                residual,
                *[*singular_values.tolist(), 0.0][:2],
            )
        )

    models_df = trend.fit_trends(create_means_df(spark, series).repartition(5))
    actual_df = models_df.select("job_title", "a", "b").join(
        trend.compute_diagnostics(models_df), "job_title"
    )
    assert_same_rows(actual_df.drop("company_location", "level", "n"), expected)


def test_chart_is_written_inside_output_folder(spark, warehouse, tmp_path):
    warehouse.replace(MEANS_TABLE, create_means_df(spark, SAMPLE_SERIES))
    folder = tmp_path / "new" / "charts"
    chart = export_series_chart(warehouse, "IN", "../doubling", "EN", str(folder))

    assert chart.status == "ok"
    assert_same_rows(
        chart.rows.groupBy("layer").count(),
        [("baseline", 1), ("observed", 3), ("curve", 100)],
    )
    endpoints_df = chart.rows.filter("layer = 'curve' AND i IN (0, 99)").select(
        "t", "salary", "equation"
    )
    equation = "ln(S) = 0.6931t + 9.2103"
    assert_same_rows(
        endpoints_df, [(0.0, 10_000.0, equation), (7.0, 1_280_000.0, equation)]
    )

    image_path = Path(chart.image_path.removeprefix("file:")).resolve()
    assert image_path.is_relative_to(folder)
    svg = ElementTree.parse(image_path)
    curve = [
        point.split(",")
        for point in svg.find(f"{SVG_NAMESPACE}polyline").get("points").split()
    ]
    x, y = np.array(curve, dtype=float).T
    assert (len(marks(svg, "baseline")), len(marks(svg, "observed"))) == (1, 3)
    for marker in marks(svg, "observed"):
        assert float(marker.get("cy")) == pytest.approx(
            np.interp(float(marker.get("cx")), x, y), abs=0.2
        )


@pytest.mark.parametrize(
    ("title", "status"),
    [
        ("unknown", "no_data"),
        ("no base", "no_baseline"),
        ("no later", "no_post_baseline"),
    ],
)
def test_missing_chart_reports_reason(
    spark, warehouse, tmp_path, caplog, title, status
):
    warehouse.replace(MEANS_TABLE, create_means_df(spark, SAMPLE_SERIES))
    chart = export_series_chart(warehouse, "IN", title, "EN", str(tmp_path / "charts"))
    assert (chart.status, chart.rows.count(), chart.image_path) == (status, 0, None)
    assert "No trend for" in caplog.text


def test_chart_annotates_values_outside_axis_range(spark, warehouse, tmp_path):
    warehouse.replace(
        MEANS_TABLE,
        create_means_df(spark, {"wild": {2022: -5.0, 2023: 1.0, 2024: 1e60}}),
    )
    chart = export_series_chart(warehouse, "IN", "wild", "EN", str(tmp_path / "charts"))
    note = ElementTree.parse(chart.image_path.removeprefix("file:")).find(
        f"{SVG_NAMESPACE}*[@class='note']"
    )
    assert "-5.000 USD, lies below" in note.text and "above 1e+300" in note.text


def test_every_requested_chart_is_rendered_with_all_markers(spark, messy_folder):
    images = requested_trend_images(spark, messy_folder).collect()
    key_columns = [*SERIES_KEY, "base_year"]
    charts = group_rows(
        requested_trend_charts(spark, messy_folder).collect(), key_columns
    )
    assert len(images) == len(charts) > 10
    for image in images:
        svg, rows = (
            ElementTree.fromstring(image.svg),
            charts[get_key(image, key_columns)],
        )
        max_t = max(row.t for row in rows)
        for layer in ("baseline", "observed"):
            visible_rows = (
                row for row in rows if row.salary is not None and row.salary >= 0
            )
            expected_x = sorted(
                110 + 810 * row.t / max_t for row in visible_rows if row.layer == layer
            )
            actual_x = sorted(float(marker.get("cx")) for marker in marks(svg, layer))
            assert actual_x == pytest.approx(expected_x, abs=0.06)
        points = svg.find(f"{SVG_NAMESPACE}polyline").get("points").split()
        x, y = np.array([point.split(",") for point in points], dtype=float).T
        assert (
            len(x) == 100
            and (x[0], x[-1]) == (110, 920)
            and 90 <= y.min() <= y.max() <= 420
        )
