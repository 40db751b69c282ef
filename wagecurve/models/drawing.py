"""SVG rendering of trend charts, using Spark expressions so that charts render in parallel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.models.charts import curve_points, with_labels
from wagecurve.schema import SERIES_KEY

# The plot area within the 960 by 480 viewBox, and the number of tick intervals on each axis.
_LEFT = 110
_WIDTH = 810
_BOTTOM = 420
_HEIGHT = 330
_YEAR_STEPS, _SALARY_STEPS = 7, 5
_MAX_PLOTTED_VALUE = 1e300

_SVG_TEMPLATE = """\
<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 960 480" font-family="sans-serif">
<style>
text {{font-size: 13px; fill: #52514e}} .title {{font-size: 18px; fill: #0b0b0b}}
.grid {{stroke: #e5e4e0}} .curve {{fill: none; stroke: #eb6834; stroke-width: 2}}
circle {{stroke: #fcfcfb; stroke-width: 2}} .observed {{fill: #2a78d6}} .baseline {{fill: #1baf7a}}
</style>
<rect width="960" height="480" fill="#fcfcfb"/>
<text class="title" x="110" y="32">{title}</text>
<circle class="baseline" cx="116" cy="60" r="6"/><text x="128" y="64">Base-year mean</text>
<circle class="observed" cx="266" cy="60" r="6"/><text x="278" y="64">Later means</text>
<path class="curve" d="M390 60h24"/><text x="422" y="64">{equation}</text>
<text transform="translate(20 255) rotate(-90)" text-anchor="middle">Mean salary (USD)</text>
<text x="515" y="468" text-anchor="middle">t (years since {base_year})</text>
<g text-anchor="end">{salary_axis}</g><g text-anchor="middle">{year_axis}</g>
<polyline class="curve" points="{curve}"/>
{baseline}{observed}
<text class="note" x="920" y="82" text-anchor="end">{notes}</text>
</svg>
"""


def draw_charts(models: DataFrame) -> DataFrame:
    """Render one ``svg`` per fitted model. Requires the ``observed_points`` aggregate."""
    max_salary = F.greatest(
        "s0", F.array_max("observed.salary"), F.array_max("curve.salary")
    )
    # Round the axis limit up to a multiple of half a power of ten to keep tick labels short.
    rounding_unit = F.pow(10, F.floor(F.log10("highest"))) / 2
    chart_data = (
        with_labels(models.filter("n > 0"))
        .withColumn("curve", curve_points())
        .withColumn("highest", F.least(max_salary, F.lit(_MAX_PLOTTED_VALUE)))
        .withColumn("top", F.ceil(F.col("highest") / rounding_unit) * rounding_unit)
        .withColumn("span", F.array_max("curve.t"))
    )
    fields = {
        "title": _escape_xml(F.col("title")),
        "equation": F.col("equation"),
        "base_year": F.col("base_year"),
        "salary_axis": _render_each(
            F.lit(list(range(_SALARY_STEPS + 1))), _render_salary_tick
        ),
        "year_axis": _render_each(
            F.lit(list(range(_YEAR_STEPS + 1))), _render_year_tick
        ),
        "curve": _render_each(
            F.col("curve"),
            lambda pt: F.concat(_scale_x(pt.t), F.lit(","), _scale_y(pt.salary)),
        ),
        "baseline": F.when(
            F.col("s0") >= 0, _render_marker("baseline", F.lit(0), F.col("s0"))
        ).otherwise(""),
        "observed": _render_each(
            F.col("observed"), lambda pt: _render_marker("observed", pt.t, pt.salary)
        ),
        "notes": _render_axis_notes(max_salary),
    }
    template = _SVG_TEMPLATE.format(
        **{name: f"%{i}$s" for i, name in enumerate(fields, start=1)}
    )
    return chart_data.select(
        *SERIES_KEY,
        "base_year",
        F.regexp_replace("file_name", r"png\z", "svg").alias("file_name"),
        F.format_string(template, *fields.values()).alias("svg"),
    )


def _render_axis_notes(max_salary: Column) -> Column:
    """Render notes for values outside the range of the salary axis."""
    low_note = F.format_string(
        "The base-year mean, %.4g USD, lies below the axis.", "s0"
    )
    high_note = f"Values above {_MAX_PLOTTED_VALUE:g} USD are drawn at the top."
    return F.concat_ws(
        " ",
        F.when(F.col("s0") < 0, low_note),
        F.when(max_salary > _MAX_PLOTTED_VALUE, high_note),
    )


def _render_each(items: Column, render_item) -> Column:
    return F.array_join(F.transform(items, render_item), " ")


def _scale_x(t: Column) -> Column:
    return F.round(_LEFT + t / F.col("span") * _WIDTH, 1)


def _scale_y(salary: Column) -> Column:
    return F.round(_BOTTOM - F.least(salary / F.col("top"), F.lit(1)) * _HEIGHT, 1)


def _render_marker(layer: str, t: Column, salary: Column) -> Column:
    circle = (
        f'<circle class="{layer}" cx="%s" cy="%s" r="6"><title>%s USD</title></circle>'
    )
    return F.format_string(
        circle, _scale_x(t), _scale_y(salary), _format_dollars(salary)
    )


def _render_salary_tick(step: Column) -> Column:
    salary = step * F.col("top") / _SALARY_STEPS
    gridline = f'<path class="grid" d="M{_LEFT} %1$sh{_WIDTH}"/>'
    label = f'<text x="{_LEFT - 10}" y="%1$s" dy="4">%2$s</text>'
    return F.format_string(gridline + label, _scale_y(salary), _format_dollars(salary))


def _render_year_tick(step: Column) -> Column:
    t = F.rint(step * F.col("span") / _YEAR_STEPS)
    return F.format_string(
        f'<text x="%s" y="{_BOTTOM + 22}">%.0f</text>', _scale_x(t), t
    )


def _format_dollars(salary: Column) -> Column:
    use_fixed = (salary == 0) | salary.between(100, 1e9)
    return F.when(use_fixed, F.format_number(salary, 0)).otherwise(
        F.format_string("%.2g", salary)
    )


def _escape_xml(text: Column) -> Column:
    """Escape XML markup and replace control and XML-invalid characters with spaces."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"[\p{Cntrl}\x{FFFE}\x{FFFF}]", " ")
