"""Data for trend charts: projected curves, observed means and labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.functions.labels import chart_file_name, chart_title, equation
from wagecurve.models.trend import HORIZON_YEARS
from wagecurve.schema import SALARY, SERIES_KEY

# The number of points at which a projected curve is sampled.
CURVE_POINTS = 100
LABELS = ("file_name", "title", "equation")


def observed_points() -> Column:
    """Collect a fit's points in year order; the extra aggregate ``build_chart_layers`` requires."""
    point_expr = f"if(y IS NULL, NULL, struct(x - base_year AS t, {SALARY} AS salary))"
    return F.sort_array(F.collect_list(F.expr(point_expr))).alias("observed")


def curve_time(i: Column) -> Column:
    """Return ``t`` for the i-th curve point; curves span the horizon and all observed years."""
    return i * F.greatest("t_max", F.lit(HORIZON_YEARS)) / (CURVE_POINTS - 1)


def sample_curves(models: DataFrame) -> DataFrame:
    """Sample evenly spaced points along each fitted trend, starting in the base year."""
    return (
        models.filter("n > 0")
        .selectExpr("*", f"explode(sequence(0L, {CURVE_POINTS - 1}L)) AS i")
        .withColumn("t", curve_time(F.col("i")))
        .selectExpr(
            *SERIES_KEY,
            "i",
            "t",
            "a * t + b AS ln_salary",
            "exp(a * t + b) AS salary",
            "status = 'rank_deficient' AS rank_deficient",
        )
    )


def curve_points() -> Column:
    """Return a model's sampled curve as an array of (``t``, ``salary``) structs."""
    times = F.transform(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)), curve_time)
    return F.transform(
        times,
        lambda t: F.struct(
            t.alias("t"), F.exp(F.col("a") * t + F.col("b")).alias("salary")
        ),
    )


def build_chart_layers(models: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each fit into 'baseline', 'observed' and 'curve' rows, indexed by ``i`` per layer."""
    layers_expr = """explode(map('baseline', array(struct(0D AS t, s0 AS salary)),
                            'observed', observed, 'curve', curve)) AS (layer, points)"""
    return (
        models.filter("n > 0")
        .withColumn("curve", curve_points())
        .selectExpr(*passthrough_cols, layers_expr)
        .selectExpr(*passthrough_cols, "layer", "posexplode(points) AS (i, point)")
        .selectExpr(
            *passthrough_cols, "layer", "bigint(i) AS i", "point.t", "point.salary"
        )
    )


def with_labels(models: DataFrame) -> DataFrame:
    """Add each chart's ``file_name``, ``title`` and ``equation``."""
    key_cols = [F.col(name) for name in SERIES_KEY]
    labels = (
        chart_file_name(*key_cols),
        chart_title(*key_cols),
        equation(F.col("a"), F.col("b")),
    )
    return models.withColumns(dict(zip(LABELS, labels)))


def build_label_report(models: DataFrame) -> DataFrame:
    """Return the labels of all fitted series; ``name_clash`` flags duplicate file names."""
    is_duplicate = F.count("*").over(Window.partitionBy("file_name")) > 1
    labelled = with_labels(models.filter("n > 0"))
    return labelled.select(*SERIES_KEY, *LABELS, is_duplicate.alias("name_clash"))
