"""Reports on mean salaries: rollups, pivots and comparisons."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.numbers import finite_or_null, positive_or_null, whole_year
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import (
    cohort_means,
    group_totals,
    level_counts,
    safe_mean,
    sum_totals,
)
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY, SERIES_KEY, STANDARD_LEVELS
from wagecurve.sources.scratch import materialize


def yearly_rollup(means: DataFrame) -> DataFrame:
    """Compute yearly means for every subset of title, location and level.

    The eight grains are aggregated from group totals, without rescanning salaries or averaging
    means. ``grain`` is a bitmask of rolled-up columns: 4 for title, 2 for location and 1 for level.
    """
    grouping_sets = [["work_year"]]
    for name in SERIES_KEY:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    return (
        means.groupingSets(grouping_sets, "work_year", *SERIES_KEY)
        .agg(F.grouping_id().cast("long").alias("grain"), *sum_totals())
        .select("grain", *GROUP_KEY, "n_salaries", safe_mean().alias(SALARY))
    )


def level_pay_ratios(means: DataFrame) -> DataFrame:
    """Pivot the four standard levels' means and add the ratio of each to the level below."""
    mean_columns = {level: f"mean_{level.lower()}" for level in STANDARD_LEVELS}
    pivot_aggs = (
        F.max(F.when(F.col("level") == level, F.col(SALARY))).alias(name)
        for level, name in mean_columns.items()
    )
    ratios = {
        f"step_{upper.lower()}": positive_or_null(mean_columns[upper])
        / positive_or_null(mean_columns[lower])
        for lower, upper in pairwise(STANDARD_LEVELS)
    }
    standard_means = means.filter(F.col("level").isin(*STANDARD_LEVELS))
    return standard_means.groupBy(*COHORT_KEY).agg(*pivot_aggs).withColumns(ratios)


def level_crosstab(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Cross-tabulate self-reported and assessed levels, with shares within each assessed level."""
    self_reported = salaries.filter("experience_level IS NOT NULL")
    joined = spread_join(self_reported, level_counts(levels).hint("merge"), ["id"])
    cell_totals = materialize(group_totals(joined, ["experience_level", "level"]))
    level_totals = cell_totals.groupBy("level").agg(F.sum("n_rows").alias("level_rows"))
    return spread_join(cell_totals, level_totals, ["level"]).select(
        "experience_level",
        "level",
        "n_rows",
        F.expr("n_rows / level_rows AS share"),
        safe_mean().alias("mean_salary"),
        F.expr("experience_level = level AS agrees"),
    )


def compare_to_market(salaries: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Compare each cohort's mean salary with the average of its finite, positive market rates."""
    internal_means = cohort_means(salaries.filter(F.col(SALARY).isNotNull()))
    market_means = (
        market_rates.filter(finite_or_null(F.col(SALARY)) > 0)
        .withColumn("work_year", whole_year(F.col("work_year")).try_cast("long"))
        .groupBy(*COHORT_KEY)
        .agg(F.count("*").alias("n_rates"), F.avg(SALARY).alias("market_mean"))
    )
    return internal_means.join(market_means, list(COHORT_KEY), "left").selectExpr(
        *COHORT_KEY,
        "n_salaries",
        f"{SALARY} AS own_mean",
        "nvl(n_rates, 0) AS n_rates",
        "market_mean",
        f"{SALARY} / market_mean AS ratio",
    )
