"""Salary distributions within groups: quantiles, outliers, ranks and samples.

Salaries are pre-aggregated into value counts and sorted in buckets, so even the largest group
does not have to fit in memory or run in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.functions.numbers import uniform_hash
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import (
    has_non_null_keys,
    safe_mean,
    salary_counts,
    weighted_salaries,
)
from wagecurve.operators.ordered import rank_values
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY
from wagecurve.sources.scratch import materialize

STRATUM_KEY = ("work_year", "company_location", "level")


def salary_percentiles(
    salaries: DataFrame,
    levels: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Return nearest-rank percentile columns (e.g. ``p50``) per group; null without salaries."""
    counts = (
        weighted_salaries(salaries, levels)
        .groupBy(*GROUP_KEY, SALARY)
        .agg(F.expr(f"sum(if({SALARY} IS NULL, 0, copies)) AS copies"))
    )
    percentile_cols = (
        _salary_at_rank(F.expr(f"(n_total * {percentile:d} + 99) div 100")).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    ranked = rank_values(materialize(counts), GROUP_KEY, SALARY, "copies")
    return ranked.groupBy(*GROUP_KEY).agg(
        F.sum("copies").alias("n_salaries"), *percentile_cols
    )


def find_outliers(
    salaries: DataFrame, levels: DataFrame, factor: int = 3, min_salaries: int = 5
) -> DataFrame:
    """Return salaries more than ``factor`` times above or below their group's exact median."""
    counts = materialize(salary_counts(weighted_salaries(salaries, levels)))
    decimal_type = "decimal(19,0)"
    lower, upper = (
        _salary_at_rank(F.expr(f"(n_total + {offset}) div 2")).cast(decimal_type)
        for offset in (1, 2)
    )
    total = F.sum(F.col(SALARY).cast(decimal_type) * F.col("copies"))
    group_stats = (
        rank_values(counts, GROUP_KEY, SALARY, "copies")
        .filter(F.col("n_total") >= min_salaries)
        .groupBy(*GROUP_KEY)
        .agg(
            ((lower + upper) / 2).alias("median"),
            safe_mean(total, F.sum("copies")).alias("group_mean"),
            F.min(SALARY).alias("lowest"),
            F.max(SALARY).alias("highest"),
        )
    )

    def is_outlier(col_name: str) -> Column:
        salary = F.col(col_name).cast(decimal_type)
        return (salary > factor * F.col("median")) | (factor * salary < F.col("median"))

    outlier_groups = materialize(
        group_stats.filter(is_outlier("lowest") | is_outlier("highest"))
    )
    # Filter first so that only the few candidate outliers are joined to levels.
    candidates = spread_join(salaries, outlier_groups, COHORT_KEY).filter(
        is_outlier(SALARY)
    )
    return candidates.join(levels, ["id", "level"]).select(
        "id",
        *GROUP_KEY,
        SALARY,
        F.col("median").cast("double").alias("group_median"),
        "group_mean",
    )


def _salary_at_rank(rank: Column) -> Column:
    """Aggregate ranked values to the salary at the given 1-based rank."""
    return F.min(F.when(F.col("n_below") + F.col("copies") >= rank, F.col(SALARY)))


def peer_comparison(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """For each salary with a level, count its cohort, its same-level peers and those paid less.

    Uses aggregate counts to avoid a pairwise self-join.
    """
    members = materialize(
        weighted_salaries(salaries, levels).groupBy("id", *GROUP_KEY, SALARY).count()
    )
    counts = members.groupBy(*GROUP_KEY, SALARY).agg(F.sum("count").alias("copies"))
    # Rank in descending order so that null salaries, which sort first, do not count as paid less.
    with_sort_key = counts.withColumn("from_top", F.bitwise_not(SALARY))
    ranks = rank_values(materialize(with_sort_key), GROUP_KEY, "from_top", "copies")
    cohort_sizes = salaries.groupBy(*COHORT_KEY).agg(F.count("*").alias("n_peers"))
    peer_stats = spread_join(ranks, cohort_sizes, COHORT_KEY).selectExpr(
        *GROUP_KEY,
        SALARY,
        "n_peers",
        "n_total AS n_same_level",
        "n_total - n_below - copies AS n_paid_less",
    )
    return spread_join(members, peer_stats, [*GROUP_KEY, SALARY]).select(
        "id", *peer_stats.columns
    )


def stratified_sample(
    salaries: DataFrame, levels: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample without replacement per year, location and level.

    Each joined row gets a random arrival time, and the earliest rows are selected. Duplicates are
    aggregated into counts: with ``m`` copies remaining, the time to the next arrival is
    exponential with rate ``m``, so their earliest times can be generated directly.
    """
    row_key = [*STRATUM_KEY, "id", "job_title", SALARY]
    weighted = weighted_salaries(salaries.filter(has_non_null_keys([SALARY])), levels)
    row_counts = materialize(
        weighted.groupBy(*row_key).agg(F.sum("copies").alias("copies"))
    )

    def add_waiting_time(acc: Column, i: Column) -> Column:
        return acc - F.log(uniform_hash(F.lit(seed), i, *row_key)) / (
            F.col("copies") - i + 1
        )

    arrivals = row_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(per_stratum))))
    ).withColumn(
        "time", F.aggregate(F.sequence(F.lit(1), "copy"), F.lit(0.0), add_waiting_time)
    )
    # Spark applies this limit within each task before the shuffle, avoiding skew from large strata.
    draw_no = F.row_number().over(
        Window.partitionBy(*STRATUM_KEY).orderBy("time", "id")
    )
    sampled = arrivals.withColumn("draw_no", draw_no).filter(
        F.col("draw_no") <= per_stratum
    )
    stratum_sizes = row_counts.groupBy(*STRATUM_KEY).agg(
        F.sum("copies").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, list(STRATUM_KEY)).selectExpr(
        *STRATUM_KEY,
        "bigint(draw_no) AS draw_no",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum:d}) AS weight",
        "id",
        "job_title",
        SALARY,
    )
