"""Bootstrap estimates of the uncertainty in each series' growth rate.

Replicates are stored in one array column, so the row count is independent of their number.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.models import kernels
from wagecurve.models.salary_fits import get_post_baseline_salaries
from wagecurve.models.trend import BASE_YEAR, reported_slope, years_since
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import salary_counts
from wagecurve.schema import GROUP_KEY, SALARY, SERIES_KEY
from wagecurve.session import get_shuffle_partitions
from wagecurve.sources.scratch import materialize

SALARIES_PER_SHARD = 5000


def bootstrap_slopes(
    salaries: DataFrame,
    levels: DataFrame,
    base_year: int = BASE_YEAR,
    replicates: int = 200,
    seed: int = 0,
    salaries_per_shard: int = SALARIES_PER_SHARD,
) -> DataFrame:
    """Return each series' slope with its bootstrap standard error and 5th and 95th percentiles.

    Each year with at least ten salaries is a regression point, and a series needs at least two.
    Each replicate resamples every point's salaries with replacement. Large points are sharded
    across tasks.
    """
    counts = materialize(
        salary_counts(get_post_baseline_salaries(salaries, levels, base_year))
    )
    points = materialize(_build_regression_points(counts, base_year))

    @F.pandas_udf("array<double>")
    def resample_shards(shards: pd.DataFrame) -> pd.Series:
        return kernels.compute_bootstrap_totals(shards, replicates)

    totals = (
        _build_shards(counts, points, seed, salaries_per_shard)
        .select("point", resample_shards("shard").alias("totals"))
        .groupBy("point")
        .agg(_sum_by_replicate(F.col("totals"), replicates).alias("totals"))
    )
    slope_terms = F.expr("transform(totals, redrawn -> leverage * ln(redrawn / size))")
    slopes = (
        totals.join(points, "point")
        .groupBy(*SERIES_KEY, "n", "a")
        .agg(F.sort_array(_sum_by_replicate(slope_terms, replicates)).alias("slopes"))
        .selectExpr(
            "*",
            "reduce(slopes, 0D, (sum, slope) -> sum + slope) / size(slopes) AS centre",
        )
    )
    sum_of_squares = F.expr(
        "reduce(slopes, 0D, (sum, slope) -> sum + pow(slope - centre, 2))"
    )
    return slopes.select(
        *SERIES_KEY,
        "n",
        reported_slope(),
        reported_slope(F.sqrt(sum_of_squares / (replicates - 1))).alias("a_se"),
        reported_slope(F.col("slopes")[replicates // 20]).alias("a_low"),
        reported_slope(F.col("slopes")[replicates - 1 - replicates // 20]).alias(
            "a_high"
        ),
    )


def _sum_by_replicate(values: Column, replicates: int) -> Column:
    """Sum arrays element-wise within a small group, such as a point's shards or a series' years."""
    zeros = F.array_repeat(F.lit(0.0), replicates)
    return F.aggregate(
        F.collect_list(values),
        zeros,
        lambda acc, arr: F.zip_with(acc, arr, lambda x, y: x + y),
    )


def _build_regression_points(counts: DataFrame, base_year: int) -> DataFrame:
    """Build regression points with ``leverage``, the weight of each log mean in the slope ``a``."""
    window = Window.partitionBy(*SERIES_KEY)
    t = years_since(base_year)
    return (
        counts.groupBy(*GROUP_KEY)
        .agg(
            F.sum("copies").alias("size"),
            F.count("*").alias("n_distinct"),
            F.expr(f"sum(double({SALARY}) * copies) AS total"),
        )
        .where("size >= 10")
        .withColumns(
            {"n": F.count("*").over(window), "offset": t - F.avg(t).over(window)}
        )
        .where("n >= 2")
        .withColumn(
            "leverage", F.try_divide("offset", F.sum(F.pow("offset", 2)).over(window))
        )
        .withColumn("a", F.sum(F.expr("leverage * ln(total / size)")).over(window))
        .withColumn("point", F.monotonically_increasing_id())
    )


def _build_shards(
    counts: DataFrame, points: DataFrame, seed: int, salaries_per_shard: int
) -> DataFrame:
    """Hash each point's distinct salaries into bounded shards, each listing all shard sizes."""
    shard_no = F.pmod(
        F.xxhash64(SALARY), F.ceil(F.col("n_distinct") / salaries_per_shard)
    )
    point_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *GROUP_KEY), 1)
    shards = materialize(
        spread_join(counts, points, GROUP_KEY)
        .groupBy("point", point_seed.alias("seed"), shard_no.alias("shard_no"))
        .agg(
            F.sum("copies").alias("size"),
            F.expr(
                f"sort_array(collect_list(struct({SALARY} AS salary, copies))) AS cells"
            ),
        )
    )
    layout = shards.groupBy("point").agg(
        F.expr("sort_array(collect_list(struct(shard_no, size))) AS layout")
    )
    shard_expr = """struct(seed, array_position(layout.shard_no, shard_no) - 1 AS position,
        layout.size AS shard_sizes, cells.salary AS salaries, cells.copies AS copies) AS shard"""
    # Resampling is CPU-heavy for its input size, so repartition to use every core on small data too.
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    joined = spread_join(shards, layout, ["point"]).repartition(
        num_partitions, "point", "shard_no"
    )
    return joined.selectExpr("point", shard_expr)
