"""Test query plan properties that determine scalability on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wagecurve import Dataset
from wagecurve.operators import distribution, ordered
from wagecurve.operators.joins import spread_join
from wagecurve.operators.means import mean_salaries
from wagecurve.queries import trends


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_join_with_own_aggregate_splits_skewed_partition(
    spark, configure, plan_of, key_type
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 0, id)) AS key", "xxhash64(id)"
    )
    joined = spread_join(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined.collect()) == 90_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize("keys", [["year"], ["year", "title"]])
def test_spread_join_matches_int_and_bigint_keys(spark, keys):
    df = spark.sql("SELECT 2024 AS year, 'A' AS title")
    lookup = spark.sql("SELECT 2024L AS year, 'A' AS title").select(*keys)
    assert (
        spread_join(df, lookup, keys).count()
        == spread_join(lookup, df, keys).count()
        == 1
    )


def test_duplicate_ids_in_both_tables_do_not_cause_join_explosion(spark):
    n_copies = 1_000_000
    salaries = spark.range(n_copies).selectExpr(
        "7L AS id",
        "'A' AS job_title",
        "2024L AS work_year",
        "'US' AS company_location",
        "id % 5 AS salary_in_usd",
    )
    levels = spark.range(n_copies).selectExpr("7L AS id", "'EN' AS level")
    assert_same_rows(
        mean_salaries(salaries, levels).select("n_rows", "salary_in_usd"),
        [(n_copies**2, 2.0)],
    )
    assert_same_rows(
        distribution.salary_percentiles(salaries, levels).select("p10", "p50", "p90"),
        [(0, 2, 4)],
    )


def test_slicing_splits_only_skewed_groups_and_stays_balanced_with_outliers(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "if(id % 1000 = 0, id * 100000000000, id) AS at"
    )
    sliced = ordered.slice_skewed_groups(df, ["key"], "at")
    sizes = dict(sliced.groupBy(ordered.SLICE_COLUMN).count().collect())
    assert sizes.pop(None) > 39_000
    assert len(sizes) >= 8 and max(sizes.values()) < 2 * 20_000 / len(sizes)


def test_means_use_predicate_pushdown_and_column_pruning(spark, messy_folder, plan_of):
    means = mean_salaries(*Dataset(spark, messy_folder).salaries_and_levels())
    plan = plan_of(
        means.filter((F.col("job_title") == "Planner") & (F.col("level") == "EN"))
    )
    assert "EqualTo(job_title,Planner)" in plan and "EqualTo(level,EN)" in plan
    assert "employee_residence" not in plan
    assert "partial_sum" in plan and not re.search("Python|Broadcast|Cartesian", plan)


def test_limits_per_group_apply_before_the_shuffle(spark, messy_folder, plan_of):
    sample = distribution.stratified_sample(
        *Dataset(spark, messy_folder).salaries_and_levels()
    )
    for df in (sample, trends.fastest_growing_series(spark, messy_folder)):
        assert re.search("WindowGroupLimit .*Partial", plan_of(df))
